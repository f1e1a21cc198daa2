"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes the session, the previous stage's output and the data directory. Its output is
materialized before the next stage starts, so losing an executor only reruns its active tasks.
Stages preserve all input columns, regardless of name, and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm.language_id import (
    IS_HELD_OUT,
    fit_language_model,
    filter_by_language_score,
)
from salesflow.llm.line_dedup import drop_duplicate_lines
from salesflow.llm.mixing import select_ordered_mixture, compute_temperature_weights
from salesflow.llm.pieces import get_default_model_path, encode_pieces
from salesflow.llm.rows import read_corpus
from salesflow.llm.simhash import drop_near_duplicates
from salesflow.scratch import materialize
from salesflow.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` with a model trained on the labelled documents, and filter by its score.

    Drops texts that are null, contain no letters or match none of the trained languages. If there
    is no training data, all texts containing a letter pass through unchanged.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop any documents left empty as a result."""
    return drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighting each by the square root of its size.

    Mixing stops once exhausted sources account for 1% of the weight, so tiny sources are fully
    used without ending it early. Rows with no source count as one source. No document is repeated.
    """
    return select_ordered_mixture(
        docs, compute_temperature_weights(docs), may_run_out=0.01
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``ids``, ``n_tokens`` and a flag for whether the text round-trips.

    Null text produces null ids, which decode to null.
    """
    return encode_pieces(docs, get_default_model_path())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("result", help="new folder for the tokenized corpus")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.result)
