"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams of length one to four that two passages share, normalized
so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2014). The Nystroem method approximates
each one-vs-rest regression with a few landmark passages, so fitting only needs fixed-size
aggregates from the executors.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    expr,
    xxhash64,
)

from salesflow.frames import literal_frame
from salesflow.llm.rows import (
    evaluate_once,
    pack_row,
    read_corpus,
    sanitized_text,
    unpack_row,
)
from salesflow.operators.ranking import top_n_per_group
from salesflow.scratch import materialize

UNDETERMINED = "und"
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_CHARS = 4096
_PASSAGES_PER_BATCH = 128
_FITTING_TASKS = 8


class LanguageModel(NamedTuple):
    """Language labels and an n-gram weight matrix with one column per language.

    Scores are ``(passages @ landmarks.T) @ coefficients``. ``weights`` precomputes
    ``landmarks.T @ coefficients``, which gives the same scores at a fraction of the cost.
    """

    languages: list[str]
    weights: np.ndarray


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using up to ``texts_per_language`` distinct texts per language.

    Texts are sampled by hash. Rows with no label or no letters are ignored; if none remain, an
    untrained model is returned. The ``landmarks`` are split evenly across languages, so allow a few
    dozen per language. Raises ``ValueError`` if there are more languages than landmarks.
    """
    labelled = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").select(
        "lang", sanitized_text().alias("text"), xxhash64("text").alias("draw")
    )
    counts_df = labelled.groupBy("lang").agg(approx_count_distinct("draw"))
    counts = dict(counts_df.limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((2**_HASH_BITS, 1), np.float32))

    languages = sorted(counts)
    sample = _sample_per_language(labelled, counts, texts_per_language)
    candidates = sample.select("position", "lang", "excerpt").orderBy(
        "position", "lang"
    )
    excerpts = [row.excerpt for row in candidates.limit(landmarks).collect()]
    gram, moments = np.hsplit(
        _compute_normal_equations(sample, excerpts, languages), [len(excerpts)]
    )
    basis = vectorize_passages(excerpts)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), moments, rcond=1e-9
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on the full ``text``.

    A long text's score is the mean over its passages. Text unlike any training language scores near
    0; null text or text with no letters gets ``und`` and score 0. Ties go to the language that
    sorts first. Rows are scored independently, so duplicates get the same result.
    """

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(model.languages)))
        for text_indices, passage_weights, vectors in _iter_passage_batches(texts):
            np.add.at(scores, text_indices, passage_weights * (vectors @ model.weights))
        labels = pa.array(model.languages).take(scores.argmax(axis=1))
        top_scores = scores.max(axis=1).clip(0, 1).round(4)
        return pa.StructArray.from_arrays(
            [labels, pa.array(top_scores)], ["lang_pred", "score"]
        )

    prediction_col = arrow_udf(predict, "lang_pred STRING, score DOUBLE")(
        sanitized_text()
    )
    predictions = pack_row(
        docs, guess=evaluate_once(prediction_col), has_letter=expr(_HAS_LETTER)
    ).selectExpr(
        "row",
        f"IF(has_letter, guess.lang_pred, '{UNDETERMINED}') AS lang_pred",
        "IF(has_letter, guess.score, 0) AS score",
    )
    return unpack_row(predictions, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` and set ``lang`` to the predicted language.

    With an untrained model, only texts with no letters are dropped.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(_HAS_LETTER)
    predictions = identify_languages(pack_row(docs, text=col("text")), model)
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return unpack_row(accepted.withColumnRenamed("lang_pred", "lang"), "lang")


def vectorize_passages(passages: Sequence[str]) -> np.ndarray:
    """Encode passages as L2-normalized binary vectors of hashed n-grams.

    The kernel is the dot product of these vectors. Text is lowercased, and non-letter ASCII
    characters are treated as spaces.
    """
    features = np.zeros((len(passages), 2**_HASH_BITS), bool)
    for row, passage in zip(features, passages):
        chars = np.frombuffer(
            f" {passage.lower()} ".encode("utf-32-le"), np.uint32
        ).copy()
        chars[(chars < ord("a")) | ((chars > ord("z")) & (chars < 128))] = ord(" ")
        hashes = np.ones(len(chars) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            mixed = hashes[:-1] ^ (hashes[:-1] >> 16)
            hashes = (mixed + chars[offset:]) * _HASH_MULTIPLIER
            row[hashes >> (32 - _HASH_BITS)] = True
    nonzero_counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return features * nonzero_counts[:, None] ** -0.5


def _iter_passage_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split each text evenly into passages; yield batches of text indices, weights and vectors."""

    def iter_passages() -> Iterator[tuple[int, float, str]]:
        for text_index, value in enumerate(texts):
            text = value.as_py()
            num_passages = -(-len(text) // _PASSAGE_CHARS)
            for i in range(num_passages):
                start = i * len(text) // num_passages
                end = (i + 1) * len(text) // num_passages
                yield text_index, 1 / num_passages, text[start:end]

    for batch in batched(iter_passages(), _PASSAGES_PER_BATCH):
        text_indices, weights, passages = zip(*batch)
        yield np.array(text_indices), np.array(weights)[:, None], vectorize_passages(
            passages
        )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample each language's lowest-hash texts and add an ``excerpt`` of 32 to 2,048 characters.

    Prefiltering limits the shuffle to about ``2 * limit`` texts per language, whatever its size.
    """
    fractions = [
        {"lang": lang, "share": (2 * limit + 20) / count}
        for lang, count in counts.items()
    ]
    fractions = literal_frame(
        labelled.sparkSession, fractions, "lang STRING, share DOUBLE"
    )
    candidates = labelled.join(broadcast(fractions), "lang").filter(
        "draw / pow(2, 64) + 0.5 <= share"
    )
    sample = top_n_per_group(candidates.distinct(), ["lang"], ["draw", "text"], limit)
    length_sql = "shiftright(2048, (position - 1) % 7)"
    excerpt_sql = f"substr(text, 1 + int(pmod(draw, greatest(length(text) - {length_sql}, 1))), {length_sql})"
    return materialize(
        sample.selectExpr("lang", "text", "position", f"{excerpt_sql} AS excerpt")
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: list[str], languages: list[str]
) -> np.ndarray:
    """Sum ``K.T @ [K, Y]``, where ``K`` is the landmark kernel matrix and ``Y`` the one-hot labels.

    Each text contributes once in full and once as an excerpt, so the model also learns short texts.
    """
    shape = (len(landmarks), len(landmarks) + len(languages))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = vectorize_passages(landmarks)
        sums = np.zeros(shape)
        for batch in batches:
            labels = np.equal.outer(
                batch["lang"].to_numpy(zero_copy_only=False), languages
            )
            for column in ("text", "excerpt"):
                for text_indices, passage_weights, vectors in _iter_passage_batches(
                    batch[column]
                ):
                    kernel = vectors @ basis.T
                    sums += (passage_weights * kernel).T @ np.hstack(
                        [kernel, labels[text_indices]]
                    )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(aggregate_partition, "sums BINARY")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
