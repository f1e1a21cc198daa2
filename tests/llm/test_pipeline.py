"""Test the corpus pipeline stages end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from salesflow.llm.rows import read_corpus
from salesflow.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, make_df


def test_every_stage_takes_effect(spark):
    data_dir = get_test_data_dir("sf0.001")
    longest_text = max(
        (row["text"] for row in read_stored_rows(name="sf0.001")), key=len
    )
    injected_rows = [
        (1000, "12 34", "en", "src0", 5),
        (1001, longest_text, "en", "src0", None),
        (1002, longest_text.replace(" ", "  "), None, None, None),
        *[
            (2000 + i // 2, text, None, None, None)
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        *[(None, "The one of the and that is to be.", None, None, None)] * 2,
    ]
    docs = read_corpus(spark, data_dir).replace(
        [f"src{n}" for n in range(12)], "hot", "source"
    )
    docs = with_clashing_columns(
        docs.union(make_df(spark, DOCUMENTS_SCHEMA, injected_rows))
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})

    lang_filtered_ids, line_deduped_ids, near_deduped_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert lang_filtered_ids >= set(range(200)) and 1000 not in lang_filtered_ids
    assert (
        1001 in lang_filtered_ids - line_deduped_ids
        and 1002 in line_deduped_ids - near_deduped_ids
    )
    assert len(near_deduped_ids) > 180 and encoded_ids == mixed_ids < near_deduped_ids
    rows = collect_dicts(docs)
    assert clashing_columns_preserved(rows)
    assert all(row["round_trip"] and row["n_chars"] == len(row["text"]) for row in rows)


def test_rare_sources_do_not_truncate_or_skew_mixture(spark):
    sources = ["web"] * 40_000 + ["books"] * 10_000 + ["stray", None]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "text", "en", name, 4) for i, name in enumerate(sources)],
    )
    mixed_sources = [
        row["source"] for row in collect_dicts(corpus_pipeline.mix(spark, docs, ""))
    ]
    assert Counter(mixed_sources) == {"web": pytest.approx(20_000, abs=8)} | Counter(
        sources[40_000:]
    )
    # A source with weight 1/302 must be scheduled within the first 302 four-document blocks.
    assert {"stray", None} <= set(mixed_sources[: 302 * 4])


def test_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
