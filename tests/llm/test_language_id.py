"""Tests for the string kernel and language classifier accuracy on held-out documents."""

import math
import zlib

import numpy as np
import pytest

from salesflow.llm.language_id import (
    IS_HELD_OUT,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    language_id,
    vectorize_passages,
)
from salesflow.llm.rows import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        read_corpus(spark, get_test_data_dir()).filter(f"NOT {IS_HELD_OUT}")
    )


def read_held_out_rows():
    return [
        row
        for row in read_stored_rows()
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]


def test_kernel_matches_normalized_ngram_overlap():
    def extract_ngrams(text):
        text = f" {text} "
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    left = extract_ngrams("banana bänd")
    right = extract_ngrams("a bandana")
    vectors = vectorize_passages(["Banana Bänd", "a,bandana"])
    expected = len(left & right) / math.sqrt(len(left) * len(right))
    # The tolerance allows for n-gram hash collisions.
    assert vectors @ vectors.T == pytest.approx(
        np.array([[1, expected], [expected, 1]]), abs=0.01
    )


def test_accuracy_on_held_out_documents(spark):
    result_df = language_id(spark, get_test_data_dir()).filter(
        "held_out AND score BETWEEN 0 AND 1"
    )
    predicted = dict(collect_tuples(result_df.select("doc_id", "lang_pred")))
    expected = {row["doc_id"]: row["lang"] for row in read_held_out_rows()}
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.99 * len(expected)


def test_accuracy_on_short_held_out_texts(spark, model):
    rows = read_held_out_rows()
    docs_df = make_documents(spark, [row["text"][:40] for row in rows])
    predicted = collect_tuples(
        identify_languages(docs_df, model).select("doc_id", "lang_pred")
    )
    assert sum(rows[i]["lang"] == lang for i, lang in predicted) >= 0.95 * len(rows)


def test_classifies_long_text_without_truncation(spark, model):
    def concat_texts(lang):
        return " ".join(
            row["text"] for row in read_held_out_rows() if row["lang"] == lang
        )

    docs_df = make_documents(
        spark, [concat_texts("en")[:20_000] + concat_texts("de") * 10]
    )
    assert identify_languages(docs_df, model).first().lang_pred == "de"


def test_handles_edge_case_texts(spark, model):
    docs_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, (None, "the"), (None, "the")])
    )
    rows = collect_dicts(identify_languages(docs_df, model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and clashing_columns_preserved(rows)
    for row in rows:
        if any(char.isalpha() for char in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_filters_out_texts_in_unknown_languages(spark, model):
    french_text = next(
        row["text"] for row in read_held_out_rows() if row["lang"] == "fr"
    )
    unknown_language_texts = [
        "Это предложение написано на другом языке.",
        "これは別の言語で書かれた文章です。",
    ]
    docs_df = make_documents(
        spark, [french_text, None, "12 34", *unknown_language_texts]
    ).selectExpr("*", "'mine' AS score")
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang", "score"), [(0, "fr", "mine")]
    )


def test_training_ignores_duplicate_and_unlabelled_texts(spark):
    docs_df = read_corpus(spark, get_test_data_dir("sf0.001")).select("text", "lang")
    noisy_df = (
        docs_df.union(docs_df)
        .union(docs_df.selectExpr("upper(text)", "NULL"))
        .repartition(5)
    )
    baseline_model, noisy_model = (
        fit_language_model(df, 10, landmarks=16) for df in (docs_df, noisy_df)
    )
    assert baseline_model.weights == pytest.approx(noisy_model.weights, abs=1e-3)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), untrained_model).isEmpty()
    result_df = identify_languages(
        make_documents(spark, ["some text"]), untrained_model
    )
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)])
    filtered_df = filter_by_language_score(
        make_documents(spark, ["12", "some text"]), untrained_model
    )
    assert_rows_equal(filtered_df.select("text"), [("some text",)])
