"""Test line-level quality rules, document filtering and quality metrics."""

from collections import Counter

from salesflow.llm.quality import clean_lines, quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    generate_text,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, collect_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_for_edge_case_texts(spark):
    repeated_phrase = generate_text(0, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{repeated_phrase} {generate_text(1, 42)} {repeated_phrase}",
    ]
    texts += ["a\n\na\n \n \na ", "Go on.\n" * 50_000]
    rows = [*enumerate(texts), (None, "<b> & </b>"), (None, "<b> & </b>")]
    result = clean_lines(with_clashing_columns(make_documents(spark, rows)))
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS),
        [(i, *compute_expected_metrics(text)) for i, text in rows],
    )
    assert clashing_columns_preserved(collect_dicts(result))
    assert_rows_equal(
        result.filter("doc_id < 5").select("text", "kept"),
        [(t, False) for t in texts[:5]],
    )


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = f'{generate_text(1, 80)}\n\nShe said "yes."\n日本語です。\n{generate_text(2, 20)} Call 555'
    noise_lines = [
        "Home | Products | About",
        "Start > Shop > Shoes",
        "Sign in",
        "© 2025 Example. All rights reserved.",
        "Ha ha ha ha ha ha ha ha.",
        "A heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "win### big$$$ today.***",
    ]
    short_body = generate_text(3, 25)
    texts = [
        "\n".join([*noise_lines[:3], body, *noise_lines[3:]]),
        "\n".join([short_body, *noise_lines]),
        body,
    ]
    result = clean_lines(make_documents(spark, texts)).select(
        "text",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    )
    assert_rows_equal(
        result,
        [(body, True, 3, 2, 3), (short_body, False, 3, 2, 3), (body, True, 0, 0, 0)],
    )


def test_stored_documents_match_expected_metrics_and_quality_labels(spark):
    result = quality_rules(spark, get_test_data_dir())
    assert result.columns[:8] == ["doc_id", *METRIC_COLUMNS, "kept"]
    expected = {
        row["doc_id"]: compute_expected_metrics(row["text"])
        for row in read_stored_rows()
    }
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS),
        [(i, *row) for i, row in expected.items()],
    )
    predictions = dict(collect_tuples(result.select("doc_id", "kept")))
    labels = [
        row for row in read_stored_rows("labels") if not expected[row["doc_id"]][-1]
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_empty_input(spark):
    assert clean_lines(make_documents(spark, [])).isEmpty()
