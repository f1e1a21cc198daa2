"""Test line deduplication against a brute-force reference implementation."""

import random

import pytest

from salesflow.llm.line_dedup import (
    drop_duplicate_lines,
    line_dedup,
    remove_repeated_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    generate_text,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts


def brute_force_repeated_lines(texts, min_lines=3, min_words=50):
    """Return each text's duplicate line indices by checking every run of lines in start order."""
    seen, removed = set(), []
    for text in texts:
        lines = [
            line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
        ]
        removed.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                long_enough = (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                )
                if long_enough and run in seen:
                    removed[-1].update(range(start, end))
                seen.add(run)
    return [sorted(line_indices) for line_indices in removed]


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 9)])
def test_removed_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([1, 1, 2, 2, 3, 8, 30, 60])
    ] + [""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    texts += EDGE_CASE_TEXTS * 2
    result = remove_repeated_runs(make_documents(spark, texts), min_lines, min_words)
    expected = brute_force_repeated_lines(texts, min_lines, min_words)
    assert_rows_equal(result.select("doc_id", "removed_lines"), enumerate(expected))


def test_stored_documents(spark):
    expected = brute_force_repeated_lines(
        [row["text"] for row in read_stored_rows(name="sf0.001")]
    )
    result = line_dedup(spark, get_test_data_dir("sf0.001"))
    assert_rows_equal(result.select("doc_id", "removed_lines"), enumerate(expected))
    assert any(expected)


def test_removes_duplicate_lines_and_preserves_edge_case_rows(spark):
    passage = generate_text(1, 50)
    cases = [
        (None, "a\nb\nc", "a\nb\nc"),
        (1, f"own\n a \n\nb\r\nc\n\nend\n{passage}", f"own\nend\n{passage}"),
        (2, f"a\nb\nother\n{passage}\nlast\n", "a\nb\nother\nlast\n"),
        (3, "a\nb\nc", ""),
        (4, "p\nq\nr", "p\nq\nr"),
        (4, "p\nq\nr", "p\nq\nr"),
        (5, None, None),
        (6, "\n \n", "\n \n"),
    ]
    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    result = remove_repeated_runs(docs)
    assert_rows_equal(
        result.select("doc_id", "text"), [(i, cleaned) for i, _, cleaned in cases]
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns and clashing_columns_preserved(
        collect_dicts(deduped_df)
    )
    expected = [
        (i, cleaned and len(cleaned)) for i, _, cleaned in cases if cleaned != ""
    ]
    assert_rows_equal(deduped_df.select("doc_id", "n_chars"), expected)


def test_very_long_texts(spark):
    long_text = "\n".join(f"line {number}" for number in range(40_000))
    result = remove_repeated_runs(
        make_documents(spark, [long_text, f"new\n{long_text}", "again\n" * 40_000])
    )
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate([long_text, "new", "again"])
    )


def test_empty_input(spark):
    assert remove_repeated_runs(make_documents(spark, [])).isEmpty()
