"""Line-level quality filtering: remove bad lines, then reject documents that lose too much text."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from salesflow.llm.rows import (
    WHITE_SPACE,
    count_words,
    evaluate_once,
    pack_row,
    read_corpus,
    text_bytes,
    unpack_row,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Terminal punctuation. In space-delimited scripts it must also be at the end of a word.
_SENTENCE_END_PATTERN = r"[.!?…؟۔।։።][\"'”’»)\]]*(\s|$)|[。！？]|:\s*$"
# Punctuation noise: runs of symbols, and repeated exclamation or question marks.
_NOISE_PATTERNS = (f"{SYMBOL_PATTERN}{SYMBOL_PATTERN}*+", "[!?][!?]++")
# Menu and breadcrumb separators, and standalone menu entries.
_SEPARATOR_PATTERN = r"[|>»›·•/](?:(?<=\|)|(?<=\s.)(?=\s))"
_MENU_ENTRY_PATTERN = (
    r"(?i)^\W*+(home|menu|search|share|print|next|previous|read more|back to top|contact us"
    r"|about us|(log|sign) ?(in|out|up)|skip to (main )?content)\W*+$"
)
# Site-wide notices. A match only counts as boilerplate if the line is short.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|(privacy|cookie) policy|terms (of use|of service|and conditions)"
    r"|(uses?|accept( all)?) cookies|enable javascript|subscribe to our newsletter|lorem ipsum"
)
_MAX_BOILERPLATE_LENGTH = 30
_REPEATED_WORD_PATTERN = r" (\S++)(?= \1(?!\S))"


def is_navigation(line: Column, words: Column) -> Column:
    """Flag standalone menu entries, and lines with 2+ separators and at most five words to each."""
    n_separators = regexp_count(line, lit(_SEPARATOR_PATTERN))
    return line.rlike(_MENU_ENTRY_PATTERN) | (
        n_separators >= greatest(lit(2), words / 5)
    )


def is_boilerplate(line: Column, words: Column) -> Column:
    """Flag short legal, cookie or subscription notices, and lines of mostly consecutive repeats."""
    is_filler = regexp_count(line, lit(_REPEATED_WORD_PATTERN)) > words / 2
    return (
        (words <= _MAX_BOILERPLATE_LENGTH) & line.rlike(_BOILERPLATE_PATTERN)
    ) | is_filler


def has_bad_punctuation(line: Column, words: Column) -> Column:
    """Flag lines with no terminal punctuation, or more than one noise match per three words."""
    noise_count = sum(regexp_count(line, lit(pattern)) for pattern in _NOISE_PATTERNS)
    return ~line.rlike(_SENTENCE_END_PATTERN) | (noise_count > words / 3)


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": has_bad_punctuation,
}


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics, filter result and cleaned text for each document."""
    cleaned = clean_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.selectExpr("* EXCEPT (text)", "text")


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column, Column], Column]] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove lines that fail a rule from ``text``, and flag the documents to keep.

    Every row is returned, with these metrics computed on its original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and ``lost_share`` (the fraction of line characters removed)
      is at most ``max_lost_share``;
    - ``n_<rule>_lines``: lines for which that rule was the first to fail.

    A rule takes a line and its word count. Blank lines are preserved. Null, empty and blank texts
    are returned unchanged, with zero metrics and ``kept`` false. Rows are evaluated independently,
    so duplicates get identical results.
    """

    def apply_rules(line: Column) -> Column:
        failures = [
            when(rule(line.text, line.words), name) for name, rule in rules.items()
        ]
        first_failure = coalesce(*failures, lit(None).cast("string"))
        return line.withField("failed", when(line.words > 0, first_failure))

    def sum_over_lines(metric: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            "lines", zero, lambda acc, line: acc + coalesce(metric(line), zero)
        )

    def count_failed_lines(rule_name: str) -> Column:
        return sum_over_lines(lambda line: when(line.failed == rule_name, 1))

    text = coalesce("row.text", lit(""))
    lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("text"), count_words(line).alias("words")),
    )
    non_blank_lines = F.filter("lines", lambda line: line.words > 0).text
    valid_lines = F.filter("lines", lambda line: line.failed.isNull()).text
    removed_chars = sum_over_lines(
        lambda line: when(line.failed.isNotNull(), length(line.text))
    )
    base_metrics = {
        "n_words": sum_over_lines(lambda line: line.words),
        "word_chars": length(reduce(replace, map(lit, WHITE_SPACE), text)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": col("n_repeat_words"),
    }
    cleaning_columns = {
        "lost_share": removed_chars
        / greatest(sum_over_lines(lambda line: length(line.text)), lit(1)),
        **{f"n_{name}_lines": count_failed_lines(name) for name in rules},
        "text": when(col("row.text").isNotNull(), array_join(valid_lines, "\n")),
    }
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    evaluated = (
        pack_row(
            docs,
            n_repeat_words=evaluate_once(
                arrow_udf(_count_repeated_words, "long")(text_bytes())
            ),
        )
        .withColumn("lines", evaluate_once(transform(lines, apply_rules)))
        .withColumns(
            {name: metric.cast("long") for name, metric in base_metrics.items()}
            | cleaning_columns
        )
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("lost_share") <= max_lost_share))
    )
    return unpack_row(
        evaluated, *base_metrics, "base_failed", "kept", *cleaning_columns
    )


def _count_repeated_words(texts: pa.Array) -> pa.Array:
    def count_repeats(text: bytes) -> int:
        words = text.split()
        ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        starts = np.flatnonzero([ngram_counts[ngram] > 1 for ngram in ngrams])
        return np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW

    return pa.array([count_repeats(text.as_py()) for text in texts], pa.int64())
