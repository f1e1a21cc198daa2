"""Deduplicate runs of consecutive lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of each window. Here, the
window starting at each line is the shortest run long enough to be removed, so all copies of such a
run are guaranteed to share a fingerprint. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from salesflow.llm.rows import (
    WHITE_SPACE,
    count_words,
    document_key,
    pack_row,
    read_corpus,
    unpack_row,
)
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_runs(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed_lines", F.size("removed_lines"))


def drop_duplicate_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_runs``, and drop rows that lose every line.

    ``n_chars`` is set to the resulting text length. Other columns are unchanged.
    """
    deduplicated = _deduplicate_runs(docs, min_lines, min_words).filter("NOT emptied")
    with_length = deduplicated.withColumn("n_chars", length("text").cast("long"))
    return unpack_row(with_length, "text", "n_chars")


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence in the corpus.

    A run must have at least ``min_lines`` lines or ``min_words`` words, so repeated paragraphs are
    removed but common short lines are kept. Occurrences are ordered by ``doc_id`` (nulls first),
    then by line number; duplicates within a document also count. Lines are trimmed and compared by
    64-bit hash and word count. Blank lines are not counted, and are kept or removed with the
    preceding line. Leading blank lines are stripped from modified texts.

    Returns every row with ``removed_lines``, the zero-based numbers of its removed lines. Null,
    empty and blank texts are unchanged, and a text that loses all its lines becomes empty. Rows
    with the same ID and text are treated as one document and get the same result; different texts
    with the same ID are ordered by hash. Runtime is linear in the text length.
    """
    return unpack_row(
        _deduplicate_runs(docs, min_lines, min_words), "text", "removed_lines"
    )


def _deduplicate_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    lines = materialize(
        docs.select(document_key().alias("doc"), _hash_lines().alias("lines"))
    )
    anchors = _winnow(lines, min_lines, min_words)
    runs = materialize(
        _extend_matches(_filter_repeated_anchors(anchors), min_lines, min_words)
    )

    first_occurrences = runs.groupBy("run").agg(F.min("place").alias("earliest"))
    removed_lines = (
        lookup_join(runs, first_occurrences, ["run"])
        .filter("place > earliest")
        .selectExpr("place.doc", "explode(sequence(place.line, last_line)) AS line")
        .groupBy("doc")
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )
    return _delete_marked_lines(
        lookup_join(pack_row(docs, doc=document_key()), removed_lines, ["doc"])
    )


def _split_lines(text: Column) -> Column:
    """Split text before each non-blank line."""
    return split(regexp_replace(text, r"\A\s*\n", ""), r"\n(?=[^\S\n]*\S)")


def _hash_lines() -> Column:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(btrim(line, lit(WHITE_SPACE))).alias("hash"),
            line_number.alias("number"),
            count_words(line).alias("words"),
        )

    return F.filter(
        transform(_split_lines(col("text")), build_line_struct),
        lambda line: line.words > 0,
    )


def _meets_min_length(run: Column, min_lines: int, min_words: int) -> Column:
    word_count = aggregate(run, lit(0), lambda acc, line: acc + line.words)
    return (F.size(run) >= min_lines) | (word_count >= min_words)


def _winnow(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each window minimum once, with context lines (``around``) and its offset (``at``)."""

    def find_window_min(line: Column) -> Column:
        windows = [
            F.slice("lines", line.number + 1, size) for size in range(1, min_lines + 1)
        ]
        return coalesce(
            *(
                when(_meets_min_length(run, min_lines, min_words), array_min(run))
                for run in windows
            )
        ).number

    def build_anchor(line_number: Column) -> Column:
        offset = least(line_number, lit(min_lines - 1))
        return struct(
            col("lines")[line_number].hash.alias("fingerprint"),
            F.slice("lines", line_number - offset + 1, offset + min_lines).alias(
                "around"
            ),
            offset.alias("at"),
        )

    minima = array_distinct(array_compact(transform("lines", find_window_min)))
    return lines.select("doc", inline(transform(minima, build_anchor)))


def _filter_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Keep anchors whose fingerprint was selected more than once."""
    duplicates = anchors.groupBy("fingerprint").count().filter("count > 1")
    return lookup_join(anchors, duplicates, ["fingerprint"]).filter("count IS NOT NULL")


def _extend_matches(anchors: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend each anchor left and right, and key each resulting ``run`` by its content.

    Anchors match as far as their extensions contain the same lines. Extending them independently
    avoids pairwise comparisons, even for a fingerprint in millions of documents, and also finds
    runs shared only by later occurrences. Extension stops at ``min_lines``, by which point a longer
    match has reached its next fingerprint, so overlapping runs cover the whole match.
    """
    extensions = [
        when(
            (col("at") >= left) & (col("at") + right < F.size("around")),
            F.slice("around", col("at") - left + 1, left + 1 + right),
        )
        for left in range(min_lines)
        for right in range(min_lines - left)
    ]
    return (
        anchors.select("doc", "fingerprint", explode(array(*extensions)).alias("lines"))
        .filter(_meets_min_length(col("lines"), min_lines, min_words))
        .selectExpr(
            "(fingerprint, xxhash64(lines.hash, lines.words) AS extension) AS run",
            "(doc, lines[0].number AS line) AS place",
            "element_at(lines, -1).number AS last_line",
        )
    )


def _delete_marked_lines(df: DataFrame) -> DataFrame:
    has_removals = col("removed_lines").isNotNull()
    retained_sql = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return df.withColumn(
        "lines", when(has_removals, _split_lines(col("row.text")))
    ).selectExpr(
        "row",
        f"coalesce(array_join(transform({retained_sql}, i -> lines[i]), '\\n'), row.text) AS text",
        "coalesce(array_size(lines) = size(removed_lines), false) AS emptied",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
