"""Helpers for reading corpus tables and passing input columns through an operator.

Operators pack their input into a single struct column, ``row``, so that intermediate column names
cannot collide with the caller's. An output column replaces the input column of the same name; all
other columns are returned unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from salesflow.sources.tables import get_table_path

# Words are separated by ASCII whitespace only.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def pack_row(df: DataFrame, **derived: Column) -> DataFrame:
    """Pack all columns into the ``row`` struct and add the ``derived`` columns alongside it."""
    aliased = [column.alias(name) for name, column in derived.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unpack_row(packed: DataFrame, *outputs: str) -> DataFrame:
    """Reverse ``pack_row``: flatten ``row`` and drop all other columns except ``outputs``."""
    inputs = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in inputs}
    return packed.select(*(columns | {name: col(name) for name in outputs}).values())


def evaluate_once(expr: Column) -> Column:
    """Prevent an expensive expression from being recomputed. Use at most once per ``select``.

    Predicate pushdown inlines the expressions that a filter references. Wrapping the expression in
    a generator blocks this, while filters on other columns are still pushed down.
    """
    return explode(array(expr))


def document_key(prefix: str = "") -> Column:
    """Return a key that identifies and orders documents even if ``doc_id`` is null or repeated."""
    return struct(f"{prefix}doc_id", xxhash64(f"{prefix}text").alias("text_hash"))


def sanitized_text() -> Column:
    """Make ``text`` safe to pass to Python: null becomes empty, and invalid UTF-8 is replaced."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def count_words(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN))
