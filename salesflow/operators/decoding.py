"""JSON parsing into variants, which preserve unknown fields and distinguish null from missing."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import with_sql_columns

_LEADING_SPACE_PATTERN = r"^[ \t\r\n]*"


def parse_json_column(df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse the leading JSON value in ``column`` into ``doc``, which is null if there is none.

    Duplicate keys resolve to the last value. A number or literal immediately followed by other
    text, such as ``12x`` or ``truex``, is invalid.
    """
    _allow_duplicate_keys(df.sparkSession)
    # explode() stops the optimizer from inlining the parse into every downstream filter.
    return with_sql_columns(df, {"doc": f"explode(array(try_parse_json({column})))"})


def decode(df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse like ``parse_json_column``, but unwrap and reparse a top-level JSON string once.

    Also adds ``json_text``, the text that ``doc`` was parsed from, and the ``unwrapped`` flag.
    """
    _allow_duplicate_keys(df.sparkSession)
    is_quoted = f"""{column} RLIKE r'{_LEADING_SPACE_PATTERN}"'"""
    unquoted_sql = f"try_cast(try_parse_json({column}) AS STRING)"
    parsed_df = parse_json_column(
        with_sql_columns(
            df, {"json_text": f"IF({is_quoted}, {unquoted_sql}, {column})"}
        ),
        "json_text",
    )
    return with_sql_columns(
        parsed_df, {"unwrapped": f"json_text IS NOT NULL AND {is_quoted}"}
    )


def filter_json_objects(parsed_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``doc``, parsed from ``column``, is a JSON object."""
    return parsed_df.filter(
        f"IF(doc IS NULL, NULL, {column}) RLIKE r'{_LEADING_SPACE_PATTERN}[{{]'"
    )


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys. Spark exposes this only as a session-level setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
