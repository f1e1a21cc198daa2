"""Invoice files, each containing a single JSON document that may be multiline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, octet_length, when

from salesflow.operators.decoding import parse_json_column
from salesflow.sources.topics import INVOICE_TOPIC

FILE_PATTERN = r"\.json\z"


def with_file_outcome(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Add the ``size_bytes`` and ``outcome`` columns.

    A file is IGNORED if its name contains no match for ``pattern``. Otherwise it is PROCESSED if it
    parses as JSON and ERROR if it does not.
    """
    outcome = (
        when(~col("file_name").rlike(pattern), "IGNORED")
        .when(isnull("doc"), "ERROR")
        .otherwise("PROCESSED")
    )
    size_bytes = octet_length("content").cast("bigint")
    return parse_json_column(files, "content").select(
        *files.columns, outcome.alias("outcome"), size_bytes.alias("size_bytes")
    )


def accepted_files_to_messages(files: DataFrame) -> DataFrame:
    """Convert PROCESSED files to invoice messages keyed by file name."""
    return files.filter("outcome = 'PROCESSED'").selectExpr(
        f"'{INVOICE_TOPIC}' AS topic",
        "file_name AS msg_key",
        "content AS payload",
        "modified_at AS arrived_at",
    )
