"""Consumer that loads the result topic into the result table used by the reports."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import run_concurrently
from salesflow.lineage.reporting import CONSUMER
from salesflow.operators.ranking import with_position_by_numeric_key
from salesflow.records.results import with_result_fields
from salesflow.schemas import MESSAGES_SCHEMA, RESULT_TABLE_SCHEMA
from salesflow.sources.database import append_missing_rows, get_jdbc_credentials
from salesflow.sources.tables import read_payloads, get_table_path
from salesflow.storage.tables import BatchOrigin, MultiWriterTable
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.stage import Stage

_FLAT_FIELDS = (
    "invoice_id",
    "salesman",
    "city",
    "country",
    "status",
    "total_amount",
    "processed_at",
)
_ROW_COLUMNS = ("msg_key", "arrived_at", *_FLAT_FIELDS, "lines_found", "lines_missed")


def records_to_result_rows(records: DataFrame) -> DataFrame:
    """Convert processor records to consumer rows using their flat fields, without parsing."""
    result_rows = records.selectExpr(
        "source_offset AS offset_no",
        *_ROW_COLUMNS,
        "true AS parses",
        "string(NULL) AS payload",
    )
    return result_rows.fillna(0, ["total_amount", "lines_found", "lines_missed"])


class ResultConsumer(Stage):
    """Appends one flattened row to ``results`` per parseable message, without deduplication.

    IDs continue from the table's maximum ID across all writers, without gaps and in batch and
    offset order. Unparseable messages are written to ``skipped``. If ``result_database`` is set to
    a JDBC URL, each batch is also appended to ``result_table`` in that database.
    """

    job = CONSUMER
    failed = "NOT parses"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        result_database: str | None = None,
        result_table: str = "result_entity",
        **reporting_options,
    ):
        super().__init__(spark, folder, **reporting_options)
        results_path = get_table_path(self.folder, "stored_results")
        self.results = MultiWriterTable(spark, results_path, RESULT_TABLE_SCHEMA)
        self.skipped = MultiWriterTable(
            spark, f"{self.folder}/skipped", MESSAGES_SCHEMA
        )
        self._database = result_database
        self._table = result_table

    def prepare(self, messages: DataFrame) -> DataFrame:
        return with_result_fields(messages).selectExpr(
            "offset_no",
            *_ROW_COLUMNS,
            "doc IS NOT NULL AS parses",
            "IF(parses, NULL, payload) AS payload",
        )

    def write(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        stored_df, _ = run_concurrently(
            self.spark,
            lambda: self.store(batch_df.filter("parses"), origin),
            lambda: self.skipped.append_from(
                origin, lambda: batch_df.filter(self.failed)
            ),
        )
        return stored_df

    def store(self, df: DataFrame, origin: BatchOrigin) -> DataFrame:
        """Assign IDs to prepared rows, append them idempotently and return the stored rows."""

        def assign_ids() -> DataFrame:
            max_id = self.results.highest("id", default=0)
            numbered_df = with_position_by_numeric_key(df, "offset_no")
            return numbered_df.selectExpr("*", f"position + {max_id} AS id")

        stored_df = self.results.read([self.results.append_from(origin, assign_ids)])
        if self._database and (first_id := stored_df.selectExpr("min(id)").first()[0]):
            export_df = stored_df.select("id", *_FLAT_FIELDS)
            append_missing_rows(
                export_df,
                self._database,
                self._table,
                first_id - 1,
                get_jdbc_credentials(),
            )
        return stored_df


def result_consumer_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored result topic into the result table and return that table.

    Every parseable message is stored, including errors and duplicates, with a sequential ``id``
    starting at 1 in offset order. The seller is taken from the enriched invoice. Missing strings
    are null and missing numbers default to 0.
    """
    job = ResultConsumer(spark, output_dir)
    messages = read_payloads(spark, data_dir, "result_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.results.read().select("id", "offset_no", *_FLAT_FIELDS)
