"""Alerts for invoices that the processor enriched but that never reached the result table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from salesflow.functions.times import HOUR, MINUTE, seconds_between
from salesflow.monitoring.logs import with_invoice_step
from salesflow.sources.tables import read_table
from salesflow.storage.tables import VersionedTable
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.upserts import UpsertJob

_ALERTS_SCHEMA = """invoice_id STRING, first_enriched_at TIMESTAMP, last_enriched_at TIMESTAMP,
    lines BIGINT, stored_at TIMESTAMP"""


class LostInvoiceMonitor(UpsertJob):
    """Publishes ``alerts`` for invoices that were not stored within a timeout after enrichment.

    ``timeout_seconds`` is measured from an invoice's first enrichment log line, so retries do not
    reset it. The watermark is the latest timestamp of any log line minus ``lateness_seconds``, so
    it keeps advancing while the pipeline is down. Late log lines are never dropped: one showing
    that an invoice was stored in time retracts its alert, and one showing that it was stored after
    the timeout populates ``stored_at``.
    """

    schema = f"{_ALERTS_SCHEMA}, newest_line TIMESTAMP"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        timeout_seconds: int = HOUR,
        lateness_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.alerts = VersionedTable(spark, f"{self.folder}/alerts", _ALERTS_SCHEMA)
        self._patience = timeout_seconds
        self._lateness = lateness_seconds

    def prepare(self, log_lines: DataFrame) -> DataFrame:
        return with_invoice_step(log_lines).selectExpr(
            "invoice_id",
            "IF(step = 'enriched', ts, NULL) AS first_enriched_at",
            "first_enriched_at AS last_enriched_at",
            "bigint(step <=> 'enriched') AS lines",
            "IF(step = 'stored', ts, NULL) AS stored_at",
            "ts AS newest_line",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("invoice_id").agg(
            F.min("first_enriched_at").alias("first_enriched_at"),
            F.max("last_enriched_at").alias("last_enriched_at"),
            F.sum("lines").alias("lines"),
            F.min("stored_at").alias("stored_at"),
            F.max("newest_line").alias("newest_line"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        invoices = self.table.read()
        candidates = invoices.withColumn(
            "now", invoices.agg(F.max("newest_line")).scalar()
        )
        is_due = (
            seconds_between("first_enriched_at", "now")
            >= self._patience + self._lateness
        )
        is_stored_late = (
            seconds_between("first_enriched_at", "stored_at") > self._patience
        )
        self.alerts.publish(
            batch_id, candidates.filter(is_due & (isnull("stored_at") | is_stored_late))
        )


def lost_invoices_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return an alert for each invoice that was not stored within an hour of enrichment.

    A failed insert leaves no row, so it can only be detected from the logs. Replays the stored log
    lines through ``LostInvoiceMonitor``. ``lines`` counts the attempts, and ``stored_at`` is null
    unless one eventually succeeded. Invoices that have not timed out by the end of the log produce
    no alert.
    """
    job = LostInvoiceMonitor(spark, output_dir)
    replay(job, (read_table(spark, data_dir, "log_lines"), "ts"), batches=batches)
    return job.alerts.current()
