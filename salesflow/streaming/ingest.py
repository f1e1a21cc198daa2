"""Ingestion of invoice files, catalog rows and SOAP requests into their topics."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import run_concurrently
from salesflow.lineage import reporting
from salesflow.records.files import (
    FILE_PATTERN,
    accepted_files_to_messages,
    with_file_outcome,
)
from salesflow.records.products import rows_to_messages
from salesflow.records.sellers import requests_to_messages
from salesflow.schemas import INVOICE_FILES_SCHEMA
from salesflow.sources.tables import read_payloads, read_table
from salesflow.sources.topics import TOPIC_SCHEMA, Topic
from salesflow.storage.tables import BatchTable, BatchOrigin
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.stage import Stage

_OUTCOMES_SCHEMA = (
    "file_name STRING, modified_at TIMESTAMP, outcome STRING, size_bytes BIGINT"
)


class InvoiceFileIngest(Stage):
    """Routes valid files to ``topic``, invalid ones to ``quarantine``, and logs all ``outcomes``."""

    job = reporting.FILE_INGEST
    taken = "outcome != 'IGNORED'"
    failed = "outcome = 'ERROR'"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        pattern: str = FILE_PATTERN,
        **reporting_options,
    ):
        super().__init__(spark, folder, **reporting_options)
        self.topic = Topic(spark, f"{self.folder}/topic")
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantine", INVOICE_FILES_SCHEMA
        )
        self.outcomes = BatchTable(spark, f"{self.folder}/outcomes", _OUTCOMES_SCHEMA)
        self._pattern = pattern

    def prepare(self, files: DataFrame) -> DataFrame:
        return with_file_outcome(files, self._pattern).selectExpr(
            "*", "modified_at AS arrived_at"
        )

    def write(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        run_concurrently(
            self.spark,
            lambda: self.topic.append_with_new_offsets(
                origin.batch, accepted_files_to_messages(batch_df)
            ),
            lambda: self.quarantine.append(origin.batch, batch_df.filter(self.failed)),
            lambda: self.outcomes.append(origin.batch, batch_df),
        )
        return self.topic.read([origin.batch])


class ProductIngest(Stage):
    """Publishes every catalog row to ``topic`` as JSON."""

    job = reporting.PRODUCT_INGEST

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **reporting_options
    ):
        super().__init__(spark, folder, **reporting_options)
        self.topic = Topic(spark, f"{self.folder}/topic")

    def prepare(self, product_rows: DataFrame) -> DataFrame:
        return rows_to_messages(product_rows)

    def write(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        self.topic.append(origin.batch, batch_df)
        return self.topic.read([origin.batch])


class SellerSoapIngest(Stage):
    """Publishes every SOAP request body to ``topic`` as text, even if it contains invalid bytes."""

    job = reporting.SELLER_INGEST

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **reporting_options
    ):
        super().__init__(spark, folder, **reporting_options)
        self.topic = Topic(
            spark, f"{self.folder}/topic", f"{TOPIC_SCHEMA}, repaired BOOLEAN"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests_to_messages(requests)

    def write(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        self.topic.append(origin.batch, batch_df)
        return self.topic.read([origin.batch])


def invoice_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored files through ingestion and return each file's outcome and message.

    A file is IGNORED unless its name ends in ``.json``. It is PROCESSED, and published unchanged,
    if it parses as JSON; otherwise it is marked ERROR and quarantined so it does not block other
    files. ``topic`` and ``payload`` are null for files that were not published.
    """
    job = InvoiceFileIngest(spark, output_dir)
    files = read_payloads(spark, data_dir, "invoice_files")
    replay(job, (files, "modified_at"), batches=batches)
    published = job.topic.read().selectExpr("msg_key AS file_name", "topic", "payload")
    return job.outcomes.read().join(published, "file_name", "left")


def seller_soap_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored SOAP requests through ingestion and return the seller topic.

    Requests are neither filtered nor validated as XML, so the topic is a complete log of what was
    received. ``repaired`` flags bodies in which invalid UTF-8 bytes were replaced.
    """
    job = SellerSoapIngest(spark, output_dir)
    requests = read_table(spark, data_dir, "seller_messages")
    replay(job, (requests, "offset_no"), batches=batches)
    return job.topic.read().select(
        "offset_no", "topic", "msg_key", "payload", "arrived_at", "repaired"
    )
