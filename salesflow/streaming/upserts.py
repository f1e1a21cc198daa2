"""Streaming upsert jobs that maintain the current state per key.

All jobs merge by arrival time rather than delivery order, so a late message never overwrites a
newer one and results are independent of batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.lineage.datasets import DATASET_KEYS, JOB, extract_dataset_references
from salesflow.operators.ranking import keep_last, last_row_struct
from salesflow.records.invoices import parse_invoices
from salesflow.records.products import extract_product_versions
from salesflow.records.sellers import (
    SELLER_ELEMENTS,
    read_seller_messages,
    extract_seller_versions,
)
from salesflow.sources.tables import read_payloads, read_table
from salesflow.storage.tables import MergeOnReadTable
from salesflow.streaming.job import StreamJob
from salesflow.streaming.replay import BATCHES, replay


class UpsertJob(StreamJob):
    """Upserts each batch into ``table``, whose columns are defined by ``schema``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{self.folder}/table", self.schema, self.merge
        )

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce prepared or previously merged rows to the current state per key."""

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, df)


class LatestProducts(UpsertJob):
    """Maintains the latest full ``record`` and the version count for each SKU."""

    schema = """sku STRING, name STRING, category STRING, offset_no BIGINT, arrived_at TIMESTAMP,
        versions BIGINT, record STRING"""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_product_versions(
            messages, "1L AS versions", "json_text AS record"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest = last_row_struct(
            ["name", "category", "offset_no", "arrived_at", "record"]
        )
        merged = df.groupBy("sku").agg(
            latest.alias("last"), F.sum("versions").alias("versions")
        )
        return merged.select("sku", "last.*", "versions")


class LatestSellers(UpsertJob):
    """Maintains the latest full seller request for each SSN."""

    schema = ", ".join(f"{name} STRING" for name in SELLER_ELEMENTS)
    schema += ", offset_no BIGINT, arrived_at TIMESTAMP"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_seller_versions(
            messages, tuple(name for name in SELLER_ELEMENTS if name != "ssn")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return keep_last(df, ["ssn"])


class InvoiceStates(UpsertJob):
    """Maintains the latest state of each invoice, with when it was first seen and first paid."""

    schema = """invoice_id STRING, status STRING, seller_ssn STRING, currency STRING,
        total_amount DOUBLE, offset_no BIGINT, updated_at TIMESTAMP, first_seen_at TIMESTAMP,
        paid_at TIMESTAMP, messages BIGINT"""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_invoices(messages).selectExpr(
            "invoice_id",
            "status",
            "seller_ssn",
            "currency",
            "amount AS total_amount",
            "offset_no",
            "arrived_at AS updated_at",
            "arrived_at AS first_seen_at",
            "IF(status = 'PAID', arrived_at, NULL) AS paid_at",
            "1L AS messages",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        order_cols = ["updated_at", "offset_no"]
        latest = last_row_struct(
            ["status", "seller_ssn", "currency", "total_amount", *order_cols],
            order_cols,
        )
        merged = df.groupBy("invoice_id").agg(
            latest.alias("last"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.min("paid_at").alias("paid_at"),
            F.sum("messages").alias("messages"),
        )
        return merged.select(
            "invoice_id", "last.*", "first_seen_at", "paid_at", "messages"
        )


class LineageCatalog(UpsertJob):
    """Maintains each job's input and output datasets, with first and last seen timestamps."""

    schema = """job_namespace STRING, job_name STRING, direction STRING, dataset_namespace STRING,
        dataset_name STRING, first_seen TIMESTAMP, last_seen TIMESTAMP"""

    def prepare(self, events: DataFrame) -> DataFrame:
        return extract_dataset_references(events).selectExpr(
            *JOB,
            "direction",
            *DATASET_KEYS,
            "event_time AS first_seen",
            "event_time AS last_seen",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*JOB, "direction", *DATASET_KEYS).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


def latest_products_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored product topic into the product lookup table and return it.

    Returns one row per SKU with its latest version by arrival time and a ``versions`` count. Each
    version fully replaces the previous one, and SKUs are never deleted.
    """
    job = LatestProducts(spark, output_dir)
    messages = read_payloads(spark, data_dir, "product_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.table.read().drop("record")


def latest_sellers_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored SOAP requests into the seller lookup table and return it.

    Returns one row per SSN with its latest valid request by arrival time. Missing fields are not
    filled from older requests, and sellers are never deleted.
    """
    job = LatestSellers(spark, output_dir)
    messages = read_seller_messages(spark, data_dir)
    replay(job, (messages, "offset_no"), batches=batches)
    return job.table.read()


def invoice_state_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored invoice topic into a table with the current state of each invoice.

    Resends and status updates are upserted on ``invoice_id`` by arrival time. Each row contains the
    latest state, a ``messages`` count, and the arrival times of the first message and the first
    PAID message.
    """
    job = InvoiceStates(spark, output_dir)
    messages = read_payloads(spark, data_dir, "invoice_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.table.read()


def lineage_catalog_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored lineage events into the catalog of jobs and datasets and return it.

    Returns one row per job, ``direction`` and dataset, with the first and last time an event
    referenced it. A stale ``last_seen`` indicates a dependency the job no longer uses.
    """
    job = LineageCatalog(spark, output_dir)
    events = read_table(spark, data_dir, "lineage_events")
    replay(job, (events, "event_time"), batches=batches)
    return job.table.read()
