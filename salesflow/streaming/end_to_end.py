"""The end-to-end pipeline as one streaming query: ingestion, enrichment and result storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import cached, run_concurrently
from salesflow.functions.times import as_utc
from salesflow.lineage.reporting import NAMESPACE
from salesflow.monitoring.stages import compute_daily_stage_counts
from salesflow.operators.joins import lookup_join
from salesflow.records.sellers import read_seller_messages
from salesflow.scratch import new_scratch_path
from salesflow.sources.database import poll_table
from salesflow.sources.tables import read_payloads, read_table, get_table_path
from salesflow.storage.tables import BatchOrigin
from salesflow.streaming.consumer import ResultConsumer, records_to_result_rows
from salesflow.streaming.ingest import (
    InvoiceFileIngest,
    ProductIngest,
    SellerSoapIngest,
)
from salesflow.streaming.job import StreamJob
from salesflow.streaming.multiplex import multiplex, select_input
from salesflow.streaming.processor import InvoiceProcessor
from salesflow.streaming.replay import BATCHES, OrderedTable, replay
from salesflow.streaming.stage import Stage


class SalesFlow(StreamJob):
    """Runs each batch of files, catalog rows and SOAP requests through all five stages.

    The stages share one query and one checkpoint. Do not rate-limit the three sources: they stay
    in sync because each batch consumes all available data. Each stage still writes its own topic.
    Invoices that arrive as messages rather than files go directly to the processor.

    Other jobs can use the pipeline's folder as their data directory while it is running. It holds
    ``stored_results``, the stages' ``metric_samples`` and, if ``lineage`` is enabled,
    ``lineage_events`` under the site's ``namespace``. If ``result_database`` is set to a JDBC URL,
    each batch of results is also appended to ``result_table`` in that database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        lineage: bool = True,
        namespace: str = NAMESPACE,
        accept_json_sellers: bool = False,
        result_database: str | None = None,
        result_table: str = "result_entity",
    ):
        super().__init__(spark, folder)
        reporting_options = _build_reporting_options(self.folder, namespace, lineage)
        self.files = InvoiceFileIngest(
            spark, f"{self.folder}/invoices", **reporting_options
        )
        self.products = ProductIngest(
            spark, f"{self.folder}/products", **reporting_options
        )
        self.sellers = SellerSoapIngest(
            spark, f"{self.folder}/sellers", **reporting_options
        )
        self.processor = InvoiceProcessor(
            spark,
            f"{self.folder}/processor",
            accept_json_sellers=accept_json_sellers,
            **reporting_options,
        )
        self.consumer = ResultConsumer(
            spark, self.folder, result_database, result_table, **reporting_options
        )
        for stage in (
            self.files,
            self.products,
            self.sellers,
            self.processor,
            self.consumer,
        ):
            self.reporters += stage.reporters

    def prepare(
        self, invoices: DataFrame, catalog: DataFrame, requests: DataFrame
    ) -> DataFrame:
        return self._united(invoices, requests, products=self.products.prepare(catalog))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        origin = self.origin(batch_id)
        with cached(batch_df):
            topics = run_concurrently(
                self.spark,
                lambda: self._ingest_invoices(batch_df, origin),
                lambda: self._ingest_products(batch_df, origin),
                lambda: self.sellers.handle(select_input(batch_df, "sellers"), origin),
            )
        with cached(self.processor.prepare(*topics)) as messages:
            records = self.processor.handle(messages, origin)
        self.consumer.handle(records_to_result_rows(records), origin)

    def _united(
        self, invoices: DataFrame, requests: DataFrame, **extra_inputs: DataFrame
    ) -> DataFrame:
        is_file_input = "file_name" in invoices.columns
        invoice_input = (
            {"files": self.files.prepare(invoices)}
            if is_file_input
            else {"invoices": invoices}
        )
        return multiplex(
            **invoice_input, **extra_inputs, sellers=self.sellers.prepare(requests)
        )

    def _ingest_invoices(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        if "files" in batch_df.columns:
            return self.files.handle(select_input(batch_df, "files"), origin)
        return select_input(batch_df, "invoices")

    def _ingest_products(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        return self.products.handle(select_input(batch_df, "products"), origin)


class SiteFlow(SalesFlow):
    """Runs the pipeline, polling the catalog from ``product_source`` (JDBC URL or Parquet path).

    Once a batch's invoices are determined, the job polls for rows above the highest published ID,
    so no invoice is processed ahead of an earlier product. Other settings match ``sales-flow``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        product_source: str,
        product_table: str = "products",
        **settings,
    ):
        super().__init__(spark, folder, **settings)
        self._source = product_source
        self._table = product_table

    def prepare(self, invoices: DataFrame, requests: DataFrame) -> DataFrame:
        return self._united(invoices, requests)

    def _ingest_products(self, batch_df: DataFrame, origin: BatchOrigin) -> DataFrame:
        topic = self.products.topic
        # A retried batch reuses the rows from its first poll.
        if topic.last_batch() == origin.batch:
            return self.products.handle(topic.read([origin.batch]), origin)
        new_rows = poll_table(
            self.spark, self._source, self._table, topic.highest("offset_no", None)
        )
        with cached(self.products.prepare(new_rows)) as messages:
            return self.products.handle(messages, origin)


def sales_end_to_end_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored files, catalog and SOAP requests through the pipeline into a result table.

    Backfills ``SalesFlow``, keeping its three inputs aligned by timestamp. Returns one row per
    accepted file, with the seller and the counts of matched and unmatched lines as of the file's
    arrival time.
    """
    flow = SalesFlow(spark, output_dir)
    replay(
        flow,
        (read_payloads(spark, data_dir, "invoice_files"), "modified_at"),
        (read_table(spark, data_dir, "product_rows"), as_utc("created_at")),
        (read_payloads(spark, data_dir, "seller_messages"), "arrived_at"),
        batches=batches,
    )
    return flow.consumer.results.read().selectExpr(
        "msg_key AS file_name",
        "id",
        "invoice_id",
        "status",
        "salesman",
        "city",
        "country",
        "total_amount",
        "lines_found",
        "lines_missed",
    )


def configured_site_flow_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    **settings,
) -> DataFrame:
    """Replay the stored invoice topic and seller requests through one site's configured pipeline.

    Backfills ``SiteFlow``. Unless overridden by ``settings``, it polls the stored catalog and
    accepts sellers as SOAP or JSON. Returns one row per invoice message, including errors.
    ``seller_format`` is the format of the matched seller version, or null if there was no match.
    """
    catalog_path = get_table_path(data_dir, "product_rows")
    settings = {"product_source": catalog_path, "accept_json_sellers": True} | settings
    flow = SiteFlow(spark, output_dir, **settings)
    replay(
        flow,
        (read_payloads(spark, data_dir, "invoice_messages"), "arrived_at"),
        (read_payloads(spark, data_dir, "seller_messages"), "arrived_at"),
        batches=batches,
    )
    formats = flow.processor.topic.read().selectExpr(
        "source_offset AS offset_no", "seller_format"
    )
    return lookup_join(flow.consumer.results.read(), formats, ["offset_no"]).select(
        "offset_no",
        "status",
        "invoice_id",
        "total_amount",
        "lines_found",
        "seller_format",
        "salesman",
        "city",
        "country",
    )


def stage_telemetry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    namespace: str = "kafka-pipeline",
) -> DataFrame:
    """Run each of the five stages independently on its stored input and return the record counts.

    Returns one row per stage and arrival date, with input, output and error counts and running
    totals. An unparseable file or result counts as an error and is not written; a message that is
    not an invoice counts as an error and is written as an error record. Any other difference
    between ``records_in`` and ``written`` indicates data loss. The stages' metrics and lineage are
    also written to ``output_dir``.
    """
    folder = output_dir or new_scratch_path(spark, "stages")

    def read_input(table: str, order_by: str = "arrived_at") -> OrderedTable:
        return read_payloads(spark, data_dir, table), order_by

    inputs_by_stage = {
        InvoiceFileIngest: [read_input("invoice_files", "modified_at")],
        ProductIngest: [read_input("product_rows", "id")],
        SellerSoapIngest: [read_input("seller_messages", "offset_no")],
        InvoiceProcessor: [
            read_input("invoice_messages"),
            read_input("product_messages"),
            (read_seller_messages(spark, data_dir), "arrived_at"),
        ],
        ResultConsumer: [read_input("result_messages", "offset_no")],
    }

    def run_stage(stage: type[Stage]) -> None:
        job = stage(
            spark,
            f"{folder}/{stage.job.name}",
            **_build_reporting_options(folder, namespace),
        )
        replay(job, *inputs_by_stage[stage], batches=batches)

    run_concurrently(spark, *(partial(run_stage, stage) for stage in inputs_by_stage))
    return compute_daily_stage_counts(spark, folder)


def _build_reporting_options(folder: str, namespace: str, lineage: bool = True) -> dict:
    lineage_path = get_table_path(folder, "lineage_events") if lineage else None
    return {
        "lineage_folder": lineage_path,
        "metrics_folder": folder,
        "namespace": namespace,
    }
