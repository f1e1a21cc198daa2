"""End-to-end batch pipeline from invoice files, catalog and SOAP requests to both reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesflow.frames import cached, run_concurrently
from salesflow.operators.decoding import decode
from salesflow.records.enrichment import (
    RECORD_SCHEMA,
    select_enrichment_columns,
    union_lookup_versions,
    extract_lookups,
    match_as_of_arrival,
    estimate_record_tasks,
    result_messages,
)
from salesflow.records.files import FILE_PATTERN
from salesflow.records.products import extract_catalog_versions
from salesflow.records.sellers import (
    SELLER_DETAILS,
    requests_to_messages,
    extract_seller_versions,
)
from salesflow.reports.leaderboards import format_for_export, build_leaderboard
from salesflow.schemas import INVOICE_FILES_SCHEMA, MESSAGES_SCHEMA
from salesflow.scratch import new_scratch_path, short_lived_scratch
from salesflow.sources.tables import read_payloads, read_table
from salesflow.sources.topics import Topic
from salesflow.storage.tables import BatchTable, BatchOrigin, VersionedTable
from salesflow.streaming.consumer import ResultConsumer, records_to_result_rows

REPORT_KEYS = {"city": ["city"], "salesman": ["salesman", "country"]}

_WRITER_NAME = "SalesLoad"
_FILE_TO_MESSAGE_COLUMNS = {
    "file_name": "msg_key",
    "modified_at": "arrived_at",
    "content": "payload",
}


class SalesLoad:
    """Loads invoice files into the tables under ``folder``.

    Each run first ingests files with unseen names as one batch, and all later steps read from that
    batch. This makes it safe to rerun after a failure, on the same input, or with additional files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, accept_json_sellers: bool = False
    ):
        self._intake = Topic(spark, f"{folder}/intake", MESSAGES_SCHEMA)
        self._consumer = ResultConsumer(spark, folder)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", INVOICE_FILES_SCHEMA
        )
        self.records = Topic(spark, f"{folder}/records", RECORD_SCHEMA)
        self.results = self._consumer.results
        self._spark = spark
        self._folder = folder
        self._accept_json = accept_json_sellers

    def run(
        self, files: DataFrame, product_rows: DataFrame, seller_requests: DataFrame
    ) -> DataFrame:
        """Load the new files, publish both reports as JSON, and return their union."""
        candidate_files = files.filter(
            col("file_name").rlike(FILE_PATTERN)
        ).withColumnsRenamed(_FILE_TO_MESSAGE_COLUMNS)
        new_files = candidate_files.join(self._intake.read(), "msg_key", "anti")
        self._intake.append_with_new_offsets(self._intake.next_batch(), new_files)
        sellers = extract_seller_versions(
            requests_to_messages(seller_requests),
            (*SELLER_DETAILS, "format"),
            self._accept_json,
        )
        versions = union_lookup_versions(
            extract_catalog_versions(product_rows), sellers
        )
        last_batch_id, _ = self.results.last_from(_WRITER_NAME)
        for batch_id in self._intake.batches(after=last_batch_id):
            decoded = select_enrichment_columns(decode(self._intake.read([batch_id])))
            with short_lived_scratch(self._spark), cached(decoded):
                self._process(batch_id, decoded, versions)

        reports = run_concurrently(
            self._spark, *(partial(self._publish, name) for name in REPORT_KEYS)
        )
        combined = reports[0].unionByName(reports[1], allowMissingColumns=True)
        return combined.select(
            "report", "position", "city", "salesman", "country", "total_amount"
        )

    def _process(self, batch_id: int, files: DataFrame, versions: DataFrame) -> None:
        messages = files.filter("parses")
        malformed = (
            files.filter("NOT parses")
            .select(*_FILE_TO_MESSAGE_COLUMNS.values())
            .toDF(*_FILE_TO_MESSAGE_COLUMNS)
        )
        matched = match_as_of_arrival(extract_lookups(messages), versions)
        records = result_messages(
            messages, matched, tasks=estimate_record_tasks(messages)
        )
        run_concurrently(
            self._spark,
            lambda: self.quarantine.append(batch_id, malformed),
            lambda: self.records.append(batch_id, records),
        )
        self._consumer.store(
            records_to_result_rows(self.records.read([batch_id])),
            BatchOrigin(_WRITER_NAME, batch_id),
        )

    def _publish(self, name: str) -> DataFrame:
        report = build_leaderboard(self.results.read(), REPORT_KEYS[name])
        formatted = format_for_export(report)
        table = VersionedTable(
            self._spark,
            f"{self._folder}/reports/{name}",
            formatted.schema.toDDL(),
            "json",
        )
        table.publish(self.results.last_batch(), formatted)
        return report.withColumn("report", lit(name))


def sales_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    accept_json_sellers: bool = False,
) -> DataFrame:
    """Build the result table and both reports from the stored files, catalog and SOAP requests.

    Every ``.json`` file that parses becomes one record and one result row, enriched with product
    and seller data as of the file's arrival; malformed files are quarantined. All tables and both
    reports are written to ``output_dir``, and later runs against it ingest only files with new
    names.

    Returns the union of both reports, identified by ``report``: sales per city, and sales per
    salesman and country, each ranked by ``position`` in descending order of total.
    """
    return SalesLoad(
        spark, output_dir or new_scratch_path(spark, "sales"), accept_json_sellers
    ).run(
        read_payloads(spark, data_dir, "invoice_files"),
        read_table(spark, data_dir, "product_rows"),
        read_payloads(spark, data_dir, "seller_messages"),
    )
