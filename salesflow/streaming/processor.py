"""The invoice processor, which reads three topics and writes one record per invoice message."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesflow.frames import cached, literal_frame, run_concurrently
from salesflow.functions import variants
from salesflow.lineage.reporting import PROCESSOR
from salesflow.monitoring.taps import COUNTS_SCHEMA, Tap
from salesflow.operators.decoding import decode
from salesflow.records.enrichment import (
    LOOKUP_KEYS,
    RECORD_SCHEMA,
    VERSIONS_SCHEMA,
    WALL_CLOCK,
    select_enrichment_columns,
    union_lookup_versions,
    extract_lookups,
    match_as_of_arrival,
    estimate_record_tasks,
    result_messages,
)
from salesflow.records.products import extract_product_versions
from salesflow.records.sellers import (
    SELLER_DETAILS,
    read_seller_messages,
    extract_seller_versions,
)
from salesflow.scratch import materialize, new_scratch_path, short_lived_scratch
from salesflow.sources.tables import read_payloads
from salesflow.sources.topics import RESULT_TOPIC
from salesflow.storage.tables import BatchOrigin, MultiWriterTable
from salesflow.storage.versions import VersionStore
from salesflow.streaming.multiplex import multiplex, select_input
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.stage import Stage

logger = logging.getLogger(__name__)


class InstrumentedEnrichment:
    """Enriches decoded invoice messages into ``records``, counting input and output rows."""

    def __init__(self, decoded: DataFrame, versions: VersionStore):
        self._entering = Tap("in", {"ALL": "true"})
        self._leaving = Tap(
            "out", {name: f"status = '{name}'" for name in ("PROCESSED", "ERROR")}
        )
        lookups = extract_lookups(decoded)
        matched = match_as_of_arrival(lookups, versions.versions_for(lookups))
        observed = self._entering.watch(decoded)
        num_tasks = estimate_record_tasks(decoded)
        self.records = self._leaving.watch(
            result_messages(observed, matched, WALL_CLOCK, num_tasks)
        )

    def counts(self) -> list[dict]:
        """Return the input and output counts. Only available after ``records`` is written."""
        return self._entering.counts() + self._leaving.counts()


class InvoiceProcessor(Stage):
    """Enriches each invoice with product and seller data as of its arrival time.

    Each batch polls the invoices first, then everything available in the product and seller topics,
    so an invoice always sees the versions published before it. Lookup misses are not retried, and
    later versions never update a record. Input and output record counts are logged per batch.

    Multiple processors may write to the same ``result_topic``, one at a time. Offsets continue from
    the topic's maximum offset, and each record stores its invoice's offset in ``source_offset``.
    """

    job = PROCESSOR
    taken = "input = 'invoices'"
    failed = f"NOT {variants.has_field('invoices.doc', 'invoiceId')}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        result_topic: str | None = None,
        accept_json_sellers: bool = False,
        **stage_kwargs,
    ):
        super().__init__(spark, folder, **stage_kwargs)
        topic_path = result_topic or f"{self.folder}/{RESULT_TOPIC}"
        self.topic = MultiWriterTable(spark, topic_path, RECORD_SCHEMA)
        self.versions = VersionStore(
            spark, f"{self.folder}/versions", VERSIONS_SCHEMA, LOOKUP_KEYS
        )
        self._accept_json = accept_json_sellers

    def prepare(
        self, invoices: DataFrame, products: DataFrame, sellers: DataFrame
    ) -> DataFrame:
        seller_versions = extract_seller_versions(
            sellers, (*SELLER_DETAILS, "format"), self._accept_json
        )
        return multiplex(
            invoices=select_enrichment_columns(decode(invoices)),
            versions=union_lookup_versions(
                extract_product_versions(products), seller_versions
            ),
        )

    def write(self, df: DataFrame, origin: BatchOrigin) -> DataFrame:
        self.versions.add(origin.batch, select_input(df, "versions"))
        invoices = select_input(df, "invoices")
        enrichments = []

        def build_records() -> DataFrame:
            enrichment, offset_shift = run_concurrently(
                self.spark,
                lambda: InstrumentedEnrichment(invoices, self.versions),
                lambda: self._offset_shift(invoices),
            )
            enrichments.append(enrichment)
            return enrichment.records.withColumn(
                "offset_no", col("offset_no") + offset_shift
            )

        output_batch_id = self.topic.append_from(origin, build_records)
        for enrichment in enrichments:
            logger.info(
                "batch %d passed the taps as %s", origin.batch, enrichment.counts()
            )
        return self.topic.read([output_batch_id])

    def _offset_shift(self, invoices: DataFrame) -> int:
        """Return the amount to add to invoice offsets so they exceed the result topic's maximum."""
        max_offset = self.topic.highest("offset_no", default=None)
        if max_offset is None:
            return 0
        return invoices.selectExpr(
            f"greatest({max_offset} + 1 - min(offset_no), 0)"
        ).first()[0]


def record_tap_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the processor's input messages, and its output records by status.

    Runs the enrichment once over the stored invoice topic, using any lookup versions a processor
    has stored in ``output_dir``, and writes ``records`` there. Returns three rows: ALL for the
    input, and PROCESSED and ERROR for the output, which sum to ALL if no records were lost.
    The counts contain no payloads or SSNs, and are also written to ``metrics``.
    """
    output_dir = output_dir or new_scratch_path(spark, "tapped")
    messages = read_payloads(spark, data_dir, "invoice_messages")
    with short_lived_scratch(spark), cached(
        select_enrichment_columns(decode(messages))
    ) as decoded:
        enrichment = InstrumentedEnrichment(
            decoded, InvoiceProcessor(spark, output_dir).versions
        )
        enrichment.records.write.parquet(f"{output_dir}/records")
    return materialize(
        literal_frame(spark, enrichment.counts(), COUNTS_SCHEMA),
        f"{output_dir}/metrics",
    )


def invoice_processor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the three stored topics through the processor and summarise each output record.

    Each invoice message produces exactly one JSON record with the same key: PROCESSED, with the
    full enriched invoice, or ERROR, with the original text. Returns one row per record with its
    lookup results; ERROR rows show only the key, time and status.
    """
    job = InvoiceProcessor(spark, output_dir)
    replay(
        job,
        (read_payloads(spark, data_dir, "invoice_messages"), "arrived_at"),
        (read_payloads(spark, data_dir, "product_messages"), "arrived_at"),
        (read_seller_messages(spark, data_dir), "arrived_at"),
        batches=batches,
    )
    return job.topic.read().selectExpr(
        "source_offset AS offset_no",
        "msg_key",
        "processed_at",
        "status",
        "invoice_id AS original_invoice_id",
        "original_status",
        "total_amount",
        "lines_found",
        "lines_missed",
        "nvl2(seller_ssn, seller_lookup_status, NULL) AS seller_lookup_status",
        "salesman AS seller_name",
        "city AS seller_city",
        "country AS seller_country",
    )
