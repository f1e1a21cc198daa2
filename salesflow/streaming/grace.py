"""Seller lookup that buffers invoices for a grace period to handle late-arriving sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesflow.frames import cached, run_concurrently
from salesflow.functions.times import DAY, MICROS_PER_SECOND
from salesflow.operators.joins import asof_join
from salesflow.records.invoices import parse_invoices
from salesflow.records.sellers import read_seller_messages, extract_seller_versions
from salesflow.scratch import materialize
from salesflow.sources.tables import read_payloads
from salesflow.storage.tables import BatchTable, VersionedTable
from salesflow.storage.versions import VersionStore
from salesflow.streaming.job import StreamJob
from salesflow.streaming.multiplex import multiplex, select_input
from salesflow.streaming.replay import BATCHES, replay

_PENDING_SCHEMA = "offset_no BIGINT, ssn STRING, arrived_at TIMESTAMP"
_SELLERS_SCHEMA = f"{_PENDING_SCHEMA}, seller_name STRING, city STRING, country STRING"
_SETTLED_SCHEMA = """offset_no BIGINT, ssn STRING, outcome STRING, seller_offset_no BIGINT,
    salesman STRING, city STRING, country STRING"""


class SellerGraceLookup(StreamJob):
    """Writes each invoice to ``settled`` once, when its seller is found or its grace period ends.

    The outcome is FOUND if the seller was known on arrival, WAITED if the seller registered within
    ``grace_seconds``, NOT_FOUND if not, and NO_SSN if the invoice has no seller SSN. Expiry is
    based on message timestamps, so each batch must consume all available data from both topics.

    Micro-batch n is stored as step 2n; odd steps are reserved for ``give_up``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, grace_seconds: int = DAY
    ):
        super().__init__(spark, folder)
        self.settled = BatchTable(spark, f"{self.folder}/settled", _SETTLED_SCHEMA)
        self.waiting = VersionedTable(spark, f"{self.folder}/waiting", _PENDING_SCHEMA)
        self._sellers = VersionStore(
            spark, f"{self.folder}/sellers", _SELLERS_SCHEMA, ["ssn"]
        )
        self._grace = grace_seconds * MICROS_PER_SECOND

    def prepare(self, invoices: DataFrame, sellers: DataFrame) -> DataFrame:
        lookup_keys = parse_invoices(invoices).selectExpr(
            "offset_no", "seller_ssn AS ssn", "arrived_at"
        )
        return multiplex(invoices=lookup_keys, sellers=extract_seller_versions(sellers))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        with cached(batch_df):
            self._sellers.add(batch_id, select_input(batch_df, "sellers"))
            max_arrival_expr = (
                "unix_micros(max(nvl(invoices.arrived_at, sellers.arrived_at)))"
            )
            as_of_micros = batch_df.selectExpr(max_arrival_expr).first()[0]
            invoices = select_input(batch_df, "invoices").unionByName(
                self._waiting_before(step)
            )
            outcomes = materialize(self._decide(invoices, as_of_micros))
        run_concurrently(
            self.spark,
            lambda: self.settled.append(step, outcomes.filter("outcome IS NOT NULL")),
            lambda: self.waiting.publish(step, outcomes.filter("outcome IS NULL")),
        )

    def give_up(self) -> None:
        """Flush all pending invoices as NOT_FOUND. Call this after the job has caught up."""
        last_step = self.waiting.last_batch()
        if last_step is not None:
            expired = self.waiting.current().withColumn("outcome", lit("NOT_FOUND"))
            unmatched = expired.unionByName(
                self.settled.read([]), allowMissingColumns=True
            )
            self.settled.append(last_step + 1, unmatched)

    def _waiting_before(self, step: int) -> DataFrame:
        was_flushed = step - 1 in self.settled.batches()
        return self.waiting.read([]) if was_flushed else self.waiting.before(step)

    def _decide(self, invoices: DataFrame, as_of_micros: int | None) -> DataFrame:
        """Add each invoice's lookup outcome at ``as_of_micros``, or null if still pending."""
        deadline_expr = f"unix_micros(arrived_at) + {self._grace}"
        outcome_expr = f"""CASE WHEN ssn IS NULL THEN 'NO_SSN' WHEN known IS NOT NULL THEN 'FOUND'
            WHEN unix_micros(next.arrived_at) <= {deadline_expr} THEN 'WAITED'
            WHEN now > {deadline_expr} THEN 'NOT_FOUND' END"""
        sellers = self._sellers.versions_for(invoices)
        return (
            asof_join(invoices, sellers, ["ssn"], "known", next_match="next")
            .withColumn("now", lit(as_of_micros))
            .selectExpr(
                "*",
                f"{outcome_expr} AS outcome",
                "IF(outcome = 'WAITED', next, known) AS seller",
            )
            .selectExpr(
                *invoices.columns,
                "outcome",
                "seller.offset_no AS seller_offset_no",
                "seller.seller_name AS salesman",
                "seller.city",
                "seller.country",
            )
        )


def seller_grace_lookup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored invoices and sellers through ``SellerGraceLookup`` and return the outcomes.

    A plain lookup misses permanently if the seller registers just after the invoice arrives, so
    this one buffers invoices for up to a day. Returns one row per invoice, with an ``outcome`` of
    FOUND, WAITED, NOT_FOUND or NO_SSN. Invoices still pending when the input ends are NOT_FOUND.
    """
    job = SellerGraceLookup(spark, output_dir)
    replay(
        job,
        (read_payloads(spark, data_dir, "invoice_messages"), "arrived_at"),
        (read_seller_messages(spark, data_dir), "arrived_at"),
        batches=batches,
    )
    job.give_up()
    return job.settled.read()
