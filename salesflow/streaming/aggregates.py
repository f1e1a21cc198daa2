"""Streaming aggregations over the invoice and result topics.

Rankings are republished in full after each batch. Reports that grow over time are upserted into
a table instead, so the cost of a batch does not grow with the report size.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesflow.frames import cached, run_concurrently
from salesflow.functions import variants
from salesflow.functions.money import to_cents, from_cents
from salesflow.functions.times import HOUR, utc_day
from salesflow.records.invoices import parse_invoices
from salesflow.records.results import (
    count_lookups_sql,
    parse_results,
    with_result_fields,
)
from salesflow.reports.leaderboards import rank_totals
from salesflow.schemas import MESSAGES_SCHEMA
from salesflow.sources.tables import read_payloads
from salesflow.storage.tables import BatchTable, VersionedTable
from salesflow.streaming.job import StreamJob
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.upserts import UpsertJob


class CityLeaderboard(StreamJob):
    """Incrementally ranks cities by sales from the result topic and publishes to ``report``.

    Each version is computed from the previous version and one batch, so no other state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "position BIGINT, city STRING, records BIGINT, total_amount DOUBLE, cents DOUBLE"
        self.report = VersionedTable(spark, f"{self.folder}/report", schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        record_count = lit(1).alias("records")
        return parse_results(messages).select(
            "city", record_count, to_cents("total_amount").alias("cents")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = self.report.before(batch_id).select(*batch_df.columns)
        totals = _sum_by_keys(batch_df.unionByName(previous_totals), "city")
        ranked = rank_totals(
            totals.withColumn("total_amount", from_cents("cents")), ["city"]
        )
        self.report.publish(batch_id, ranked)

    def standings(self) -> DataFrame:
        """Return the latest report, without the unrounded sums used for incremental updates."""
        return self.report.current().drop("cents")


class FrequentSkus(StreamJob):
    """Reports every SKU on at least ``share`` of all invoice lines, and none below half of that.

    The state is a single fixed-size frequent-items sketch. Its count error, as a fraction of all
    lines, is less than a tenth of ``share``.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, share: float = 0.01
    ):
        super().__init__(spark, folder)
        schema = "sku STRING, estimated_lines BIGINT, all_lines BIGINT"
        self.report = VersionedTable(spark, f"{self.folder}/report", schema)
        self._share = share

    def prepare(self, messages: DataFrame) -> DataFrame:
        k = math.ceil(2 / self._share)
        max_tracked = math.ceil(30 / self._share)
        return (
            parse_invoices(messages)
            .selectExpr("explode_outer(skus) AS sku")
            .filter("sku IS NOT NULL")
            .selectExpr(
                f"approx_top_k(sku, {k}, {max_tracked}) AS top", "count(*) AS all_lines"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        skus = batch_df.selectExpr("inline(top) AS (sku, estimated_lines)", "all_lines")
        frequent_skus = skus.filter(
            f"estimated_lines >= 0.75 * {self._share} * all_lines"
        )
        self.report.publish(batch_id, frequent_skus)


class HourlyCountrySales(UpsertJob):
    """Aggregates sales by country and hour of ``processed_at``.

    A record that arrives more than ``grace_seconds`` after it was processed is routed to ``late``
    instead. Unlike a watermark, this rule does not depend on other records in the stream.
    """

    schema = "hour_start TIMESTAMP, country STRING, records BIGINT, cents DOUBLE"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, grace_seconds: int = HOUR
    ):
        super().__init__(spark, folder)
        self.late = BatchTable(spark, f"{self.folder}/late", MESSAGES_SCHEMA)
        self._grace_seconds = grace_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            parse_results(messages)
            .filter("status = 'PROCESSED'")
            .withColumn("millis", F.expr(variants.number("doc", "processed_at")))
            .withColumn("cents", to_cents("total_amount"))
            .selectExpr(
                f"unix_micros(arrived_at) > millis * 1e3 + {self._grace_seconds} * 1e6 AS is_late",
                "offset_no",
                "msg_key",
                "IF(is_late, payload, NULL) AS payload",
                "arrived_at",
                f"try_cast(floor(millis / {HOUR * 1000}) * {HOUR}D AS TIMESTAMP) AS hour_start",
                "country",
                "1L AS records",
                "cents",
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        group_keys = ("hour_start", "country")
        return _sum_by_keys(df.select(*group_keys, "records", "cents"), *group_keys)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(batch_id, batch_df.filter("NOT is_late")),
                lambda: self.late.append(batch_id, batch_df.filter("is_late")),
            )

    def totals(self) -> DataFrame:
        """Return the current hourly totals."""
        return (
            self.table.read()
            .withColumn("total_amount", from_cents("cents"))
            .drop("cents")
        )


class LookupRates(UpsertJob):
    """Tracks daily counts of error records, lookup hits and lookup misses."""

    schema = """day DATE, messages BIGINT, processed BIGINT, sellers_found BIGINT,
        sellers_missed BIGINT, items_found BIGINT, items_missed BIGINT"""

    def prepare(self, messages: DataFrame) -> DataFrame:
        count_exprs = {
            "processed": "1L",
            "sellers_found": "bigint(seller_lookup_status <=> 'FOUND')",
            "sellers_missed": "bigint(seller_lookup_status <=> 'NOT_FOUND')",
            "items_found": count_lookups_sql("item.status = 'FOUND'"),
            "items_missed": count_lookups_sql("item.status = 'NOT_FOUND'"),
        }
        counts = (
            f"IF(status = 'PROCESSED', {expr}, 0) AS {name}"
            for name, expr in count_exprs.items()
        )
        results = with_result_fields(messages).withColumn("day", utc_day("arrived_at"))
        return results.selectExpr("day", "1L AS messages", *counts)

    def merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, "day")

    def rates(self) -> DataFrame:
        """Return the current daily counts with their failure and miss rates."""
        return self.table.read().selectExpr(
            "day",
            "messages",
            "processed",
            "(messages - processed) / messages AS failure_rate",
            "sellers_found",
            "sellers_missed",
            "items_found",
            "items_missed",
            "try_divide(sellers_missed, sellers_found + sellers_missed) AS seller_miss_rate",
            "try_divide(items_missed, items_found + items_missed) AS item_miss_rate",
        )


def city_leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored result topic into the city report and return its latest version.

    The full sorted report is published after each batch, so readers do not have to aggregate the
    result table. All records are included, as in ``top_sales_per_city``.
    """
    job = CityLeaderboard(spark, output_dir)
    messages = read_payloads(spark, data_dir, "result_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.standings()


def approx_hot_skus_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored invoice topic and return the most frequently invoiced SKUs.

    Includes every SKU on at least 1 percent of ``all_lines`` and none below 0.5 percent. The state
    has a fixed size, and the error in ``estimated_lines`` is less than 0.1 percent of all lines.
    """
    job = FrequentSkus(spark, output_dir)
    messages = read_payloads(spark, data_dir, "invoice_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.report.current()


def hourly_country_sales_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored result topic and return hourly sales per country.

    PROCESSED records are grouped by the hour of their ``processed_at``. Records that reach the
    topic more than an hour after that timestamp are routed to the ``late`` table, so closed
    windows do not change.
    """
    job = HourlyCountrySales(spark, output_dir)
    messages = read_payloads(spark, data_dir, "result_messages")
    replay(job, (messages, "arrived_at"), batches=batches)
    return job.totals()


def lookup_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored result topic and return daily failure and lookup miss rates.

    Returns one row per arrival date, with the fraction of messages that are not PROCESSED records
    and the seller and item lookup miss rates. A spike in misses suggests a stalled source.
    """
    job = LookupRates(spark, output_dir)
    messages = read_payloads(spark, data_dir, "result_messages")
    replay(job, (messages, "offset_no"), batches=batches)
    return job.rates()


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )
