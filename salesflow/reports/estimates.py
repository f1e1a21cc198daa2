"""Approximate distinct counts and quantiles. Sketches merge in fixed memory regardless of skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from salesflow.functions import variants
from salesflow.functions.times import utc_day
from salesflow.records.invoices import read_invoices
from salesflow.records.results import read_results
from salesflow.scratch import checkpoint
from salesflow.sources.tables import read_table

# Quantiles have a relative rank error of at most 1 / accuracy. Distinct counts have a standard
# error of about 1.6% per city, and about 0.8% with 2^14 HyperLogLog (HLL) registers.
QUANTILE_ACCURACY = 2000
DISTINCT_COUNT_ERROR = 0.02
SKETCH_REGISTER_BITS = 14


def approx_buyers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per seller city.

    Returns one row per city from the PROCESSED records in the result topic. ``records`` is exact,
    and ``buyers`` is usually within 2% of the true count.
    """
    return (
        read_results(spark, data_dir)
        .filter("status = 'PROCESSED'")
        .groupBy("city")
        .agg(
            count("*").alias("records"),
            approx_count_distinct("buyer_ssn", DISTINCT_COUNT_ERROR).alias("buyers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the processed amounts in each country.

    ``p50``, ``p90`` and ``p99`` are observed amounts with a rank error of at most 0.05% of the
    country's row count. The count, minimum and maximum are exact.
    """
    return (
        read_table(spark, data_dir, "stored_results")
        .filter("status = 'PROCESSED' AND abs(total_amount) < double('inf')")
        .groupBy("country")
        .agg(
            count("*").alias("records"),
            F.min("total_amount").alias("min_amount"),
            percentile_approx(
                "total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("q"),
            F.max("total_amount").alias("max_amount"),
        )
        .selectExpr(
            "country",
            "records",
            "min_amount",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_amount",
        )
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from processing to arrival on the result topic.

    Returns one row per arrival date, in milliseconds, over records with ``processed_at`` > 0.
    Rising latency means the reports are falling behind. The rank error is at most 0.05%.
    """
    return (
        read_results(spark, data_dir)
        .filter(f"{variants.number('doc', 'processed_at')} > 0")
        .selectExpr("arrived_at", "unix_millis(arrived_at) - processed_at AS delay")
        .groupBy(utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("records"),
            percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
            F.max("delay").alias("max_ms"),
        )
        .selectExpr(
            "day",
            "records",
            "q[0] AS p50_ms",
            "q[1] AS p95_ms",
            "q[2] AS p99_ms",
            "max_ms",
        )
    )


def approx_rolling_active_parties(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate distinct active sellers and buyers over a rolling window of ``days`` days.

    Returns one row per day from the first invoice to the last. ``invoices`` is exact, and distinct
    counts are usually within 1%. Invoices are scanned once to build daily sketches; only the
    sketches are exploded across the windows that contain them.
    """
    daily_sketches = checkpoint(
        read_invoices(spark, data_dir)
        .groupBy(utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("invoices"),
            _build_sketch("seller_ssn").alias("sellers"),
            _build_sketch("buyer_ssn").alias("buyers"),
        )
    )
    date_spine = daily_sketches.selectExpr(
        "explode(sequence(min(day), max(day))) AS day"
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "day", expr(f"explode(sequence(day, day + {days - 1}))")
        )
        .groupBy("day")
        .agg(
            F.sum("invoices").alias("invoices"),
            hll_sketch_estimate(hll_union_agg("sellers")).alias("active_sellers"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_buyers"),
        )
    )
    return date_spine.join(rolling_counts, "day", "left").fillna(0)


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch of a string column, hashed first because sketches skip empty strings."""
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), SKETCH_REGISTER_BITS
    )
