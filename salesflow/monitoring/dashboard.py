"""Aggregate tables for the connector dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, max_by

from salesflow.functions.times import MINUTE, time_bucket_start, seconds_between
from salesflow.monitoring.series import (
    ERROR_COUNTER,
    POLL_TIME,
    RUNNING_RATIO,
    SERIES_KEYS,
    TASK_KEYS,
    WRITE_COUNTER,
    filter_finite_samples,
    aggregate_by_period,
    deduplicate_samples,
)
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

# Maps each panel to its metric and the per-minute aggregate it displays.
PANELS = {
    "write_rate": (WRITE_COUNTER, "rate"),
    "error_rate": (ERROR_COUNTER, "rate"),
    "poll_time_ms": (POLL_TIME, "last_reading"),
    "running_ratio": (RUNNING_RATIO, "last_reading"),
}


def compute_dashboard_panels(samples: DataFrame) -> DataFrame:
    """Return one row per task and minute with the value of every panel."""
    bucketed_samples = (
        deduplicate_samples(samples, *(metric for metric, _ in PANELS.values()))
        .withColumn("minute_start", time_bucket_start("ts", MINUTE))
        .repartition("minute_start", *TASK_KEYS)
    )
    panel_exprs = [
        _max_for_metric(metric, value_col).alias(name)
        for name, (metric, value_col) in PANELS.items()
    ]
    return (
        aggregate_by_period(bucketed_samples, "minute_start")
        .groupBy(*TASK_KEYS, "minute_start")
        .agg(*panel_exprs)
    )


def connector_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each task's write rate, error rate, poll time and running ratio for every minute.

    Rates are per second between a counter's first and last sample in the minute, adjusted for
    resets, and null with fewer than two samples. Gauges use the minute's last reading. The table
    is written to ``output_dir`` and returned.
    """
    return materialize(
        compute_dashboard_panels(read_table(spark, data_dir, "metric_samples")),
        output_dir,
    )


def connector_status(
    spark: SparkSession, data_dir: str, stale_seconds: int = 300
) -> DataFrame:
    """Report each task's latest gauge values and how far they lag the latest sample overall.

    One row per connector and task. A task that lags by more than ``stale_seconds`` is flagged as
    ``stale`` and retains its last readings.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    return (
        filter_finite_samples(samples, RUNNING_RATIO, POLL_TIME)
        .groupBy(*TASK_KEYS)
        .agg(
            _max_for_metric(RUNNING_RATIO, "(ts, reading)")["reading"].alias(
                "running_ratio"
            ),
            _max_for_metric(POLL_TIME, "(ts, reading)")["reading"].alias(
                "poll_time_ms"
            ),
            F.max("ts").alias("last_seen"),
        )
        .withColumn("present", samples.agg(F.max("ts")).scalar())
        .withColumn("silent_seconds", seconds_between("last_seen", "present"))
        .selectExpr("* EXCEPT (present)", f"silent_seconds > {stale_seconds} AS stale")
    )


def metric_downsample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Write five-minute rollups of every series, for long-term storage and long-range queries.

    One row per series and bucket, with the count of finite samples and their min, max, mean and
    last reading. Values are not adjusted for counter resets.
    """
    rollups = (
        deduplicate_samples(read_table(spark, data_dir, "metric_samples"))
        .groupBy(*SERIES_KEYS, time_bucket_start("ts", seconds).alias("bucket_start"))
        .agg(
            count("*").alias("points"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            avg("reading").alias("mean_reading"),
            max_by("reading", "ts").alias("last_reading"),
        )
    )
    return materialize(rollups, output_dir)


def _max_for_metric(metric: str, value_sql: str) -> Column:
    return expr(f"max({value_sql}) FILTER (WHERE metric = '{metric}')")
