"""Helpers for metric time series: sample deduplication, counter increases and rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, try_divide

from salesflow.functions.times import seconds_between

# The four metrics that the source connectors expose per task.
WRITE_COUNTER = "kafka_connect_source_task_metrics_source_record_write_total"
ERROR_COUNTER = "kafka_connect_task_error_metrics_total_errors_logged"
POLL_TIME = "kafka_connect_source_task_metrics_poll_batch_avg_time_ms"
RUNNING_RATIO = "kafka_connect_connector_task_metrics_running_ratio"

TASK_KEYS = ["connector", "task"]
SERIES_KEYS = ["metric", *TASK_KEYS]


def filter_finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return samples with finite readings for the given metrics, or all metrics if none are given."""
    filtered = samples.filter(col("metric").isin(*metrics)) if metrics else samples
    return filtered.filter("abs(reading) < double('inf')")


def deduplicate_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate samples that differ only in ``reading``, keeping the maximum finite value."""
    dedup_keys = [name for name in samples.columns if name != "reading"]
    finite_samples = filter_finite_samples(samples, *metrics)
    return finite_samples.groupBy(*dedup_keys).agg(F.max("reading").alias("reading"))


def counter_increase(previous: str, current: str) -> str:
    """Return SQL for a counter's increase between two readings, treating a drop as a reset to 0."""
    return f"IF({current} < {previous}, {current}, {current} - {previous})"


def aggregate_by_period(samples: DataFrame, period_col: str) -> DataFrame:
    """Aggregate each series by ``period_col``, which should identify a short time bucket.

    Returns the sample count, ``last_reading`` and, for counters, the ``increase`` and per-second
    ``rate`` from the first sample to the last. Both are null if there is only one sample.
    """
    window = Window.partitionBy(period_col, *SERIES_KEYS).orderBy("ts")
    total_increase = expr(f"sum({counter_increase('reading_before', 'reading')})")
    return (
        samples.withColumn("reading_before", lag("reading").over(window))
        .groupBy(period_col, *SERIES_KEYS)
        .agg(
            count("*").alias("points"),
            max_by("reading", "ts").alias("last_reading"),
            total_increase.alias("increase"),
            try_divide(total_increase, seconds_between("min(ts)", "max(ts)")).alias(
                "rate"
            ),
        )
    )
