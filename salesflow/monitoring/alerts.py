"""Connector alerts for error periods, scrape gaps and poll time spikes."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct, when

from salesflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    time_bucket,
)
from salesflow.monitoring.series import (
    ERROR_COUNTER,
    POLL_TIME,
    TASK_KEYS,
    counter_increase,
    deduplicate_samples,
)
from salesflow.operators.sequences import with_previous_row
from salesflow.sources.tables import read_table

_INCIDENT_BUCKET_SECONDS = 10 * MINUTE
_HISTORIES_PER_BLOCK = 4
_BASELINES_SCHEMA = """connector STRING, task STRING, micros BIGINT, reading DOUBLE, block BIGINT,
    baseline_ms DOUBLE, history_points BIGINT"""


def connector_incidents(
    spark: SparkSession, data_dir: str, silent_seconds: int = 60
) -> DataFrame:
    """List the contiguous periods in which a task logged errors or was not scraped.

    ``kind`` is ``silent`` where error counter samples are more than ``silent_seconds`` apart, and
    ``errors`` where the counter increased. One row per run of such intervals, with its total
    ``errors``.

    Intervals are first merged within time buckets. Only the first and last period in a bucket can
    extend into another bucket, so only those are merged again per task.
    """
    samples = deduplicate_samples(
        read_table(spark, data_dir, "metric_samples"), ERROR_COUNTER
    ).drop("metric")
    bucket = time_bucket("ts", _INCIDENT_BUCKET_SECONDS)
    intervals = (
        with_previous_row(samples, TASK_KEYS, bucket, ["ts"])
        .withColumns({"block": bucket, "seconds": seconds_between("previous.ts", "ts")})
        .selectExpr(
            *TASK_KEYS,
            "block",
            "previous.ts AS started_at",
            "ts AS ended_at",
            "1L AS steps",
            f"{counter_increase('previous.reading', 'reading')} AS errors",
            f"IF(seconds > {silent_seconds}, 'silent', IF(errors > 0, 'errors', NULL)) AS kind",
        )
        .where("kind IS NOT NULL")
    )
    window = Window.partitionBy(*TASK_KEYS, "block").orderBy("started_at")
    is_interior = (
        lag("kind").over(window).isNotNull() & lead("kind").over(window).isNotNull()
    )
    periods = _merge_adjacent_periods(intervals, [*TASK_KEYS, "block"]).withColumn(
        "block", when(is_interior, col("block"))
    )
    return _merge_adjacent_periods(periods, [*TASK_KEYS, "block"]).drop("block")


def poll_time_spikes(
    spark: SparkSession,
    data_dir: str,
    history_seconds: int = 15 * MINUTE,
    min_history: int = 5,
    factor: float = 3.0,
) -> DataFrame:
    """Flag poll times that exceed ``factor`` times the task's trailing median.

    Each series is partitioned into time blocks that overlap by the lookback window. The exact
    rolling median is computed in pandas, because a Spark window would recompute it for every row.
    """
    history_micros = history_seconds * MICROS_PER_SECOND
    block_micros = _HISTORIES_PER_BLOCK * history_micros

    def add_baselines(block: pa.Table) -> pa.Table:
        block = block.sort_by("micros")
        timestamps = block["micros"].to_numpy().astype("datetime64[us]")
        readings = pd.Series(block["reading"].to_numpy(), timestamps)
        window = readings.rolling(
            pd.offsets.Second(history_seconds), closed="left", min_periods=0
        )
        block = block.append_column("baseline_ms", pa.array(window.median().to_numpy()))
        return block.append_column(
            "history_points", pa.array(window.count().to_numpy("int64"))
        )

    block_ids_sql = f"sequence(floor(micros / {block_micros}), floor((micros + {history_micros}) / {block_micros}))"
    return (
        deduplicate_samples(read_table(spark, data_dir, "metric_samples"), POLL_TIME)
        .selectExpr(*TASK_KEYS, "unix_micros(ts) AS micros", "reading")
        .selectExpr("*", f"explode({block_ids_sql}) AS block")
        .groupBy("block", *TASK_KEYS)
        .applyInArrow(add_baselines, _BASELINES_SCHEMA)
        .where(f"floor(micros / {block_micros}) = block")
        .where(f"history_points >= {min_history} AND reading > {factor} * baseline_ms")
        .selectExpr(
            *TASK_KEYS,
            "timestamp_micros(micros) AS ts",
            "reading AS poll_time_ms",
            "baseline_ms",
            "history_points",
        )
    )


def _merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge periods of the same ``kind`` where each starts exactly when the previous one ends."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    is_continuation = lag(struct("kind", "ended_at")).over(window) == struct(
        "kind", "started_at"
    )
    return (
        periods.withColumn("goes_on", is_continuation)
        .withColumn("chain", expr("count_if(goes_on IS NOT TRUE)").over(window))
        .groupBy(*keys, "chain", "kind")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("steps").alias("steps"),
            F.sum("errors").alias("errors"),
        )
        .select(*keys, "started_at", "ended_at", "kind", "steps", "errors")
    )
