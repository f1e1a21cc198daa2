"""Per-key processing in arrival order, tolerant of skew in both keys and arrival times.

Nearly all keys have few rows and are best served by a standard window. A few hot keys hold a large
share of the rows, and a bulk load or a burst of retries can concentrate those in one hour or even
one timestamp. Hot keys are detected by sampling and split into blocks as finely as needed. The
sample affects only partitioning: every row is processed, and the result does not depend on it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_micros, when, xxhash64

from salesflow.frames import repartition_if_needed, estimate_num_partitions
from salesflow.functions.times import HOUR, MICROS_PER_SECOND, time_bucket
from salesflow.operators.sequences import BlockPartitioning
from salesflow.scratch import materialize_and_count

# Target number of rows sorted per task.
TASK_ROWS = 250_000

_MAX_SPLITS = 2**14
_SAMPLES_PER_SPLIT = 64


def get_skew_split_count(spark: SparkSession, num_partitions: int | None = None) -> int:
    """Return the split count for skew detection; a group larger than one split is hot."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(2 * max(shuffle_partitions, num_partitions or 0), _MAX_SPLITS)


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, BlockPartitioning], DataFrame],
    lane: str = "0",
) -> DataFrame:
    """Apply ``transform(df, block)`` to regular and hot keys separately and union the results.

    ``block`` is intended for ``with_window_measures`` and is empty for regular keys. Hot keys are
    split by the hour of ``arrived_at``, hot hours by second, and hot seconds by exact timestamp and
    then ``lane``, a numeric SQL expression that must be non-decreasing in the order of rows with
    the same timestamp.

    The input is materialized once in shared scratch storage, so select the needed columns first.
    The number of tasks scales with the row count.
    """
    df, row_count = materialize_and_count(df)
    num_partitions = estimate_num_partitions(df.sparkSession, row_count, TASK_ROWS)
    key_hash = xxhash64(*keys)
    hour = time_bucket("arrived_at", HOUR)
    second = time_bucket("arrived_at", 1)
    hot_keys, hot_hours, hot_seconds = _detect_hot_keys(
        df.select(key_hash, hour, second), row_count, num_partitions
    )
    if not hot_keys:
        return transform(
            repartition_if_needed(df, num_partitions, *keys), BlockPartitioning([])
        )

    block_start = (
        when(second.isin(hot_seconds), unix_micros("arrived_at"))
        .when(hour.isin(hot_hours), second * MICROS_PER_SECOND)
        .otherwise(hour * HOUR * MICROS_PER_SECOND)
    )
    block_cols = (
        [block_start, when(second.isin(hot_seconds), expr(lane))]
        if hot_seconds
        else [block_start]
    )
    is_hot = key_hash.isin(hot_keys)
    regular_rows = repartition_if_needed(df.filter(~is_hot), num_partitions, *keys)
    return transform(regular_rows, BlockPartitioning([])).unionByName(
        transform(df.filter(is_hot), BlockPartitioning(block_cols, num_partitions))
    )


def _detect_hot_keys(
    key_buckets: DataFrame, row_count: int, num_partitions: int | None
) -> list[list[int]]:
    """Return the key hashes, and their hours and seconds, estimated to exceed one split.

    A fixed number of rows is sampled per split, so each list is roughly bounded by the split count.
    """
    levels = ["key", "hour", "second"]
    sample_size = _SAMPLES_PER_SPLIT * get_skew_split_count(
        key_buckets.sparkSession, num_partitions
    )
    sampled = key_buckets.toDF(*levels).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    hot_groups = (
        sampled.rollup(*levels)
        .count()
        .filter(f"count > {_SAMPLES_PER_SPLIT}")
        .collect()
    )
    return [sorted({group[level] for group in hot_groups} - {None}) for level in levels]
