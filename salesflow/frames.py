"""Utilities for creating, caching and repartitioning DataFrames and running Spark actions."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows without using a Python worker."""
    return spark.sql(
        "SELECT inline(from_json(?, ?))", [json.dumps(rows), f"ARRAY<STRUCT<{schema}>>"]
    )


def with_sql_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expression strings."""
    unchanged_cols = [f"`{name}`" for name in rows.columns if name not in expressions]
    return rows.selectExpr(
        *unchanged_cols, *(f"{sql} AS `{name}`" for name, sql in expressions.items())
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count before a fan-out step.

    Without an explicit count, adaptive query execution (AQE) would coalesce the small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int | None:
    """Return a partition count for the target ``partition_size``, or None if the defaults suffice.

    AQE coalesces shuffle partitions but does not add any, so their size grows with the input.
    """
    num_partitions = -(-total_size // partition_size)
    parallelism = spark.sparkContext.defaultParallelism
    if num_partitions <= min(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return None
    return max(num_partitions, parallelism)


def repartition_if_needed(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition if ``num_partitions`` is set. A subsequent step on ``keys`` reuses the shuffle."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, using Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    file_scans = (scan for scan in scans if scan.nodeName() == "LogicalRelation")
    return sum(scan.relation().sizeInBytes() for scan in file_scans)
