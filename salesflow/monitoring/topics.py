"""Completeness and timeliness metrics for topic delivery."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit

from salesflow.functions.times import seconds_between, utc_day
from salesflow.operators.sequences import max_before, with_window_measures
from salesflow.sources.tables import read_table

TOPIC_TABLES = (
    "invoice_messages",
    "product_messages",
    "seller_messages",
    "result_messages",
)

_OFFSETS_PER_BLOCK = 2**15


def topic_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages and skipped offsets per topic and day.

    Lateness is how far a message's timestamp lags the latest one at a lower offset. It indicates
    how long a stream must retain state, and explains why a lookup can miss a version that existed.
    """
    offset_dfs = (
        read_table(spark, data_dir, table_name).selectExpr(
            f"'{table_name}' AS topic", "offset_no", "arrived_at"
        )
        for table_name in TOPIC_TABLES
    )
    deliveries_df = with_window_measures(
        reduce(DataFrame.unionByName, offset_dfs),
        ["topic"],
        expr(f"offset_no DIV {_OFFSETS_PER_BLOCK}"),
        ["offset_no"],
        previous_offset=max_before("offset_no"),
        newest=max_before("arrived_at"),
    )
    return (
        deliveries_df.withColumn(
            "behind", greatest(seconds_between("arrived_at", "newest"), lit(0))
        )
        .groupBy("topic", utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            expr("count_if(behind > 0) AS late_messages"),
            F.max("behind").alias("max_late_seconds"),
            expr("zeroifnull(sum(offset_no - previous_offset - 1)) AS skipped_offsets"),
        )
    )


def partition_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each topic partition's consumer received every offset exactly once and in order.

    Returns one row per partition, with its offset range. ``missing`` counts undelivered offsets in
    that range; ``gaps`` and ``longest_gap`` describe their consecutive runs. ``redelivered`` counts
    duplicate deliveries, and ``out_of_order`` counts offsets first delivered after a higher offset.
    """
    partition_keys = ["topic", "partition_no"]
    # Negate the offsets so that the window scans them in descending order.
    offsets_df = (
        read_table(spark, data_dir, "topic_deliveries")
        .groupBy(*partition_keys, expr("-offset_no AS depth"))
        .agg(count("*").alias("deliveries"), expr("-min(delivery_id) AS earliness"))
    )
    windowed_df = with_window_measures(
        offsets_df,
        partition_keys,
        expr(f"depth DIV {_OFFSETS_PER_BLOCK}"),
        ["depth"],
        depth_above=max_before("depth"),
        earliest_above=max_before("earliness"),
    )
    return (
        windowed_df.withColumn("gap", expr("zeroifnull(depth - depth_above - 1)"))
        .groupBy(*partition_keys)
        .agg(
            expr("-max(depth) AS first_offset"),
            expr("-min(depth) AS last_offset"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("gap").alias("missing"),
            expr("count_if(gap > 0) AS gaps"),
            F.max("gap").alias("longest_gap"),
            expr("sum(deliveries - 1) AS redelivered"),
            expr("count_if(earliest_above > earliness) AS out_of_order"),
        )
    )
