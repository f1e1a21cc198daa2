"""Deduplication, ranking and row numbering without moving a whole group or table to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    zeroifnull,
)

from salesflow.scratch import checkpoint

LOG_ORDER = ("arrived_at", "offset_no")

# monotonically_increasing_id() is the partition ID times this, plus the row index in the partition.
_IDS_PER_PARTITION = 2**33
_RANGE_BITS = 18


def last_row_struct(columns: Sequence[str], order: Sequence[str] = LOG_ORDER) -> Column:
    """Build an aggregate expression returning ``columns`` of the group's last row as a struct."""
    return expr(f"max_by(struct({', '.join(columns)}), struct({', '.join(order)}))")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Deduplicate to the last row per key, with partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(last_row_struct(value_columns, order).alias("last"))
        .select(*keys, "last.*")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows, with a 1-based row number in ``position``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {limit}")


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and prepend a 1-based global row number, ``position``.

    The sort is range-partitioned, and only the row count of each partition is collected. The
    sorted rows are checkpointed, since recomputing the sort could change the range boundaries.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id_sql = f"int(_id DIV {_IDS_PER_PARTITION})"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    start_positions = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    start_position_sql = f"array({', '.join(f'{position}L' for position in start_positions)})[{partition_id_sql}]"
    return sorted_df.selectExpr(
        f"{start_position_sql} + _id % {_IDS_PER_PARTITION} AS position", *rows.columns
    )


def with_position_by_numeric_key(rows: DataFrame, sort_key: str) -> DataFrame:
    """Add a 1-based ``position`` ordered by ``sort_key``, an integer column with few duplicates.

    Rows are counted per fixed key range and numbered within their range. Fixed ranges are
    deterministic, so no checkpoint is needed; ``rows`` is read twice.
    """
    bucketed_df = rows.withColumn(
        "_range", zeroifnull(shiftright(sort_key, _RANGE_BITS))
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    range_offsets_df = (
        bucketed_df.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    position_in_range = row_number().over(
        Window.partitionBy("_range").orderBy(sort_key)
    )
    # With an inner join, Spark might broadcast the rows to the single task holding the counts.
    numbered_df = bucketed_df.withColumn("_within", position_in_range).join(
        range_offsets_df, "_range", "left"
    )
    return numbered_df.selectExpr("_before + _within AS position", *rows.columns)


def compute_split_points(
    rows: DataFrame, column: Column | str, parts: int
) -> list[int]:
    """Return ascending boundaries for parts of similar size. Timestamps become epoch seconds."""
    if parts < 2:
        return []
    values_df = rows.select(column).toDF("value").selectExpr("bigint(value) AS value")
    probabilities = [part / parts for part in range(1, parts)]
    return sorted(
        {
            int(quantile)
            for quantile in values_df.approxQuantile(
                "value", probabilities, 0.03 / parts
            )
        }
    )
