"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.joins import lookup_join
from salesflow.operators.sequences import with_window_measures, sum_before
from salesflow.scratch import materialize


def compute_medians(
    df: DataFrame, keys: Sequence[str], column: str, bucket: Column
) -> DataFrame:
    """Return each group's lower median of ``column`` and its row count (``rows``).

    Rows are counted per distinct value, and the counts are accumulated by bucket, so no task sorts
    a whole group. ``bucket`` must be an integer expression that is non-decreasing in ``column``.
    """
    value_counts_df = materialize(df.groupBy(*keys, column).count())
    group_sizes_df = value_counts_df.groupBy(*keys).agg(F.sum("count").alias("rows"))
    cumulative_df = with_window_measures(
        value_counts_df, keys, bucket, [column], below=sum_before("count")
    )
    return (
        lookup_join(cumulative_df, group_sizes_df, keys)
        .filter("2 * below < rows AND 2 * (below + count) >= rows")
        .select(*keys, column, "rows")
    )
