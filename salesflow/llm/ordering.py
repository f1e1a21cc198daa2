"""Running totals over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct, when, zeroifnull

from salesflow.operators.timelines import get_skew_split_count

_BUCKETS_PER_PARTITION = 8
_SAMPLES_PER_SHARE = 64


def hash_range_bucket(
    df: DataFrame, sort_hash: Column, tiebreaker: Column, even_groups: int = 1
) -> Column:
    """Range-bucket rows by two 64-bit hashes, ``sort_hash`` then ``tiebreaker``, to use all tasks.

    A bucket is a range of ``sort_hash``. Only skewed values, such as the hash of a null id, are
    split further, so ``tiebreaker`` is not read unless there is skew. If the rows already form
    ``even_groups`` equal-sized groups, the bucket count is reduced by that factor.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = shiftright(sort_hash, 64 - max((n_buckets // even_groups).bit_length(), 1))
    skewed_hashes = _find_skewed_values(df, sort_hash)
    if not skewed_hashes:
        return bucket
    n_skewed_below = F.size(
        F.filter(lit(skewed_hashes), lambda value: value < sort_hash)
    )
    # Non-skewed hashes get a null sub-bucket, which sorts before all those of the next skewed hash.
    sub_bucket = when(
        sort_hash.isin(skewed_hashes),
        shiftright(tiebreaker, 64 - n_buckets.bit_length()),
    )
    return struct(
        bucket.alias("range"),
        n_skewed_below.alias("passed"),
        sub_bucket.alias("within"),
    )


def with_start_offset(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    size: Column,
) -> DataFrame:
    """Add ``start``, the total ``size`` of preceding rows with the same keys (must be non-null).

    ``bucket`` must be non-decreasing in ``order``. It splits a group into ranges that are sorted
    independently, so the only group-wide window runs over one total per bucket. ``df`` is scanned
    twice: once in full, and once for the columns needed to compute the totals.
    """

    def preceding_rows(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucketed = df.withColumn("lane", bucket)
    bucket_offset = F.sum("total").over(
        preceding_rows(Window.partitionBy(*keys).orderBy("lane"))
    )
    row_offset = F.sum(size).over(
        preceding_rows(Window.partitionBy(*keys, "lane").orderBy(*order))
    )
    bucket_totals = bucketed.groupBy(*keys, "lane").agg(F.sum(size).alias("total"))
    return (
        bucketed.withColumn("within", row_offset)
        .join(
            bucket_totals.select(*keys, "lane", bucket_offset.alias("across")),
            [*keys, "lane"],
        )
        .select(
            *df.columns, (zeroifnull("across") + zeroifnull("within")).alias("start")
        )
    )


def _find_skewed_values(df: DataFrame, column: Column) -> list[int]:
    """Return the skewed values of ``column``, estimated from a fixed-size sample.

    The estimate only affects partitioning. Its length is roughly bounded by the skew split count.
    """
    sample_size = _SAMPLES_PER_SHARE * get_skew_split_count(df.sparkSession)
    sample = df.select(column.alias("value")).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    skewed = sample.groupBy("value").count().filter(f"count > {_SAMPLES_PER_SHARE}")
    return sorted(row.value for row in skewed.collect())
