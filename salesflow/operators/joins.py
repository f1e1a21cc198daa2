"""Skew-resistant joins, mainly fact-to-dimension lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from salesflow.frames import repartition_for_fan_out
from salesflow.operators.sequences import (
    BlockPartitioning,
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from salesflow.operators.timelines import apply_with_skew_handling, get_skew_split_count

_MAX_VERSION_ORDER = 2**63 - 1
_BUCKETS_PER_SHARE = 16
_ROWS_PER_BUCKET = 64


def lookup_join(
    facts_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a dimension that has one row per key, using null-safe key equality.

    Spark broadcasts the dimension if its measured size is small, and otherwise splits skewed
    partitions across tasks. Skew splitting requires the join to have its own shuffles, rather than
    share them with an aggregation on the same keys; joining on a struct ensures that.
    """
    join_key = struct(*keys)
    return (
        facts_df.withColumn("_keys", join_key)
        .join(dimension_df.withColumn("_keys", join_key).drop(*keys), "_keys", "left")
        .drop("_keys")
    )


def balanced_lookup_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    num_partitions: int,
) -> DataFrame:
    """Join like ``lookup_join``, in partitions of similar size. ``dimension_df`` is read twice.

    Adaptive execution sizes tasks by compressed bytes, so one task can get millions of narrow rows.
    The few dimension rows matching ``is_hot`` are broadcast, so their fact rows can be salted
    across all ``num_partitions`` partitions.
    """
    join_key = struct(*keys).alias("_keys")
    attributes = struct(*(name for name in dimension_df.columns if name not in keys))
    hot_dimension_df = dimension_df.filter(is_hot).select(
        join_key, attributes.alias("_hot")
    )

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_key = struct("_keys", salt.cast("bigint").alias("lane"))
        return df.withColumn("_keys", salted_key).repartition(num_partitions, "_keys")

    enriched_df = facts_df.select("*", join_key).join(
        broadcast(hot_dimension_df), "_keys", "left"
    )
    lookup_df = repartition_with_salt(
        dimension_df.select(join_key, attributes.alias("_entry")), lit(0)
    )
    return (
        repartition_with_salt(
            enriched_df, when(isnull("_hot"), 0).otherwise(xxhash64(*facts_df.columns))
        )
        .join(lookup_df.hint("merge"), "_keys", "left")
        .withColumn("_entry", coalesce("_hot", "_entry"))
        .select(*facts_df.columns, "_entry.*")
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``left_df`` whose keys occur in ``right_df``, using ``lookup_join``."""
    right_keys_df = right_df.select(*keys).distinct().withColumn("_wanted", lit(True))
    return lookup_join(left_df, right_keys_df, keys).filter("_wanted").drop("_wanted")


def fan_out_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Run a salted many-to-many join that spreads each hot key's output across tasks.

    A hot key's inputs are small and only their product is large, which adaptive execution cannot
    detect. Its left rows are therefore salted into buckets, and its right rows replicated to each
    bucket. ``left_df`` is read three times.
    """
    bucket_counts_df = left_df.groupBy(key).agg(
        ceil(count("*") / _ROWS_PER_BUCKET).alias("_lanes")
    )
    hashed_salt = pmod(xxhash64(*left_df.columns), "_lanes")
    all_salts = expr("explode(sequence(0L, _lanes - 1))")
    left_df, right_df = (
        repartition_for_fan_out(
            lookup_join(df, bucket_counts_df, [key]).withColumn("_lane", salt),
            key,
            "_lane",
        )
        for df, salt in ((left_df, hashed_salt), (right_df, all_salts))
    )
    return left_df.join(right_df, [key, "_lane"]).drop("_lanes", "_lane")


def asof_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    match: str,
    next_match: str | None = None,
) -> DataFrame:
    """Add ``match``: the latest version of the fact's key that arrived at or before the fact.

    Both sides need ``arrived_at``; ties between versions are broken by ``offset_no``. The match is
    a struct of the version's non-key columns, so an older version never fills nulls in a newer one.
    ``next_match``, if given, names a column for the first version that arrived after the fact.

    Facts and versions are sorted into one timeline per key rather than compared pairwise, and a hot
    key's timeline is split across tasks even if all its rows share a timestamp. Both sides are
    evaluated eagerly. All ``facts_df`` columns are materialized and shuffled, so prune them first.
    """
    version_columns_sql = ", ".join(
        name for name in versions_df.columns if name not in keys
    )
    # Facts sort after versions with the same timestamp, in any order, so they can use any bucket.
    num_buckets = _BUCKETS_PER_SHARE * get_skew_split_count(facts_df.sparkSession)
    tiebreaker_sql = (
        f"{_MAX_VERSION_ORDER}L - monotonically_increasing_id() % {num_buckets}"
    )
    timelines_df = facts_df.selectExpr("*", f"{tiebreaker_sql} AS _turn").unionByName(
        versions_df.selectExpr(
            *keys,
            "arrived_at",
            "offset_no AS _turn",
            f"({version_columns_sql}) AS _version",
        ),
        allowMissingColumns=True,
    )
    measures = {match: previous_non_null("_version")}
    if next_match:
        measures[next_match] = next_non_null("_version")

    def match_versions(df: DataFrame, partitioning: BlockPartitioning) -> DataFrame:
        if len(partitioning.parts) > 1:
            df = _drop_intermediate_versions(df, keys)
        matched_df = with_window_measures(
            df, keys, partitioning, ["arrived_at", "_turn"], **measures
        )
        return matched_df.filter("_version IS NULL").select(
            *facts_df.columns, *measures
        )

    return apply_with_skew_handling(timelines_df, keys, match_versions, lane="_turn")


def _drop_intermediate_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first and last version per key and timestamp, as each needs its own bucket."""
    first_and_last_sql = (
        "array_distinct(array(min_by(_version, _turn), max_by(_version, _turn)))"
    )
    versions_df = (
        df.filter("_version IS NOT NULL")
        .groupBy(*keys, "arrived_at")
        .agg(expr(f"explode({first_and_last_sql}) AS _version"))
        .withColumn("_turn", col("_version.offset_no"))
    )
    return df.filter("_version IS NULL").unionByName(
        versions_df, allowMissingColumns=True
    )
