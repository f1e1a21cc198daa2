"""Exact frequent item pair counts, without enumerating every pair in every basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, explode_outer, sort_array

from salesflow.frames import repartition_for_fan_out
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import top_n_per_group
from salesflow.scratch import materialize

# Number of a basket's items that one task pairs with all subsequent items.
_ITEMS_PER_CHUNK = 64


def find_frequent_pairs(baskets_df: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``baskets_df`` has a unique ``basket`` and its distinct ``items``; it is read more than once.
    The result counts the baskets containing both items (``together``) and each item (``baskets_a``,
    ``baskets_b``).

    Uses prefix filtering. Each item's ``min_support - 1`` largest baskets are deferred. The
    smallest basket containing a frequent pair cannot be among those, so generating candidates from
    the rest finds every such pair while skipping most huge baskets, whose pair count is quadratic.
    The few deferred baskets are then checked for the candidate pairs only.
    """
    basket_items_df = baskets_df.selectExpr(
        "explode(items) AS item", "(size(items) AS size, basket) AS basket"
    )
    frequent_items_df = materialize(_find_frequent_items(basket_items_df, min_support))
    pruned_baskets_df = (
        lookup_join(
            basket_items_df, frequent_items_df.select("item", "largest_kept"), ["item"]
        )
        .filter("basket <= largest_kept")
        .groupBy("basket.basket")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    candidates_df = (
        generate_item_pairs(pruned_baskets_df).groupBy("item_a", "item_b").count()
    )
    for side in "ab":
        item_stats_df = frequent_items_df.toDF(
            *(f"{name}_{side}" for name in frequent_items_df.columns)
        )
        candidates_df = lookup_join(candidates_df, item_stats_df, [f"item_{side}"])
    return _add_deferred_basket_counts(candidates_df, basket_items_df, min_support)


def generate_item_pairs(baskets_df: DataFrame) -> DataFrame:
    """Generate all pairs of each basket's sorted ``items``, splitting large baskets across tasks."""
    chunks_df = baskets_df.selectExpr(
        "*", f"explode(sequence(1, size(items), {_ITEMS_PER_CHUNK})) AS strip"
    )
    return (
        repartition_for_fan_out(chunks_df, "basket", "strip")
        .selectExpr(
            "*",
            f"posexplode(slice(items, strip, {_ITEMS_PER_CHUNK})) AS (place, item_a)",
        )
        .selectExpr(
            "item_a", "explode(slice(items, strip + place + 1, size(items))) AS item_b"
        )
    )


def _find_frequent_items(basket_items_df: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent item's basket count, deferred baskets and largest retained basket."""
    largest_baskets_df = (
        top_n_per_group(basket_items_df, ["item"], [desc("basket")], min_support)
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("largest"))
    )
    item_counts_df = (
        basket_items_df.groupBy("item").count().filter(f"count >= {min_support}")
    )
    return item_counts_df.join(largest_baskets_df, "item").selectExpr(
        "item",
        "count AS baskets",
        "largest[0] AS largest_kept",
        f"slice(largest, 2, {min_support}) AS set_aside",
    )


def _add_deferred_basket_counts(
    candidates_df: DataFrame, basket_items_df: DataFrame, min_support: int
) -> DataFrame:
    """Add deferred baskets to the candidate counts and keep the pairs that reach ``min_support``.

    A basket deferred for both items contains both. A basket deferred for only one item needs a
    lookup, unless it is so large that it would have been deferred for the other item too.
    """
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes_df = (
        candidates_df.selectExpr(
            *pair_columns,
            "count + size(array_intersect(set_aside_a.basket, set_aside_b.basket)) AS certain",
            """concat(filter(set_aside_a, basket -> basket <= largest_kept_b),
                filter(set_aside_b, basket -> basket <= largest_kept_a)).basket AS possible""",
            "IF(largest_kept_a < largest_kept_b, item_b, item_a) AS item",
        )
        .filter(f"certain + size(possible) >= {min_support}")
        .withColumn("basket", explode_outer("possible"))
    )
    membership_df = basket_items_df.selectExpr("item", "basket.basket", "true AS held")
    return (
        lookup_join(probes_df, membership_df, ["item", "basket"])
        .groupBy(*pair_columns)
        .agg((F.max("certain") + count("held")).alias("together"))
        .filter(f"together >= {min_support}")
    )
