"""Product recommendations from communities of buyers with similar purchases.

Avoids pairwise buyer comparisons and scoring buyers against the full catalog: every step is a join
or an aggregation that scales linearly with the number of purchases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, lit, unix_micros

from salesflow.functions.times import DAY, MICROS_PER_SECOND
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import top_n_per_group, with_position
from salesflow.records.invoices import read_invoices
from salesflow.scratch import materialize

# Smooth scores by adding this many buyers with no purchases to each community, so that very small
# communities cannot outweigh global popularity.
_PRIOR_BUYERS = 5


def recommend(purchases: DataFrame, top_n: int = 5, iterations: int = 1) -> DataFrame:
    """Return the top unpurchased SKUs for each ``buyer_ssn``, with ``position`` and ``score``.

    ``purchases`` has one row per buyer and SKU with its number of ``lines``, and is read more than
    once. The score is the share of the buyer's community who bought the SKU, or the share of all
    buyers if that is higher. For a buyer who has bought n SKUs, the best new ones are within the
    top n + ``top_n`` of the community and global rankings, so only those rows are joined.
    """
    buyers = detect_buyer_communities(purchases, iterations)
    memberships = buyers.selectExpr(
        "buyer_ssn", "owned", "explode(array(community, NULL)) AS community"
    )
    rankings = _rank_skus_by_community(purchases, buyers, memberships)
    position_ranges = rankings.groupBy("community").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    positions_sql = f"sequence(first, least(last, first + owned + {top_n - 1}))"
    candidate_positions = lookup_join(
        memberships, position_ranges, ["community"]
    ).selectExpr("buyer_ssn", f"explode({positions_sql}) AS position")
    scores = (
        lookup_join(candidate_positions, rankings, ["position"])
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("buyer_ssn", "sku")
        .agg(F.max("score").alias("score"), F.max("lines").alias("lines"))
        .filter("lines IS NULL")
    )
    top_skus = top_n_per_group(scores, ["buyer_ssn"], [desc("score"), "sku"], top_n)
    return top_skus.select("buyer_ssn", "position", "sku", "score")


def detect_buyer_communities(purchases: DataFrame, iterations: int) -> DataFrame:
    """Assign each buyer a ``community`` by label propagation and count their SKUs as ``owned``.

    A buyer's initial label is their highest-weighted SKU: one they buy often and most others do
    not. Each iteration propagates labels from buyers to SKUs, then from SKUs back to buyers.
    """
    buyer_counts = purchases.groupBy("sku").agg(count("*").alias("audience"))
    weight_sql = "lines * (1 - 1 / audience) / ln(1 + audience) AS weight"
    edges = lookup_join(purchases, buyer_counts, ["sku"]).selectExpr(
        "buyer_ssn", "sku", weight_sql
    )
    buyers = _select_top_community(
        edges.selectExpr("*", "sku AS community"), "buyer_ssn"
    )
    for _ in range(iterations):
        skus = _select_top_community(lookup_join(edges, buyers, ["buyer_ssn"]), "sku")
        buyers = _select_top_community(lookup_join(edges, skus, ["sku"]), "buyer_ssn")
    return materialize(buyers.withColumnRenamed("voters", "owned"))


def buyer_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 28
) -> DataFrame:
    """Recommend five new products to each buyer, and flag those they later bought as ``hit``.

    Buyers are grouped into communities by purchase history, and ``score`` approximates the share of
    the buyer's community who bought the SKU. The last ``held_out_days`` days are held out from
    training for evaluation.
    """
    invoices = materialize(
        read_invoices(spark, data_dir).select("buyer_ssn", "skus", "arrived_at")
    )
    latest_micros = invoices.selectExpr("unix_micros(max(arrived_at))").first()[0]
    age_micros = lit(latest_micros) - unix_micros("arrived_at")
    line_items = (
        invoices.filter("buyer_ssn IS NOT NULL")
        .withColumn("held_out", age_micros < held_out_days * DAY * MICROS_PER_SECOND)
        .withColumn("sku", explode("skus"))
    )
    purchases = materialize(
        line_items.groupBy("buyer_ssn", "sku").agg(
            expr("count_if(NOT held_out) AS lines"), expr("any(held_out) AS hit")
        )
    )
    recommendations = recommend(purchases.filter("lines > 0").drop("hit"))
    holdout_purchases = purchases.filter("hit").drop("lines")
    return recommendations.join(
        holdout_purchases, ["buyer_ssn", "sku"], "left"
    ).selectExpr(*recommendations.columns, "hit IS NOT NULL AS hit")


def _select_top_community(edges: DataFrame, key: str) -> DataFrame:
    """Return the community with the highest total weight for each key, and the key's row count."""
    community_weights = edges.groupBy(key, "community").agg(
        F.round(F.sum("weight"), 9).alias("weight"), count("*").alias("voters")
    )
    return community_weights.groupBy(key).agg(
        expr("max((weight, community)).community AS community"),
        F.sum("voters").alias("voters"),
    )


def _rank_skus_by_community(
    purchases: DataFrame, buyers: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Rank SKUs per community and globally (null community), in a single ``position`` sequence."""
    community_sizes = memberships.groupBy("community").agg(count("*").alias("members"))
    buyer_counts = (
        lookup_join(purchases, buyers, ["buyer_ssn"])
        .selectExpr("sku", "explode(array(community, NULL)) AS community")
        .groupBy("community", "sku")
        .count()
    )
    scored = lookup_join(buyer_counts, community_sizes, ["community"]).selectExpr(
        "community", "sku", f"count / (members + {_PRIOR_BUYERS}) AS score"
    )
    return with_position(scored, ["community", desc("score"), "sku"])
