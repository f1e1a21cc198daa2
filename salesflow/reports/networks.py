"""Graph reports on the trading relationships between sellers and buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from salesflow.functions.money import money_sum
from salesflow.operators.components import connected_components
from salesflow.operators.cycles import find_short_cycles
from salesflow.operators.joins import lookup_join
from salesflow.records.invoices import current_invoices, read_invoices
from salesflow.scratch import materialize

_HAS_SELLER_AND_BUYER = "names_seller AND names_buyer"


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers and buyers into connected components of the invoice graph.

    Returns one row per party, with its ``role`` and the size of its component. Each component is
    identified by its smallest ssn. Small, isolated components are candidates for an audit.
    """
    edges = materialize(
        read_invoices(spark, data_dir)
        .filter(_HAS_SELLER_AND_BUYER)
        .selectExpr("seller_ssn AS source", "buyer_ssn AS target")
        .distinct()
    )
    role_expr = "CASE WHEN every(sells) THEN 'seller' WHEN any(sells) THEN 'both' ELSE 'buyer' END"
    roles = (
        edges.selectExpr("stack(2, source, true, target, false) AS (node, sells)")
        .groupBy("node")
        .agg(expr(role_expr).alias("role"))
    )
    parties = materialize(roles.join(connected_components(edges), "node"))
    component_stats = parties.groupBy("component").agg(
        F.min("node").alias("group_ssn"), count("*").alias("group_size")
    )
    return lookup_join(parties, component_stats, ["component"]).selectExpr(
        "node AS ssn", "role", "group_ssn", "group_size"
    )


def circular_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect invoicing cycles of two or three parties and the amount circulated in each.

    Such cycles inflate leaderboard totals without real sales. ``party_a`` has the smallest ssn and
    invoices ``party_b``, who invoices ``party_c``, or ``party_a`` if ``party_c`` is null. Invoices
    are deduplicated and credit notes are excluded. ``circled_amount`` is the minimum edge weight
    (total invoiced from one party to the next) in the cycle.
    """
    invoices = current_invoices(
        read_invoices(spark, data_dir),
        "seller_ssn AS source",
        "buyer_ssn AS target",
        "amount",
        f"{_HAS_SELLER_AND_BUYER} AS names_both",
    )
    weighted_edges = (
        invoices.filter("names_both AND amount > 0 AND source != target")
        .groupBy("source", "target")
        .agg(money_sum("amount").alias("weight"))
    )
    return find_short_cycles(materialize(weighted_edges)).toDF(
        "party_a", "party_b", "party_c", "circled_amount"
    )
