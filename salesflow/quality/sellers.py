"""Leaderboard diagnostics: null cities, relocated sellers and seller name collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from salesflow.functions.money import to_cents, from_cents, money_sum
from salesflow.functions.times import utc_month
from salesflow.operators.joins import asof_join, lookup_join
from salesflow.operators.ranking import last_row_struct
from salesflow.records.invoices import read_invoices
from salesflow.records.results import read_results
from salesflow.records.sellers import read_seller_versions
from salesflow.scratch import materialize


def null_city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of records with a null city, by month and reason.

    ``reason`` is ``not_processed``, ``seller_not_found``, ``seller_without_city`` or ``no_lookup``.
    The rows sum to the null group of a city report over the result topic.
    """
    reason = """CASE WHEN NOT status <=> 'PROCESSED' THEN 'not_processed'
        WHEN seller_lookup_status = 'NOT_FOUND' THEN 'seller_not_found'
        WHEN seller_lookup_status = 'FOUND' THEN 'seller_without_city' ELSE 'no_lookup' END"""
    return (
        read_results(spark, data_dir)
        .filter("city IS NULL")
        .groupBy(utc_month("arrived_at").alias("month"), expr(reason).alias("reason"))
        .agg(
            count("*").alias("records"), money_sum("total_amount").alias("total_amount")
        )
    )


def city_sales_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's sales as recorded on arrival with a replay against current seller data.

    Sellers can relocate or register late, so a replay reattributes sales between cities.
    ``difference`` previews each city's gain or loss; the differences sum to 0.
    """
    sellers = materialize(read_seller_versions(spark, data_dir, ("city",)))
    invoices = read_invoices(spark, data_dir).selectExpr(
        "seller_ssn AS ssn", "arrived_at", "amount"
    )
    recorded_sales = (
        asof_join(invoices, sellers, ["ssn"], "seller")
        .groupBy("ssn", "seller.city")
        .agg(F.sum(to_cents("amount")).alias("cents"))
    )
    current_sellers = sellers.groupBy("ssn").agg(
        last_row_struct(["city"]).alias("today")
    )
    return (
        lookup_join(recorded_sales, current_sellers, ["ssn"])
        .selectExpr(
            "stack(2, city, cents, 0D, today.city, 0D, cents) AS (city, recorded, restated)"
        )
        .groupBy("city")
        .agg(
            from_cents("sum(recorded)").alias("recorded_amount"),
            from_cents("sum(restated)").alias("restated_amount"),
            from_cents("sum(restated) - sum(recorded)").alias("difference"),
        )
    )


def namesake_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down salesman report rows that merge several sellers with the same name and country.

    Returns one row per SSN in each such group, with the seller's own ``total_amount``, the
    ``merged_amount`` shown in the report and the number of sellers in the group (``namesakes``).
    """
    seller_totals = materialize(
        read_results(spark, data_dir)
        .filter("salesman IS NOT NULL AND seller_ssn IS NOT NULL")
        .groupBy("salesman", "country", col("seller_ssn").alias("ssn"))
        .agg(
            count("*").alias("records"), F.sum(to_cents("total_amount")).alias("cents")
        )
    )
    name_totals = seller_totals.groupBy("salesman", "country").agg(
        count("*").alias("namesakes"), from_cents("sum(cents)").alias("merged_amount")
    )
    return (
        lookup_join(seller_totals, name_totals, ["salesman", "country"])
        .filter("namesakes > 1")
        .select(
            "salesman",
            "country",
            "ssn",
            "namesakes",
            "records",
            from_cents("cents").alias("total_amount"),
            "merged_amount",
        )
    )
