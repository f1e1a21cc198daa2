"""Breakdowns of the result table: top salesmen, rollups, trends and rank changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    trunc,
    when,
)

from salesflow.functions.money import to_cents, from_cents, money_sum
from salesflow.functions.times import epoch_millis_to_date
from salesflow.operators.joins import lookup_join
from salesflow.operators.sequences import with_window_measures, sum_before
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

_HAS_SALESMAN_AND_COUNTRY = "salesman IS NOT NULL AND country IS NOT NULL"

# Bucket width for ranking amounts. At cent precision, a bucket has at most 100 * width distinct
# amounts.
_RANK_BUCKET_SIZE = 1000


def best_salesman_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top salesman, including ties, with their share of its sales.

    Rows with a null salesman or country are excluded from all totals, including ``country_amount``.
    ``share`` is null when ``country_amount`` is 0.
    """
    salesman_totals = materialize(
        read_table(spark, data_dir, "stored_results")
        .filter(_HAS_SALESMAN_AND_COUNTRY)
        .groupBy("country", "salesman")
        .agg(
            F.sum(to_cents("total_amount")).alias("cents"), count("*").alias("invoices")
        )
        .withColumn("total_amount", from_cents("cents"))
    )
    country_stats = salesman_totals.groupBy("country").agg(
        F.max("total_amount").alias("total_amount"),
        from_cents("sum(cents)").alias("country_amount"),
    )
    return salesman_totals.join(country_stats, ["country", "total_amount"]).selectExpr(
        "country",
        "salesman",
        "total_amount",
        "invoices",
        "country_amount",
        "try_divide(total_amount, country_amount) AS share",
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, city and salesman, with subtotals and a grand total.

    The output covers every drill-down level. ``level`` distinguishes subtotals from groups with a
    null country, city or salesman. ``records`` counts rows and ``invoices`` distinct invoice ids.
    """
    results = read_table(spark, data_dir, "stored_results").withColumn(
        "stored", lit(True)
    )
    # A rollup of empty input has no grand total. This row forces one without affecting aggregates.
    placeholder = spark.sql("SELECT false AS stored")
    level_expr = """CASE grouping_id() WHEN 0 THEN 'salesman' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
        ELSE 'all' END"""
    return (
        results.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "city", "salesman")
        .agg(
            expr(level_expr).alias("level"),
            count_if("stored").alias("records"),
            count_distinct("invoice_id").alias("invoices"),
            money_sum("total_amount").alias("total_amount"),
        )
        .filter("records > 0 OR level = 'all'")
        .select(
            "level",
            "country",
            "city",
            "salesman",
            "records",
            "invoices",
            "total_amount",
        )
    )


def aggregate_daily_city_sales(results: DataFrame) -> DataFrame:
    """Aggregate ``records`` and ``cents`` by city and day for rows with ``processed_at`` > 0."""
    return (
        results.filter("processed_at > 0")
        .groupBy("city", epoch_millis_to_date("processed_at").alias("day"))
        .agg(
            count("*").alias("records"), F.sum(to_cents("total_amount")).alias("cents")
        )
    )


def city_sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per city, with rolling seven-day and cumulative totals.

    Dates come from ``processed_at``. Missing days in a city's date range are zero-filled so charts
    have no gaps. Windows run over daily aggregates, so each partition has only one row per day.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    gap_filled_sales = (
        aggregate_daily_city_sales(read_table(spark, data_dir, "stored_results"))
        .withColumn(
            "until", coalesce(date_sub(lead("day").over(city_window), 1), "day")
        )
        .selectExpr(
            "city", "records", "cents", "posexplode(sequence(day, until)) AS (gap, day)"
        )
        .selectExpr(
            "city",
            "day",
            "IF(gap = 0, records, 0) AS records",
            "IF(gap = 0, cents, 0) AS cents",
        )
    )
    window_totals = {
        "week_cents": F.sum("cents").over(city_window.rowsBetween(-6, 0)),
        "running_cents": F.sum("cents").over(city_window),
    }
    return gap_filled_sales.withColumns(window_totals).select(
        "city",
        "day",
        "records",
        from_cents("cents").alias("day_amount"),
        from_cents("week_cents").alias("week_amount"),
        from_cents("running_cents").alias("running_amount"),
    )


def salesman_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salesmen within each country and month, with the month-over-month rank change.

    Ties share a rank. The rank is one plus the number of salesmen with a higher total, counted per
    amount bucket so that no single task has to sort an entire country.
    """
    monthly_totals = (
        read_table(spark, data_dir, "stored_results")
        .filter(f"{_HAS_SALESMAN_AND_COUNTRY} AND processed_at > 0")
        .groupBy(
            "country",
            trunc(epoch_millis_to_date("processed_at"), "month").alias("month"),
            "salesman",
        )
        .agg(money_sum("total_amount").alias("total_amount"))
    )
    rank_keys = ["country", "month", "total_amount"]
    amount_counts = (
        monthly_totals.groupBy(*rank_keys)
        .count()
        .selectExpr("*", "-total_amount AS falling")
    )
    bucket = expr(f"floor(nanvl(falling, double('inf')) / {_RANK_BUCKET_SIZE})")
    preceding_counts = with_window_measures(
        amount_counts,
        ["country", "month"],
        bucket,
        ["falling"],
        ahead=sum_before("count"),
    )
    ranked = lookup_join(
        monthly_totals,
        preceding_counts.selectExpr(*rank_keys, "ahead + 1 AS sales_rank"),
        rank_keys,
    )

    salesman_window = Window.partitionBy("country", "salesman").orderBy("month")
    sold_last_month = lag("month").over(salesman_window) == add_months("month", -1)
    previous_rank = when(sold_last_month, lag("sales_rank").over(salesman_window))
    return ranked.withColumn("previous_rank", previous_rank).selectExpr(
        "*", "previous_rank - sales_rank AS places_gained"
    )
