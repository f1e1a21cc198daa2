"""Sales converted to USD using quoted exchange rates or rates implied by the invoices.

Catalog prices are in USD and invoice prices are in the invoice currency, so their median ratio
estimates the exchange rate that sellers use, even without a quote feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr, lead, least

from salesflow.functions.money import to_cents, from_cents
from salesflow.functions.times import utc_day, utc_month
from salesflow.operators.joins import asof_join, lookup_join
from salesflow.operators.medians import compute_medians
from salesflow.operators.ranking import LOG_ORDER, keep_last
from salesflow.records.invoices import current_invoices, read_invoices
from salesflow.records.products import read_list_prices
from salesflow.records.sellers import read_seller_versions
from salesflow.reports.leaderboards import rank_totals
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

CATALOG_CURRENCY = "USD"

_CURRENCY_CODE = "nullif(upper(trim(currency)), '') AS currency"
# Rates are sorted in logarithmic buckets, each 0.01% wide.
_RATE_BUCKET = "floor(ln(per_usd) * 1e4)"


def exchange_rates(invoices: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Estimate ``per_usd`` by month and currency as the median ratio of unit to list price."""
    lines = invoices.selectExpr("arrived_at", _CURRENCY_CODE, "inline_outer(lines)")
    priced_lines = lines.filter("currency IS NOT NULL AND unit_price > 0").drop(
        "quantity"
    )
    price_ratios = (
        asof_join(priced_lines, list_prices, ["sku"], "listed")
        .filter("listed.price > 0")
        .withColumn("month", utc_month("arrived_at"))
        .selectExpr("month", "currency", "unit_price / listed.price AS per_usd")
    )
    rates = compute_medians(
        price_ratios, ["month", "currency"], "per_usd", expr(_RATE_BUCKET)
    )
    return rates.withColumnRenamed("rows", "lines")


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each currency's monthly USD exchange rate from invoice and catalog prices.

    ``per_usd`` is the exact median over the month's ``lines``, which makes it robust to discounts
    and pricing errors. Currency codes are trimmed and uppercased.
    """
    return exchange_rates(
        read_invoices(spark, data_dir), read_list_prices(spark, data_dir)
    )


def city_sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by sales converted to USD, unlike the leaderboard, which sums mixed currencies.

    Each invoice's latest message is converted at the implied rate for its arrival month. Invoices
    with no rate for their currency and month are counted as ``unconverted`` and excluded from
    ``total_amount``.
    """
    invoices = materialize(
        read_invoices(spark, data_dir).select(
            "invoice_id", *LOG_ORDER, "seller_ssn", "currency", "amount", "lines"
        )
    )
    rates = exchange_rates(invoices, read_list_prices(spark, data_dir))
    sellers = read_seller_versions(spark, data_dir, ("country", "city"))
    return _rank_cities_in_usd(invoices, sellers, rates, month=utc_month("arrived_at"))


def daily_exchange_rates(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Build one USD exchange rate per currency and calendar day from the quote feed.

    Keeps the last published positive quote for each day, so corrections supersede earlier quotes.
    Days without a quote, such as holidays, are forward-filled from the last ``quoted_on`` date for
    up to ``max_age_days``; days beyond that have no row. Currency codes are trimmed and uppercased,
    and quotes for USD itself are ignored.
    """
    quotes = (
        read_table(spark, data_dir, "exchange_rates")
        .filter("units_per_usd > 0 AND rate_date IS NOT NULL")
        .selectExpr(
            _CURRENCY_CODE, "rate_date AS quoted_on", "quote_id", "units_per_usd"
        )
        .filter(f"currency != '{CATALOG_CURRENCY}'")
    )
    next_quote_date = lead("quoted_on").over(
        Window.partitionBy("currency").orderBy("quoted_on")
    )
    return (
        keep_last(quotes, ["currency", "quoted_on"], ["quote_id", "units_per_usd"])
        .withColumn(
            "until", least(next_quote_date - 1, date_add("quoted_on", max_age_days))
        )
        .selectExpr(
            "currency",
            "explode(sequence(quoted_on, until)) AS day",
            "double(units_per_usd) AS per_usd",
            "quoted_on",
        )
    )


def city_sales_at_quoted_rates(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Rank cities by sales converted to USD at daily quoted rates.

    Each invoice's latest message is converted at the ``daily_exchange_rates`` rate for its arrival
    date. Invoices without a rate are counted as ``unconverted`` and excluded from
    ``total_amount``.
    """
    return _rank_cities_in_usd(
        read_invoices(spark, data_dir),
        read_seller_versions(spark, data_dir, ("country", "city")),
        daily_exchange_rates(spark, data_dir, max_age_days),
        day=utc_day("arrived_at"),
    )


def _rank_cities_in_usd(
    invoices: DataFrame, sellers: DataFrame, rates: DataFrame, **period_columns: Column
) -> DataFrame:
    latest_invoices = current_invoices(
        invoices, "seller_ssn AS ssn", _CURRENCY_CODE, "amount"
    )
    local_currency_totals = (
        asof_join(
            latest_invoices.drop("invoice_id", "offset_no"), sellers, ["ssn"], "seller"
        )
        .withColumns(period_columns)
        .groupBy("seller.country", "seller.city", *period_columns, "currency")
        .agg(count("*").alias("invoices"), F.sum(to_cents("amount")).alias("cents"))
    )
    usd_totals = (
        lookup_join(local_currency_totals, rates, [*period_columns, "currency"])
        .withColumn("per_usd", expr(f"IF(currency = '{CATALOG_CURRENCY}', 1, per_usd)"))
        .groupBy("country", "city")
        .agg(
            F.sum("invoices").alias("invoices"),
            expr("sum(IF(per_usd IS NULL, invoices, 0)) AS unconverted"),
            from_cents("zeroifnull(sum(try_divide(cents, per_usd)))").alias(
                "total_amount"
            ),
        )
    )
    return rank_totals(usd_totals, ["country", "city"])
