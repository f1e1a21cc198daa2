"""Product reports: category sales, best sellers, pricing and market basket analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, desc

from salesflow.functions import variants
from salesflow.functions.money import to_cents, money_sum
from salesflow.functions.text import to_date
from salesflow.functions.times import seconds_between, utc_month
from salesflow.operators.joins import asof_join
from salesflow.operators.pairs import find_frequent_pairs
from salesflow.operators.ranking import LOG_ORDER, keep_last, top_n_per_group
from salesflow.operators.sequences import BlockPartitioning, with_previous_row
from salesflow.operators.timelines import apply_with_skew_handling
from salesflow.records.invoices import (
    IS_LINE,
    SKU,
    current_invoices,
    get_latest_arrival_date,
    read_invoices,
)
from salesflow.records.products import (
    extract_catalog_versions,
    read_list_prices,
    read_product_versions,
)
from salesflow.records.results import read_results
from salesflow.records.sellers import read_seller_versions
from salesflow.scratch import materialize_and_count
from salesflow.sources.tables import read_table

# When many catalog rows share a creation timestamp, they are sorted in buckets of this many ids.
_IDS_PER_BUCKET = 2**12


def category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by arrival month, country, category and currency.

    Includes every line of every invoice message. Products and sellers are joined as of arrival
    time; unmatched lines have a null category or country. ``revenue`` is quantity times unit price,
    before the invoice discount.
    """
    invoices = read_invoices(spark, data_dir).selectExpr(
        "seller_ssn AS ssn", "arrived_at", "currency", "lines"
    )
    sellers = read_seller_versions(spark, data_dir, ("country",))
    lines = asof_join(invoices, sellers, ["ssn"], "seller").selectExpr(
        "arrived_at", "seller.country", "currency", "inline(lines)"
    )
    products = read_product_versions(spark, data_dir).drop("name")
    return (
        asof_join(lines, products, ["sku"], "product")
        .groupBy(
            utc_month("arrived_at").alias("month"),
            "country",
            "product.category",
            "currency",
        )
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            money_sum("quantity * unit_price").alias("revenue"),
        )
    )


def top_products_per_city(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each city's top products by units sold, from the result topic.

    Includes only lines of PROCESSED records with a successful product lookup. Units are net of
    returns. Each city has up to ``limit`` rows, numbered by ``position``, with ties broken by
    ascending sku.
    """
    product_sales = (
        read_results(spark, data_dir)
        .filter("status = 'PROCESSED'")
        .selectExpr("city", "explode(items) AS item")
        .filter(
            f"{variants.text('item', 'product_lookup_status')} = 'FOUND' AND {IS_LINE}"
        )
        .selectExpr(
            "city",
            f"{SKU} AS sku",
            f"{variants.text('item', 'product_name')} AS product_name",
            f"{variants.number('item', 'quantity')} AS quantity",
        )
        .groupBy("city", "sku")
        .agg(
            F.max("product_name").alias("product_name"),
            F.sum("quantity").alias("units"),
            count("*").alias("lines"),
        )
    )
    top_products = top_n_per_group(
        product_sales, ["city"], [desc("units"), "sku"], limit
    )
    return top_products.select(
        "city", "position", "sku", "product_name", "units", "lines"
    )


def invoiced_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's prices on USD invoices with its list price as of arrival time.

    Returns one row per sku, over lines with a positive quantity and price. ``lines_below_list``
    counts lines priced more than half a cent below list. ``shortfall`` is the revenue lost relative
    to list price, net of sales above list.
    """
    lines = (
        read_invoices(spark, data_dir)
        .filter("currency = 'USD'")
        .selectExpr("arrived_at", "inline_outer(lines)")
        .filter("quantity > 0 AND unit_price > 0")
    )
    return (
        asof_join(lines, read_list_prices(spark, data_dir), ["sku"], "listed")
        .filter("listed IS NOT NULL")
        .groupBy("sku")
        .agg(
            count("*").alias("lines"),
            count_if(to_cents("listed.price - unit_price") > 0.5).alias(
                "lines_below_list"
            ),
            money_sum("quantity * unit_price").alias("invoiced_value"),
            money_sum("quantity * listed.price").alias("list_value"),
            money_sum("quantity * (listed.price - unit_price)").alias("shortfall"),
        )
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalog price change, with its size and how long the old price was in effect.

    Returns one row per catalog row that changes the price of its sku. ``change_ratio`` is relative
    to the old price, and null if the old price was 0.
    """
    versions = extract_catalog_versions(
        read_table(spark, data_dir, "product_rows")
    ).select("sku", "id", "arrived_at", "created_at", "price_usd")

    def detect_price_changes(df: DataFrame, block: BlockPartitioning) -> DataFrame:
        """Keep rows that set a new price and attach the preceding such row as ``previous``."""
        with_previous = partial(
            with_previous_row, keys=["sku"], block=block, order=["arrived_at", "id"]
        )
        changes = with_previous(df).filter("NOT price_usd <=> previous.price_usd")
        return with_previous(changes.drop("previous"))

    return (
        apply_with_skew_handling(
            versions, ["sku"], detect_price_changes, lane=f"id DIV {_IDS_PER_BUCKET}"
        )
        .filter("previous IS NOT NULL")
        .withColumn(
            "held_seconds", seconds_between("previous.arrived_at", "arrived_at")
        )
        .selectExpr(
            "id",
            "sku",
            "created_at AS changed_at",
            "previous.price_usd AS old_price",
            "price_usd AS new_price",
            "try_divide(double(new_price - old_price), double(old_price)) AS change_ratio",
            "held_seconds",
        )
    )


def product_stock_cover(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate days of stock cover per product to identify what needs reordering.

    Returns one row per catalog sku, with its latest stock level. ``units_sold`` is net of credit
    notes and covers deduplicated invoices issued in the ``days`` days ending on the latest arrival
    date. ``days_of_cover`` is null unless ``units_sold`` is positive.
    """
    issue_date_expr = f"{to_date('issue_date')} AS issued"
    units_sold = (
        current_invoices(read_invoices(spark, data_dir), issue_date_expr, "lines")
        .filter(
            datediff(get_latest_arrival_date(spark, data_dir), "issued").between(
                0, days - 1
            )
        )
        .selectExpr("inline(lines)")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("units"))
    )
    versions = extract_catalog_versions(read_table(spark, data_dir, "product_rows"))
    catalog = keep_last(
        versions.select("sku", *LOG_ORDER, "name", "category", "stock"), ["sku"]
    )
    return catalog.join(units_sold, "sku", "left").selectExpr(
        "sku",
        "name",
        "category",
        "stock",
        "zeroifnull(units) AS units_sold",
        f"IF(units > 0, greatest(stock, 0) / units * {days}, NULL) AS days_of_cover",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` invoices, with their lift.

    These pairs are candidates for bundles. A basket is the set of skus in an invoice's latest
    message. ``lift`` is the ratio of the co-occurrence count (``together``) to the count expected
    if the products were independent. Counts are exact regardless of basket size.
    """
    invoices = current_invoices(
        read_invoices(spark, data_dir), "array_distinct(skus) AS items"
    )
    baskets, basket_count = materialize_and_count(
        invoices.filter("size(items) > 0").selectExpr("offset_no AS basket", "items")
    )
    return find_frequent_pairs(baskets, min_baskets).selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "together",
        "baskets_a",
        "baskets_b",
        f"double(together) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )
