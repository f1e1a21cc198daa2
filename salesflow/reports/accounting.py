"""Accounting reports that deduplicate invoices and aggregate each currency separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from salesflow.functions.money import money_sum
from salesflow.functions.text import to_date, to_number
from salesflow.functions.times import utc_day
from salesflow.operators.joins import asof_join, lookup_join
from salesflow.operators.ranking import LOG_ORDER, keep_last, top_n_per_group
from salesflow.records.invoices import (
    current_invoices,
    get_latest_arrival_date,
    read_invoices,
)
from salesflow.records.sellers import read_seller_versions
from salesflow.sources.tables import read_table

_OPEN_STATUSES = ("PENDING", "OVERDUE")
_AGE_BUCKET = """CASE WHEN days_late IS NULL THEN 'undated' WHEN days_late <= 0 THEN 'not_due'
    WHEN days_late <= 30 THEN '1_30' WHEN days_late <= 60 THEN '31_60'
    WHEN days_late <= 90 THEN '61_90' ELSE 'over_90' END"""


def net_city_sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total and paid amounts by city and currency, using each invoice's latest message.

    Unlike the leaderboard, this deduplicates by invoice id and never sums across currencies. The
    location is the seller's as of that message's arrival time. Credit notes are subtracted from the
    totals.
    """
    invoices = current_invoices(
        read_invoices(spark, data_dir),
        "seller_ssn AS ssn",
        "currency",
        "status",
        "amount",
    ).drop("invoice_id", "offset_no")
    sellers = read_seller_versions(spark, data_dir, ("country", "city"))
    return (
        asof_join(invoices, sellers, ["ssn"], "seller")
        .groupBy("seller.country", "seller.city", "currency")
        .agg(
            count("*").alias("invoices"),
            money_sum("amount").alias("total_amount"),
            money_sum("IF(status = 'PAID', amount, 0)").alias("paid_amount"),
        )
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each seller's pending and overdue invoices by age, as of the latest arrival date.

    An invoice's latest message determines whether it is open. Returns one row per seller, currency
    and ``bucket`` of days past due: ``not_due``, ``1_30``, ``31_60``, ``61_90``, ``over_90``, or
    ``undated`` if the due date is missing or invalid.
    """
    due_date_expr = f"{to_date('due_date')} AS due"
    return (
        current_invoices(
            read_invoices(spark, data_dir),
            "seller_ssn",
            "currency",
            "status",
            "amount",
            due_date_expr,
        )
        .filter(col("status").isin(*_OPEN_STATUSES))
        .withColumn(
            "days_late", datediff(get_latest_arrival_date(spark, data_dir), "due")
        )
        .groupBy("seller_ssn", "currency", expr(_AGE_BUCKET).alias("bucket"))
        .agg(
            count("*").alias("invoices"),
            money_sum("amount").alias("open_amount"),
            F.min("due").alias("oldest_due"),
        )
    )


def days_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days to payment and the late payment count per seller and currency.

    The payment date is the arrival date of an invoice's first PAID message. An invoice is included
    only if it had an open status before that message and the message has a valid issue date.
    """
    payment = struct(
        *LOG_ORDER,
        "seller_ssn",
        "currency",
        "amount",
        datediff(utc_day("arrived_at"), expr(to_date("issue_date"))).alias("days"),
        (utc_day("arrived_at") > expr(to_date("due_date"))).alias("after_due"),
    )
    is_open = col("status").isin(*_OPEN_STATUSES)
    return (
        read_invoices(spark, data_dir)
        .groupBy("invoice_id")
        .agg(
            F.min(when(is_open, col("arrived_at"))).alias("open_at"),
            F.min(when(col("status") == "PAID", payment)).alias("payment"),
        )
        .filter("open_at < payment.arrived_at AND payment.days IS NOT NULL")
        .groupBy("payment.seller_ssn", "payment.currency")
        .agg(
            count("*").alias("paid_invoices"),
            money_sum("payment.amount").alias("paid_amount"),
            avg("payment.days").alias("mean_days"),
            count_if("payment.after_due").alias("paid_after_due"),
        )
    )


def seller_reported_vs_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile seller-reported sales against invoiced sales by month and currency.

    Returns one row per ssn, month and currency in either source, with months taken from the sale
    date and issue date respectively. ``difference`` is reported minus invoiced. Sales and invoices
    are deduplicated to their latest message; sales without an id are all kept.
    """
    requests = read_seller_versions(
        spark, data_dir, ("sale_id", "sale_date", "currency", "total_amount")
    ).selectExpr("*", "IF(sale_id IS NULL, offset_no, NULL) AS unnamed_sale")
    reported_sales = keep_last(requests, ["ssn", "sale_id", "unnamed_sale"]).selectExpr(
        "ssn",
        f"trunc({to_date('sale_date')}, 'month') AS month",
        "currency",
        f"{to_number('total_amount')} AS reported",
    )
    invoiced_sales = current_invoices(
        read_invoices(spark, data_dir),
        "seller_ssn AS ssn",
        f"trunc({to_date('issue_date')}, 'month') AS month",
        "currency",
        "amount AS invoiced",
    )
    return (
        reported_sales.unionByName(invoiced_sales, allowMissingColumns=True)
        .filter("ssn IS NOT NULL AND month IS NOT NULL")
        .groupBy("ssn", "month", "currency")
        .agg(
            count("reported").alias("reported_sales"),
            count("invoiced").alias("invoices"),
            money_sum("reported").alias("reported_amount"),
            money_sum("invoiced").alias("invoiced_amount"),
            money_sum("coalesce(reported, -invoiced)").alias("difference"),
        )
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` processed rows per country, with their weights.

    Rows are selected in order of a seeded hash of their id, so the sample is reproducible.
    """
    population = (
        read_table(spark, data_dir, "stored_results")
        .filter("status = 'PROCESSED'")
        .select("id", "invoice_id", "country", "total_amount")
    )
    sample = top_n_per_group(
        population, ["country"], [xxhash64(lit(seed), "id"), "id"], size
    )
    stratum_sizes = population.groupBy("country").agg(count("*").alias("stratum_rows"))
    return lookup_join(sample.drop("position"), stratum_sizes, ["country"]).selectExpr(
        "*", f"stratum_rows / least(stratum_rows, {size}) AS weight"
    )
