"""Monthly receivables roll-forward and buyer cohort retention reports.

Both aggregate to one row per key and month before applying window functions, so partition size is
bounded by the number of months, regardless of the message count per invoice, seller or buyer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    first,
    lag,
    row_number,
    struct,
    when,
    zeroifnull,
)

from salesflow.functions.money import to_cents, from_cents
from salesflow.functions.text import is_not_blank
from salesflow.functions.times import utc_month
from salesflow.records.invoices import read_invoices
from salesflow.scratch import materialize

_ACCOUNT_KEYS = ["seller_ssn", "currency"]
_MOVEMENT_COLUMNS = ["billed", "collected", "change"]


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each seller's receivables forward from opening to closing balance for each month.

    Returns one row per seller, currency and month, from the account's first month to the last month
    in the data. An invoice is ``billed`` on its first message and ``collected`` on its first PAID
    message. It is outstanding at month end if its latest status is PENDING or OVERDUE. ``adjusted``
    is the remaining balance change, such as corrections and cancellations. All messages of an
    invoice are attributed to the seller and currency of its latest message.
    """
    latest_state_expr = (
        "max((arrived_at, offset_no, owed, seller_ssn, currency)) AS last"
    )
    invoice_months = (
        read_invoices(spark, data_dir)
        .withColumn("cents", to_cents("amount"))
        .withColumn("owed", expr("IF(status IN ('PENDING', 'OVERDUE'), cents, 0)"))
        .groupBy("invoice_id", utc_month("arrived_at").alias("month"))
        .agg(
            _first_matching_value("cents", "true"),
            _first_matching_value("cents", "status = 'PAID'", "paid"),
            expr(latest_state_expr),
        )
    )
    invoice_window = Window.partitionBy("invoice_id").orderBy("month")
    final_state = F.max("last").over(Window.partitionBy("invoice_id"))
    movements = invoice_months.select(
        *(final_state[name].alias(name) for name in _ACCOUNT_KEYS),
        "month",
        when(row_number().over(invoice_window) == 1, col("cents")).alias("billed"),
        when(count("paid").over(invoice_window) == 1, col("paid")).alias("collected"),
        (col("last.owed") - lag("last.owed", 1, 0).over(invoice_window)).alias(
            "change"
        ),
    )
    monthly_totals = materialize(_sum_monthly_movements(movements))
    month_spine = _explode_months(
        monthly_totals.groupBy(*_ACCOUNT_KEYS).agg(F.min("month").alias("month")),
        monthly_totals,
    )
    balance = F.sum("change").over(Window.partitionBy(*_ACCOUNT_KEYS).orderBy("month"))
    gap_filled_totals = _sum_monthly_movements(
        monthly_totals.unionByName(month_spine, allowMissingColumns=True)
    )
    return gap_filled_totals.withColumn("balance", balance).select(
        *_ACCOUNT_KEYS,
        "month",
        from_cents("balance - change").alias("opening"),
        from_cents("billed").alias("billed"),
        from_cents("collected").alias("collected"),
        from_cents("change - billed + collected").alias("adjusted"),
        from_cents("balance").alias("closing"),
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase.

    A purchase is an invoice's first message, provided it has a buyer ssn and a positive amount.
    Returns one row per cohort and month, up to the last month with any purchase. Each row counts
    active buyers, ``lapsed`` buyers (active in the previous month but not this one) and
    ``returned`` buyers (active again after a gap). ``retention`` is the active share of the cohort.
    """
    purchases = (
        read_invoices(spark, data_dir)
        .withColumn(
            "sale",
            struct("buyer_ssn", "amount", utc_month("arrived_at").alias("month")),
        )
        .groupBy("invoice_id")
        .agg(_first_matching_value("sale", "true"))
        .select("sale.*")
        .filter(f"amount > 0 AND {is_not_blank('buyer_ssn')}")
    )
    was_active_last_month = "array_contains(months, add_months(month, -1))"
    cohort_activity = materialize(
        purchases.groupBy("buyer_ssn")
        .agg(collect_set("month").alias("months"))
        .selectExpr(
            "months", "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active"),
            expr(f"count_if({was_active_last_month}) AS stayed"),
        )
    )
    cohorts = cohort_activity.filter("month = cohort_month").select(
        "cohort_month", "month"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        _explode_months(cohorts, cohort_activity)
        .join(cohort_activity, ["cohort_month", "month"], "left")
        .fillna(0)
        .withColumn("cohort_buyers", first("active").over(cohort_window))
        .withColumn("active_before", lag("active", 1, 0).over(cohort_window))
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_since",
            "cohort_buyers",
            "active AS active_buyers",
            "active_before - stayed AS lapsed_buyers",
            "IF(month = cohort_month, 0, active - stayed) AS returned_buyers",
            "active / cohort_buyers AS retention",
        )
    )


def _first_matching_value(
    column: str, condition: str, alias: str | None = None
) -> Column:
    """Build an aggregate that takes ``column`` from the earliest message matching ``condition``."""
    struct_expr = f"IF({condition}, (arrived_at, offset_no, {column}), NULL)"
    return expr(f"min({struct_expr}).{column}").alias(alias or column)


def _sum_monthly_movements(movements: DataFrame) -> DataFrame:
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _MOVEMENT_COLUMNS)
    return movements.groupBy(*_ACCOUNT_KEYS, "month").agg(*sums)


def _explode_months(start_months: DataFrame, all_months: DataFrame) -> DataFrame:
    """Explode each row into one per month, from its ``month`` to the latest in ``all_months``."""
    month_ranges = start_months.withColumn(
        "end", all_months.agg(F.max("month")).scalar()
    )
    months = expr("explode(sequence(month, end, INTERVAL 1 MONTH))")
    return month_ranges.withColumn("month", months).drop("end")
