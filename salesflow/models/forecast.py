"""Daily sales forecasts per city."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, nanvl, posexplode

from salesflow.frames import empty_frame
from salesflow.functions.money import money_sum
from salesflow.functions.times import DAY
from salesflow.sources.tables import read_table

HALF_LIFE_DAYS = 42

# Ridge penalties shrink the fit towards a flat line, like one extra average day per weekday and two
# extra weeks with zero slope. This stabilises short histories and has little effect on long ones.
_SEASONALITY_RIDGE = 1.0
_SLOPE_RIDGE = 14**3 / 12

# Sale amounts are clipped at this many standard deviations above the mean, on a log scale.
_OUTLIER_DEVIATIONS = 3
_BACKTEST_SCHEMA = """city STRING, day DATE, actual_amount DOUBLE, baseline_amount DOUBLE,
    forecast_amount DOUBLE"""


def forecast_sales(
    sales: DataFrame, first_day: int, last_day: int, horizon: int
) -> DataFrame:
    """Return each city's ``forecast_amount`` for the ``horizon`` days after ``last_day``.

    ``sales`` has ``city``, ``total_amount`` and ``day_no`` (days since the epoch). Most cities have
    too little data to fit individually, so all share a global weekly seasonality and trend. Each
    city scales that curve by its recency-weighted share of sales, with outliers clipped.
    """
    log_amount_sql = "ln(1 + abs(total_amount))"
    finite_sales = sales.filter("abs(total_amount) < double('inf')")
    cap_df = finite_sales.selectExpr(
        f"exp(avg({log_amount_sql}) + {_OUTLIER_DEVIATIONS} * stddev_pop({log_amount_sql}))"
    )
    cap = cap_df.first()[0] or 0.0
    clipped_amount = least(
        greatest(nanvl("total_amount", lit(0.0)), lit(-cap)), lit(cap)
    )

    abs_amount = F.abs(clipped_amount)
    by_weekday = (
        sales.withColumn("age", last_day - col("day_no"))
        .groupBy(col("age") % 7)
        .agg(F.sum(abs_amount), F.sum(abs_amount * col("age")))
    )
    weekday_sums = np.zeros((7, 2))
    for weekday, *moments in by_weekday.collect():
        weekday_sums[weekday] = moments
    weighted_fit_sum, global_forecast = _fit_global_seasonal_trend(
        weekday_sums, last_day - first_day + 1, horizon
    )

    recency_weight = expr(f"pow(0.5, ({last_day} - day_no) / {HALF_LIFE_DAYS})")
    return (
        sales.groupBy("city")
        .agg(
            (F.sum(clipped_amount * recency_weight) / float(weighted_fit_sum)).alias(
                "share"
            )
        )
        .select("*", posexplode(lit(global_forecast.tolist())).alias("ahead", "curve"))
        .selectExpr(
            "city",
            f"{last_day + 1}L + ahead AS day_no",
            "share * curve AS forecast_amount",
        )
    )


def city_sales_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Backtest the sales forecast on the last ``horizon`` days against actuals and a mean baseline.

    One row per city and held-out day. ``forecast_amount`` uses the weekly seasonality and trend
    shared by all cities. It adds value to the extent that it is closer to ``actual_amount`` than
    ``baseline_amount``, the city's daily mean, is.
    """
    sales = (
        read_table(spark, data_dir, "stored_results")
        .filter("city IS NOT NULL AND processed_at > 0")
        .selectExpr("city", f"processed_at DIV {DAY * 1000} AS day_no", "total_amount")
    )
    first_day, last_day = sales.selectExpr(
        "min(day_no)", f"max(day_no) - {horizon}"
    ).first()
    if first_day is None or last_day < first_day:
        return empty_frame(spark, _BACKTEST_SCHEMA)

    training = sales.filter(f"day_no <= {last_day}")
    holdout = sales.filter(f"day_no > {last_day}")
    total_amount = money_sum("total_amount")
    baselines = training.groupBy("city").agg(
        (total_amount / (last_day - first_day + 1)).alias("baseline_amount")
    )
    actuals = holdout.groupBy("city", "day_no").agg(total_amount.alias("actual_amount"))
    return (
        forecast_sales(training, first_day, last_day, horizon)
        .join(baselines, "city")
        .join(actuals, ["city", "day_no"], "left")
        .selectExpr(
            "city",
            "date_from_unix_date(try_cast(day_no AS INT)) AS day",
            "zeroifnull(actual_amount) AS actual_amount",
            "baseline_amount",
            "forecast_amount",
        )
    )


def _fit_global_seasonal_trend(
    weekday_sums: np.ndarray, num_days: int, horizon: int
) -> tuple[float, np.ndarray]:
    """Fit a linear trend with multiplicative weekday seasonality to the daily totals.

    ``num_days`` includes days with no sales. Age is the number of days before the last day. Row
    ``age % 7`` of ``weekday_sums`` holds that weekday's sum of sales and sum of sales times age.
    Returns the recency-weighted sum of the fitted values, and the forecast for ``horizon`` days.
    """
    min_age = np.arange(7)
    day_counts = np.ceil((num_days - min_age) / 7)
    mean_age = min_age + 3.5 * (day_counts - 1)
    mean_squared_age = mean_age**2 + 49 * (day_counts**2 - 1) / 12
    scaled_sums = weekday_sums * num_days / (weekday_sums[:, 0].sum() or 1.0)
    seasonality = (scaled_sums[:, 0] + _SEASONALITY_RIDGE) / (
        day_counts + _SEASONALITY_RIDGE
    )
    weights = day_counts * seasonality**2
    normal_matrix = [
        [weights.sum(), weights @ mean_age],
        [weights @ mean_age, weights @ mean_squared_age],
    ]
    level, slope = np.linalg.solve(
        normal_matrix + np.diag([0, _SLOPE_RIDGE]), seasonality @ scaled_sums
    )

    def predict(ages: np.ndarray) -> np.ndarray:
        return np.maximum(seasonality[ages % 7] * (level + slope * ages), 1e-3)

    # Weights beyond 64 half-lives are too small to affect a double-precision sum.
    ages = np.arange(min(num_days, 64 * HALF_LIFE_DAYS))
    return predict(ages) @ 0.5 ** (ages / HALF_LIFE_DAYS), predict(
        -1 - np.arange(horizon)
    )
