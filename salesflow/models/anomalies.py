"""Anomaly scores for invoices, relative to each seller's history.

Each feature is scored by its surprisal: roughly the negative log probability of a value at least as
extreme for that seller. Feature scores are comparable and sum to the invoice's total score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    ln,
    pmod,
    size,
    var_pop,
    weekday,
)

from salesflow.functions.times import HOUR, time_bucket, utc_day
from salesflow.operators.joins import balanced_lookup_join
from salesflow.operators.ranking import with_position
from salesflow.records.invoices import read_invoices
from salesflow.scratch import materialize

ANOMALY_FEATURES = ("amount", "line_count", "items", "buyer", "timing")

# Amounts and line counts are compared on a log scale. To handle sellers with little history, the
# variance is smoothed with a prior of this many invoices with a variance of 1.
_PRIOR_INVOICES = 3
_HOURS_PER_SHIFT = 4

# An invoice contributes one value per SKU, plus one for each remaining feature.
VALUES_PER_TASK = 2**19
_HOT_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class _Workload:
    """The number of feature values to score and the number of tasks to distribute them across."""

    values: int
    tasks: int

    @classmethod
    def of(cls, invoices: DataFrame) -> "_Workload":
        num_values = (
            invoices.agg(F.sum(size("skus") + len(ANOMALY_FEATURES) - 1)).first()[0]
            or 0
        )
        parallelism = invoices.sparkSession.sparkContext.defaultParallelism
        return cls(num_values, max(parallelism, -(-num_values // VALUES_PER_TASK)))

    def by_invoice(self, df: DataFrame) -> DataFrame:
        """Repartition so that all rows of an invoice are in the same partition."""
        return df.repartition(self.tasks, "offset_no")

    def look_up(
        self, df: DataFrame, stats: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        """Join ``df`` to its per-key ``stats``, using the counts in ``count_col`` to detect hot keys."""
        is_hot_key = col(count_col) > self.values / (self.tasks * _HOT_KEYS_PER_TASK)
        return balanced_lookup_join(
            df, materialize(stats), keys, is_hot_key, self.tasks
        )


def score_anomalies(invoices: DataFrame) -> DataFrame:
    """Score each invoice on every feature and report the highest-scoring feature as ``reason``.

    Invoices with a null seller are treated as one group.
    """
    time_slot = pmod(
        time_bucket("arrived_at", _HOURS_PER_SHIFT * HOUR), 24 // _HOURS_PER_SHIFT
    )
    timing = concat_ws(":", weekday(utc_day("arrived_at")) >= 5, time_slot)
    features = materialize(
        invoices.withColumn("timing", timing).select(
            "offset_no",
            "invoice_id",
            "seller_ssn",
            "buyer_ssn",
            "amount",
            "skus",
            "timing",
        )
    )
    score_exprs = [
        expr(
            f"round(nvl(avg(surprise) FILTER (WHERE aspect = '{name}'), 0), 4) AS {name}_score"
        )
        for name in ANOMALY_FEATURES
    ]
    workload = _Workload.of(features)
    surprisals = _score_size_anomalies(features, workload).unionByName(
        _score_rarity_anomalies(features, workload)
    )
    score_structs = ", ".join(
        f"({name}_score AS score, '{name}' AS aspect)" for name in ANOMALY_FEATURES
    )
    return (
        workload.by_invoice(
            features.select("offset_no", "invoice_id", "seller_ssn", "amount")
        )
        .join(
            workload.by_invoice(surprisals).groupBy("offset_no").agg(*score_exprs),
            "offset_no",
        )
        .selectExpr(
            "*",
            f"round({' + '.join(f'{name}_score' for name in ANOMALY_FEATURES)}, 4) AS score",
            f"IF(score > 0, greatest({score_structs}).aspect, NULL) AS reason",
        )
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices for review by descending anomaly score.

    One row per invoice, ranked by ``position``. ``score`` sums the anomaly scores for amount, line
    count, items, buyer and timing, relative to the seller's invoices. ``reason`` names the largest
    contributor.
    """
    scores = materialize(score_anomalies(read_invoices(spark, data_dir)))
    return with_position(scores, [desc("score"), "offset_no"])


def _score_size_anomalies(invoices: DataFrame, workload: _Workload) -> DataFrame:
    """Score amount and line count against the seller's other invoices using Student's t density.

    Uses the leave-one-out mean and variance so that an outlier cannot mask itself.
    """
    log_sizes = workload.by_invoice(invoices).selectExpr(
        "offset_no",
        "seller_ssn",
        """stack(2, 'amount', ln(1 + least(abs(amount), 1e300)), 'line_count', ln(1 + size(skus)))
            AS (aspect, size)""",
    )
    seller_stats = log_sizes.groupBy("seller_ssn", "aspect").agg(
        count("*").alias("n"),
        avg("size").alias("mean"),
        var_pop("size").alias("variance"),
    )
    scored = workload.look_up(
        log_sizes, seller_stats, ["seller_ssn", "aspect"], "n"
    ).selectExpr(
        "offset_no",
        "aspect",
        "zeroifnull(try_divide(n * pow(size - mean, 2), n - 1)) AS own_squares",
        f"greatest(n * variance - own_squares, 0) + {_PRIOR_INVOICES} AS other_squares",
        f"(n + {_PRIOR_INVOICES}) / 2 * ln(1 + own_squares / other_squares) AS surprise",
    )
    return scored.select("offset_no", "aspect", "surprise")


def _score_rarity_anomalies(invoices: DataFrame, workload: _Workload) -> DataFrame:
    """Score each SKU, buyer and time slot by the share of the seller's values at least as rare."""
    feature_struct = "named_struct('aspect', '{}', 'value', {})".format
    feature_values = workload.by_invoice(invoices).selectExpr(
        "offset_no",
        "seller_ssn",
        f"""inline(concat(
            array({feature_struct("buyer", "buyer_ssn")}, {feature_struct("timing", "timing")}),
            transform(array_distinct(skus), sku -> {feature_struct("items", "sku")})))""",
    )
    group_keys = ["seller_ssn", "aspect"]
    value_counts = materialize(
        feature_values.groupBy(*group_keys, "value").agg(count("*").alias("times"))
    )
    # n rows have fewer than sqrt(2n) distinct counts, so this window is small for any seller.
    window = Window.partitionBy(*group_keys)
    tail_probability = F.sum("rows").over(window.orderBy("times")) / F.sum("rows").over(
        window
    )
    histogram = value_counts.groupBy(*group_keys, "times").agg(
        F.sum("times").alias("rows")
    )
    histogram = histogram.withColumn("surprise", -ln(tail_probability))
    rarity_scores = workload.look_up(
        value_counts, histogram, [*group_keys, "times"], "rows"
    ).drop("rows")
    return workload.look_up(
        feature_values, rarity_scores, [*group_keys, "value"], "times"
    ).select("offset_no", "aspect", "surprise")
