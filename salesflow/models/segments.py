"""Seller segmentation by invoicing patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from salesflow.frames import run_concurrently
from salesflow.records.invoices import current_invoices, read_invoices
from salesflow.scratch import materialize_and_count

_FEATURE_VECTOR_SQL = (
    "array(ln(1 + mean_lines), ln(1 + least(mean_amount, 1e300)), discount_share)"
)


def build_seller_profiles(invoices: DataFrame) -> DataFrame:
    """Return each seller's mean basket size, mean invoice value and share of discounted invoices."""
    return (
        current_invoices(
            invoices, "seller_ssn AS ssn", "line_count", "amount", "discount"
        )
        .filter("ssn IS NOT NULL")
        .groupBy("ssn")
        .agg(
            count("*").alias("invoices"),
            avg("line_count").alias("mean_lines"),
            avg(F.abs("amount")).alias("mean_amount"),
            expr("count_if(discount > 0) / count(*) AS discount_share"),
        )
    )


def seller_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 4,
    min_invoices: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Cluster sellers with at least ``min_invoices`` invoices by their standardised profiles.

    One row per seller, with their mean line count, mean absolute amount, share of discounted
    invoices and ``segment``. k-means can converge to a poor local optimum, so it is run with
    several seeds and the model with the lowest training cost is used.
    """
    profiles = build_seller_profiles(read_invoices(spark, data_dir)).filter(
        f"invoices >= {min_invoices}"
    )
    profiles, num_sellers = materialize_and_count(profiles)
    if num_sellers < 2:
        return profiles.withColumn("segment", lit(0))

    raw_features = profiles.withColumn(
        "point", array_to_vector(expr(_FEATURE_VECTOR_SQL))
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled_features = scaler.fit(raw_features).transform(raw_features)
    estimators = (
        KMeans(k=segments, seed=seed, predictionCol="segment", maxIter=50, tol=1e-3)
        for seed in range(starts)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, scaled_features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(*profiles.columns, "segment")
