"""Product lookup checks: unmatched SKUs and drift between the lookup state and the catalog."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import last_row_struct
from salesflow.records.invoices import read_invoices
from salesflow.records.products import extract_catalog_versions, read_product_versions
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

_NORMALIZED_SKU = (
    f"translate(trim(sku), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
)


def unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs with lookup misses and their likely cause.

    ``cause`` is LATE if the product arrived after the invoice, MISSPELT if the SKU differs from
    ``suggested_sku`` only in padding or ASCII case, and UNKNOWN otherwise. Returns one row per SKU,
    with miss counts and the first and last miss times.
    """
    published = materialize(
        read_product_versions(spark, data_dir)
        .groupBy("sku")
        .agg(F.min("arrived_at").alias("published_at"))
    )
    lines = (
        read_invoices(spark, data_dir)
        .selectExpr("offset_no", "arrived_at", "explode_outer(skus) AS sku")
        .filter("sku IS NOT NULL")
    )
    misses = (
        lookup_join(lines, published, ["sku"])
        .filter("published_at IS NULL OR published_at > arrived_at")
        .groupBy("sku", "published_at")
        .agg(
            count("*").alias("missed_lines"),
            count_distinct("offset_no").alias("invoices"),
            F.min("arrived_at").alias("first_missed_at"),
            F.max("arrived_at").alias("last_missed_at"),
        )
        .selectExpr("*", f"{_NORMALIZED_SKU} AS spelling")
    )
    suggestions = published.groupBy(expr(f"{_NORMALIZED_SKU} AS spelling")).agg(
        F.min("sku").alias("alike")
    )
    return lookup_join(misses, suggestions, ["spelling"]).selectExpr(
        "sku",
        """CASE WHEN published_at IS NOT NULL THEN 'LATE' WHEN alike IS NOT NULL THEN 'MISSPELT'
            ELSE 'UNKNOWN' END AS cause""",
        "IF(cause = 'MISSPELT', alike, NULL) AS suggested_sku",
        "missed_lines",
        "invoices",
        "first_missed_at",
        "last_missed_at",
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs that differ between the catalog table and the product topic.

    Polling by ID does not capture updates or deletes, so the two drift apart over time. The latest
    version on each side is compared: ``drift`` is ONLY_IN_TABLE, ONLY_IN_TOPIC, or DIFFERENT if the
    name or category (the fields used by lookups) does not match.
    """
    latest = last_row_struct(["name", "category"])
    catalog_versions = extract_catalog_versions(
        read_table(spark, data_dir, "product_rows")
    )
    table_latest = catalog_versions.groupBy("sku").agg(latest.alias("in_table"))
    topic_latest = (
        read_product_versions(spark, data_dir)
        .groupBy("sku")
        .agg(latest.alias("in_topic"))
    )
    return (
        table_latest.join(topic_latest, "sku", "full")
        .filter("NOT in_table <=> in_topic")
        .selectExpr(
            "sku",
            """CASE WHEN in_topic IS NULL THEN 'ONLY_IN_TABLE'
                WHEN in_table IS NULL THEN 'ONLY_IN_TOPIC' ELSE 'DIFFERENT' END AS drift""",
            "in_table.name AS table_name",
            "in_table.category AS table_category",
            "in_topic.name AS topic_name",
            "in_topic.category AS topic_category",
        )
    )
