"""City and salesman leaderboards, and a full export of the result table.

All stored rows are included: errors and unknown sellers are grouped under a null key, invoices are
not deduplicated, and currencies are not converted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr, to_json

from salesflow.functions.money import money_sum
from salesflow.operators.ranking import with_position
from salesflow.scratch import new_scratch_path
from salesflow.sources.tables import read_table

# Maps column names to their field names in exported JSON.
JSON_NAMES = {
    "invoice_id": "invoiceId",
    "total_amount": "totalAmount",
    "processed_at": "processedAt",
}


def rank_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort and number groups by falling ``total_amount``, then by their keys with nulls last."""
    return with_position(totals, [desc("total_amount"), *map(asc_nulls_last, keys)])


def build_leaderboard(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group results by ``keys`` and rank the groups by total sales."""
    totals = results.groupBy(*keys).agg(money_sum("total_amount").alias("total_amount"))
    return rank_totals(totals, keys)


def format_for_export(report: DataFrame) -> DataFrame:
    """Rename columns for JSON export and drop ``position``, which is implied by the row order."""
    return report.drop("position").withColumnsRenamed(JSON_NAMES)


def top_sales_per_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank seller cities by total sales and export the report as JSON Lines.

    Returns one row per city, with ``position`` assigned by descending ``total_amount``. Errors and
    unknown sellers are grouped under a null city, so the totals reconcile with the result table.
    """
    return _export_leaderboard(spark, data_dir, ["city"], output_dir)


def top_salesman_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank (salesman, country) pairs by total sales and export the report as JSON Lines.

    Returns one row per pair, with ``position`` assigned by descending ``total_amount``. Salesmen
    are grouped by name, so those with the same name and country share a row; ``namesake_sellers``
    reports them separately.
    """
    return _export_leaderboard(spark, data_dir, ["salesman", "country"], output_dir)


def results_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every stored row as JSON and return the rows with that JSON in a ``response`` column.

    No filtering, sorting or pagination is applied. Field names are camelCase and nulls are kept.
    """
    results = read_table(spark, data_dir, "stored_results")
    fields = ", ".join(
        f"{name} AS {JSON_NAMES.get(name, name)}" for name in results.columns
    )
    response = to_json(expr(f"struct({fields})"), {"ignoreNullFields": "false"})
    listing = results.withColumn("response", response)
    listing.select("response").write.text(
        output_dir or new_scratch_path(spark, "listing")
    )
    return listing


def _export_leaderboard(
    spark: SparkSession, data_dir: str, keys: Sequence[str], output_dir: str | None
) -> DataFrame:
    report = build_leaderboard(read_table(spark, data_dir, "stored_results"), keys)
    output_path = output_dir or new_scratch_path(spark, "leaderboard")
    format_for_export(report).write.json(output_path, ignoreNullFields=False)
    return report
