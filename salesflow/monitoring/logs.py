"""Queries over the container logs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from salesflow.functions.times import seconds_between
from salesflow.sources.tables import read_table

CONTAINER_LABELS = {"job": "docker"}

_INVOICE_STEP_PATTERN = r"r'(enriched|stored) invoice=([A-Za-z0-9-]+)\z'"


def select_logs(
    logs: DataFrame,
    labels: Mapping[str, str],
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the log lines that match all ``labels`` in the time range [``since``, ``until``)."""
    for name, value in labels.items():
        logs = logs.filter(col("labels")[name] == value)
    if since is not None:
        logs = logs.filter(col("ts") >= since)
    if until is not None:
        logs = logs.filter(col("ts") < until)
    return logs.selectExpr(
        "ts", "labels.container AS container", "labels.level AS level", "line"
    )


def select_container_logs(
    spark: SparkSession,
    data_dir: str,
    labels: Mapping[str, str] = CONTAINER_LABELS,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter log lines by label and time range, defaulting to all container logs.

    A line must match every entry in ``labels`` exactly. ``since`` is inclusive and ``until`` is
    exclusive. Lines are returned unchanged, with their container and level.
    """
    return select_logs(read_table(spark, data_dir, "log_lines"), labels, since, until)


def with_invoice_step(logs: DataFrame) -> DataFrame:
    """Parse ``step`` (enriched or stored) and ``invoice_id`` from each log line, null if absent."""
    step_sql = f"nullif(regexp_extract(line, {_INVOICE_STEP_PATTERN}, 1), '')"
    return logs.selectExpr(
        "ts",
        "line",
        f"IF(contains(line, ' invoice='), {step_sql}, NULL) AS step",
        "IF(step IS NULL, NULL, substring_index(line, '=', -1)) AS invoice_id",
    )


def extract_invoice_steps(logs: DataFrame) -> DataFrame:
    """Return the log lines that report an invoice processing step."""
    return with_invoice_step(logs).filter("step IS NOT NULL")


def invoice_trace_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each invoice through the logs to detect lost rows, duplicate inserts and delays.

    One row per invoice id that is logged as enriched or stored. ``outcome`` is LOST if it was never
    stored, UNTRACED if never enriched, REPEATED if stored more than once, and DELIVERED otherwise.
    ``delay_seconds`` can be negative due to clock skew.
    """
    outcome_sql = """CASE WHEN stored = 0 THEN 'LOST' WHEN enriched = 0 THEN 'UNTRACED'
        WHEN stored > 1 THEN 'REPEATED' ELSE 'DELIVERED' END"""
    return (
        extract_invoice_steps(read_table(spark, data_dir, "log_lines"))
        .distinct()
        .groupBy("invoice_id")
        .agg(
            expr("count_if(step = 'enriched') AS enriched"),
            expr("count_if(step = 'stored') AS stored"),
            expr("min(ts) FILTER (WHERE step = 'enriched') AS enriched_at"),
            expr("min(ts) FILTER (WHERE step = 'stored') AS stored_at"),
        )
        .withColumn("delay_seconds", seconds_between("enriched_at", "stored_at"))
        .withColumn("outcome", expr(outcome_sql))
    )
