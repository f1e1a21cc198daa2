"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The pipelines generate more classes per batch than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings and any ``overrides``."""
    builder = SparkSession.builder.appName("salesflow")
    return builder.config(map=DEFAULT_SETTINGS | (overrides or {})).getOrCreate()
