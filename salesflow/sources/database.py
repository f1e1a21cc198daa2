"""JDBC reads and writes for relational database tables."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Maps JDBC properties to environment variables, which keep credentials off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "SALESFLOW_DB_USER",
    "password": "SALESFLOW_DB_PASSWORD",
}


def get_jdbc_credentials() -> dict[str, str]:
    """Return the JDBC user and password from the environment, omitting any that are unset."""
    return {
        prop: os.environ[var]
        for prop, var in _CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }


def poll_table(
    spark: SparkSession, location: str, table: str, watermark: int | None
) -> DataFrame:
    """Read rows with ``id`` above ``watermark`` from a JDBC table or a Parquet path."""
    if location.startswith("jdbc:"):
        return read_rows_above(
            spark, location, table, watermark, get_jdbc_credentials()
        )
    df = spark.read.parquet(location)
    return df if watermark is None else df.filter(f"id > {int(watermark)}")


def read_rows_above(
    spark: SparkSession,
    url: str,
    table: str,
    watermark: int | None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read rows with ``id`` above ``watermark`` over parallel connections, partitioned by id range.

    The database looks up the id bounds in its index. Rows inserted afterwards are excluded, so
    that a retried task reads the same rows.
    """
    props = dict(properties or {})
    where_clause = "" if watermark is None else f" WHERE id > {int(watermark)}"
    bounds_query = f"(SELECT min(id) AS lowest, max(id) AS highest FROM {table}{where_clause}) bounds"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=props).first()
    if max_id is None:
        return spark.read.jdbc(url, table, properties=props).limit(0)
    df = spark.read.jdbc(
        url, table, "id", min_id, max_id + 1, num_partitions, properties=props
    )
    return df.filter(f"id BETWEEN {min_id} AND {max_id}")


def append_missing_rows(
    df: DataFrame,
    url: str,
    table: str,
    watermark: int | None = None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> None:
    """Insert rows above ``watermark`` whose ``id`` is not in the table, creating it if needed.

    Each partition commits independently, so a failure can leave a partial write.
    A retry inserts only the remaining rows.
    """
    props = dict(properties or {})
    df.limit(0).write.jdbc(url, table, "append", props)
    existing_df = read_rows_above(
        df.sparkSession, url, table, watermark, props, num_partitions
    )
    incremental_df = df if watermark is None else df.filter(f"id > {int(watermark)}")
    missing_df = incremental_df.join(existing_df, "id", "anti")
    missing_df.repartition(num_partitions, "id").write.jdbc(url, table, "append", props)
