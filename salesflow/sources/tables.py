"""Readers for the input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.frames import get_input_size_bytes
from salesflow.schemas import TABLE_SCHEMAS

# Thresholds in compressed payload bytes per core. Below the first, an extra task is not worth its
# startup overhead. Above the second, the table already has enough row groups to use all cores.
_MIN_BYTES_PER_TASK = 192 * 1024
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra partition columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, name))
        .select(*schema.names)
    )


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON, XML or log text, partitioned for parallel parsing.

    A Parquet row group is read by one task, so a small table would be parsed on one core. Small
    tables are therefore repartitioned across the cores first. Large tables skip the shuffle.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = get_input_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions < 2
        or size_bytes > num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_partitions, df.columns[0])
