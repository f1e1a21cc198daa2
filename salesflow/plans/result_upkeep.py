"""Maintenance of the growing result table: incremental totals and a date-partitioned archive."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from salesflow.functions.money import to_cents, from_cents, money_sum
from salesflow.functions.times import epoch_millis_to_date
from salesflow.plans.loads import split_id_ranges, filter_id_range, get_incremental_rows
from salesflow.schemas import STORED_RESULTS_SCHEMA
from salesflow.scratch import new_scratch_path
from salesflow.sources.tables import read_table
from salesflow.storage.files import make_folder
from salesflow.storage.tables import MergeOnReadTable

_TOTALS_SCHEMA = """salesman STRING, country STRING, records BIGINT, cents DOUBLE, last_id BIGINT,
    last_processed_at BIGINT"""


class SalesmanTotals:
    """Incrementally aggregated totals per salesman and country.

    Each load uses its maximum id as the batch id, so the sums and the high-water mark are committed
    atomically and an interrupted load has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(spark, folder, _TOTALS_SCHEMA, self._merge)

    def load(self, results: DataFrame, up_to: int | None = None) -> None:
        """Merge the rows above the id high-water mark into the totals."""
        new_rows, max_id = get_incremental_rows(
            results, self._table.last_batch(), up_to
        )
        if max_id is not None:
            increments = new_rows.withColumns(
                {"records": lit(1), "cents": to_cents("total_amount")}
            )
            column_mapping = {"id": "last_id", "processed_at": "last_processed_at"}
            self._table.upsert(max_id, increments.withColumnsRenamed(column_mapping))

    def read(self) -> DataFrame:
        """Return the current totals."""
        totals = self._table.read().withColumn("cents", from_cents("cents"))
        return totals.withColumnRenamed("cents", "total_amount")

    @staticmethod
    def _merge(totals: DataFrame) -> DataFrame:
        return totals.groupBy("salesman", "country").agg(
            F.sum("records").alias("records"),
            F.sum("cents").alias("cents"),
            F.max("last_id").alias("last_id"),
            F.max("last_processed_at").alias("last_processed_at"),
        )


class ResultArchive:
    """Result rows partitioned by processing date; rows without a timestamp have a null ``day``."""

    def __init__(self, spark: SparkSession, folder: str):
        make_folder(spark, folder)
        self._spark = spark
        self._folder = folder

    def load(
        self, results: DataFrame, above: int | None = None, up_to: int | None = None
    ) -> None:
        """Archive a range of ids, skipping rows that are already archived.

        The load only appends files to the affected partitions, so it is safe to rerun, even after a
        partial failure. Range partitioning by day and id spreads a large day across several tasks.
        """
        archived = filter_id_range(self.read(), "id", above, up_to)
        new_rows = filter_id_range(results, "id", above, up_to).join(
            archived, "id", "anti"
        )
        rows_with_day = new_rows.withColumn("day", epoch_millis_to_date("processed_at"))
        num_partitions = self._spark.sparkContext.defaultParallelism
        writer = rows_with_day.repartitionByRange(
            num_partitions, "day", "id"
        ).write.partitionBy("day")
        # Use a unique attempt id so the commit cannot pick up files left by a crashed load.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self._folder, mode="append")

    def read(self) -> DataFrame:
        """Return the archive. Filtering on ``day`` enables partition pruning."""
        return self._spark.read.schema(f"{STORED_RESULTS_SCHEMA}, day DATE").parquet(
            self._folder
        )

    def manifest(self) -> DataFrame:
        """Return the record counts, total amount and id range for each archived day."""
        by_day = self.read().groupBy("day")
        return by_day.agg(
            count("*").alias("records"),
            expr("count_if(status = 'ERROR') AS error_records"),
            money_sum("total_amount").alias("total_amount"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )


def salesman_totals_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update and return the totals per salesman and country.

    Each load reads only the rows above the id high-water mark, so the report stays cheap as the
    result table grows. The totals match a full recomputation regardless of load boundaries.
    """
    results = read_table(spark, data_dir, "stored_results")
    totals = SalesmanTotals(
        spark, output_dir or new_scratch_path(spark, "salesman-totals")
    )
    for _, up_to in split_id_ranges(results, "id", loads):
        totals.load(results, up_to)
    return totals.read()


def result_archive_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Archive the result table by processing date and return the archive's manifest.

    Each day is an independently readable partition, and late rows are appended to the partition for
    their date. The manifest is computed from the archive: one row per day, null for rows without a
    timestamp, with its counts, total amount and id range.
    """
    results = read_table(spark, data_dir, "stored_results")
    archive = ResultArchive(
        spark, output_dir or new_scratch_path(spark, "result-archive")
    )
    for above, up_to in split_id_ranges(results, "id", loads):
        archive.load(results, above, up_to)
    return archive.manifest()
