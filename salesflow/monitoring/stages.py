"""Metrics for the library's own stages, in the format used by the dashboard and alerts."""

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import now, zeroifnull

from salesflow.frames import literal_frame, run_concurrently
from salesflow.functions.times import utc_day
from salesflow.monitoring.series import (
    ERROR_COUNTER,
    POLL_TIME,
    RUNNING_RATIO,
    WRITE_COUNTER,
)
from salesflow.schemas import METRIC_SAMPLES_SCHEMA
from salesflow.sources.tables import get_table_path
from salesflow.storage.files import make_folder
from salesflow.storage.tables import BatchOrigin, MultiWriterTable

_STAGE_KEYS = ["job_namespace", "job_name"]
_COUNTER_COLUMNS = ["records_in", "written", "errors"]
_COUNTS_SCHEMA = """job_namespace STRING, job_name STRING, day DATE, records_in BIGINT, written BIGINT,
    errors BIGINT"""


class StageMetrics:
    """Records one stage's per-batch input and output metrics in a folder shared by all stages.

    ``counts`` holds each batch's record counts by arrival day. ``samples`` reports the stage as a
    connector with the namespace as its task: counters are cumulative, poll time is the batch
    duration, and running ratio is that duration divided by the time since the previous batch.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str, stage: str):
        partition_path = f"site={quote(namespace, safe='')}/stage={stage}"
        self.counts = MultiWriterTable(
            spark, f"{folder}/stage_counts/{partition_path}", _COUNTS_SCHEMA
        )
        samples_path = get_table_path(folder, "metric_samples")
        self.samples = MultiWriterTable(
            spark, f"{samples_path}/{partition_path}", METRIC_SAMPLES_SCHEMA
        )
        self._spark = spark
        self._namespace = namespace
        self._stage = stage
        self._idle_since = time.monotonic()

    def record(
        self,
        origin: BatchOrigin,
        input_df: DataFrame,
        output_df: DataFrame,
        duration_seconds: float,
    ) -> None:
        """Record batch metrics. Both DataFrames need ``arrived_at``; ``input_df`` also ``failed``.

        ``output_df`` is read back from the stage's output, so dropped records show in the counts.
        """
        combined_df = input_df.selectExpr("arrived_at", "1", "0", "int(failed)").union(
            output_df.selectExpr("arrived_at", "0", "1", "0")
        )
        daily_df = _sum_counters(
            combined_df.toDF("at", *_COUNTER_COLUMNS),
            utc_day("at").cast("string").alias("day"),
        )
        stage_labels = dict(zip(_STAGE_KEYS, (self._namespace, self._stage)))
        daily_counts = [stage_labels | row.asDict() for row in daily_df.collect()]
        counts_df = literal_frame(self._spark, daily_counts, _COUNTS_SCHEMA)
        run_concurrently(
            self._spark,
            lambda: self.counts.append_from(origin, lambda: counts_df),
            lambda: self.samples.append_from(
                origin, lambda: self._samples(daily_counts, duration_seconds)
            ),
        )
        self._idle_since = time.monotonic()

    def _samples(self, daily_counts: list[dict], duration_seconds: float) -> DataFrame:
        last_batch_df = self.samples.read(self.samples.batches()[-1:])
        previous_readings = dict(last_batch_df.select("metric", "reading").collect())
        readings = {
            WRITE_COUNTER: previous_readings.get(WRITE_COUNTER, 0)
            + sum(day["written"] for day in daily_counts),
            ERROR_COUNTER: previous_readings.get(ERROR_COUNTER, 0)
            + sum(day["errors"] for day in daily_counts),
            POLL_TIME: 1000 * duration_seconds,
            RUNNING_RATIO: duration_seconds / (time.monotonic() - self._idle_since),
        }
        series_labels = {"connector": self._stage, "task": self._namespace}
        rows = [
            series_labels | {"metric": name, "reading": value}
            for name, value in readings.items()
        ]
        return literal_frame(self._spark, rows, METRIC_SAMPLES_SCHEMA).withColumn(
            "ts", now()
        )


def compute_daily_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stage counts in ``folder`` by stage and day, and add running totals."""
    make_folder(spark, f"{folder}/stage_counts")
    daily_df = _sum_counters(
        spark.read.schema(_COUNTS_SCHEMA).parquet(f"{folder}/stage_counts"),
        *_STAGE_KEYS,
        "day",
    )
    running_window = Window.partitionBy(*_STAGE_KEYS).orderBy("day")
    return daily_df.withColumns(
        {
            f"{name}_total": F.sum(name).over(running_window)
            for name in _COUNTER_COLUMNS[1:]
        }
    )


def _sum_counters(counts_df: DataFrame, *keys) -> DataFrame:
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNTER_COLUMNS)
    return counts_df.groupBy(*keys).agg(*sum_exprs)
