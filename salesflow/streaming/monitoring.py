"""Streaming counter rates and error bursts, updated incrementally with no limit on late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    timestamp_seconds,
    unix_seconds,
)

from salesflow.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from salesflow.monitoring.logs import CONTAINER_LABELS, select_logs
from salesflow.monitoring.series import (
    ERROR_COUNTER,
    SERIES_KEYS,
    TASK_KEYS,
    WRITE_COUNTER,
    filter_finite_samples,
    aggregate_by_period,
    deduplicate_samples,
)
from salesflow.operators.joins import semi_join
from salesflow.operators.ranking import keep_last
from salesflow.schemas import METRIC_SAMPLES_SCHEMA
from salesflow.sources.tables import read_table
from salesflow.storage.tables import RangeIndexedTable
from salesflow.streaming.replay import BATCHES, replay
from salesflow.streaming.upserts import UpsertJob

WINDOW_SECONDS = MINUTE
SLIDE_SECONDS = 15
BURST_GAP_SECONDS = MINUTE

_SAMPLES_SCHEMA = f"{METRIC_SAMPLES_SCHEMA}, second BIGINT"


class CounterRates(UpsertJob):
    """Computes per-second write and error rates over sliding one-minute windows.

    A rate cannot be updated from its previous value, because a late sample may reveal a counter
    reset. Samples are therefore persisted, and each batch recomputes only the affected windows. It
    reads one time range per hour with new samples, so a late sample adds two minutes to the scan.
    """

    schema = """counter STRING, connector STRING, task STRING, window_end TIMESTAMP, points BIGINT,
        increase DOUBLE, rate DOUBLE, revision BIGINT"""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._samples = RangeIndexedTable(
            spark, f"{self.folder}/samples", _SAMPLES_SCHEMA, "second"
        )

    def prepare(self, samples: DataFrame) -> DataFrame:
        counters = filter_finite_samples(samples, WRITE_COUNTER, ERROR_COUNTER)
        return counters.withColumn("second", unix_seconds("ts"))

    def merge(self, df: DataFrame) -> DataFrame:
        return keep_last(df, ["window_end", "counter", *TASK_KEYS], ["revision"])

    def process(self, df: DataFrame, batch_id: int) -> None:
        self._samples.append(batch_id, deduplicate_samples(df))
        new_samples = self._samples.read([batch_id])
        bounds = F.min("second") - WINDOW_SECONDS, F.max("second") + WINDOW_SECONDS
        ranges = [
            row[1:]
            for row in new_samples.groupBy(time_bucket("ts", HOUR))
            .agg(*bounds)
            .collect()
        ]
        if not ranges:
            return
        candidates = self._samples.within(ranges)
        affected_windows = _explode_windows(new_samples)
        samples = semi_join(
            _explode_windows(candidates), affected_windows, ["window_end", *SERIES_KEYS]
        )
        windows = aggregate_by_period(
            deduplicate_samples(samples.repartition("window_end", *TASK_KEYS)),
            "window_end",
        )
        rates = windows.filter("points >= 2").selectExpr(
            f"IF(metric = '{WRITE_COUNTER}', 'written', 'errors') AS counter",
            *TASK_KEYS,
            "window_end",
            "points",
            "increase",
            "rate",
            f"{batch_id}L AS revision",
        )
        self.table.put(batch_id, rates)


class ErrorBursts(UpsertJob):
    """Sessionizes each container's error lines into bursts, split on gaps of more than a minute.

    A late line may extend an existing burst or merge two bursts.
    """

    schema = """container STRING, started_at TIMESTAMP, ended_at TIMESTAMP, lines BIGINT,
        first_line STRING"""

    def prepare(self, log_lines: DataFrame) -> DataFrame:
        errors = select_logs(log_lines, CONTAINER_LABELS).filter(
            r"level RLIKE r'(?i)^error\z'"
        )
        return errors.selectExpr(
            "container",
            "ts AS started_at",
            "ts AS ended_at",
            "1L AS lines",
            "line AS first_line",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Rows that start in the same minute always belong to the same burst. Pre-aggregate them
        # so the window function sees at most one row per container and minute.
        per_minute = _merge_bursts(
            df.withColumn("burst", time_bucket("started_at", BURST_GAP_SECONDS))
        )
        window = Window.partitionBy("container").orderBy("started_at")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_burst = seconds_between("quiet_since", "started_at") > BURST_GAP_SECONDS
        gaps = per_minute.withColumn("quiet_since", F.max("ended_at").over(preceding))
        return _merge_bursts(
            gaps.withColumn("burst", count_if(is_new_burst).over(window))
        )


def counter_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored samples into the counter rates table and return it.

    Returns one row per counter, task and one-minute window. Windows slide every 15 seconds and need
    at least two points. A decrease in a counter is treated as a reset. Late samples are always
    included.
    """
    job = CounterRates(spark, output_dir)
    samples = read_table(spark, data_dir, "metric_samples")
    replay(job, (samples, "ts"), batches=batches)
    return job.table.read().drop("revision")


def log_error_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored log lines into the error bursts table and return it.

    Returns one row per container and burst of error lines at most a minute apart, so an outage
    appears as a single row with its start and end time, line count and first line.
    """
    job = ErrorBursts(spark, output_dir)
    log_lines = read_table(spark, data_dir, "log_lines")
    replay(job, (log_lines, "ts"), batches=batches)
    return job.table.read()


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one per sliding window containing its ``ts``, adding ``window_end``."""
    slides = explode(expr(f"sequence(1, {WINDOW_SECONDS // SLIDE_SECONDS})"))
    window_end = (time_bucket("ts", SLIDE_SECONDS) + col("slides")) * SLIDE_SECONDS
    exploded = df.withColumn("slides", slides)
    return exploded.withColumn("window_end", timestamp_seconds(window_end)).drop(
        "slides"
    )


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    merged = partial_bursts.groupBy("container", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("lines").alias("lines"),
        expr("min((started_at, first_line)).first_line AS first_line"),
    )
    return merged.drop("burst")
