"""Job run status and output freshness, derived from lineage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from salesflow.functions.times import seconds_between
from salesflow.lineage.datasets import DATASET_KEYS, JOB, extract_dataset_references
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table


def summarize_runs(events: DataFrame) -> DataFrame:
    """Summarize each run. An incomplete run is ABANDONED once its job has restarted."""
    runs = events.groupBy(*JOB, "run_id").agg(
        expr("min(event_time) FILTER (WHERE event_type = 'START') AS started_at"),
        expr("max(event_time) FILTER (WHERE event_type = 'COMPLETE') AS completed_at"),
        expr("max(event_time) AS last_event_at"),
        expr("count_if(event_type = 'RUNNING') AS records"),
    )
    start_events = events.filter("event_type = 'START'")
    job_starts = start_events.groupBy(*JOB, "run_id").agg(
        F.min("event_time").alias("started_at")
    )
    job_starts = job_starts.groupBy(*JOB).agg(F.max("started_at").alias("last_start"))
    state_sql = """CASE WHEN completed_at IS NOT NULL THEN 'COMPLETE'
        WHEN last_start > last_event_at THEN 'ABANDONED' ELSE 'RUNNING' END"""
    return lookup_join(runs, job_starts, JOB).select(
        *JOB,
        "run_id",
        "started_at",
        "completed_at",
        "last_event_at",
        seconds_between("started_at", "completed_at").alias("duration_seconds"),
        "records",
        expr(state_sql).alias("state"),
    )


def lineage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing, record count and state of each run.

    ``state`` is COMPLETE if the run finished, ABANDONED if the job has restarted since the run's
    last event, and RUNNING otherwise. ``records`` counts the run's RUNNING events.
    """
    return summarize_runs(read_table(spark, data_dir, "lineage_events"))


def lineage_output_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each job's outputs lag behind its inputs, to find jobs that need to run.

    Returns one row per job and output. A dataset counts as written whenever a RUNNING or COMPLETE
    event lists it as an output. ``behind_seconds`` is the time from the job's last write of the
    output to the latest write of any of its inputs, or 0 if the output is up to date. The
    ``input_*`` columns identify that input.
    """
    write_events = read_table(spark, data_dir, "lineage_events").filter(
        "event_type IN ('RUNNING', 'COMPLETE')"
    )
    dataset_refs = materialize(
        extract_dataset_references(write_events)
        .groupBy(*JOB, "direction", *DATASET_KEYS)
        .agg(F.max("event_time").alias("written_at"))
    )
    outputs = dataset_refs.filter("direction = 'output'")
    writes = outputs.groupBy(*DATASET_KEYS).agg(F.max("written_at").alias("written_at"))
    latest_inputs = (
        lookup_join(
            dataset_refs.filter("direction = 'input'").drop("written_at"),
            writes,
            DATASET_KEYS,
        )
        .filter("written_at IS NOT NULL")
        .groupBy(*JOB)
        .agg(F.max(struct("written_at", *DATASET_KEYS)).alias("input"))
    )
    lag_seconds = greatest(seconds_between("written_at", "input.written_at"), lit(0))
    return lookup_join(outputs, latest_inputs, JOB).select(
        *JOB,
        *DATASET_KEYS,
        "written_at",
        col("input.dataset_namespace").alias("input_namespace"),
        col("input.dataset_name").alias("input_name"),
        col("input.written_at").alias("input_written_at"),
        lag_seconds.alias("behind_seconds"),
    )
