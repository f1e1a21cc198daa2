"""Backfills that replay stored tables through a streaming job in arrival order.

Unprocessed rows are first staged as a partitioned backlog in the job's directory. The parts are
then moved one at a time into the job's source directories. A digest of every row is retained so
the next backfill can identify new rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit, struct

from salesflow.frames import run_concurrently, get_input_size_bytes
from salesflow.lineage.reporting import reported
from salesflow.operators.ranking import compute_split_points
from salesflow.sources.folders import watch_table
from salesflow.storage.files import (
    FolderWriter,
    child_names,
    list_folder,
    make_folder,
    move,
)
from salesflow.streaming.job import StreamJob

# A table and its integer or timestamp ordering column.
OrderedTable = tuple[DataFrame, Column | str]

BATCHES = 3
# Approximate limit on a batch's stored input size per core.
BATCH_BYTES_PER_CORE = 128 * 2**20
# Target input size per task. The data is several times larger once decoded and cached.
TASK_BYTES = 8 * 2**20


def replay(job: StreamJob, *tables: OrderedTable, batches: int = BATCHES) -> None:
    """Run a job over stored tables in about ``batches`` batches, or more for large inputs.

    The job is started for each batch and stops once it has caught up, like a scheduled run.
    A rerun first resumes any failed backfill, then processes newly added rows.
    """
    spark = job.spark
    completed_dir = f"{job.folder}/backfilled"
    input_bytes = sum(get_input_size_bytes(df) for df, _ in tables)
    num_parts = max(
        batches,
        -(
            -input_bytes
            // (BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
        ),
    )
    previous_dirs = [
        f"{completed_dir}/{name}" for name in child_names(spark, completed_dir)
    ]
    name = f"backlog-{len(previous_dirs)}"
    is_resumed = name in child_names(spark, job.folder)
    staging_writer = FolderWriter(spark, job.folder)
    staging_writer.fill_once(
        name, partial(_stage_backfill_parts, spark, tables, num_parts, previous_dirs)
    )

    table_dirs = [f"{job.folder}/{name}/{index}" for index in range(len(tables))]
    streams = [
        _repartition_backlog(
            watch_table(spark, f"{table_dir}/released", df.schema), table_dir
        )
        for table_dir, (df, _) in zip(table_dirs, tables, strict=True)
    ]
    stream_writer = job.writer(*streams)
    with reported(spark, *job.reporters):
        has_more = True
        while has_more:
            has_more = _release_next_part(spark, table_dirs)
            stream_writer.start().awaitTermination()
    make_folder(spark, completed_dir)
    move(spark, f"{job.folder}/{name}/digests", f"{completed_dir}/{name}")
    staging_writer.drop_if_own(name)
    if is_resumed:
        replay(job, *tables, batches=batches)


def _stage_backfill_parts(
    spark: SparkSession,
    tables: Sequence[OrderedTable],
    parts: int,
    earlier: list[str],
    to: str,
) -> None:
    """Stage rows not processed by ``earlier`` backfills, in parts that split the first table evenly.

    All tables share the same split points, so they stay aligned and ties land in the same part.
    """
    unread = [
        (
            _filter_unread_rows(
                df, [f"{backfill_dir}/{index}" for backfill_dir in earlier]
            ),
            order_col,
        )
        for index, (df, order_col) in enumerate(tables)
    ]
    split_points = lit(compute_split_points(*unread[0], parts=parts)).cast(
        "array<bigint>"
    )
    writes = []
    for index, (df, order_col) in enumerate(unread):
        sort_key = (col(order_col) if isinstance(order_col, str) else order_col).cast(
            "bigint"
        )
        bucketed = df.withColumn(
            "part", F.size(F.filter(split_points, lambda x: sort_key > x))
        )
        writes.append(
            partial(bucketed.write.partitionBy("part").parquet, f"{to}/{index}/held")
        )
        writes.append(
            partial(df.select(_hash_row(df)).write.parquet, f"{to}/digests/{index}")
        )
    run_concurrently(spark, *writes)


def _repartition_backlog(stream: DataFrame, folder: str) -> DataFrame:
    """Repartition a backlog stream based on the size of its largest part.

    By default Spark reads a part with at most one task per core, and far fewer if the table is
    sorted, since a part then consists of a few large files. Small parts are not shuffled.
    """
    spark = stream.sparkSession
    part_file_sizes = [
        [file.size for file in list_folder(spark, f"{folder}/{state}/{part}")]
        for state in ("held", "released")
        for part in child_names(spark, f"{folder}/{state}")
    ]
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = -(-max(map(sum, part_file_sizes), default=0) // TASK_BYTES)
    if num_tasks <= num_cores and all(
        size <= TASK_BYTES for sizes in part_file_sizes for size in sizes
    ):
        return stream
    return stream.repartition(max(num_tasks, num_cores), _hash_row(stream)["low"])


def _hash_row(df: DataFrame) -> Column:
    """Return a 128-bit hash of each row's values and null flags."""
    col_exprs = [
        f"map_entries({name})" if dtype[:4] == "map<" else name
        for name, dtype in df.dtypes
    ]
    hash_args = ", ".join(f"{expr} IS NULL, {expr}" for expr in col_exprs)
    return F.expr(
        f"(xxhash64({hash_args}) AS low, xxhash64(1L, {hash_args}) AS high) AS digest"
    )


def _filter_unread_rows(df: DataFrame, digest_dirs: list[str]) -> DataFrame:
    """Remove one occurrence of a row per matching stored digest, like ``EXCEPT ALL``."""
    if not digest_dirs:
        return df
    processed = df.sparkSession.read.parquet(*digest_dirs).withColumn("copies", lit(-1))
    return (
        df.select(_hash_row(df), lit(1).alias("copies"), struct("*").alias("row"))
        .unionByName(processed, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.sum("copies").alias("copies"), any_value("row", True).alias("row"))
        .filter("copies > 0")
        .selectExpr("row.*", "explode(sequence(1, copies))")
        .select(*df.columns)
    )


def _release_next_part(spark: SparkSession, table_dirs: Sequence[str]) -> bool:
    """Move the earliest pending part into the source directories and return whether any remain."""
    pending = {
        (int(name.removeprefix("part=")), table_dir)
        for table_dir in table_dirs
        for name in child_names(spark, f"{table_dir}/held")
        if name.startswith("part=")
    }
    part_ids = {part_id for part_id, _ in pending}
    for part_id, table_dir in pending:
        if part_id == min(part_ids):
            move(
                spark,
                f"{table_dir}/held/part={part_id}",
                f"{table_dir}/released/{part_id}",
            )
    return len(part_ids) > 1
