"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from salesflow.storage.files import temporary_subfolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, and make checkpoints go there.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.match(r"local($|\[|-cluster\[)", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="salesflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    parent = _scoped_temp_folder.get() or get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Store this thread's intermediate tables in a temporary folder that is deleted on exit."""
    with temporary_subfolder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared folder, and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    result_df = materialize(
        df.observe(observation, expr(f"count_if({condition}) AS matching"))
    )
    return result_df, observation.get["matching"]
