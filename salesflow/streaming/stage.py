"""Base class for the five pipeline stages, whether they run standalone or together."""

import time
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import cached, run_concurrently
from salesflow.lineage.reporting import NAMESPACE, Job, RunReporter
from salesflow.monitoring.stages import StageMetrics
from salesflow.storage.tables import BatchOrigin
from salesflow.streaming.job import StreamJob


class Stage(StreamJob):
    """A streaming job that emits lineage and metrics under a site's ``namespace``.

    Set ``lineage_folder`` to report every run and record written, and ``metrics_folder`` to record
    counters and timings. Both directories can be shared by any number of stages and sites.
    """

    job: Job
    # SQL predicates on a prepared row: whether it counts as input, and if so, as an error.
    taken = "true"
    failed = "false"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        lineage_folder: str | None = None,
        metrics_folder: str | None = None,
        namespace: str = NAMESPACE,
    ):
        super().__init__(spark, folder)
        self._lineage = RunReporter(spark, lineage_folder, self.job, namespace)
        self.reporters.append(self._lineage)
        self._metrics = None
        if metrics_folder:
            self._metrics = StageMetrics(
                spark, metrics_folder, namespace, self.job.name
            )

    @abstractmethod
    def write(self, df: DataFrame, origin: BatchOrigin) -> DataFrame:
        """Write the outputs for a prepared batch and return the primary output as stored."""

    def process(self, df: DataFrame, batch_id: int) -> None:
        with cached(df):
            self.handle(df, self.origin(batch_id))

    def handle(self, df: DataFrame, origin: BatchOrigin) -> DataFrame:
        """Write a prepared batch and report its lineage and metrics. Reads ``df`` several times."""
        start_time = time.monotonic()
        output_df = self.write(df, origin)
        elapsed = time.monotonic() - start_time
        report_tasks = [lambda: self._lineage.handled(output_df, origin)]
        if self._metrics:
            input_df = df.filter(self.taken).selectExpr(
                "arrived_at", f"{self.failed} AS failed"
            )
            report_tasks.append(
                lambda: self._metrics.record(origin, input_df, output_df, elapsed)
            )
        run_concurrently(self.spark, *report_tasks)
        return output_df
