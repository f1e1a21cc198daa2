"""Base class for all streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from functools import cached_property, partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesflow.lineage.reporting import RunReporter, reported
from salesflow.scratch import new_scratch_path, short_lived_scratch
from salesflow.sources.folders import WatchedFolder
from salesflow.storage.files import child_names, make_folder
from salesflow.storage.tables import BatchOrigin, remembered_listings


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    A new instance on the same folder resumes from the checkpoint. Spark may pass the same batch to
    ``process`` again after a failure, so writes are made idempotent by keying them on the batch ID
    or, for tables shared with other writers, on the batch's ``origin``. Each run is reported to the
    job's lineage ``reporters``, if any.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)
        self.reporters: list[RunReporter] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into a single stream whose batches go to ``process``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    def origin(self, batch_id: int) -> BatchOrigin:
        """Return an identifier for the batch that is unique across jobs."""
        return BatchOrigin(self._writer_id, batch_id)

    def writer(self, *streams: DataFrame, every: str | None = None) -> DataStreamWriter:
        """Build the stream writer with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        self._claim_folder()
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self._process_and_tidy_up, listings={}))
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
        )

    def run(
        self,
        *inputs: DataFrame | WatchedFolder,
        every: str | None = None,
        stop: Event | None = None,
    ) -> None:
        """Process all available input and, if ``every`` is given, poll until ``stop`` is set."""
        streams, watched_folders = list(inputs), []
        for index, source in enumerate(inputs):
            if isinstance(source, WatchedFolder):
                streams[index] = source.open(f"{self.folder}/overlooked/{index}")
                source.reconcile()
                watched_folders.append(source)
        with reported(self.spark, *self.reporters):
            query = self.writer(*streams, every=every).start()
            try:
                while not query.awaitTermination(timeout=1) and not (
                    stop and stop.is_set()
                ):
                    for folder in watched_folders if every else ():
                        folder.reconcile()
            finally:
                query.stop()

    @cached_property
    def _writer_id(self) -> str:
        """A unique writer ID, stored in the checkpoint so it has the same lifetime as batch IDs."""
        folder = f"{self.folder}/_checkpoint/writer"
        if not child_names(self.spark, folder):
            make_folder(self.spark, f"{folder}/{uuid.uuid4().hex}")
        return f"{type(self).__name__}-{min(child_names(self.spark, folder))}"

    def _claim_folder(self) -> None:
        """Take ownership of the folder, or raise if another writer owns it.

        In another writer's folder, this job's batches would be treated as already committed.
        """
        if other_owners := set(child_names(self.spark, f"{self.folder}/_owner")) - {
            self._writer_id
        }:
            raise FileExistsError(
                f"{self.folder} belongs to {min(other_owners)}; use a new folder"
            )
        make_folder(self.spark, f"{self.folder}/_owner/{self._writer_id}")

    def _process_and_tidy_up(
        self, batch_df: DataFrame, batch_id: int, listings: dict
    ) -> None:
        with short_lived_scratch(self.spark), remembered_listings(listings):
            self.process(batch_df, batch_id)
