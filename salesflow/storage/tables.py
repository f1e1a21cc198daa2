"""Output tables with idempotent batch writes.

Streams and incremental loads replay their last batch after a failure. These tables are plain
folders with one subfolder per batch, so replaying a committed batch is a no-op. A table supports
any number of readers, but only one writer unless it is a ``MultiWriterTable``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from salesflow.frames import empty_frame
from salesflow.storage.files import (
    FolderWriter,
    child_names,
    exists,
    make_folder,
    get_size_in_bytes,
)

_BATCH_PREFIX = "batch="

# Changes are compacted once they reach this fraction of the snapshot's size, or this many batches.
_COMPACTION_RATIO = 0.2
_MAX_PENDING_BATCHES = 1024

_listing_cache: ContextVar[dict[str, set[int]]] = ContextVar("listings")

logger = logging.getLogger(__name__)


@contextmanager
def remembered_listings(listings: dict[str, set[int]]) -> Iterator[None]:
    """Cache each table's batch IDs in ``listings``, so that each folder is listed only once.

    Use this only for tables that no other writer modifies.
    """
    token = _listing_cache.set(listings)
    try:
        yield
    finally:
        _listing_cache.reset(token)


class BatchOrigin(NamedTuple):
    """The source of a batch: a writer and that writer's own increasing batch ID."""

    writer: str
    batch: int


class BatchTable:
    """An append-only table, partitioned by a monotonically increasing batch ID."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self._empty = empty_frame(spark, schema)
        self._file_format = file_format
        self._writer = FolderWriter(spark, path, file_format)
        self._highest: dict[str, tuple[int | None, int | None]] = {}

    def batches(self, after: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            batch_id for batch_id in self._stored() if after is None or batch_id > after
        )

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if the table has no batches."""
        return max(self.batches(), default=None)

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch."""
        return max(self.batches(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write the table's columns from ``df`` as one batch, unless that batch already exists."""
        self._writer.write_once(
            f"{_BATCH_PREFIX}{batch_id}", df.selectExpr(*self._empty.columns)
        )
        self._note_stored(batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        folders = [self._folder(batch_id) for batch_id in selected_ids]
        if not folders:
            return self._empty
        return self.spark.read.load(
            folders, format=self._file_format, schema=self._empty.schema
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read the last batch before ``batch_id``, even if ``batch_id`` is already committed."""
        return self.read(
            [stored_id for stored_id in self.batches() if stored_id < batch_id][-1:]
        )

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            get_size_in_bytes(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def highest(self, column: str, default: int | None) -> int | None:
        """Return the maximum of a column that increases monotonically across batches."""
        last_checked_id, max_value = self._highest.get(column, (None, None))
        new_ids = self.batches(after=last_checked_id)
        maxima = (
            self.read([batch_id]).agg(F.max(column)).first()[0]
            for batch_id in new_ids[::-1]
        )
        max_value = next(
            (batch_max for batch_max in maxima if batch_max is not None), max_value
        )
        self._highest[column] = (max(new_ids, default=last_checked_id), max_value)
        return default if max_value is None else max_value

    def retire(self, batch_ids: Iterable[int]) -> None:
        """Delete superseded batches, but only those written by this run."""
        for batch_id in batch_ids:
            self._writer.drop_if_own(f"{_BATCH_PREFIX}{batch_id}")
            _listing_cache.get({}).get(self.path, set()).discard(batch_id)

    def _stored(self) -> set[int]:
        listings = _listing_cache.get({})
        if self.path not in listings:
            names = (
                name
                for name in child_names(self.spark, self.path)
                if name.startswith(_BATCH_PREFIX)
            )
            listings[self.path] = {
                int(name.removeprefix(_BATCH_PREFIX)) for name in names
            }
        return listings[self.path]

    def _note_stored(self, batch_id: int) -> None:
        _listing_cache.get({}).get(self.path, set()).add(batch_id)
        logger.info("batch %d is stored in %s", batch_id, self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"


class MultiWriterTable(BatchTable):
    """A table with multiple non-concurrent writers, each numbering its own batches from 0.

    The table assigns its own batch IDs and commits an origin marker together with each batch.
    """

    def append_from(
        self, origin: BatchOrigin, build_df: Callable[[], DataFrame]
    ) -> int:
        """Append ``build_df()`` unless ``origin`` is already committed; return its table batch ID."""
        writer_batch_id, batch_id = self.last_from(origin.writer)
        if writer_batch_id == origin.batch:
            return batch_id
        if writer_batch_id is not None and writer_batch_id > origin.batch:
            raise ValueError(f"{self.path} already holds later batches than {origin}")

        def write_batch(staging_path: str) -> None:
            build_df().selectExpr(*self._empty.columns).write.parquet(staging_path)
            make_folder(self.spark, f"{staging_path}/{origin_marker}")

        batch_id = self.next_batch()
        origin_marker = f"_from/{origin.writer}/{origin.batch}"
        self._writer.fill_once(f"{_BATCH_PREFIX}{batch_id}", write_batch)
        if not exists(self.spark, f"{self._folder(batch_id)}/{origin_marker}"):
            raise FileExistsError(f"another writer is appending to {self.path}")
        self._note_stored(batch_id)
        return batch_id

    def last_from(self, writer: str) -> tuple[int, int] | tuple[None, None]:
        """Return the (writer batch ID, table batch ID) of a writer's latest batch."""
        for batch_id in reversed(self.batches()):
            for writer_batch_id in child_names(
                self.spark, f"{self._folder(batch_id)}/_from/{writer}"
            ):
                return int(writer_batch_id), batch_id
        return None, None

    def _stored(self) -> set[int]:
        batch_ids = super()._stored()
        while exists(
            self.spark, self._folder(next_id := max(batch_ids, default=-1) + 1)
        ):
            batch_ids.add(next_id)
        return batch_ids


class VersionedTable(BatchTable):
    """A table of full snapshots; each batch is a version that supersedes the previous one."""

    def publish(self, version: int, df: DataFrame) -> None:
        """Write a new version, retaining the previous one for in-flight reads."""
        self.append(version, df)
        self.retire(self.batches()[:-2])

    def current(self) -> DataFrame:
        """Read the latest version."""
        return self.read(self.batches()[-1:])


class RangeIndexedTable(BatchTable):
    """A table that uses per-batch min/max statistics of a numeric column for data skipping."""

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path, schema)
        self._column = column
        self._ranges: dict[int, tuple[int, int] | None] = {}

    def ranges(self) -> dict[int, tuple[int, int]]:
        """Return the indexed column's (min, max) for each batch that has non-null values."""
        unindexed_ids = [
            batch_id for batch_id in self.batches() if batch_id not in self._ranges
        ]
        if unindexed_ids:
            batch_id_expr = rf"regexp_extract(_metadata.file_path, r'{_BATCH_PREFIX}(-?\d+)/[^/]*$')"
            by_batch = self.read(unindexed_ids).groupBy(
                expr(f"bigint({batch_id_expr})")
            )
            stats = by_batch.agg(F.min(self._column), F.max(self._column)).collect()
            self._ranges |= dict.fromkeys(unindexed_ids)
            self._ranges |= {
                batch_id: (low, high)
                for batch_id, low, high in stats
                if low is not None
            }
        return {batch_id: bounds for batch_id, bounds in self._ranges.items() if bounds}

    def between(self, low: int, high: int) -> DataFrame:
        """Return the rows whose indexed column is between ``low`` and ``high``, inclusive."""
        return self.within([(low, high)])

    def within(self, intervals: Sequence[tuple[int, int]]) -> DataFrame:
        """Return the rows whose indexed column falls within any of the inclusive intervals."""
        df = self.read(
            batch_id
            for batch_id, (batch_min, batch_max) in self.ranges().items()
            if any(batch_min <= high and batch_max >= low for low, high in intervals)
        )
        predicates = (
            f"{self._column} BETWEEN {low} AND {high}" for low, high in intervals
        )
        return df.filter(" OR ".join(predicates) or "false")


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the batch size rather than the table size.

    ``merge_fn`` reduces rows to the current state of each key; it must accept its own output.
    An upsert writes only the merged batch, and reads merge those changes into the latest
    snapshot. Every ``compact_every`` batches the changes are compacted into a new snapshot, unless
    that would rewrite a large table for a few small changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._merge = merge_fn
        self._compact_every = compact_every

    def last_batch(self) -> int | None:
        """Return the ID of the last upserted batch, or None if there is none."""
        return self._changes.last_batch()

    def next_batch(self) -> int:
        """Return the ID following the last upserted batch."""
        return self._changes.next_batch()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Merge ``df`` into the table, unless this batch was already merged."""
        self.put(batch_id, self._merge(df))

    def put(self, batch_id: int, merged_df: DataFrame) -> None:
        """Like ``upsert``, for a batch that is already reduced by key."""
        self._changes.append(batch_id, merged_df)
        pending = self._changes.batches(after=self._snapshots.last_batch())
        if (
            pending
            and len(pending) % self._compact_every == 0
            and self._worth_compacting(pending)
        ):
            self._snapshots.publish(pending[-1], self.read())
            self._changes.retire(set(self._changes.batches()) - set(pending))

    def read(self) -> DataFrame:
        """Return the current state of every key."""
        snapshot_id = self._snapshots.last_batch()
        pending = self._changes.batches(after=snapshot_id)
        df = self._changes.read(pending)
        if snapshot_id is not None:
            df = df.unionByName(self._snapshots.read([snapshot_id]))
        num_batches = len(pending) + (snapshot_id is not None)
        return self._merge(df).selectExpr(*df.columns) if num_batches > 1 else df

    def _worth_compacting(self, pending: list[int]) -> bool:
        threshold_bytes = _COMPACTION_RATIO * self._snapshots.size(
            self._snapshots.batches()[-1:]
        )
        return (
            len(pending) >= _MAX_PENDING_BATCHES
            or self._changes.size(pending) >= threshold_bytes
        )
