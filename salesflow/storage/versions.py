"""Versioned dimension storage for point-in-time lookups from a fact stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    struct,
    unix_micros,
    xxhash64,
)

from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import LOG_ORDER, keep_last
from salesflow.scratch import materialize
from salesflow.storage.tables import BatchTable, RangeIndexedTable, VersionedTable

# Keys are broadcast as 8-byte hashes, so this bounds the broadcast size regardless of key width.
_MAX_BROADCAST_KEYS = 1_000_000
_NEVER = 2**63 - 1


class VersionStore:
    """Stores recent versions, a snapshot of each key's latest version before those, and an archive.

    Most facts need only the first two. The archive is indexed by the time by which each version was
    superseded, so a late-arriving fact reads only the batches back to its own timestamp and resolves
    correctly however late it is. For a small batch, versions are filtered to that batch's keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._history = BatchTable(spark, f"{path}/history", schema)
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        archive_schema = f"{schema}, superseded BIGINT"
        self._archive = RangeIndexedTable(
            spark, f"{path}/archive", archive_schema, "superseded"
        )
        self._keys = keys
        self._snapshot_every = snapshot_every

    def add(self, batch_id: int, versions: DataFrame) -> None:
        """Append a batch of versions, unless it is already committed."""
        self._history.append(batch_id, versions)
        recent_ids = self._history.batches(after=self._snapshots.last_batch())
        if len(recent_ids) > self._snapshot_every:
            # Exclude the latest batch: its facts may be older than some of its versions.
            ids_to_compact = recent_ids[:-1]
            combined_df = self._snapshots.current().unionByName(
                self._history.read(ids_to_compact)
            )
            latest_df = materialize(keep_last(combined_df, self._keys))
            self._archive.append(
                ids_to_compact[-1], self._superseded(combined_df, latest_df)
            )
            self._snapshots.publish(ids_to_compact[-1], latest_df)
            self._history.retire(ids_to_compact)

    def versions_for(self, facts: DataFrame) -> DataFrame:
        """Return candidate versions, including those immediately before and after each fact."""
        snapshot_id = self._snapshots.last_batch()
        versions = self._history.read(self._history.batches(after=snapshot_id))
        if snapshot_id is None:
            return versions
        key_hash = xxhash64(*self._keys)
        first_use = expr("unix_micros(min(arrived_at)) AS first_use")
        fact_keys_df = materialize(
            facts.groupBy(key_hash.alias("wanted")).agg(first_use)
        )
        key_count, min_fact_micros = fact_keys_df.selectExpr(
            "count(*)", "min(first_use)"
        ).first()

        versions = versions.unionByName(self._snapshots.read([snapshot_id]))
        versions = versions.withColumn("superseded", lit(_NEVER))
        if min_fact_micros is not None:
            versions = versions.unionByName(
                self._archive.between(min_fact_micros + 1, _NEVER)
            )
        if key_count <= _MAX_BROADCAST_KEYS:
            join_cond = (key_hash == col("wanted")) & (
                col("superseded") > col("first_use")
            )
            versions = versions.join(broadcast(fact_keys_df), join_cond, "semi")
        return versions.drop("superseded")

    def _superseded(self, versions: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Return the superseded versions, each with the arrival time of its key's latest version."""
        cutoffs_df = latest_df.select(*self._keys, struct(*LOG_ORDER).alias("last"))
        older_df = lookup_join(versions, cutoffs_df, self._keys).filter(
            struct(*LOG_ORDER) < col("last")
        )
        return older_df.withColumn("superseded", unix_micros("last.arrived_at"))
