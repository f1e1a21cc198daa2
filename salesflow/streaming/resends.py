"""Deduplication of resent invoice messages to prevent double counting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit

from salesflow.functions.times import DAY, MICROS_PER_SECOND, time_bucket
from salesflow.schemas import MESSAGES_SCHEMA
from salesflow.sources.tables import read_payloads
from salesflow.sources.topics import Topic
from salesflow.storage.tables import RangeIndexedTable
from salesflow.streaming.job import StreamJob
from salesflow.streaming.replay import BATCHES, replay

_DEDUP_STATE_SCHEMA = """digest BINARY, period BIGINT, first STRUCT<micros: BIGINT, offset_no: BIGINT>,
    last_micros BIGINT"""


class MessageDeduplicator(StreamJob):
    """Writes a message to ``topic`` unless its payload was seen in the preceding ``ttl_seconds``.

    Dropped duplicates also reset the TTL, so a payload that keeps recurring stays suppressed; this
    is why ``dropDuplicatesWithinWatermark`` is unsuitable. Null payloads are always kept.

    Time is bucketed into periods of one TTL. Only a payload's first occurrence in a period can be
    kept, and that depends only on its last occurrence in the previous period. The state is thus one
    small row per payload hash (SHA-256) and period, regardless of the number of duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, ttl_seconds: int = DAY
    ):
        super().__init__(spark, folder)
        self.topic = Topic(spark, f"{self.folder}/topic", MESSAGES_SCHEMA)
        self._sightings = RangeIndexedTable(
            spark, f"{self.folder}/sightings", _DEDUP_STATE_SCHEMA, "period"
        )
        self._memory_seconds = ttl_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def process(self, df: DataFrame, batch_id: int) -> None:
        occurrences = df.filter("payload IS NOT NULL").select(
            expr("unhex(sha2(payload, 256)) AS digest"),
            time_bucket("arrived_at", self._memory_seconds).alias("period"),
            expr("(unix_micros(arrived_at) AS micros, offset_no) AS first"),
            expr("unix_micros(arrived_at) AS last_micros"),
        )
        self._sightings.append(batch_id, _aggregate_by_period(occurrences))
        offsets_to_keep = self._passing(batch_id).withColumn("passes", lit(True))
        flagged = df.join(offsets_to_keep, "offset_no", "left")
        self.topic.append(batch_id, flagged.filter("passes OR payload IS NULL"))

    def _passing(self, batch_id: int) -> DataFrame:
        """Return non-duplicate offsets, shuffling only recent state for the batch's payloads."""
        ttl_micros = self._memory_seconds * MICROS_PER_SECOND
        first_period, last_period = self._sightings.ranges().get(batch_id, (0, 0))
        recent_state = (
            self._sightings.between(first_period - 1, last_period)
            .join(self._sightings.read([batch_id]), "digest", "semi")
            .repartition("digest")
        )
        prev_micros = lag("last_micros").over(
            Window.partitionBy("digest").orderBy("period")
        )
        return (
            _aggregate_by_period(recent_state)
            .withColumn("seen_before", prev_micros)
            .filter(f"seen_before IS NULL OR first.micros - seen_before > {ttl_micros}")
            .select("first.offset_no")
        )


def invoice_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored invoice topic through the deduplicator and return its output.

    Reports count every message, so a resend would double count a sale. A message is dropped if an
    identical payload arrived in the preceding 24 hours; one with a new status or a different
    encoding is kept.
    """
    job = MessageDeduplicator(spark, output_dir)
    messages = read_payloads(spark, data_dir, "invoice_messages")
    replay(job, (messages, "arrived_at"), batches=batches)
    return job.topic.read()


def _aggregate_by_period(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("digest", "period").agg(
        F.min("first").alias("first"), F.max("last_micros").alias("last_micros")
    )
