"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table.
Appending a shard moves only the rows assigned to it, one in ``shards + 1``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, xxhash64

from salesflow.llm.ordering import hash_range_bucket, with_start_offset
from salesflow.llm.rows import (
    document_key,
    pack_row,
    read_corpus,
    text_bytes,
    unpack_row,
)
from salesflow.scratch import new_scratch_path

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards and return a manifest of the written rows.

    ``size`` is the text's UTF-8 byte length plus one, ``text_crc32`` is its checksum (0 for null
    text), and ``grown_shard`` is the document's shard if one more shard were added.
    """
    folder = output_dir or new_scratch_path(spark, "shards")
    return write_shards(read_corpus(spark, data_dir), folder, shards).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(col("doc_id"), shards + 1).alias("grown_shard"),
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write the rows to a new ``folder`` as ``shard=N`` partitions, and read them back.

    ``doc_id`` is the shard key, so rows with the same id, including null, share a ``shard``.
    ``slot`` numbers a shard's rows consecutively from 0 in a deterministic pseudo-random order;
    duplicate rows get distinct slots. Texts are stored unchanged, whether null or of any length.
    Each shard is written in parallel, even if its texts all share one id. Empty shards have no
    partition directory.
    """
    return _write_partitioned(
        pack_row(docs, shard=jump_shard(col("doc_id"), shards)), folder, shards
    )


def write_appended_shards(
    docs: DataFrame, folder: str, shards: int, target_shards: int
) -> DataFrame:
    """Write only the shards added by going from ``shards`` to ``target_shards``.

    Rows that are not assigned to a new shard do not move.
    """
    if target_shards <= shards:
        raise ValueError("shards can only be appended")
    sharded = pack_row(docs, shard=jump_shard(col("doc_id"), target_shards))
    return _write_partitioned(
        sharded.filter(col("shard") >= shards), folder, target_shards - shards
    )


def jump_shard(key: Column, shards: int) -> Column:
    """Return the zero-based shard id for a key of any type."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return arrow_udf(assign_shards, "int")(xxhash64(key))


def jump_hash(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute the jump consistent hash of each unsigned key, in about ln(n_buckets) iterations."""
    buckets = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        next_buckets = (buckets[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = next_buckets < n_buckets
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        buckets[active_indices] = next_buckets[in_range]
    return buckets


def _write_partitioned(sharded: DataFrame, folder: str, shards: int) -> DataFrame:
    spark = sharded.sparkSession
    # Salt the hash so that the order within a shard is independent of the shard assignment.
    shuffle_hash = xxhash64(lit("slot"), "row.doc_id")
    bucket = hash_range_bucket(
        sharded, shuffle_hash, xxhash64("row.text"), even_groups=shards
    )
    with_offsets = with_start_offset(
        sharded, ["shard"], bucket, [shuffle_hash, document_key("row.")], lit(1)
    )
    output = unpack_row(
        with_offsets.withColumnRenamed("start", "slot"), "shard", "slot"
    )
    output.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return spark.read.schema(output.schema).parquet(folder)
