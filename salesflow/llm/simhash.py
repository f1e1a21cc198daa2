"""Near-duplicate detection with SimHash, using the pigeonring principle to filter candidates.

Split a fingerprint into a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits,
there is a start segment from which every chain of ``k`` consecutive segments differs in at most
``k * t / m`` bits (Qin and Xiao, 2018). The first segments of that chain form the shuffle key, the
rest prune pairs within a task, and only the remaining pairs get a full Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr

from salesflow.llm.linking import merge_roots, with_component_id
from salesflow.llm.rows import (
    document_key,
    pack_row,
    read_corpus,
    text_bytes,
    unpack_row,
)
from salesflow.operators.components import condense, connected_components, relabel
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize, materialize_and_count

BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    return cluster_by_simhash(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "kept",
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    keyed_links: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the cluster's minimum id)
    and ``kept`` (whether the row is that document) for every input row. Null and blank texts have
    fingerprint 0 and are clustered normally. A null id is kept only if its cluster has no non-null
    id. Among different texts with the same id, the lowest hash is kept. Duplicate rows get the same
    result.

    ``keyed_links`` and ``block_size`` only affect how the work is partitioned. ``keyed_links`` is
    the chain length used in the shuffle key: the default gives each fingerprint 25 keys of 26 bits,
    and 4 gives 70 keys of 32 bits. Buckets larger than ``block_size`` are split into blocks that
    are searched by different tasks.
    """
    ring = Pigeonring(max_distance, keyed_links)
    hashed = materialize(
        docs.select(
            document_key().alias("doc"),
            simhash(text_bytes(), shingle_words).alias("node"),
        )
    ).withColumn("id", expr("(doc.doc_id IS NULL AS unnamed, doc)"))
    nodes = materialize(hashed.groupBy("node").agg(F.min("id").alias("first_id")))
    return lookup_join(
        hashed, cluster_fingerprints(nodes, ring, block_size), ["node"]
    ).selectExpr(
        "doc.*",
        "node AS fingerprint",
        "component_id.doc.doc_id AS component_id",
        "id = component_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_by_simhash``."""
    clusters = cluster_by_simhash(docs, **options)
    canonical_keys = clusters.filter("kept").selectExpr("(doc_id, text_hash) AS doc")
    # Matching the key types exactly lets the window reuse the join's shuffle of the texts.
    join_key = document_key().cast(canonical_keys.schema["doc"].dataType)
    canonical_rows = pack_row(docs, doc=join_key).join(
        canonical_keys, "doc", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return unpack_row(canonical_rows.withColumn("copy", row_number).filter("copy = 1"))


def simhash(utf8: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased before hashing. Repeated shingles count once per occurrence,
    and a text shorter than ``shingle_words`` is treated as a single shingle.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bit_votes = np.zeros(BITS, np.int64)
        for chunk in batched(hashes, _SHINGLES_PER_BATCH):
            bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(
                -1, BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
        return np.packbits(bit_votes > 0).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(text.as_py()) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return arrow_udf(compute_fingerprints, "long")(utf8)


class Pigeonring:
    """Candidate filter on ``max_distance + 1`` segments; a chain of k may differ in k - 1 bits."""

    def __init__(self, max_distance: int, keyed_links: int):
        if not 0 <= max_distance < BITS // 2 or keyed_links < 1:
            raise ValueError(
                "max_distance must be from 0 to 31, and keyed_links positive"
            )
        self.max_distance = max_distance
        self._keyed_links = min(keyed_links, max_distance + 1)
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        segments = np.array_split(bits, max_distance + 1)
        self._chains = [
            segments[start:] + segments[:start] for start in range(len(segments))
        ]
        self._chain_masks = np.cumsum(
            [list(map(np.sum, chain)) for chain in self._chains], axis=1
        )

    def key_masks(self) -> Iterator[tuple[int, int]]:
        """Yield the (start segment, bit mask) pairs used to build shuffle keys.

        Fingerprints within ``max_distance`` are equal under at least one mask. Each mask covers a
        chain's first segment and the halves of the following segments, excluding the halves that
        are allowed to differ.
        """
        for start, (head, *rest) in enumerate(self._chains):
            key_segments = rest[: self._keyed_links - 1]
            halves = [
                half for segment in key_segments for half in np.array_split(segment, 2)
            ]
            for differing in combinations(range(len(halves)), len(key_segments)):
                if all(
                    index // 2 >= n_prior_diffs
                    for n_prior_diffs, index in enumerate(differing)
                ):
                    matching = [
                        half
                        for index, half in enumerate(halves)
                        if index not in differing
                    ]
                    yield start, int(
                        np.concatenate([head, *matching]).sum().view(np.int64)
                    )

    def within_reach(self, xors: np.ndarray, start_segments: np.ndarray) -> np.ndarray:
        """Return the indices of the XORs that pass the chain filter and Hamming distance check."""
        candidates = np.arange(len(xors))
        for threshold in range(1, self.max_distance):
            chain_xors = (
                xors[candidates]
                & self._chain_masks[start_segments[candidates], threshold]
            )
            candidates = candidates[np.bitwise_count(chain_xors) <= threshold]
        return candidates[np.bitwise_count(xors[candidates]) <= self.max_distance]


def cluster_fingerprints(
    nodes: DataFrame, ring: Pigeonring, block_size: int
) -> DataFrame:
    """Label each distinct fingerprint (``node``) with the minimum ``first_id`` in its component.

    The first pass searches each block of a bucket independently. This fully resolves single-block
    buckets and connects most of any large near-duplicate cluster. The second pass runs the
    comparisons that could still merge two components, which avoids comparing the bulk of a large
    cluster across every pair of blocks.
    """
    keys_sql = ", ".join(
        f"({start}Y AS first, xxhash64({index}, node & {mask}L) AS bucket)"
        for index, (start, mask) in enumerate(ring.key_masks())
    )
    bucketed = nodes.selectExpr("node", f"inline(array({keys_sql}))")
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets, n_skewed = materialize_and_count(block_counts.filter("blocks > 1"))
    members = lookup_join(bucketed, skewed_buckets, ["bucket"])
    salted_key = expr("xxhash64(bucket, pmod(hash(bucket, node), blocks))")
    components = connected_components(
        materialize(_links(members.withColumn("tile", salted_key), ring))
    )
    if not n_skewed:
        return with_component_id(nodes, components)

    components = materialize(components)
    skewed = members.filter("blocks > 1").selectExpr(
        "bucket", "first", "node", "node AS component"
    )
    residual_edges = _links(
        _build_residual_tiles(relabel(skewed, "component", components), block_size),
        ring,
    )
    component_edges = materialize(condense(residual_edges, components))
    return with_component_id(nodes, components, connected_components(component_edges))


def _build_residual_tiles(skewed: DataFrame, block_size: int) -> DataFrame:
    """Build the block pairs (tiles) to compare in the second pass.

    Nodes outside their bucket's largest component are flagged as ``stray``. Each block of these
    nodes is paired with every other block in the bucket.
    """
    bucket_stats = (
        skewed.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(component, (count, component)) AS largest"),
            expr(f"ceil(max(count) / {block_size}) AS joined_blocks"),
            expr(f"ceil((sum(count) - max(count)) / {block_size}) AS stray_blocks"),
        )
    )
    salt = "hash(node)"
    return (
        lookup_join(skewed, materialize(bucket_stats), ["bucket"])
        .filter("stray_blocks > 0")
        .withColumn("stray", col("component") != col("largest"))
        .selectExpr(
            "bucket",
            "first",
            "node",
            # The largest component's blocks are numbered from 0 up, and the others from -1 down.
            f"IF(stray, -1 - pmod({salt}, stray_blocks), pmod({salt}, joined_blocks)) AS block",
            "explode(sequence(-stray_blocks, IF(stray, joined_blocks - 1, -1))) AS partner",
        )
        .filter("block != partner")
        .withColumn("tile", expr("xxhash64(bucket, sort_array(array(block, partner)))"))
    )


def _links(tiles: DataFrame, ring: Pigeonring) -> DataFrame:
    """Return enough edges to connect all near-duplicate fingerprints within each ``tile``."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_tiles(batch, ring) for batch in _rebatch_by_tile(batches))

    sorted_tiles = (
        tiles.select("tile", "first", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_tiles.mapInArrow(
        search_partition, "source BIGINT, target BIGINT"
    ).distinct()


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _search_tiles(batch: pa.RecordBatch, ring: Pigeonring) -> pa.RecordBatch:
    """Compare all row pairs in each tile and return edges from nodes to their union-find roots."""
    tiles, start_segments, nodes = (column.to_numpy() for column in batch.columns)
    roots = np.arange(len(batch))
    left = np.arange(len(batch))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(batch)]
        left = left[tiles[left] == tiles[left + offset]]
        xors = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
        matches = left[ring.within_reach(xors, start_segments[left])]
        merge_roots(roots, matches, matches + offset)
    non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[non_root], "target": nodes[roots][non_root]}
    )
