"""Find near-duplicate embeddings with an IVF-PQ index, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to the inverted list of
its nearest centroid, and probes the lists that could contain a neighbor. List selection and the
quantized distance filter both use conservative bounds, so the index affects cost but not recall.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, ceil, col, count, desc, expr, size
from pyspark.sql.types import StructType

from salesflow.llm.linking import merge_roots, with_component_id
from salesflow.llm.quantizer import ProductQuantizer
from salesflow.llm.rows import pack_row, read_corpus, unpack_row
from salesflow.llm.words import as_binary_array, as_contiguous_bytes, sizes_to_offsets
from salesflow.operators.components import connected_components
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize

_IS_VALID_VECTOR = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x != 0)
"""
# 128-bit hash that identifies a distinct (label, embedding) pair.
_DIGEST_SQL = "format_string('%016x%016x', xxhash64(label, embedding), xxhash64(1, label, embedding))"
_INDEX_ENTRY_SCHEMA = "home INT, probes ARRAY<INT>, codes BINARY, error FLOAT"
# Blocking keys: vectors are only compared if they match on these columns.
_VECTOR_SPACE_KEYS = ["label", "width"]
_SHARD_KEYS = [*_VECTOR_SPACE_KEYS, "shard"]

# Block size limit and per-entry overhead, both measured in 4-byte vector components.
_COMPONENTS_PER_BLOCK = 2**24
_ENTRY_OVERHEAD = 64
_ROWS_PER_BATCH = 1024


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, cluster ID and cluster representative flag."""
    clustered = cluster_by_embedding(read_corpus(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    list_size: int = 256,
    subspaces: int = 8,
    sample_size: int = 65_536,
    block_size: int = 16_384,
) -> DataFrame:
    """Cluster the rows of each ``label`` by the cosine similarity of ``embedding``.

    Two rows match if their similarity, computed in double precision, is at least ``min_cosine``.
    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum
    ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own ID). A row
    has no matches if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions never match. Duplicate rows match each
    other and get the same result. A null ID is kept only if its cluster has no non-null ID.

    The remaining arguments only affect performance. The index is trained on at most
    ``sample_size`` vectors, with one inverted list per ``list_size`` vectors of the largest label,
    capped at an eighth of ``sample_size``. A task computes about ``block_size`` squared distances
    at a time, even on skewed data.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and less than 1")
    packed = pack_row(
        vectors, node=expr(f"IF({_IS_VALID_VECTOR}, {_DIGEST_SQL}, NULL)")
    )
    nodes = materialize(
        packed.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("row.vec_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("row.label").alias("label"),
            any_value("row.embedding").alias("embedding"),
        )
        .withColumn("width", size("embedding"))
    )
    quantizer = _fit_quantizer(nodes, list_size, subspaces, sample_size)
    quantizer_bc = vectors.sparkSession.sparkContext.broadcast(tuple(quantizer))
    entries = materialize(
        _index_vectors(nodes.drop("first_id"), quantizer_bc, min_cosine)
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, ProductQuantizer(*quantizer_bc.value), min_cosine)

    edges = materialize(
        _tiles(entries, block_size)
        .groupBy(*_SHARD_KEYS, "member_block", "visitor_block")
        .applyInArrow(search, "source STRING, target STRING, n_links BIGINT")
        .groupBy("source", "target")
        .agg(F.sum("n_links").alias("n_links"))
    )
    counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("n_links").alias("others")
    )
    components = connected_components(
        edges.filter("source != target").select("source", "target")
    )
    clusters = with_component_id(nodes.select("node", "first_id", "copies"), components)
    clustered = lookup_join(
        packed, lookup_join(clusters, counts, ["node"]), ["node"]
    ).selectExpr(
        "row",
        "zeroifnull(copies - 1) + zeroifnull(others) AS n_links",
        "coalesce(component_id, row.vec_id) AS component_id",
    )
    is_representative = col("component_id").eqNullSafe(col("row.vec_id"))
    return unpack_row(
        clustered.withColumn("kept", is_representative),
        "n_links",
        "component_id",
        "kept",
    )


def _fit_quantizer(
    nodes: DataFrame, list_size: int, subspaces: int, sample_size: int
) -> ProductQuantizer:
    """Fit the quantizer on a sample of the vectors with the most common dimension."""
    top_dimension = (
        nodes.groupBy("width", "label")
        .count()
        .groupBy("width")
        .agg(F.sum("count").alias("total"), F.max("count").alias("largest_label"))
        .orderBy(desc("total"), "width")
        .first()
    )
    if top_dimension is None:
        return ProductQuantizer.fit(np.ones((1, 1)), 1, subspaces)
    num_lists = max(1, min(top_dimension.largest_label // list_size, sample_size // 8))
    sample = (
        nodes.filter(col("width") == top_dimension.width)
        .select("embedding")
        .sample(min(1.0, (sample_size + 32) / top_dimension.total), seed=0)
        .limit(sample_size)
    )
    return ProductQuantizer.fit(_unit_vectors(sample.toArrow()), num_lists, subspaces)


def _index_vectors(
    nodes: DataFrame, quantizer_bc: Broadcast, min_cosine: float
) -> DataFrame:
    """Add each vector's assigned inverted list, probed lists, PQ codes and quantization error."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = ProductQuantizer(*quantizer_bc.value)
        chunk_size = quantizer.rows_per_step()
        for batch in batches:
            for dim in batch["width"].unique():
                same_dim_rows = batch.filter(pc.equal(batch["width"], dim))
                for start in range(0, len(same_dim_rows), chunk_size):
                    yield build_entries(
                        same_dim_rows[start : start + chunk_size], quantizer
                    )

    def build_entries(
        rows: pa.RecordBatch, quantizer: ProductQuantizer
    ) -> pa.RecordBatch:
        points = quantizer.project(_unit_vectors(rows))
        assignments, codes, errors = quantizer.encode(points)
        probe_mask = quantizer.probes(
            points, assignments, _cosine_to_distance(min_cosine)
        )
        list_ids = np.nonzero(probe_mask)[1].astype(np.int32)
        index_columns = {
            "home": assignments.astype(np.int32),
            "probes": pa.ListArray.from_arrays(
                sizes_to_offsets(probe_mask.sum(axis=1)), list_ids
            ),
            "codes": as_binary_array(
                codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
            ),
            "error": errors,
        }
        return pa.record_batch(
            dict(zip(rows.column_names, rows.columns)) | index_columns
        )

    return nodes.mapInArrow(
        index_partition,
        StructType([*nodes.schema, *StructType.fromDDL(_INDEX_ENTRY_SCHEMA)]),
    )


def _tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Pair every block of list members with every block of queries (visitors) in each shard.

    A label's inverted lists are partitioned into shards of about ``block_size`` members. A query
    vector is sent to a shard only once, regardless of how many of that shard's lists it probes.
    """
    shard_counts = entries.groupBy(*_VECTOR_SPACE_KEYS).agg(
        ceil(count("*") / block_size).alias("shards")
    )
    multi_shard_spaces = materialize(shard_counts.filter("shards > 1"))
    sharded = lookup_join(entries, multi_shard_spaces, _VECTOR_SPACE_KEYS).fillna(
        1, "shards"
    )
    probed_shards_sql = "array_distinct(transform(probes, list -> list % shards))"
    exploded = sharded.selectExpr(
        "*",
        f"posexplode(array_prepend({probed_shards_sql}, home % shards)) AS (role, shard)",
    ).withColumn("member", col("role") == 0)
    with_block_counts = lookup_join(
        exploded, materialize(_find_oversized_shards(sharded, block_size)), _SHARD_KEYS
    )
    return (
        with_block_counts.fillna(1, ["member_blocks", "visitor_blocks"])
        .selectExpr(
            "*",
            "pmod(hash(node), IF(member, member_blocks, visitor_blocks)) AS own",
            "explode(sequence(0, IF(member, visitor_blocks, member_blocks) - 1)) AS other",
        )
        .selectExpr(
            *entries.columns,
            "shard",
            "member",
            "IF(member, own, other) AS member_block",
            "IF(member, other, own) AS visitor_block",
        )
    )


def _find_oversized_shards(sharded: DataFrame, block_size: int) -> DataFrame:
    """Return the member and query block counts for shards that need more than one tile.

    A tile is limited to about ``block_size`` squared distance estimates and a bounded number of
    vector components. Using equal block sizes on both sides minimizes replication.
    """
    max_rows_sql = f"({_COMPONENTS_PER_BLOCK} / (width + {_ENTRY_OVERHEAD}))"
    balanced_blocks_sql = "round(sqrt(tiles * members / visitors))"
    return (
        sharded.selectExpr(
            "*", "posexplode(array_prepend(probes, home)) AS (role, list)"
        )
        .groupBy(*_VECTOR_SPACE_KEYS, expr("list % shards AS shard"), "list")
        .agg(
            expr("count_if(role = 0) AS members"),
            expr("count_if(role > 0) AS visitors"),
        )
        .groupBy(*_SHARD_KEYS)
        .agg(
            expr(f"sum(double(members) * visitors) / {block_size**2} AS tiles"),
            F.sum("members").alias("members"),
            F.sum("visitors").alias("visitors"),
        )
        .selectExpr(
            *_SHARD_KEYS,
            f"ceil(greatest({balanced_blocks_sql}, members / {max_rows_sql}, 1)) AS member_blocks",
            f"ceil(greatest(tiles / member_blocks, visitors / {max_rows_sql})) AS visitor_blocks",
        )
        .filter("member_blocks * visitor_blocks > 1")
    )


def _search_tile(
    tile: pa.Table, quantizer: ProductQuantizer, min_cosine: float
) -> pa.Table:
    """Return each matched vector's match count and component root within a tile."""
    tile = tile.combine_chunks()
    encoded = tile["node"].combine_chunks().dictionary_encode()
    digests = encoded.dictionary
    nodes = encoded.indices.to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(digests))
    match_counts = np.zeros(len(digests), np.int64)
    for members, queries in _iter_candidate_batches(tile):
        pairs = _find_similar_pairs(
            tile.take(members), tile.take(queries), quantizer, min_cosine
        )
        left, right = members[pairs[0]], queries[pairs[1]]
        np.add.at(match_counts, nodes[left], copies[right])
        np.add.at(match_counts, nodes[right], copies[left])
        merge_roots(roots, nodes[left], nodes[right])
    edges = {"source": digests, "target": digests.take(roots), "n_links": match_counts}
    return pa.table(edges).filter(match_counts > 0)


def _iter_candidate_batches(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of member and query row indices for each inverted list."""

    def split_batches(rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[i : i + _ROWS_PER_BATCH] for i in range(0, len(rows), _ROWS_PER_BATCH)
        ]

    is_member = tile["member"].to_numpy()
    assignments = tile["home"].to_numpy()
    list_ids = np.unique(assignments[is_member])
    probed_lists = pc.list_flatten(tile["probes"]).to_numpy()
    queries = pc.list_parent_indices(tile["probes"]).to_numpy()
    is_local_probe = ~is_member[queries] & np.isin(probed_lists, list_ids)
    probed_lists = probed_lists[is_local_probe]
    queries = queries[is_local_probe]
    for list_id in list_ids:
        members = np.flatnonzero(is_member & (assignments == list_id))
        yield from product(
            split_batches(members), split_batches(queries[probed_lists == list_id])
        )


def _find_similar_pairs(
    members: pa.Table, queries: pa.Table, quantizer: ProductQuantizer, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching member-query pairs, excluding pairs counted elsewhere."""
    query_vectors = _unit_vectors(queries)
    is_candidate = quantizer.candidates(
        quantizer.project(query_vectors),
        members["home"][0].as_py(),
        as_contiguous_bytes(members["codes"].combine_chunks()).reshape(
            len(members), -1
        ),
        members["error"].to_numpy(),
        _cosine_to_distance(min_cosine),
    )
    is_candidate &= _is_canonical_pair(members, queries)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    cols = np.flatnonzero(is_candidate.any(axis=0))
    cosines = _unit_vectors(members)[rows] @ query_vectors[cols].T
    member_idx, query_idx = np.nonzero(
        is_candidate[np.ix_(rows, cols)] & (cosines >= min_cosine)
    )
    return rows[member_idx], cols[query_idx]


def _is_canonical_pair(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates symmetric member-query pairs.

    If two vectors probe each other's lists, keep the pair whose query has the greater digest.
    """
    assignments = queries["home"].combine_chunks().dictionary_encode()
    probed = pc.index_in(
        pc.list_flatten(members["probes"]), assignments.dictionary
    ).fill_null(-1)
    probe_mask = np.zeros((len(members), len(assignments.dictionary) + 1), bool)
    probe_mask[
        pc.list_parent_indices(members["probes"]).to_numpy(), probed.to_numpy()
    ] = True
    digests = pa.concat_tables([members, queries])["node"]
    ranks = pc.rank(digests, tiebreaker="dense").to_numpy()
    is_ordered = np.less.outer(ranks[: len(members)], ranks[len(members) :])
    return is_ordered | ~probe_mask[:, assignments.indices.to_numpy()]


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    # Rescale first to avoid overflow or underflow when computing the norm.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_distance(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine)
