"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from salesflow.llm import embedding_dedup
from salesflow.llm.embedding_dedup import cluster_by_embedding, embedding_near_dedup
from salesflow.llm.quantizer import ProductQuantizer
from tests.llm.corpora import (
    clashing_columns_preserved,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, make_df

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def normalize_vectors(vectors):
    vectors = np.array(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, labels):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    component_ids = np.arange(len(labels))
    while (
        component_ids
        != (updated_ids := np.where(adjacency, component_ids, len(labels)).min(axis=1))
    ).any():
        component_ids = updated_ids
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, degrees[i], component_id, i == component_id)
        for i, component_id in enumerate(component_ids.tolist())
    ]


@pytest.mark.parametrize(("width", "block_size"), [(64, 1024), (5, 40)])
def test_full_recall_near_threshold_and_in_dense_cluster(spark, width, block_size):
    rng = np.random.default_rng(width)
    centroids = normalize_vectors(rng.normal(size=(150, width)))[
        [*range(150)] * 4 + [0] * 300
    ]
    vectors = centroids + 0.14 * normalize_vectors(rng.normal(size=centroids.shape))
    vectors = np.vstack([vectors, vectors[-20:], 3 * vectors[:20]]).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )
    expected = brute_force_dedup(vectors, labels)
    assert sum(degree for _, degree, _, _ in expected) > 10_000
    clusters_df = cluster_by_embedding(
        embeddings_df, list_size=16, sample_size=400, block_size=block_size
    )
    assert_rows_equal(clusters_df.select(*RESULT_COLUMNS), expected)


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiled DataFrame that each search distributes to its tasks."""
    captured_dfs = []
    original_tiles = embedding_dedup._tiles

    def capture_tiles(entries_df, block_size):
        captured_dfs.append(original_tiles(entries_df, block_size))
        return captured_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", capture_tiles)
    return captured_dfs


def test_vector_is_shuffled_once_per_shard_regardless_of_probe_count(spark, tiles):
    vectors = np.random.default_rng(0).normal(size=(2000, 64)).astype(np.float32)
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    cluster_by_embedding(embeddings_df, list_size=32, block_size=1000)
    replication_factor, avg_probes = (
        tiles[0].selectExpr(f"count(*) / {len(vectors)}", "avg(size(probes))").first()
    )
    assert replication_factor <= 3 < avg_probes


@pytest.mark.parametrize(("block_size", "largest_tile"), [(300, 700), (16_384, 3000)])
def test_skewed_inverted_list_is_searched_in_tiles_and_batches(
    spark, tiles, block_size, largest_tile
):
    noise = normalize_vectors(np.random.default_rng(0).normal(size=(1500, 16)))
    vectors = (np.eye(16)[0] + 0.2 * noise).astype(np.float32)
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    clusters_df = cluster_by_embedding(
        embeddings_df, list_size=len(vectors), block_size=block_size
    )
    assert_rows_equal(
        clusters_df.select(*RESULT_COLUMNS),
        brute_force_dedup(vectors, [0] * len(vectors)),
    )
    tile_sizes = collect_dicts(
        tiles[0].groupBy("shard", "member_block", "visitor_block").count()
    )
    assert max(tile["count"] for tile in tile_sizes) <= largest_tile


def test_index_prunes_most_candidate_pairs():
    vectors = normalize_vectors(
        np.random.default_rng(0).normal(size=(4000, 64))
    ).astype(np.float32)
    quantizer = ProductQuantizer.fit(vectors, lists=64, subspaces=8)
    list_ids, codes, errors = quantizer.encode(vectors)
    probe_mask = quantizer.probes(vectors, list_ids, radius=0.2)
    assert (
        probe_mask[np.arange(len(vectors)), list_ids].all() and probe_mask.mean() < 0.15
    )
    member_mask = list_ids == 0
    candidate_mask = quantizer.candidates(
        vectors[probe_mask[:, 0]], 0, codes[member_mask], errors[member_mask], 0.2
    )
    assert candidate_mask.mean() < 0.02


def test_matches_brute_force_on_stored_embeddings(spark):
    rows = read_stored_rows("embeddings")
    expected = brute_force_dedup(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    )
    assert_rows_equal(embedding_near_dedup(spark, get_test_data_dir()), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ] * 2
    cases = [
        (10 + i, vector, 1, 0, 10 + i) for i, vector in enumerate(invalid_vectors)
    ] + [
        (1, [1.0, 0.0], 1, 3, 1),
        (1, [1.0, 0.0], 1, 3, 1),
        (2, [1e38, 1e30], 1, 3, 1),
        (None, [1e-40, 0.0], 1, 3, 1),
        (3, [1.0, 0.0], 2, 0, 3),
        (4, [1.0, 0.0], None, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, *[0.0] * 20], 1, 1, 6),
        (7, [1.0, *[0.01] * 20], 1, 1, 6),
        (8, [1.0, *[0.0] * 19, 1.0], 1, 0, 8),
    ]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, [case[:3] for case in cases])
    clusters_df = cluster_by_embedding(with_clashing_columns(embeddings_df))
    assert_rows_equal(
        clusters_df.select(*RESULT_COLUMNS),
        [
            (vec_id, degree, component_id, vec_id == component_id)
            for vec_id, _, _, degree, component_id in cases
        ],
    )
    assert clashing_columns_preserved(collect_dicts(clusters_df))


def test_handles_empty_input(spark):
    assert cluster_by_embedding(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
