"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from salesflow.llm import simhash
from salesflow.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
    simhash_near_dedup,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    generate_text,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, make_df, settings


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4 and labels[a] != labels[
            b
        ]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_stored_documents(spark):
    fingerprints = [
        reference_simhash(row["text"]) for row in read_stored_rows(name="sf0.001")
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", c, i == c)
        for i, c in enumerate(reference_components(fingerprints))
    ]
    assert_rows_equal(simhash_near_dedup(spark, get_test_data_dir("sf0.001")), expected)


@pytest.mark.parametrize("block_size", [3, 1024])
def test_large_near_duplicate_clusters_match_brute_force(spark, block_size):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed, length in enumerate([60, 120, 300]):
        for copy_index in range(60):
            words = generate_text(seed, length).split()
            words[rng.randrange(length)] = f"edit{copy_index}"
            texts.append(" ".join(words))
    texts.append("long text goes on " * 10_000)
    expected = reference_components([reference_simhash(text) for text in texts])
    assert 20 < len(set(expected)) < 150
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = cluster_by_simhash(
            make_documents(spark, texts), block_size=block_size
        )
        assert_rows_equal(
            clusters_df.select("doc_id", "component_id"), enumerate(expected)
        )


def test_connected_cluster_skips_pairwise_block_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_links = simhash._links

    def links_spy(tiles, ring):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, ring)

    monkeypatch.setattr(simhash, "_links", links_spy)
    # Each near node is within the Hamming threshold of exactly one node in the dense cluster.
    dense_nodes = list(range(2**12))
    near_nodes = [0b1111 << shift | 77 * shift for shift in range(12, 52, 4)]
    outlier = 0b11111 << 56
    nodes_df = make_df(
        spark,
        "node BIGINT, first_id BIGINT",
        [(n, n) for n in [*dense_nodes, *near_nodes, outlier]],
    )
    ring = Pigeonring(4, 3)
    clusters_df = cluster_fingerprints(nodes_df, ring, block_size=32).select(
        "node", "component_id"
    )
    assert_rows_equal(
        clusters_df,
        [*((node, 0) for node in dense_nodes + near_nodes), (outlier, outlier)],
    )
    assert sum(tile_row_counts) < 3 * len(dense_nodes) * len(list(ring.key_masks()))


@pytest.mark.parametrize(
    ("distance", "keyed_links"), [(0, 3), (2, 3), (4, 1), (4, 3), (4, 4)]
)
def test_key_and_chain_filters_have_no_false_negatives(distance, keyed_links):
    ring = Pigeonring(distance, keyed_links)
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bits, distance)], np.uint64
    )
    found = np.zeros(len(differences), bool)
    for start_segment, mask in ring.key_masks():
        candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
        found[
            candidates[
                ring.within_reach(
                    differences[candidates], np.full(len(candidates), start_segment)
                )
            ]
        ] = True
    assert found.all()


def test_chain_over_threshold_is_pruned_even_if_total_distance_is_within_limit():
    two_in_second_segment = np.uint64(0b11 << 13)
    five_in_last = np.uint64(0b11111 << 59)
    differences = np.array([two_in_second_segment, five_in_last, two_in_second_segment])
    assert Pigeonring(4, 1).within_reach(differences, np.array([0, 0, 2])).tolist() == [
        2
    ]


def test_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (None, text_b),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (5, text_c), (7, None), (8, " ")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and clashing_columns_preserved(
        collect_dicts(deduped_df)
    )
    expected = [(3, text_a.upper()), (None, text_b), (5, text_c), (7, None)]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
