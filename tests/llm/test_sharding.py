"""Test jump consistent hashing and shard file output."""

import zlib
from collections import Counter

import numpy as np
import pytest

from salesflow.llm.sharding import (
    jump_hash,
    jump_hash_shards,
    write_appended_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_skewed_id_documents,
    make_documents,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, settings, collect_tuples


def reference_jump_hash(key, n_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def slots_are_contiguous(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("buckets", [1, 8, 1000])
def test_keys_move_only_into_an_appended_bucket(buckets):
    keys = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    before = jump_hash(keys, buckets)
    after = jump_hash(keys, buckets + 1)
    assert before.tolist() == [
        reference_jump_hash(key, buckets) for key in keys.tolist()
    ]
    assert set(after[before != after]) == {buckets}
    assert (before != after).mean() == pytest.approx(1 / (buckets + 1), abs=0.01)


def test_stored_documents(spark):
    rows = collect_dicts(jump_hash_shards(spark, get_test_data_dir()))
    texts = {row["doc_id"]: row["text"].encode() for row in read_stored_rows()}
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert slots_are_contiguous(rows) and {row["shard"] for row in rows} == set(
        range(8)
    )
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {8}


def test_sharding_of_edge_case_rows_is_independent_of_partitioning(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
        "long " * 200_000,
    ]
    docs = with_clashing_columns(make_documents(spark, texts)).selectExpr(
        "*", "'old' AS Shard"
    )
    sharded_df = write_shards(docs, str(tmp_path / "first"), 3)
    assert slots_are_contiguous(
        collect_dicts(sharded_df)
    ) and clashing_columns_preserved(collect_dicts(sharded_df))
    assert_rows_equal(
        sharded_df.select("doc_id", "text"),
        collect_tuples(docs.select("doc_id", "text")),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            write_shards(docs, str(tmp_path / "second"), 3), collect_tuples(sharded_df)
        )


def test_skewed_ids_are_written_by_multiple_tasks(spark, tmp_path):
    docs = make_skewed_id_documents(spark)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = write_shards(docs, str(tmp_path / "cut"), 4)
    assert slots_are_contiguous(collect_dicts(sharded_df))
    assert (
        max(
            n_rows
            for _, n_rows in collect_tuples(
                sharded_df.groupBy("_metadata.file_path").count()
            )
        )
        < 500
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            write_shards(docs, str(tmp_path / "whole"), 4), collect_tuples(sharded_df)
        )


def test_appended_shards_match_full_rewrite(spark, tmp_path):
    docs = make_documents(spark, [f"text {number}" for number in range(100)])
    expected_df = write_shards(docs, str(tmp_path / "fresh"), 6).filter("shard >= 4")
    assert_rows_equal(
        write_appended_shards(docs, str(tmp_path / "added"), 4, 6),
        collect_tuples(expected_df),
    )


def test_empty_input(spark, tmp_path):
    assert write_shards(
        make_documents(spark, []), str(tmp_path / "shards"), 8
    ).isEmpty()
