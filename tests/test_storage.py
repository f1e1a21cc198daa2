"""Tests for output tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.scratch import materialize, get_shared_folder, short_lived_scratch
from salesflow.storage.files import exists
from salesflow.storage.tables import (
    BatchTable,
    MergeOnReadTable,
    BatchOrigin,
    RangeIndexedTable,
    MultiWriterTable,
    VersionedTable,
    remembered_listings,
)
from salesflow.storage.versions import VersionStore
from tests.support import assert_rows_equal, at, make_df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_cleanup_only_drops_tables_created_in_scope(spark):
    before = materialize(spark.range(1)).inputFiles()[0]
    with short_lived_scratch(spark):
        during = materialize(spark.range(1)).inputFiles()[0]
    after = materialize(spark.range(1)).inputFiles()[0]
    assert [exists(spark, file) for file in (before, during, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(PySparkException):
        table.append(
            0, spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert table.batches() == []

    table.append(0, spark.range(2))
    table.append(0, spark.range(5))
    table.append(10, spark.range(0))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0)])
    assert table.highest("id", default=-1) == 1


def test_publish_only_expires_versions_from_same_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id BIGINT").publish(0, spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    for version in (1, 2, 3):
        table.publish(version, spark.range(version, version + 1))
    assert table.batches() == [0, 2, 3]
    assert_rows_equal(table.current(), [(3,)])


def test_upsert_is_idempotent_across_compactions(spark, tmp_path):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "id BIGINT, n BIGINT", merge, compact_every=2
    )
    for batch_id in range(5):
        for _ in range(2):
            table.upsert(
                batch_id, spark.range(batch_id + 1).selectExpr("id", "1L AS n")
            )
        assert_rows_equal(
            table.read(), [(key, batch_id + 1 - key) for key in range(batch_id + 1)]
        )
    assert not (tmp_path / "changes" / "batch=0").exists()


def test_large_table_skips_compaction_for_small_changes(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id BIGINT", DataFrame.distinct, compact_every=1
    )
    for batch_id, id_range in enumerate([(0, 50_000), (-1, 1), (0, 60_000)]):
        table.upsert(batch_id, spark.range(*id_range))
    assert {path.name for path in (tmp_path / "snapshots").iterdir()} == {
        "batch=0",
        "batch=2",
    }
    assert table.read().count() == 60_001


def test_late_arriving_fact_reads_versions_dropped_from_snapshot(spark, tmp_path):
    schema = "key STRING, arrived_at TIMESTAMP, offset_no BIGINT"
    store = VersionStore(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch_id in range(3):
        versions = [
            ("k", at(hours=batch_id), batch_id),
            ("unused", at(), 10 + batch_id),
        ]
        store.add(batch_id, make_df(spark, schema, versions))

    def get_version_offsets(hour):
        fact_df = make_df(spark, schema, [("k", at(hours=hour), 0)])
        return store.versions_for(fact_df).select("offset_no")

    assert_rows_equal(get_version_offsets(1), [(1,), (2,)])
    assert_rows_equal(get_version_offsets(0.5), [(0,), (1,), (2,)])


def test_late_arriving_fact_scans_only_archive_covering_its_timestamp(spark, tmp_path):
    schema = "key STRING, arrived_at TIMESTAMP, offset_no BIGINT"
    store = VersionStore(spark, str(tmp_path), schema, ["key"], snapshot_every=13)
    for batch_id in range(40):
        store.add(
            batch_id, make_df(spark, schema, [("k", at(hours=batch_id), batch_id)])
        )
    versions_df = store.versions_for(make_df(spark, schema, [("k", at(hours=30.5), 0)]))
    assert_rows_equal(
        versions_df.select("offset_no"), [(batch_id,) for batch_id in range(25, 40)]
    )
    scanned_partitions = {
        "/".join(file.split("/")[-3:-1])
        for file in versions_df.inputFiles()
        if "=" in file
    }
    assert scanned_partitions == {
        "history/batch=39",
        "snapshots/batch=38",
        "archive/batch=38",
    }


def test_multi_writer_table_tracks_batches_per_writer(spark, tmp_path):
    writer_a, writer_b = (
        MultiWriterTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )
    listing_cache = {}
    with remembered_listings(listing_cache):
        assert writer_a.append_from(BatchOrigin("a", 0), lambda: spark.range(1)) == 0
    assert writer_b.append_from(BatchOrigin("b", 0), lambda: spark.range(1, 2)) == 1
    with remembered_listings(listing_cache):
        assert writer_a.append_from(BatchOrigin("a", 0), lambda: spark.range(9)) == 0
        assert writer_a.append_from(BatchOrigin("a", 1), lambda: spark.range(2, 3)) == 2

    def build_batch_with_write_conflict():
        writer_b.append_from(BatchOrigin("b", 1), lambda: spark.range(3, 4))
        return spark.range(9)

    with pytest.raises(FileExistsError):
        writer_a.append_from(BatchOrigin("a", 2), build_batch_with_write_conflict)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(n, n) for n in range(4)])


def test_writer_caches_directory_listing(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    with remembered_listings({}):
        table.append(table.next_batch(), spark.range(1))
        monkeypatch.setattr("salesflow.storage.tables.child_names", None)
        table.append(table.next_batch(), spark.range(2))
        assert (table.batches(), table.highest("id", default=None)) == ([0, 1], 1)


def test_range_query_scans_only_overlapping_batches(spark, tmp_path):
    table = RangeIndexedTable(spark, str(tmp_path), "second BIGINT", "second")
    for batch_id in range(4):
        table.append(
            batch_id,
            spark.range(100 * batch_id, 100 * batch_id + 100, 1, 1).toDF("second"),
        )
    table.append(4, make_df(spark, "second BIGINT", [(None,)]))
    result_df = table.within([(10, 11), (399, 450)])
    assert_rows_equal(result_df, [(10,), (11,), (399,)])
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "batch=0",
        "batch=3",
    }
    assert table.within([]).isEmpty()
