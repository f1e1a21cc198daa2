"""Tests for the CLI and the connector logic that can run without external systems."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from salesflow.cli import main
from salesflow.jobs import JOBS
from salesflow.sources.tables import read_table
from salesflow.sources.topics import Topic, from_kafka_records
from salesflow.streaming.catalog import STREAMS
from salesflow.streaming.kafka import KafkaForwarder
from tests.support import assert_rows_equal, at, make_df, collect_tuples


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (len(JOBS) + len(STREAMS))


def test_job_docs_are_up_to_date(capsys):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    main(["describe"])
    assert capsys.readouterr().out == job_docs
    main(["describe", "audit_sample"])
    assert "`size=20`, `seed=0`" in capsys.readouterr().out


def test_run_applies_settings_and_saves_result(spark, sample, tmp_path):
    main(
        [
            "run",
            "audit_sample",
            sample.path,
            "--set",
            "size=1",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    sampled_df = spark.read.parquet(str(tmp_path / "out"))
    assert sampled_df.count() == sampled_df.select("country").distinct().count() > 0


def test_stream_ingests_request_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xml").write_bytes(b"<a>\xff</a>")
    for _ in range(2):
        main(
            [
                "stream",
                "ingest-seller-files",
                str(tmp_path / "in"),
                "--folder",
                str(tmp_path),
            ]
        )
    published_df = Topic(spark, str(tmp_path / "topic")).read()
    records_df = KafkaForwarder(spark, str(tmp_path), "unused").prepare(published_df)
    assert_rows_equal(
        records_df, [("sales.raw.sellers.webservice.v1", "a.xml", "<a>�</a>")]
    )


def test_poll_queries_only_new_ids(spark, sample, tmp_path, database):
    routing_args = [
        "--set",
        r"route_pattern=(\w+)\..*",
        "--set",
        "route_replacement=all-$1",
    ]
    for max_id in (10, 10, 25):
        products_df = read_table(spark, sample.path, "product_rows").filter(
            f"id <= {max_id}"
        )
        products_df.createOrReplaceTempView("products")
        main(["poll-products", "jdbc:unused", str(tmp_path), *routing_args])
    topic = Topic(spark, str(tmp_path))
    assert topic.batches() == [10, 25]
    assert database == [("id", 1, 11, 8), ("id", 11, 26, 8)]
    assert_rows_equal(topic.read().groupBy("topic").count(), [("all-products", 25)])


def test_polling_continues_until_stopped(
    spark, sample, tmp_path, database, monkeypatch
):
    products_df = read_table(spark, sample.path, "product_rows")
    max_ids = [5, 8]

    def add_rows_or_stop(_seconds):
        if not max_ids:
            return True
        products_df.filter(f"id <= {max_ids.pop(0)}").createOrReplaceTempView(
            "products"
        )
        return False

    monkeypatch.setattr(
        "salesflow.cli._stop_signal", lambda: SimpleNamespace(wait=add_rows_or_stop)
    )
    products_df.limit(0).createOrReplaceTempView("products")
    main(["poll-products", "jdbc:unused", str(tmp_path), "--pause", "5"])
    assert Topic(spark, str(tmp_path)).batches() == [5, 8]


def test_result_export_backfills_rows_after_partial_failure(spark, sample, database):
    results_df = read_table(spark, sample.path, "stored_results")
    results_df.filter("id % 3 = 0").createOrReplaceTempView("result_entity")
    main(["export-results", sample.path, "jdbc:unused"])
    assert_rows_equal(spark.table("result_entity"), collect_tuples(results_df))


def test_lineage_export_writes_one_line_per_event(spark, sample, tmp_path):
    main(
        [
            "export-lineage",
            f"{sample.path}/lineage_events.parquet",
            str(tmp_path / "out"),
        ]
    )
    events = [
        json.loads(line)
        for (line,) in collect_tuples(spark.read.text(str(tmp_path / "out")))
    ]
    run_ids = [event["run_id"] for event in sample.rows("lineage_events")]
    assert sorted(event["run"]["runId"] for event in events) == sorted(run_ids)


def test_kafka_offsets_are_unique_across_partitions(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [
        (None, b"a", 0, 1, at()),
        (b"k", b"b", 1, 1, at()),
        (None, None, 1, 0, at()),
    ]
    messages_df = from_kafka_records(make_df(spark, schema, rows)).orderBy("offset_no")
    assert collect_tuples(messages_df.select("msg_key", "payload")) == [
        (None, None),
        (None, "a"),
        ("k", "b"),
    ]
    assert messages_df.select("offset_no").distinct().count() == 3

    out_of_range_df = make_df(spark, schema, [(None, b"c", 4096, 0, at())])
    with pytest.raises(Exception, match="more than 4096 partitions"):
        from_kafka_records(out_of_range_df).collect()
    assert (
        from_kafka_records(out_of_range_df, most_partitions=8192).first().offset_no
        == 4096
    )
