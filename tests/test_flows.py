"""Test ingestion, processor, consumer and end-to-end flows against brute-force references."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from salesflow.plans.end_to_end import SalesLoad, sales_end_to_end
from salesflow.plans.lookups import replay_enriched_documents
from salesflow.plans.product_poll import product_table_poll
from salesflow.sources.topics import RESULT_TOPIC
from salesflow.streaming.consumer import result_consumer_stream
from salesflow.streaming.end_to_end import (
    configured_site_flow_stream,
    sales_end_to_end_stream,
    stage_telemetry_stream,
)
from salesflow.streaming.ingest import invoice_file_ingest, seller_soap_ingest
from salesflow.streaming.processor import invoice_processor_stream
from salesflow.streaming.stage import Stage
from tests import awkward
from tests import brute_force as bf
from tests.support import assert_rows_equal, at, collect_dicts, make_soap_envelope


def test_sales_end_to_end(spark, tables, tmp_path):
    city_amounts, seller_amounts = {}, {}
    for record in tables.file_records.values():
        name, city, country = bf.get_seller_details(record)
        city_amounts.setdefault((city, None, None), []).append(
            bf.number(record, "total_amount")
        )
        seller_amounts.setdefault((None, name, country), []).append(
            bf.number(record, "total_amount")
        )
    expected = [
        (report, rank, *key, total)
        for report, groups in (("city", city_amounts), ("salesman", seller_amounts))
        for rank, key, total in bf.build_leaderboard(groups)
    ]
    for _ in range(2):
        assert_rows_equal(sales_end_to_end(spark, tables.path, str(tmp_path)), expected)

    load = SalesLoad(spark, str(tmp_path))
    records = {
        row["msg_key"]: bf.parse(row["payload"])
        for row in collect_dicts(load.records.read())
    }
    assert all(record.pop("processed_at") for record in records.values())
    assert records == tables.file_records
    assert_rows_equal(
        load.results.read().select("id"), [(n + 1,) for n in range(len(records))]
    )
    expected_quarantined = [
        row.values()
        for row in tables.rows("invoice_files")
        if row["file_name"].endswith(".json") and row["file_name"] not in records
    ]
    assert_rows_equal(load.quarantine.read(), expected_quarantined)


def test_sales_end_to_end_stream(spark, tables):
    expected = [
        (
            file_name,
            record.get("original_invoice_id"),
            record["status"],
            *bf.get_seller_details(record),
            float(bf.number(record, "total_amount")),
            *bf.count_lookups(record),
        )
        for file_name, record in tables.file_records.items()
    ]
    results_df = sales_end_to_end_stream(spark, tables.path)
    assert_rows_equal(results_df.drop("id"), expected)
    assert_rows_equal(results_df.select("id"), [(n + 1,) for n in range(len(expected))])


def test_invoice_file_ingest(spark, tables):
    def build_expected_row(file_name, modified_at, content):
        outcome = "ERROR" if bf.parse(content) is bf.MISSING else "PROCESSED"
        outcome = outcome if file_name.endswith(".json") else "IGNORED"
        topic = "sales.raw.invoice.files.v1"
        message = (topic, content) if outcome == "PROCESSED" else (None, None)
        return file_name, modified_at, outcome, len(content.encode()), *message

    expected = [
        build_expected_row(*row.values()) for row in tables.rows("invoice_files")
    ]
    assert_rows_equal(invoice_file_ingest(spark, tables.path), expected)


def test_product_table_poll(spark, tables, tmp_path):
    rows = tables.rows("product_rows")
    expected = [
        (row["id"], "products.raw.postgres.v1", *list(row.values())[1:]) for row in rows
    ]
    for num_polls in (4, 2):
        topic_df = product_table_poll(spark, tables.path, str(tmp_path), num_polls)
        assert_rows_equal(topic_df.drop("payload"), expected)
    for message in collect_dicts(topic_df):
        payload = json.loads(message["payload"])
        assert list(payload) == list(rows[0])
        assert payload["price_usd"] == float(message["price_usd"])
        assert payload["created_at"] == message["created_at"].isoformat(
            timespec="microseconds"
        )


def test_seller_soap_ingest(spark, tables):
    def build_expected_row(m):
        text = None if m.payload is None else m.payload.decode(errors="replace")
        has_invalid_utf8 = text is not None and text.encode() != m.payload
        return (
            m.id,
            "sales.raw.sellers.webservice.v1",
            m.key,
            text,
            m.at,
            has_invalid_utf8,
        )

    assert_rows_equal(
        seller_soap_ingest(spark, tables.path),
        map(build_expected_row, tables.seller_messages),
    )


def test_invoice_processor_stream(spark, tables):
    def build_expected_row(m):
        record = bf.build_result_record(m, tables.products, tables.sellers, m.at)
        if record["status"] == "ERROR":
            return m.id, m.key, True, "ERROR", *[None] * 9
        return (
            *(m.id, m.key, True, "PROCESSED", m.invoice_id, m.status),
            float(m.amount) if bf.has_path(m.doc, "total") else None,
            *bf.count_lookups(record),
            (
                None
                if m.ssn is None
                else record["raw_data"]["seller"]["seller_lookup_status"]
            ),
            *bf.get_seller_details(record),
        )

    records_df = invoice_processor_stream(spark, tables.path)
    actual_df = records_df.withColumn("processed_at", records_df.processed_at > 0)
    assert_rows_equal(actual_df, map(build_expected_row, tables.invoice_messages))


def test_result_consumer_stream(spark, tables):
    expected = [
        (
            *(row_id, m.id, m.text("original_invoice_id")),
            *bf.get_seller_details(m.doc),
            *(
                m.text("status"),
                float(m.number("total_amount")),
                int(m.number("processed_at")),
            ),
        )
        for row_id, m in enumerate(sorted(tables.results, key=lambda m: m.id), 1)
    ]
    assert_rows_equal(result_consumer_stream(spark, tables.path), expected)


def test_invoice_at_max_nesting_depth_is_not_dropped(spark, tmp_path):
    nested_json = '{"invoiceId": "A", "total": 5, "x": ' + "[" * 999 + "]" * 999 + "}"
    rows = {
        "invoice_messages": [(0, None, nested_json, at())],
        "invoice_files": [("a.json", at(), nested_json)],
    }
    data_dir = awkward.write(tmp_path, rows)
    assert replay_enriched_documents(spark, data_dir).first().original_invoice_id == "A"
    assert sales_end_to_end(spark, data_dir).first().total_amount == 5
    assert (
        sales_end_to_end_stream(spark, data_dir, batches=1).first().status
        == "PROCESSED"
    )


def test_configured_site_flow_stream(spark, tables):
    sellers = []
    for row in tables.rows("seller_messages"):
        document = bf.decode((row["body"] or b"").decode(errors="replace"))
        json_fields = {name: bf.text(document, name) for name in bf.SELLER_FIELDS}
        soap_fields = bf.shred(row["body"])
        payload_format, fields = (
            ("SOAP", soap_fields)
            if isinstance(soap_fields, dict)
            else ("JSON", json_fields)
        )
        if not bf.is_blank(fields.get("ssn")):
            sellers.append(
                (row["arrived_at"], row["offset_no"], payload_format, fields)
            )

    def build_expected_row(message):
        if message not in tables.invoices:
            return message.id, "ERROR", None, 0.0, 0, None, None, None, None
        candidates = [
            s for s in sellers if s[3]["ssn"] == message.ssn and s[0] <= message.at
        ]
        *_, payload_format, seller = max(candidates, default=(None, {}))
        record = bf.build_result_record(message, tables.catalog, {}, message.at)
        lookup_values = (seller.get(name) for name in ("sellerName", "city", "country"))
        details = (
            old if new is None else new
            for new, old in zip(lookup_values, bf.get_seller_details(record))
        )
        invoice_fields = (
            message.invoice_id,
            float(message.amount),
            bf.count_lookups(record)[0],
        )
        return message.id, "PROCESSED", *invoice_fields, payload_format, *details

    results_df = configured_site_flow_stream(spark, tables.path, batches=2)
    assert_rows_equal(results_df, map(build_expected_row, tables.invoice_messages))


def test_stage_telemetry_stream(spark, tables):
    def count_written_and_errors(text):
        return (0, 1) if bf.parse(text) is bf.MISSING else (1, 0)

    files = [
        row
        for row in tables.rows("invoice_files")
        if row["file_name"].endswith(".json")
    ]
    records_by_job = {
        "invoices-file-connector": [
            (f["modified_at"], *count_written_and_errors(f["content"])) for f in files
        ],
        "products-jdbc-connector": [
            (p["created_at"], 1, 0) for p in tables.rows("product_rows")
        ],
        "sellers-webservice-connector": [(m.at, 1, 0) for m in tables.seller_messages],
        "invoice-stream-processor": [
            (m.at, 1, int(m not in tables.invoices)) for m in tables.invoice_messages
        ],
        "result-consumer": [
            (m.at, *count_written_and_errors(m.payload)) for m in tables.result_messages
        ],
    }
    expected = []
    for job, records in records_by_job.items():
        totals = Counter()
        for day, rows in sorted(
            bf.group_by(records, lambda record: record[0].date()).items()
        ):
            counts = {
                "written": sum(row[1] for row in rows),
                "errors": sum(row[2] for row in rows),
            }
            totals.update(counts)
            expected.append(
                ("here", job, day, len(rows), *counts.values(), *totals.values())
            )
    assert_rows_equal(
        stage_telemetry_stream(spark, tables.path, batches=2, namespace="here"),
        expected,
    )


@pytest.fixture
def one_large_file(tmp_path, monkeypatch):
    """Write two topics of 2,000 synthetic messages, each as one file above the task size limit."""
    monkeypatch.setattr("salesflow.streaming.replay.TASK_BYTES", 2**11)
    rows = [
        (n, None, json.dumps({"invoiceId": str(n)}), at(seconds=n)) for n in range(2000)
    ]
    return awkward.write(tmp_path, {"invoice_messages": rows, "result_messages": rows})


@pytest.fixture
def task_rows(monkeypatch):
    """Track the maximum rows per partition across batches, keyed by the stage's job name."""
    max_rows = Counter()
    original_handle = Stage.handle

    def count_and_handle(stage, batch_df, origin):
        for _, row_count in batch_df.groupBy(spark_partition_id()).count().collect():
            max_rows[stage.job.name] = max(max_rows[stage.job.name], row_count)
        return original_handle(stage, batch_df, origin)

    monkeypatch.setattr(Stage, "handle", count_and_handle)
    return max_rows


def test_site_flow_splits_large_batch_into_small_partitions(
    spark, one_large_file, task_rows
):
    results_df = configured_site_flow_stream(spark, one_large_file, batches=1)
    assert_rows_equal(
        results_df.select("offset_no", "invoice_id"), [(n, str(n)) for n in range(2000)]
    )
    assert 0 < task_rows["invoice-stream-processor"] < 200


def test_standalone_stages_split_large_batch_into_small_partitions(
    spark, one_large_file, task_rows
):
    counts_df = stage_telemetry_stream(spark, one_large_file, batches=1)
    jobs = ["invoice-stream-processor", "result-consumer"]
    expected = [(job, 2000, 2000, 0) for job in jobs]
    assert_rows_equal(
        counts_df.select("job_name", "records_in", "written", "errors"), expected
    )
    assert all(0 < task_rows[job] < 200 for job in jobs)


def test_processor_splits_large_batch_into_small_partitions(
    spark, one_large_file, task_rows
):
    records_df = invoice_processor_stream(spark, one_large_file, batches=2)
    expected = [(n, str(n)) for n in range(2000)]
    assert_rows_equal(records_df.select("offset_no", "original_invoice_id"), expected)
    assert 0 < task_rows["invoice-stream-processor"] < 200


@pytest.fixture
def many_lookups(tmp_path, monkeypatch):
    """Write 2,000 synthetic invoices for one seller, too many for the session's shuffle partitions."""
    monkeypatch.setattr("salesflow.records.enrichment.TASK_PAYLOAD_BYTES", 2**12)
    monkeypatch.setattr("salesflow.operators.timelines.TASK_ROWS", 200)
    invoices = (
        {
            "invoiceId": str(n),
            "seller": {"ssn": "S"},
            "items": [{"itemId": f"P{n % 200}"}],
        }
        for n in range(2000)
    )
    topics = {
        "invoice_messages": [
            (n, None, json.dumps(invoice), at(minutes=n))
            for n, invoice in enumerate(invoices)
        ],
        "product_messages": [
            (n, None, json.dumps({"sku": f"P{n}"}), at()) for n in range(100)
        ],
        "seller_messages": [
            (
                n,
                None,
                make_soap_envelope(ssn="S", city=f"C{n}").encode(),
                at(minutes=500 * n),
            )
            for n in range(4)
        ],
    }
    return awkward.write(tmp_path, topics)


def get_max_records_per_task(spark, processor_dir):
    records_df = spark.read.parquet(f"{processor_dir}/{RESULT_TOPIC}")
    return max(
        row_count
        for _, row_count in records_df.groupBy("_metadata.file_path").count().collect()
    )


def test_processor_joins_large_batch_in_small_partitions(spark, many_lookups, tmp_path):
    records_df = invoice_processor_stream(
        spark, many_lookups, f"{tmp_path}/out", batches=1
    )
    expected = [(n, int(n % 200 < 100), f"C{n // 500}") for n in range(2000)]
    assert_rows_equal(
        records_df.select("offset_no", "lines_found", "seller_city"), expected
    )
    assert get_max_records_per_task(spark, f"{tmp_path}/out") < 100


def test_standalone_processor_counts_batch_joined_in_small_partitions(
    spark, many_lookups, tmp_path
):
    counts_df = stage_telemetry_stream(
        spark, many_lookups, f"{tmp_path}/out", batches=1
    )
    daily_counts = {
        "invoice-stream-processor": (1440, 560),
        "sellers-webservice-connector": (3, 1),
    }
    expected = [
        (job, count, count) for job, counts in daily_counts.items() for count in counts
    ]
    assert_rows_equal(counts_df.select("job_name", "records_in", "written"), expected)
    assert (
        get_max_records_per_task(spark, f"{tmp_path}/out/invoice-stream-processor")
        < 100
    )
