"""Tests for record taps, log filtering, lost invoice alerts and log templates. Logs are synthetic."""

import json
from datetime import timedelta

from salesflow.functions.masking import mask_json_objects
from salesflow.monitoring.logs import invoice_trace_from_logs, select_logs
from salesflow.monitoring.templates import (
    log_message_templates,
    extract_message_templates,
)
from salesflow.records.enrichment import result_messages
from salesflow.schemas import LOG_LINES_SCHEMA
from salesflow.streaming.losses import LostInvoiceMonitor, lost_invoices_stream
from salesflow.streaming.processor import record_tap_counts
from salesflow.streaming.replay import replay
from tests import awkward
from tests.support import assert_rows_equal, at, collect_dicts, make_df


def test_record_tap_counts(spark, tables, tmp_path):
    def compute_metrics(messages):
        payload_bytes = sum(
            len((message.payload or "").encode()) for message in messages
        )
        return (
            len(messages),
            sum(message.key is None for message in messages),
            payload_bytes,
        )

    all_messages = set(tables.invoice_messages)
    invoices = set(tables.invoices)
    expected = [
        ("in", "ALL", *compute_metrics(all_messages)),
        ("out", "PROCESSED", *compute_metrics(invoices)),
        ("out", "ERROR", *compute_metrics(all_messages - invoices)),
    ]
    assert_rows_equal(record_tap_counts(spark, tables.path, str(tmp_path)), expected)
    output_df = spark.read.parquet(str(tmp_path / "records"))
    assert_rows_equal(
        output_df.selectExpr(
            "offset_no", "msg_key", "get_json_object(payload, '$.status')"
        ),
        [
            (m.id, m.key, "PROCESSED" if m in invoices else "ERROR")
            for m in all_messages
        ],
    )


def test_tap_counts_detect_record_dropped_by_enrichment(spark, tmp_path, monkeypatch):
    def lossy_result_messages(*args):
        return result_messages(*args).filter("offset_no != 1")

    monkeypatch.setattr(
        "salesflow.streaming.processor.result_messages", lossy_result_messages
    )
    rows = [(offset, None, '{"invoiceId": 1}', at()) for offset in range(3)]
    counts = record_tap_counts(
        spark, awkward.write(tmp_path, {"invoice_messages": rows})
    )
    assert_rows_equal(
        counts.select("status", "records"), [("ALL", 3), ("PROCESSED", 2), ("ERROR", 0)]
    )


def test_select_logs_filters_by_labels_and_time_range(spark):
    rows = [
        (at(hours=h), {"job": "a", "level": level}, f"{level} {h}")
        for h in range(4)
        for level in "xy"
    ]
    filtered_df = select_logs(
        make_df(spark, LOG_LINES_SCHEMA, rows),
        {"job": "a", "level": "x"},
        at(hours=1),
        at(hours=3),
    )
    assert_rows_equal(filtered_df.select("line"), [("x 1",), ("x 2",)])


def test_lost_invoice_alerts_fire_during_outage(spark):
    lines = [
        (0, f"enriched invoice={invoice_id}")
        for invoice_id in ("stuck", "fine", "slow")
    ]
    lines += [(1, "stored invoice=fine"), (1.5, "stored invoice=slow")]
    lines += [(attempt / 2, "enriched invoice=retried") for attempt in range(5)]
    lines += [(hour, "connection refused") for hour in range(4)] + [
        (2, "enriched invoice=recent")
    ]
    logs_df = make_df(
        spark, LOG_LINES_SCHEMA, [(at(hours=hour), None, line) for hour, line in lines]
    )
    monitor = LostInvoiceMonitor(spark)
    replay(monitor, (logs_df, "ts"), batches=2)
    expected = [("stuck", 1, None), ("retried", 5, None), ("slow", 1, at(hours=1.5))]
    assert_rows_equal(
        monitor.alerts.current().select("invoice_id", "lines", "stored_at"), expected
    )


def test_streaming_alerts_are_consistent_with_batch_trace(spark, sample):
    traces = collect_dicts(
        invoice_trace_from_logs(spark, sample.path).filter("enriched > 0")
    )
    cutoff = max(row["enriched_at"] for row in traces) - timedelta(hours=2)
    lost = {
        row["invoice_id"]: row["enriched_at"]
        for row in traces
        if row["outcome"] == "LOST"
    }
    alerts = lost_invoices_stream(spark, sample.path).filter("stored_at IS NULL")
    alerted_ids = {row["invoice_id"] for row in collect_dicts(alerts)}
    assert (
        {invoice_id for invoice_id, ts in lost.items() if ts < cutoff}
        <= alerted_ids
        <= lost.keys()
    )
    assert alerted_ids


def test_template_counts_sum_to_log_line_count(spark, tables):
    templates = collect_dicts(log_message_templates(spark, tables.path))
    assert sum(row["lines"] for row in templates) == len(tables.rows("log_lines"))


def test_templates_infer_parameters_without_merging_rare_messages(spark):
    names = "ash birch cedar elm fir hazel larch oak".split()
    lines = [
        f"2025-03-01 10:00:00 - app.x - timeout on {name} after {len(name)}.5 s"
        for name in names
    ]
    lines += [
        f"{name} logged in from {host}" for name, host in zip(names, reversed(names))
    ]
    lines += [
        "task started",
        "task failed",
        "timeout in cache while 3 threads",
        'got {"a": "b c"}',
    ]
    templates = extract_message_templates(
        make_df(spark, LOG_LINES_SCHEMA, [(at(), None, line) for line in lines])
    )
    expected = [
        ("timeout on <*> after <*> s", 8),
        ("<*> logged in from <*>", 8),
        ("timeout in <*> while <*> threads", 1),
        ("task started", 1),
        ("task failed", 1),
        ("got <*>", 1),
    ]
    assert_rows_equal(templates.select("template", "lines"), expected)


def test_failure_after_embedded_json_gets_separate_template(spark):
    lines = ['sent {"a":1} ok', 'sent {"b":[2]} ok', 'sent {"a":1} FAILED disk full']
    templates = extract_message_templates(
        make_df(spark, LOG_LINES_SCHEMA, [(at(), None, line) for line in lines])
    )
    expected = [("sent <*> ok", 2), ("sent <*> FAILED disk full", 1)]
    assert_rows_equal(templates.select("template", "lines"), expected)


def test_mask_json_objects_preserves_surrounding_text(spark):
    document = json.dumps({"a": {"b": '} " {"', "c": "\\"}, "d": [{}]})
    cases = [
        (
            f'{{x}} "got" {document} then {document} end}}',
            '{x} "got" <*> then <*> end}',
        ),
        (f"got {json.dumps(document)} end", 'got "<*>" end'),
        ('got {"a": 1 FAILED disk full', "got <*> FAILED disk full"),
        ('got {"a": "cut off in a val', "got <*>"),
    ]
    lines_df = make_df(spark, "line STRING", [case[:1] for case in cases])
    assert_rows_equal(lines_df.select("line", mask_json_objects("line", "<*>")), cases)
