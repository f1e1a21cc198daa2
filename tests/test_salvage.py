"""Tests for recovering rejected invoice messages. The intentionally malformed payloads are synthetic."""

import json

from salesflow.plans.salvage import rejected_invoice_salvage
from salesflow.sources.topics import Topic
from tests import awkward
from tests import brute_force as bf
from tests.support import assert_rows_equal, at, collect_dicts


def invoice(name):
    return {
        "invoiceId": name,
        "total": 2.5,
        "notes": 'said "soon"',
        "extra": [None, {"a": 1}],
    }


def test_classifies_faults_and_publishes_repaired_invoices_once(spark, tmp_path):
    misnamed_id_invoice = {
        key.replace("invoiceId", "Invoice_ID"): value
        for key, value in invoice("D").items()
    }
    payloads = [
        json.dumps(invoice("A")),
        json.dumps(invoice("A"))[:30],
        json.dumps(json.dumps(invoice("X"))[:30]),
        json.dumps(json.dumps(json.dumps(invoice("B")))),
        json.dumps([invoice("C"), 7, invoice("A")]),
        json.dumps(misnamed_id_invoice),
        '{"total": 1}',
        None,
    ]
    rows = [
        (offset, "sender", payload, at()) for offset, payload in enumerate(payloads)
    ]
    data_dir = awkward.write(tmp_path, {"invoice_messages": rows})
    topic_dir = str(tmp_path / "topic")
    expected = [
        (1, 0, "BROKEN_JSON", "A", "NONE"),
        (2, 0, "BROKEN_JSON", "X", "ASK_SENDER"),
        (3, 0, "OVER_ENCODED", "B", "REPUBLISH"),
        (4, 0, "ARRAY", "C", "REPUBLISH"),
        (4, 1, "ARRAY", None, "ASK_SENDER"),
        (4, 2, "ARRAY", "A", "NONE"),
        (5, 0, "MISNAMED_ID", "D", "REPUBLISH"),
        (6, 0, "NO_ID", None, "ASK_SENDER"),
        (7, 0, "EMPTY", None, "ASK_SENDER"),
    ]
    for _ in range(2):
        classified_df = rejected_invoice_salvage(spark, data_dir, topic_dir)
        assert_rows_equal(
            classified_df.select("offset_no", "part", "fault", "invoice_id", "action"),
            expected,
        )

    published = [
        json.loads(row["payload"])
        for row in collect_dicts(Topic(spark, topic_dir).read())
    ]
    assert sorted(published, key=lambda doc: doc["invoiceId"]) == [*map(invoice, "BCD")]


def test_classifies_every_rejected_message(spark, tables):
    classified_rows = collect_dicts(rejected_invoice_salvage(spark, tables.path))
    rejected = set(tables.invoice_messages) - set(tables.invoices)
    assert sorted(
        row["offset_no"] for row in classified_rows if not row["part"]
    ) == sorted(message.id for message in rejected)
    delivered_ids = {message.invoice_id for message in tables.invoices}
    for row in classified_rows:
        assert (row["action"] == "NONE") == (row["invoice_id"] in delivered_ids)
        if row["action"] == "REPUBLISH":
            assert (
                bf.text(bf.parse(row["payload"]), "invoiceId", "null")
                == row["invoice_id"]
            )


def test_deduplicates_rejected_messages_before_publishing(spark, tmp_path):
    payload = json.dumps(json.dumps(json.dumps(invoice("A"))))
    topic_dir = str(tmp_path / "topic")
    for run, offsets in enumerate([[0, 1, 2], [7]]):
        rows = [(offset, None, payload, at()) for offset in offsets]
        (tmp_path / str(run)).mkdir()
        data_dir = awkward.write(tmp_path / str(run), {"invoice_messages": rows})
        actions_df = rejected_invoice_salvage(spark, data_dir, topic_dir).select(
            "offset_no", "action"
        )
        assert_rows_equal(
            actions_df, zip(offsets, ["REPUBLISH", "DUPLICATE", "DUPLICATE"])
        )
    assert Topic(spark, topic_dir).read().count() == 1
