"""Tests for decoding, keying and enrichment against brute-force reference implementations."""

import time

from salesflow.plans import lookups
from salesflow.records.invoices import decode_invoices
from salesflow.records.products import key_product_messages
from salesflow.records.sellers import shred_seller_soap
from tests import brute_force as bf
from tests.support import assert_rows_equal, collect_dicts


def test_decode_invoices(spark, tables):
    def build_expected_row(message):
        is_double_encoded = isinstance(bf.parse(message.payload), str)
        if not bf.has_path(message.doc, "invoiceId"):
            outcome = "MALFORMED" if message.doc is bf.MISSING else "NOT_INVOICE"
            return message.id, outcome, is_double_encoded, *[None] * 13
        amount_fields = ("subtotal", "discount", "total")
        return (
            *(message.id, "INVOICE", is_double_encoded, message.invoice_id),
            *map(message.text, ("issueDate", "dueDate", "currency")),
            *(message.status, message.ssn),
            *map(message.text, ("buyer.ssn", "paymentMethod", "notes")),
            *(
                (
                    float(message.number(field))
                    if bf.has_path(message.doc, field)
                    else None
                )
                for field in amount_fields
            ),
            len(message.lines),
        )

    assert_rows_equal(
        decode_invoices(spark, tables.path),
        map(build_expected_row, tables.invoice_messages),
    )


def test_key_product_messages(spark, tables):
    def build_expected_row(message):
        sku = message.text("sku")
        if not bf.is_blank(sku):
            return (
                message.id,
                "KEYED",
                sku,
                message.text("name", "null"),
                message.text("category", "null"),
            )
        outcome = (
            "MALFORMED"
            if message.doc is bf.MISSING
            else "NO_SKU" if sku is None else "BLANK_SKU"
        )
        return message.id, outcome, None, None, None

    assert_rows_equal(
        key_product_messages(spark, tables.path),
        map(build_expected_row, tables.product_messages),
    )


def test_shred_seller_soap(spark, tables):
    def build_expected_row(message):
        outcome = "NO_SSN" if bf.is_blank(message.text("ssn")) else "KEYED"
        return (
            message.id,
            "MALFORMED" if message.doc is bf.MISSING else outcome,
            *map(message.text, bf.SELLER_FIELDS),
        )

    assert_rows_equal(
        shred_seller_soap(spark, tables.path),
        map(build_expected_row, tables.seller_messages),
    )


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def test_enrich_items_as_of(spark, tables):
    def look_up_product(invoice, item):
        sku = bf.text(item, "itemId", "null")
        if sku is None:
            return [None] * 5
        product = bf.get_version_as_of(tables.products, sku, invoice.at)
        details = (
            first_non_null(
                product.text(field, "null"), bf.text(item, f"product_{field}")
            )
            for field in ("name", "category")
        )
        return (
            sku,
            "NOT_FOUND" if product is bf.NO_VERSION else "FOUND",
            product.id,
            *details,
        )

    expected = [
        (invoice.id, position, *look_up_product(invoice, item))
        for invoice in tables.invoices
        for position, item in enumerate(bf.get_items(invoice.doc))
    ]
    assert_rows_equal(lookups.enrich_items_as_of(spark, tables.path), expected)


def test_enrich_seller_as_of(spark, tables):
    def build_expected_row(invoice):
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        lookup_outcome = "NOT_FOUND" if seller is bf.NO_VERSION else "FOUND"
        status = None if invoice.ssn is None else lookup_outcome
        record = bf.build_result_record(invoice, {}, tables.sellers, invoice.at)
        return (
            invoice.id,
            invoice.invoice_id,
            invoice.ssn,
            status,
            seller.id,
            *bf.get_seller_details(record),
        )

    assert_rows_equal(
        lookups.enrich_seller_as_of(spark, tables.path),
        map(build_expected_row, tables.invoices),
    )


def test_invoice_error_records(spark, tables):
    start_millis = int(time.time() * 1000)
    errors = lookups.invoice_error_records(spark, tables.path)
    expected = [
        (
            m.id,
            m.key,
            "ERROR",
            bf.build_result_record(m, {}, {}, None)["error_message"],
            m.payload,
            True,
        )
        for m in tables.invoice_messages
        if not bf.has_path(m.doc, "invoiceId")
    ]
    assert_rows_equal(
        errors.withColumn("processed_at", errors.processed_at >= start_millis), expected
    )


def test_replay_enriched_documents(spark, tables, tmp_path):
    expected_records = {
        m.id: bf.build_result_record(m, tables.products, tables.sellers, None)
        for m in tables.invoices
    }
    replayed_df = lookups.replay_enriched_documents(
        spark, tables.path, str(tmp_path / "replay")
    )

    expected = [
        (
            offset,
            record["original_invoice_id"],
            bf.text(record, "raw_data.seller.seller_lookup_status"),
            bf.get_seller_details(record)[1],
            bf.count_lookups(record)[0],
        )
        for offset, record in expected_records.items()
    ]
    assert_rows_equal(replayed_df.drop("record"), expected)
    for row in collect_dicts(replayed_df):
        record = bf.parse(row["record"])
        assert record.pop("processed_at") > 0
        assert record == expected_records[row["offset_no"]]
    output_df = spark.read.parquet(str(tmp_path / "replay")).select(
        "offset_no", "msg_key"
    )
    assert_rows_equal(output_df, [(m.id, m.key) for m in tables.invoice_messages])
