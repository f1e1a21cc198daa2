"""Test tables maintained by streams and incremental loads against a full recomputation."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, zip_longest

from salesflow.plans.repairs import late_product_repair, late_seller_repair
from salesflow.plans.seller_history import seller_history
from salesflow.streaming import aggregates, upserts
from salesflow.streaming.grace import seller_grace_lookup_stream
from salesflow.streaming.resends import invoice_dedup_stream
from tests import brute_force as bf
from tests.support import assert_rows_equal, collect_tuples

DAY = timedelta(days=1)


def details(seller):
    return tuple(map(seller.text, ("sellerName", "city", "country")))


def test_latest_products_stream(spark, tables):
    expected = [
        (
            sku,
            latest.text("name", "null"),
            latest.text("category", "null"),
            latest.id,
            latest.at,
            len(older_versions) + 1,
        )
        for sku, (*older_versions, latest) in tables.products.items()
    ]
    assert_rows_equal(upserts.latest_products_stream(spark, tables.path), expected)


def test_latest_sellers_stream(spark, tables):
    expected = [
        (*map(latest.text, bf.SELLER_FIELDS), latest.id, latest.at)
        for *_, latest in tables.sellers.values()
    ]
    assert_rows_equal(upserts.latest_sellers_stream(spark, tables.path), expected)


def test_invoice_state_upsert_stream(spark, tables):
    expected = []
    for invoice_id, versions in bf.group_by(
        tables.invoices, lambda i: i.invoice_id
    ).items():
        latest = versions[-1]
        first_paid_at = min(
            (i.at for i in versions if i.status == "PAID"), default=None
        )
        state = (
            latest.status,
            latest.ssn,
            latest.text("currency"),
            float(latest.amount),
            latest.id,
            latest.at,
        )
        expected.append(
            (invoice_id, *state, versions[0].at, first_paid_at, len(versions))
        )
    assert_rows_equal(upserts.invoice_state_upsert_stream(spark, tables.path), expected)


def test_city_leaderboard_stream(spark, tables):
    rows_by_city = bf.group_by(
        tables.results, lambda record: bf.get_seller_details(record.doc)[1:2]
    )
    amounts = {
        city: [r.number("total_amount") for r in rows]
        for city, rows in rows_by_city.items()
    }
    expected = [
        (rank, *city, len(rows_by_city[city]), total)
        for rank, city, total in bf.build_leaderboard(amounts)
    ]
    assert_rows_equal(aggregates.city_leaderboard_stream(spark, tables.path), expected)


def test_approx_hot_skus_stream(spark, tables):
    counts = Counter(sku for invoice in tables.invoices for sku, _ in invoice.lines)
    report = collect_tuples(aggregates.approx_hot_skus_stream(spark, tables.path))
    assert {sku for sku in counts if counts[sku] >= 0.01 * counts.total()} <= {
        r[0] for r in report
    }
    for sku, estimate, total_lines in report:
        assert total_lines == counts.total() and counts[sku] >= 0.005 * total_lines
        assert abs(estimate - counts[sku]) <= 0.0025 * total_lines


def test_hourly_country_sales_stream(spark, tables):
    def get_event_time(record):
        return bf.EPOCH + timedelta(
            microseconds=int(record.number("processed_at") * 1000)
        )

    def get_group_key(record):
        return (
            get_event_time(record).replace(minute=0, second=0, microsecond=0),
            bf.get_seller_details(record.doc)[2],
        )

    on_time_records = [
        record
        for record in tables.processed
        if record.at - get_event_time(record) <= timedelta(hours=1)
    ]
    expected = [
        (
            *key,
            len(records),
            bf.sum_money(record.number("total_amount") for record in records),
        )
        for key, records in bf.group_by(on_time_records, get_group_key).items()
    ]
    assert_rows_equal(
        aggregates.hourly_country_sales_stream(spark, tables.path), expected
    )


def test_lookup_rates_stream(spark, tables):
    expected = []
    for day, messages in bf.group_by(
        tables.result_messages, lambda m: m.at.date()
    ).items():
        processed = [m for m in messages if m.status == "PROCESSED"]
        items = [
            item for m in processed for item in bf.get_items(m.doc, "raw_data.items")
        ]
        lookups = (
            Counter(m.text("raw_data.seller.seller_lookup_status") for m in processed),
            Counter(bf.text(item, "product_lookup_status") for item in items),
        )
        counts = [(statuses["FOUND"], statuses["NOT_FOUND"]) for statuses in lookups]
        miss_rates = [
            misses / (hits + misses) if hits + misses else None
            for hits, misses in counts
        ]
        error_rate = 1 - len(processed) / len(messages)
        expected.append(
            (
                day,
                len(messages),
                len(processed),
                error_rate,
                *counts[0],
                *counts[1],
                *miss_rates,
            )
        )
    assert_rows_equal(aggregates.lookup_rates_stream(spark, tables.path), expected)


def test_invoice_dedup_stream(spark, tables):
    last_seen, expected = {}, []
    for m in tables.invoice_messages:
        if m.payload is None or m.at - last_seen.get(m.payload, bf.EPOCH) > DAY:
            expected.append((m.id, m.key, m.payload, m.at))
        last_seen[m.payload] = m.at
    assert_rows_equal(invoice_dedup_stream(spark, tables.path), expected)


def test_seller_grace_lookup_stream(spark, tables):
    def build_expected_row(invoice):
        outcome = "FOUND"
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        if seller is bf.NO_VERSION:
            grace_versions = [
                v
                for v in tables.sellers.get(invoice.ssn, [])
                if v.at <= invoice.at + DAY
            ]
            outcome, seller = (
                ("WAITED", grace_versions[0])
                if grace_versions
                else ("NOT_FOUND", seller)
            )
        outcome = "NO_SSN" if invoice.ssn is None else outcome
        return invoice.id, invoice.ssn, outcome, seller.id, *details(seller)

    assert_rows_equal(
        seller_grace_lookup_stream(spark, tables.path),
        map(build_expected_row, tables.invoices),
    )


def test_seller_history(spark, tables, tmp_path):
    expected = []
    for ssn, versions in tables.sellers.items():
        latest_per_timestamp = {version.at: version for version in versions}.values()
        changes = [next(group) for _, group in groupby(latest_per_timestamp, details)]
        for version_no, (start, end) in enumerate(zip_longest(changes, changes[1:]), 1):
            expected.append(
                (ssn, version_no, *details(start), start.at, end and end.at)
            )
    for _ in range(2):
        assert_rows_equal(
            seller_history(spark, tables.path, str(tmp_path), loads=3), expected
        )


def test_late_seller_repair(spark, tables, tmp_path):
    def build_expected_row(invoice):
        state = "ON_TIME"
        delay_seconds = None
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        if invoice.ssn not in tables.sellers:
            state = "UNMATCHED"
        elif seller is bf.NO_VERSION:
            state = "REPAIRED"
            seller = tables.sellers[invoice.ssn][0]
            delay_seconds = (seller.at - invoice.at).total_seconds()
        invoice_fields = invoice.id, invoice.invoice_id, invoice.ssn
        return (
            *invoice_fields,
            state,
            *details(seller),
            float(invoice.amount),
            delay_seconds,
        )

    for _ in range(2):
        assert_rows_equal(
            late_seller_repair(spark, tables.path, str(tmp_path)),
            map(build_expected_row, tables.invoices),
        )


def test_late_product_repair(spark, tables):
    def look_up_product(invoice, sku):
        state = "ON_TIME"
        delay_seconds = None
        product = bf.get_version_as_of(tables.products, sku, invoice.at)
        if sku not in tables.products:
            state = "UNMATCHED"
        elif product is bf.NO_VERSION:
            state = "REPAIRED"
            product = tables.products[sku][0]
            delay_seconds = (product.at - invoice.at).total_seconds()
        return (
            sku,
            state,
            product.text("name", "null"),
            product.text("category", "null"),
            delay_seconds,
        )

    expected = [
        (invoice.id, position, invoice.invoice_id, *look_up_product(invoice, sku))
        for invoice in tables.invoices
        for position, item in enumerate(bf.get_items(invoice.doc))
        if (sku := bf.text(item, "itemId", "null")) is not None
    ]
    assert_rows_equal(late_product_repair(spark, tables.path), expected)
