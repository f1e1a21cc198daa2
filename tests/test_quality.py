"""Tests for the data quality checks against brute-force reference implementations."""

from decimal import Decimal

from salesflow.quality import cities, products, sellers
from tests import brute_force as bf
from tests.support import assert_rows_equal, make_df


def find_rule_violations(message):
    if not bf.has_path(message.doc, "invoiceId"):
        return {"not_invoice": None}
    issue_date = bf.parse_date(message.text("issueDate"))
    due_date = bf.parse_date(message.text("dueDate"))
    has_total = type(bf.get(message.doc, "total")) in (int, Decimal)
    checks = {
        "no_seller": message.is_name("seller.ssn"),
        "no_lines": message.lines,
        "bad_dates": issue_date and due_date and issue_date <= due_date,
        "bad_total": has_total,
    }
    line_sum = sum(
        bf.number(line, "quantity") * bf.number(line, "unitPrice")
        for _, line in message.lines
    )
    expected_total = message.number("subtotal") - message.number("discount")
    diffs = {
        "subtotal_mismatch": (
            message.number("subtotal") - line_sum if message.lines else 0
        ),
        "total_mismatch": message.amount - expected_total if has_total else 0,
    }
    violations = {rule: None for rule, passed in checks.items() if not passed}
    return violations | {
        rule: bf.sum_money([diff])
        for rule, diff in diffs.items()
        if abs(diff) > Decimal("0.005")
    }


def test_unknown_skus(spark, tables):
    def normalize_sku(sku):
        return sku.strip(" ").encode().lower()

    sku_variants = bf.group_by(tables.products, normalize_sku)
    misses_by_sku = {}
    for invoice in tables.invoices:
        for sku, _ in invoice.lines:
            if bf.get_version_as_of(tables.products, sku, invoice.at) is bf.NO_VERSION:
                misses_by_sku.setdefault(sku, []).append(invoice)
    expected = []
    for sku, invoices in misses_by_sku.items():
        suggestion = (
            None
            if sku in tables.products
            else min(sku_variants.get(normalize_sku(sku), []), default=None)
        )
        cause = (
            "LATE"
            if sku in tables.products
            else "MISSPELT" if suggestion else "UNKNOWN"
        )
        counts = len(invoices), len(set(invoices))
        expected.append(
            (sku, cause, suggestion, *counts, invoices[0].at, invoices[-1].at)
        )
    assert_rows_equal(products.unknown_skus(spark, tables.path), expected)


def test_catalog_drift(spark, tables):
    expected = []
    for sku in tables.catalog | tables.products:
        table_values, topic_values = (
            [
                bf.get_version_as_of(source, sku).text(field, "null")
                for field in ("name", "category")
            ]
            for source in (tables.catalog, tables.products)
        )
        if sku not in tables.products:
            expected.append((sku, "ONLY_IN_TABLE", *table_values, *topic_values))
        elif sku not in tables.catalog:
            expected.append((sku, "ONLY_IN_TOPIC", *table_values, *topic_values))
        elif table_values != topic_values:
            expected.append((sku, "DIFFERENT", *table_values, *topic_values))
    assert_rows_equal(products.catalog_drift(spark, tables.path), expected)


def total(records):
    return bf.sum_money(record.number("total_amount") for record in records)


def test_null_city_breakdown(spark, tables):
    def get_group_key(record):
        lookup_status = record.text("raw_data.seller.seller_lookup_status")
        reasons = {"NOT_FOUND": "seller_not_found", "FOUND": "seller_without_city"}
        is_processed = record.status == "PROCESSED"
        return record.month, (
            reasons.get(lookup_status, "no_lookup") if is_processed else "not_processed"
        )

    null_city_records = [
        record
        for record in tables.results
        if bf.get_seller_details(record.doc)[1] is None
    ]
    expected = [
        (*k, len(rows), total(rows))
        for k, rows in bf.group_by(null_city_records, get_group_key).items()
    ]
    assert_rows_equal(sellers.null_city_breakdown(spark, tables.path), expected)


def test_city_sales_restated(spark, tables):
    recorded = bf.group_by(
        tables.invoices,
        lambda i: bf.get_version_as_of(tables.sellers, i.ssn, i.at).text("city"),
    )
    restated = bf.group_by(
        tables.invoices,
        lambda i: bf.get_version_as_of(tables.sellers, i.ssn).text("city"),
    )
    expected = []
    for city in recorded | restated:
        old, new = (
            sum(i.amount for i in by_city.get(city, []))
            for by_city in (recorded, restated)
        )
        expected.append(
            (city, bf.sum_money([old]), bf.sum_money([new]), bf.sum_money([new - old]))
        )
    assert_rows_equal(sellers.city_sales_restated(spark, tables.path), expected)


def test_namesake_sellers(spark, tables):
    def get_ssn(record):
        return record.text("raw_data.seller.ssn")

    identified_records = [
        r
        for r in tables.results
        if None not in (bf.get_seller_details(r.doc)[0], get_ssn(r))
    ]
    expected = []
    for key, records in bf.group_by(
        identified_records, lambda record: bf.get_seller_details(record.doc)[::2]
    ).items():
        records_by_ssn = bf.group_by(records, get_ssn)
        if len(records_by_ssn) > 1:
            for ssn, sales in records_by_ssn.items():
                expected.append(
                    (
                        *key,
                        ssn,
                        len(records_by_ssn),
                        len(sales),
                        total(sales),
                        total(records),
                    )
                )
    assert_rows_equal(sellers.namesake_sellers(spark, tables.path), expected)


def test_city_resolution_preserves_record_counts_and_totals(spark, tables):
    rows_with_city = [
        row for row in tables.rows("stored_results") if row["city"] is not None
    ]
    expected = [
        (*key, len(rows), bf.sum_money(row["total_amount"] for row in rows))
        for key, rows in bf.group_by(
            rows_with_city, lambda row: (row["city"], row["country"])
        ).items()
    ]
    resolved_df = cities.city_name_resolution(spark, tables.path).filter("records > 0")
    assert_rows_equal(
        resolved_df.select("city", "country", "records", "total_amount"), expected
    )


def test_city_resolution_merges_spelling_variants_but_not_distinct_cities(spark):
    expected = {
        ("São Vale", "XA"): ("São Vale", "XA"),
        ("SÃO  VALE ", "XA"): ("São Vale", "XA"),
        ("Sao-Vale", "XA"): ("São Vale", "XA"),
        ("São Valle", "XA"): ("São Vale", "XA"),
        ("são vale", None): ("São Vale", "XA"),
        ("São Male", "XA"): ("São Male", "XA"),
        ("Førde Møll", "XB"): ("Forde Moll", "XB"),
        ("Forde Moll", "XB"): ("Forde Moll", "XB"),
        ("Aster", "XA"): ("Aster", "XA"),
        ("Aster", "XB"): ("Aster", "XB"),
        ("Aster", None): ("Aster", None),
        ("Longwater" * 8, "XA"): ("Longwater" * 8, "XA"),
        ("Longwater" * 8 + "s", "XA"): ("Longwater" * 8, "XA"),
    }
    cities_by_ssn = {
        "1": ["São Vale", "São Valle", "Aster"],
        "2": ["São Vale", "Sao-Vale"],
        "3": ["São Male", "Longwater" * 8, "Longwater" * 8 + "s"],
    }
    requests = [
        (ssn, city, "XA") for ssn, names in cities_by_ssn.items() for city in names
    ]
    resolved_df = cities.resolve_cities(
        make_df(spark, "ssn STRING, city STRING, country STRING", requests),
        make_df(spark, "city STRING, country STRING", expected).selectExpr(
            "*", "1D AS total_amount"
        ),
    )
    mapping_df = resolved_df.select(
        "city", "country", "resolved_city", "resolved_country"
    )
    assert_rows_equal(
        mapping_df, [(*variant, *canonical) for variant, canonical in expected.items()]
    )
