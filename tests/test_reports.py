"""Tests that compare reports against brute-force reference implementations."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import fmean, median_low

from salesflow.reports import (
    accounting,
    currencies,
    estimates,
    leaderboards,
    networks,
    products,
)
from tests import awkward
from tests import brute_force as bf
from tests.support import assert_rows_equal, at, collect_dicts, collect_tuples


def read_json_lines(folder):
    files = sorted(folder.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_leaderboard_is_exported_in_rank_order(spark, tables, tmp_path):
    report_df = leaderboards.top_salesman_country(
        spark, tables.path, str(tmp_path / "report")
    )
    assert read_json_lines(tmp_path / "report") == [
        {"salesman": salesman, "country": country, "totalAmount": total}
        for _, salesman, country, total in sorted(collect_tuples(report_df))
    ]


def test_results_listing(spark, tables, tmp_path):
    field_names = (
        "id invoiceId salesman city country status totalAmount processedAt".split()
    )
    stored_rows = [tuple(row.values()) for row in tables.rows("stored_results")]
    listing_df = leaderboards.results_listing(
        spark, tables.path, str(tmp_path / "listing")
    )
    assert_rows_equal(listing_df.drop("response"), stored_rows)
    for *values, response in collect_tuples(listing_df):
        assert json.loads(response) == dict(zip(field_names, values))
    assert sorted(
        tuple(row.values()) for row in read_json_lines(tmp_path / "listing")
    ) == sorted(stored_rows)


def test_net_city_sales_by_currency(spark, tables):
    def get_group_key(invoice):
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        return seller.text("country"), seller.text("city"), invoice.text("currency")

    expected = [
        (
            *key,
            len(invoices),
            bf.sum_money(i.amount for i in invoices),
            bf.sum_money(i.amount for i in invoices if i.status == "PAID"),
        )
        for key, invoices in bf.group_by(tables.current_invoices, get_group_key).items()
    ]
    assert_rows_equal(
        accounting.net_city_sales_by_currency(spark, tables.path), expected
    )


def test_receivables_aging(spark, tables):
    def get_due_date(invoice):
        return bf.parse_date(invoice.text("dueDate"))

    def get_group_key(invoice):
        bucket = "undated"
        if get_due_date(invoice):
            days_overdue = (
                tables.invoice_messages[-1].at.date() - get_due_date(invoice)
            ).days
            bucket_names = ["not_due", "1_30", "31_60", "61_90", "over_90"]
            bucket = bucket_names[bisect_left([0, 30, 60, 90], days_overdue)]
        return invoice.ssn, invoice.text("currency"), bucket

    unpaid = [i for i in tables.current_invoices if i.status in ("PENDING", "OVERDUE")]
    expected = [
        (
            *key,
            len(rows),
            bf.sum_money(i.amount for i in rows),
            min(filter(None, map(get_due_date, rows)), default=None),
        )
        for key, rows in bf.group_by(unpaid, get_group_key).items()
    ]
    assert_rows_equal(accounting.receivables_aging(spark, tables.path), expected)


def test_days_to_payment(spark, tables):
    payments = []
    for versions in bf.group_by(
        tables.invoices, lambda invoice: invoice.invoice_id
    ).values():
        unpaid_times = [
            version.at
            for version in versions
            if version.status in ("PENDING", "OVERDUE")
        ]
        paid = [version for version in versions if version.status == "PAID"]
        if (
            unpaid_times
            and paid
            and unpaid_times[0] < paid[0].at
            and bf.parse_date(paid[0].text("issueDate"))
        ):
            payments.append(paid[0])
    expected = []
    for key, paid in bf.group_by(
        payments, lambda p: (p.ssn, p.text("currency"))
    ).items():
        days = [(p.at.date() - bf.parse_date(p.text("issueDate"))).days for p in paid]
        late_count = sum(
            p.at.date() > (bf.parse_date(p.text("dueDate")) or date.max) for p in paid
        )
        expected.append(
            (
                *key,
                len(paid),
                bf.sum_money(p.amount for p in paid),
                fmean(days),
                late_count,
            )
        )
    assert_rows_equal(accounting.days_to_payment(spark, tables.path), expected)


def test_seller_reported_vs_invoiced(spark, tables):
    def group_amounts_by_month(messages, get_ssn, date_field, amount_field):
        valid_messages = [
            m
            for m in messages
            if get_ssn(m) is not None and bf.parse_date(m.text(date_field))
        ]
        groups = bf.group_by(
            valid_messages,
            lambda m: (
                get_ssn(m),
                bf.parse_date(m.text(date_field)).replace(day=1),
                m.text("currency"),
            ),
        )
        return {
            key: [m.number(amount_field) for m in rows] for key, rows in groups.items()
        }

    sales = {
        (ssn, v.text("saleId") or v.id): v
        for ssn, versions in tables.sellers.items()
        for v in versions
    }
    reported = group_amounts_by_month(
        sales.values(), lambda m: m.text("ssn"), "saleDate", "totalAmount"
    )
    invoiced = group_amounts_by_month(
        tables.current_invoices, lambda m: m.ssn, "issueDate", "total"
    )
    expected = []
    for key in reported | invoiced:
        reported_amounts = reported.get(key, [])
        invoiced_amounts = invoiced.get(key, [])
        totals = (
            bf.sum_money(reported_amounts),
            bf.sum_money(invoiced_amounts),
            bf.sum_money([sum(reported_amounts) - sum(invoiced_amounts)]),
        )
        expected.append((*key, len(reported_amounts), len(invoiced_amounts), *totals))
    assert_rows_equal(
        accounting.seller_reported_vs_invoiced(spark, tables.path), expected
    )


def currency_code(invoice):
    return (invoice.text("currency") or "").strip(" ").upper() or None


def compute_price_ratios(tables):
    ratios = {}
    for invoice in filter(currency_code, tables.invoices):
        for sku, line in invoice.lines:
            unit_price = bf.number(line, "unitPrice")
            list_price = bf.get_version_as_of(tables.catalog, sku, invoice.at).number(
                "price_usd"
            )
            if unit_price > 0 and list_price > 0:
                key = invoice.month, currency_code(invoice)
                ratios.setdefault(key, []).append(
                    Fraction(unit_price) / Fraction(list_price)
                )
    return ratios


def test_implied_exchange_rates(spark, tables):
    expected = [
        (*key, float(median_low(ratios)), len(ratios))
        for key, ratios in compute_price_ratios(tables).items()
    ]
    assert_rows_equal(currencies.implied_exchange_rates(spark, tables.path), expected)


def test_city_sales_in_usd(spark, tables):
    rates = {
        key: median_low(ratios) for key, ratios in compute_price_ratios(tables).items()
    }

    def get_rate(invoice):
        code = currency_code(invoice)
        return 1 if code == "USD" else rates.get((invoice.month, code))

    def get_location(invoice):
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        return seller.text("country"), seller.text("city")

    def sum_in_usd(invoices):
        exact_total = sum(
            Fraction(invoice.amount) / get_rate(invoice)
            for invoice in filter(get_rate, invoices)
        )
        return Decimal(exact_total.numerator) / exact_total.denominator

    invoices_by_city = bf.group_by(tables.current_invoices, get_location)
    ranking = bf.build_leaderboard(
        {city: [sum_in_usd(invoices)] for city, invoices in invoices_by_city.items()}
    )
    expected = [
        (
            rank,
            *city,
            len(invoices_by_city[city]),
            sum(not get_rate(i) for i in invoices_by_city[city]),
            total,
        )
        for rank, city, total in ranking
    ]
    assert_rows_equal(currencies.city_sales_in_usd(spark, tables.path), expected)


def test_city_sales_at_quoted_rates(spark, tmp_path):
    # The second quote supersedes the first. It is still valid on day 7 but stale on day 8.
    quotes = [
        (0, "EUR", at().date(), 9),
        (1, "eur ", at().date(), 2),
        (2, "EUR", at().date(), 0),
    ]
    sales = [
        ("A", "EUR", 0, 99),
        ("A", "EUR", 7, 10),
        ("B", "EUR", 8, 10),
        ("C", "USD", 30, 1),
    ]
    invoices = [
        (
            offset,
            None,
            json.dumps({"invoiceId": invoice_id, "currency": code, "total": total}),
            at(days=day),
        )
        for offset, (invoice_id, code, day, total) in enumerate(sales)
    ]
    data_dir = awkward.write(
        tmp_path, {"exchange_rates": quotes, "invoice_messages": invoices}
    )
    report_df = currencies.city_sales_at_quoted_rates(spark, data_dir)
    assert_rows_equal(
        report_df.select("invoices", "unconverted", "total_amount"), [(3, 1, 6.0)]
    )


def test_audit_sample(spark, tables):
    processed = [
        row for row in tables.rows("stored_results") if row["status"] == "PROCESSED"
    ]
    strata = bf.group_by(
        sorted(processed, key=lambda row: row["id"]), lambda row: row["country"]
    )
    sample = collect_dicts(accounting.audit_sample(spark, tables.path))

    assert Counter(row["country"] for row in sample) == {
        country: min(len(rows), 20) for country, rows in strata.items()
    }
    assert len({row["id"] for row in sample}) == len(sample)
    relative_ranks = []
    for row in sample:
        stratum = strata[row["country"]]
        index = [member["id"] for member in stratum].index(row["id"])
        assert all(
            stratum[index][column] == row[column]
            for column in ("invoice_id", "total_amount")
        )
        assert (row["stratum_rows"], row["weight"]) == (
            len(stratum),
            max(len(stratum) / 20, 1),
        )
        relative_ranks.append((index + 0.5) / len(stratum))
    assert (
        len(relative_ranks) < 200
        or 0.42 < sum(relative_ranks) / len(relative_ranks) < 0.58
    )
    assert_rows_equal(
        accounting.audit_sample(spark, tables.path), [row.values() for row in sample]
    )


def test_category_sales_monthly(spark, tables):
    lines_by_key = {}
    for invoice in tables.invoices:
        country = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at).text(
            "country"
        )
        for sku, line in invoice.lines:
            category = bf.get_version_as_of(tables.products, sku, invoice.at).text(
                "category", "null"
            )
            key = invoice.month, country, category, invoice.text("currency")
            lines_by_key.setdefault(key, []).append(
                (bf.number(line, "quantity"), bf.number(line, "unitPrice"))
            )
    expected = [
        (
            *key,
            len(lines),
            float(sum(units for units, _ in lines)),
            bf.sum_money(units * price for units, price in lines),
        )
        for key, lines in lines_by_key.items()
    ]
    assert_rows_equal(products.category_sales_monthly(spark, tables.path), expected)


def test_top_products_per_city(spark, tables):
    expected = []
    for city, records in bf.group_by(
        tables.processed, lambda r: bf.get_seller_details(r.doc)[1]
    ).items():
        matched_items = [
            item
            for record in records
            for item in bf.get_items(record.doc, "raw_data.items")
            if bf.has_path(item, "itemId")
            and bf.text(item, "product_lookup_status") == "FOUND"
        ]
        rows = []
        for sku, lines in bf.group_by(
            matched_items, lambda item: bf.text(item, "itemId", "null")
        ).items():
            names = {bf.text(line, "product_name") for line in lines} - {None}
            units = float(sum(bf.number(line, "quantity") for line in lines))
            rows.append((sku, max(names, default=None), units, len(lines)))
        top_products = sorted(rows, key=lambda row: (-row[2], row[0]))[:5]
        expected += [(city, rank, *row) for rank, row in enumerate(top_products, 1)]
    assert_rows_equal(products.top_products_per_city(spark, tables.path), expected)


def test_invoiced_vs_list_price(spark, tables):
    lines_by_sku = {}
    for invoice in tables.invoices:
        for sku, line in invoice.lines:
            catalog_entry = bf.get_version_as_of(tables.catalog, sku, invoice.at)
            units, price = bf.number(line, "quantity"), bf.number(line, "unitPrice")
            if (
                invoice.text("currency") == "USD"
                and min(units, price) > 0
                and catalog_entry.at
            ):
                lines_by_sku.setdefault(sku, []).append(
                    (units, price, catalog_entry.doc["price_usd"])
                )
    expected = [
        (
            sku,
            len(lines),
            sum(
                list_price - price > Decimal("0.005") for _, price, list_price in lines
            ),
            bf.sum_money(units * price for units, price, _ in lines),
            bf.sum_money(units * list_price for units, _, list_price in lines),
            bf.sum_money(
                units * (list_price - price) for units, price, list_price in lines
            ),
        )
        for sku, lines in lines_by_sku.items()
    ]
    assert_rows_equal(products.invoiced_vs_list_price(spark, tables.path), expected)


def test_price_changes_break_timestamp_ties_by_id(spark, tmp_path):
    created_at = at().replace(tzinfo=None)
    rows = [
        (n * 1000, "HOT", "Bolt", "metal", Decimal(n // 7), 1, created_at)
        for n in range(300)
    ]
    changes_df = products.product_price_changes(
        spark, awkward.write(tmp_path, {"product_rows": rows})
    )
    assert_rows_equal(
        changes_df.selectExpr("id", "int(old_price)", "int(new_price)"),
        [(n * 1000, n // 7 - 1, n // 7) for n in range(7, 300, 7)],
    )


def test_product_stock_cover(spark, tables):
    units_sold = Counter()
    for invoice in tables.current_invoices:
        issue_date = bf.parse_date(invoice.text("issueDate"))
        if (
            issue_date
            and 0 <= (tables.invoice_messages[-1].at.date() - issue_date).days < 28
        ):
            for sku, line in invoice.lines:
                units_sold[sku] += float(bf.number(line, "quantity"))

    def build_expected_row(sku, row):
        days_of_cover = (
            max(row["stock"], 0) * 28 / units_sold[sku] if units_sold[sku] > 0 else None
        )
        return (
            sku,
            row["name"],
            row["category"],
            row["stock"],
            float(units_sold[sku]),
            days_of_cover,
        )

    expected = [
        build_expected_row(sku, versions[-1].doc)
        for sku, versions in tables.catalog.items()
    ]
    assert_rows_equal(products.product_stock_cover(spark, tables.path), expected)


def test_products_bought_together(spark, tables):
    baskets = [sorted(dict(i.lines)) for i in tables.current_invoices if i.lines]
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            sku_counts[a],
            sku_counts[b],
            n * len(baskets) / (sku_counts[a] * sku_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert_rows_equal(products.products_bought_together(spark, tables.path), expected)


def group_invoices_by_seller_and_buyer(invoices):
    valid_invoices = [
        i for i in invoices if i.is_name("seller.ssn") and i.is_name("buyer.ssn")
    ]
    return bf.group_by(
        valid_invoices, lambda invoice: (invoice.ssn, invoice.text("buyer.ssn"))
    )


def test_trading_groups(spark, tables):
    edges = group_invoices_by_seller_and_buyer(tables.invoices)
    sellers = {seller for seller, _ in edges}
    buyers = {buyer for _, buyer in edges}
    components = {party: {party} for party in sellers | buyers}
    for edge in edges:
        smaller, larger = sorted((components[party] for party in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    roles = {(True, False): "seller", (False, True): "buyer", (True, True): "both"}
    expected = [
        (party, roles[party in sellers, party in buyers], min(members), len(members))
        for party, members in components.items()
    ]
    assert_rows_equal(networks.trading_groups(spark, tables.path), expected)


def test_circular_invoicing(spark, tables):
    edges = group_invoices_by_seller_and_buyer(
        [invoice for invoice in tables.current_invoices if invoice.amount > 0]
    )
    flows = {
        (a, b): bf.sum_money(i.amount for i in rows)
        for (a, b), rows in edges.items()
        if a != b
    }
    outgoing_edges = bf.group_by(flows, lambda edge: edge[0])
    expected = []
    for a, b in flows:
        for _, c in outgoing_edges.get(b, []):
            if a < b and c == a:
                expected.append((a, b, None, min(flows[a, b], flows[b, a])))
            elif a < min(b, c) and (c, a) in flows:
                expected.append((a, b, c, min(flows[a, b], flows[b, c], flows[c, a])))
    assert_rows_equal(networks.circular_invoicing(spark, tables.path), expected)


def assert_quantiles(values, estimated_quantiles):
    values = sorted(values)
    tolerance = 0.005 * len(values) + 1
    for quantile, value in estimated_quantiles.items():
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def assert_distinct_count(values, estimate):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_approx_buyers_per_city(spark, tables):
    records_by_city = bf.group_by(
        tables.processed, lambda record: bf.get_seller_details(record.doc)[1]
    )
    report_df = estimates.approx_buyers_per_city(spark, tables.path)
    assert_rows_equal(
        report_df.drop("buyers"),
        [(city, len(records)) for city, records in records_by_city.items()],
    )
    for city, _, buyer_count in collect_tuples(report_df):
        assert_distinct_count(
            [record.text("raw_data.buyer.ssn") for record in records_by_city[city]],
            buyer_count,
        )


def test_approx_amount_quantiles(spark, tables):
    processed = [
        row for row in tables.rows("stored_results") if row["status"] == "PROCESSED"
    ]
    rows_by_country = bf.group_by(processed, lambda row: row["country"])
    report_rows = collect_tuples(estimates.approx_amount_quantiles(spark, tables.path))
    assert len(report_rows) == len(rows_by_country)
    for country, record_count, min_amount, p50, p90, p99, max_amount in report_rows:
        amounts = [row["total_amount"] for row in rows_by_country[country]]
        assert (record_count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        assert_quantiles(amounts, {0.5: p50, 0.9: p90, 0.99: p99})


def test_approx_delivery_delay(spark, tables):
    records_by_day = bf.group_by(
        [r for r in tables.results if r.number("processed_at") > 0],
        lambda r: r.at.date(),
    )
    report_rows = collect_tuples(estimates.approx_delivery_delay(spark, tables.path))
    assert len(report_rows) == len(records_by_day)
    for day, record_count, p50, p95, p99, max_delay in report_rows:
        delays = [
            bf.to_epoch_millis(record.at) - int(record.number("processed_at"))
            for record in records_by_day[day]
        ]
        assert (record_count, max_delay) == (len(delays), max(delays))
        assert_quantiles(delays, {0.5: p50, 0.95: p95, 0.99: p99})


def test_approx_rolling_active_parties(spark, tables):
    invoices_by_day = bf.group_by(tables.invoices, lambda invoice: invoice.at.date())
    report_rows = sorted(
        collect_tuples(estimates.approx_rolling_active_parties(spark, tables.path))
    )
    day_offsets = (
        range((max(invoices_by_day) - min(invoices_by_day)).days + 1)
        if invoices_by_day
        else []
    )
    assert [row[0] for row in report_rows] == [
        min(invoices_by_day) + timedelta(n) for n in day_offsets
    ]
    for day, invoice_count, seller_count, buyer_count in report_rows:
        window_invoices = [
            invoice
            for lag in range(28)
            for invoice in invoices_by_day.get(day - timedelta(lag), [])
        ]
        assert invoice_count == len(window_invoices)
        assert_distinct_count(
            [invoice.ssn for invoice in window_invoices], seller_count
        )
        assert_distinct_count(
            [invoice.text("buyer.ssn") for invoice in window_invoices], buyer_count
        )
