"""Tests that compare the star schema and monthly reports against brute-force reference implementations."""

import json
from datetime import date
from decimal import Decimal

import pytest

from salesflow.plans.warehouse import SalesWarehouse, sales_warehouse_load
from salesflow.reports.months import buyer_cohort_retention, receivables_rollforward
from tests import awkward
from tests import brute_force as bf
from tests.support import assert_rows_equal, at, collect_dicts, messages


def get_invoice_histories(tables):
    sorted_invoices = sorted(
        tables.invoices, key=lambda invoice: (invoice.at, invoice.id)
    )
    return list(
        bf.group_by(sorted_invoices, lambda invoice: invoice.invoice_id).values()
    )


def get_month_starts(start_date, end_date):
    month_indices = range(
        12 * start_date.year + start_date.month - 1, 12 * end_date.year + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def test_receivables_rollforward(spark, tables):
    expected = []
    end_month = max((invoice.month for invoice in tables.invoices), default=None)
    accounts = bf.group_by(
        get_invoice_histories(tables),
        lambda history: (history[-1].ssn, history[-1].text("currency")),
    )
    for account, histories in accounts.items():
        paid_histories = [
            [version for version in history if version.status == "PAID"]
            for history in histories
        ]
        opening = Decimal(0)
        for month in get_month_starts(
            min(history[0].month for history in histories), end_month
        ):
            billed, collected = (
                sum(
                    (
                        history[0].amount
                        for history in group
                        if history and history[0].month == month
                    ),
                    Decimal(0),
                )
                for group in (histories, paid_histories)
            )
            histories_to_date = (
                [version for version in history if version.month <= month]
                for history in histories
            )
            unpaid = (
                history[-1]
                for history in histories_to_date
                if history and history[-1].status in ("PENDING", "OVERDUE")
            )
            closing = sum((invoice.amount for invoice in unpaid), Decimal(0))
            amounts = (
                opening,
                billed,
                collected,
                closing - opening - billed + collected,
                closing,
            )
            expected.append(
                (*account, month, *(bf.sum_money([amount]) for amount in amounts))
            )
            opening = closing
    assert_rows_equal(receivables_rollforward(spark, tables.path), expected)


def test_buyer_cohort_retention(spark, tmp_path):
    # Synthetic purchases: (invoice ID, buyer SSN, days since March 1, amount).
    sales = [("1", "a", 0, 5), ("2", "b", 1, 5), ("3", "a", 35, 5), ("2", "b", 36, 5)]
    sales += [
        ("4", "b", 95, 5),
        ("5", "c", 95, 5),
        ("6", "d", 130, -5),
        ("7", " ", 130, 5),
    ]
    rows = [
        (
            offset,
            None,
            json.dumps(
                {"invoiceId": invoice_id, "buyer": {"ssn": ssn}, "total": total}
            ),
            at(days=day),
        )
        for offset, (invoice_id, ssn, day, total) in enumerate(sales)
    ]
    march, june = date(2025, 3, 1), date(2025, 6, 1)
    expected = [
        (march, 0, 2, 2, 0, 0, 1.0),
        (march, 1, 2, 1, 1, 0, 0.5),
        (march, 2, 2, 0, 1, 0, 0.0),
        (march, 3, 2, 1, 0, 1, 0.5),
        (june, 0, 1, 1, 0, 0, 1.0),
    ]
    data_dir = awkward.write(tmp_path, {"invoice_messages": rows})
    assert_rows_equal(buyer_cohort_retention(spark, data_dir), expected)


def test_sales_warehouse_load(spark, tables):
    facts_by_invoice = bf.group_by(
        collect_dicts(sales_warehouse_load(spark, tables.path)),
        lambda f: f["invoice_id"],
    )
    for *_, invoice in get_invoice_histories(tables):
        facts = sorted(
            facts_by_invoice.pop(invoice.invoice_id, []),
            key=lambda fact: fact["item_pos"],
        )
        items = bf.get_items(bf.decode(invoice.payload))
        lines = {
            item_pos: item
            for item_pos, item in enumerate(items)
            if bf.has_path(item, "itemId")
        }
        assert [fact["item_pos"] for fact in facts] == list(lines)
        discount = bf.sum_money([invoice.number("discount")])
        total = sum(abs(fact["gross_amount"]) for fact in facts)
        seller = bf.get_version_as_of(tables.sellers, invoice.ssn, invoice.at)
        for fact, line in zip(facts, lines.values()):
            gross = bf.sum_money(
                [bf.number(line, "quantity") * bf.number(line, "unitPrice")]
            )
            allocated_discount = discount * (
                abs(gross) / total if total else 1 / len(facts)
            )
            product = bf.get_version_as_of(tables.products, fact["sku"], invoice.at)
            assert (fact["sku"], fact["gross_amount"]) == (
                bf.text(line, "itemId", "null"),
                gross,
            )
            assert abs(fact["discount_amount"] - allocated_discount) < 0.01
            assert fact["product_key"] == (-1 if product.id is None else product.id)
            assert fact["city"] == seller.text("city")
        assert not facts or sum(
            fact["discount_amount"] for fact in facts
        ) == pytest.approx(discount)
    assert not facts_by_invoice


def test_incremental_loads_replace_invoices_and_update_dimension_keys(spark, tmp_path):
    invoices = [
        (5, {"invoiceId": invoice_id, "items": [{"itemId": "LAMP"}]})
        for invoice_id in "AB"
    ]
    invoices.append((6, {"invoiceId": "B"}))
    products = [
        (9, {"sku": "LAMP", "name": "Later"}),
        (1, {"sku": "LAMP", "name": "Late"}),
    ]
    for n_invoices, n_products, expected_ids in [
        (2, 1, "AB"),
        (3, 2, "A"),
        (3, 2, "A"),
    ]:
        warehouse = SalesWarehouse(spark, str(tmp_path))
        topics = invoices[:n_invoices], products[:n_products], []
        warehouse.load(*(messages(spark, *entries) for entries in topics))
        facts_df = warehouse.facts().select("invoice_id", "product_key")
        assert_rows_equal(
            facts_df,
            [(invoice_id, 1 if n_products == 2 else -1) for invoice_id in expected_ids],
        )
    validity_periods = [
        (-1, None, None),
        (0, at(hours=9), None),
        (1, at(hours=1), at(hours=9)),
    ]
    assert_rows_equal(
        warehouse.products.read().select("product_key", "valid_from", "valid_to"),
        validity_periods,
    )
    assert len(list((tmp_path / "facts" / "changes").iterdir())) == 2
