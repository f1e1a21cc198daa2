"""Example-based tests for invoice enrichment. All names and SSNs are synthetic."""

import json

import pytest

from salesflow.lineage.reporting import PROCESSOR, RunReporter, read_events
from salesflow.operators.decoding import decode
from salesflow.records.enrichment import (
    select_enrichment_columns,
    union_lookup_versions,
    extract_lookups,
    match_as_of_arrival,
    result_messages,
)
from salesflow.records.products import extract_product_versions
from salesflow.records.sellers import extract_seller_versions
from tests import brute_force as bf
from tests.support import collect_dicts, messages, make_soap_envelope, collect_tuples

PRODUCTS = [
    (0, {"sku": "LAMP", "name": "Desk lamp", "category": "light"}),
    (0, {"sku": "BARE"}),
    (2, {"sku": "LAMP", "name": 'Lamp {"2"}'}),
]
SELLERS = [
    (
        1,
        make_soap_envelope(
            ssn="000-1", sellerName="Mira Holt", city="Aster", country="XA"
        ),
    ),
    (2, make_soap_envelope(ssn="000-1", sellerName="Mira Holt")),
    (0, {"ssn": "000-2", "sellerName": "Jo Vane", "city": "Birch"}),
]
INVOICES = {
    "plain": (
        1,
        {"invoiceId": "A", "total": 100.5, "status": "PENDING", "new": {"x": [None]}},
    ),
    "items": (
        1,
        {
            "invoiceId": "B",
            "items": [
                {"itemId": "NONE", "product_name": "Own"},
                7,
                {"itemId": "LAMP", "product_name": "Own"},
                {"quantity": 1},
                {"itemId": "BARE"},
            ],
        },
    ),
    "too early": (0.5, {"invoiceId": "C", "seller": {"ssn": "000-1"}}),
    "same instant": (1, {"invoiceId": "D", "seller": {"ssn": "000-1"}}),
    "replaced": (
        900,
        {"invoiceId": "E", "seller": {"ssn": "000-1"}, "items": [{"itemId": "LAMP"}]},
    ),
    "no json": (1, "not json"),
    "no id": (1, "{}"),
    "null": (1, None),
}


@pytest.fixture(scope="module")
def records(spark):
    versions_df = union_lookup_versions(
        extract_product_versions(messages(spark, *PRODUCTS)),
        extract_seller_versions(messages(spark, *SELLERS)),
    )
    invoices_df = select_enrichment_columns(decode(messages(spark, *INVOICES.values())))
    matched_df = match_as_of_arrival(extract_lookups(invoices_df), versions_df)
    results_df = result_messages(invoices_df, matched_df, clock="42")
    payloads = [
        json.loads(row["payload"])
        for row in collect_dicts(results_df.orderBy("offset_no"))
    ]
    return dict(zip(INVOICES, payloads, strict=True))


def test_result_record_contains_full_invoice(records):
    assert records["plain"] == {
        "original_invoice_id": "A",
        "processed_at": 42,
        "status": "PROCESSED",
        "total_amount": 100.5,
        "original_status": "PENDING",
        "raw_data": INVOICES["plain"][1],
    }


def test_line_items_are_enriched_in_place(records):
    lamp_fields = {"product_name": "Desk lamp", "product_category": "light"}
    assert records["items"]["raw_data"]["items"] == [
        {"itemId": "NONE", "product_lookup_status": "NOT_FOUND", "product_name": "Own"},
        7,
        {"itemId": "LAMP", "product_lookup_status": "FOUND", **lamp_fields},
        {"quantity": 1},
        {"itemId": "BARE", "product_lookup_status": "FOUND"},
    ]


def test_seller_lookup_matches_at_or_after_seller_arrival(records):
    assert (
        records["too early"]["raw_data"]["seller"]["seller_lookup_status"]
        == "NOT_FOUND"
    )
    assert records["same instant"]["raw_data"]["seller"] == {
        "ssn": "000-1",
        "seller_lookup_status": "FOUND",
        "seller_name": "Mira Holt",
        "seller_city": "Aster",
        "seller_country": "XA",
    }


def test_new_version_fully_replaces_previous_version(records):
    invoice = records["replaced"]["raw_data"]
    assert "seller_city" not in invoice["seller"]
    assert invoice["items"] == [
        {
            "itemId": "LAMP",
            "product_lookup_status": "FOUND",
            "product_name": 'Lamp {"2"}',
        }
    ]


@pytest.mark.parametrize(
    ("case", "reason"),
    [
        ("no json", "malformed_json"),
        ("null", "malformed_json"),
        ("no id", "missing_invoice_id"),
    ],
)
def test_invalid_invoice_produces_error_record(records, case, reason):
    assert records[case] == {
        "status": "ERROR",
        "error_message": reason,
        "processed_at": 42,
        "raw_data": INVOICES[case][1],
    }


def test_lineage_schema_matches_record_fields(spark, records, tmp_path):
    RunReporter(spark, str(tmp_path), PROCESSOR).start()
    (event,) = collect_dicts(read_events(spark, str(tmp_path)))
    declared_fields = {field["name"] for field in event["outputs"][0]["fields"]}
    assert all(
        any(bf.has_path(record, name) for record in records.values())
        for name in declared_fields
    )
    assert all(record.keys() <= declared_fields for record in records.values())


def test_json_sellers_are_parsed_only_when_enabled(spark):
    def get_seller_cities(**options):
        versions_df = extract_seller_versions(messages(spark, *SELLERS), **options)
        return set(collect_tuples(versions_df.select("ssn", "city")))

    assert get_seller_cities() == {("000-1", "Aster"), ("000-1", None)}
    assert get_seller_cities(accept_json=True) - get_seller_cities() == {
        ("000-2", "Birch")
    }


def test_doctype_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "private").write_text("000-9")
    # Synthetic attack payloads: XML external entity (XXE) and billion laughs entity expansion.
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    private_uri = (tmp_path / "private").as_uri()
    attack_payloads = [
        f'<!DOCTYPE r [<!ENTITY e SYSTEM "{private_uri}">]><r><ssn>&e;</ssn></r>',
        f'<!DOCTYPE r [<!ENTITY e0 "x">{nested_entities}]><r><ssn>&e9;</ssn></r>',
    ]
    assert extract_seller_versions(
        messages(spark, *enumerate(attack_payloads))
    ).isEmpty()
