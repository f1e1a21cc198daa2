"""Batch jobs that run the processor's lookups and build its records from the stored topics."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import cached
from salesflow.functions import variants
from salesflow.operators.decoding import decode
from salesflow.operators.joins import asof_join
from salesflow.records.enrichment import (
    ERROR_MESSAGE,
    WALL_CLOCK,
    select_enrichment_columns,
    lookup_status_sql,
    union_lookup_versions,
    extract_lookups,
    match_latest,
    estimate_record_tasks,
    result_messages,
)
from salesflow.records.invoices import SKU, read_invoices, with_invoice_fields
from salesflow.records.products import read_product_versions
from salesflow.records.sellers import read_seller_versions
from salesflow.scratch import materialize
from salesflow.sources.tables import read_payloads


def enrich_items_with_products(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per item, joined to the product version as of the invoice's arrival.

    Missing product attributes fall back to the values on the line item. An item without an
    ``itemId`` is not looked up and retains only its offset and position.
    """
    fallback_sql = variants.get_fields("item", "", "product_name", "product_category")
    position_cols = ("offset_no", "arrived_at", "item_pos")
    items = (
        invoices.selectExpr(
            "offset_no", "arrived_at", "posexplode(items) AS (item_pos, item)"
        )
        .selectExpr(
            *position_cols,
            f"{SKU} AS sku",
            f"IF(sku IS NULL, NULL, {fallback_sql}) AS own",
        )
        .selectExpr(
            *position_cols,
            "sku",
            f"{variants.text('own.product_name')} AS own_name",
            f"{variants.text('own.product_category')} AS own_category",
        )
    )
    return asof_join(items, products, ["sku"], "product").selectExpr(
        "offset_no",
        "item_pos",
        "sku",
        f"IF(sku IS NULL, NULL, {lookup_status_sql('product')}) AS product_lookup_status",
        "product.offset_no AS product_offset_no",
        "coalesce(product.name, own_name) AS product_name",
        "coalesce(product.category, own_category) AS product_category",
    )


def enrich_invoices_with_sellers(invoices: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per invoice, joined to the seller version as of its arrival.

    Missing seller attributes fall back to the values on the invoice.
    """
    fallback_sql = variants.get_fields(
        "doc", "seller", "seller_name", "seller_city", "seller_country"
    )
    invoice_sellers = invoices.selectExpr("*", f"{fallback_sql} AS own").selectExpr(
        "offset_no",
        "arrived_at",
        "invoice_id",
        "seller_ssn AS ssn",
        f"{variants.text('own.seller_name')} AS own_name",
        f"{variants.text('own.seller_city')} AS own_city",
        f"{variants.text('own.seller_country')} AS own_country",
    )
    return asof_join(invoice_sellers, sellers, ["ssn"], "seller").selectExpr(
        "offset_no",
        "invoice_id",
        "ssn",
        f"IF(ssn IS NULL, NULL, {lookup_status_sql('seller')}) AS seller_lookup_status",
        "seller.offset_no AS seller_offset_no",
        "coalesce(seller.seller_name, own_name) AS seller_name",
        "coalesce(seller.city, own_city) AS seller_city",
        "coalesce(seller.country, own_country) AS seller_country",
    )


def build_error_records(messages: DataFrame) -> DataFrame:
    """Return an error record with the raw payload for each message that is not a valid invoice."""
    return (
        with_invoice_fields(messages)
        .filter("NOT is_invoice")
        .selectExpr(
            "offset_no",
            "msg_key",
            "'ERROR' AS status",
            f"{ERROR_MESSAGE} AS error_message",
            "payload AS raw_data",
            f"{WALL_CLOCK} AS processed_at",
        )
    )


def enrich_items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every invoice item with a point-in-time product lookup.

    Returns one row per element of ``items``, keyed by ``offset_no`` and ``item_pos``. A line is
    FOUND if its sku had been published when the invoice arrived, and ``product_offset_no``
    identifies the version used. Later product changes therefore never affect past sales.
    """
    products = read_product_versions(spark, data_dir)
    return enrich_items_with_products(read_invoices(spark, data_dir), products)


def enrich_seller_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every invoice with a point-in-time seller lookup.

    Returns one row per invoice, including duplicates. The status is FOUND or NOT_FOUND, or null if
    the invoice has no ssn, and ``seller_offset_no`` identifies the version used. Past sales
    therefore keep their original location when a seller relocates.
    """
    sellers = read_seller_versions(spark, data_dir)
    return enrich_invoices_with_sellers(read_invoices(spark, data_dir), sellers)


def invoice_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error records for the invoice messages that cannot be processed.

    ``error_message`` is ``malformed_json`` or ``missing_invoice_id``, and ``raw_data`` holds the
    unmodified payload for inspection and replay. Unknown skus, unknown sellers and incorrect totals
    are not treated as errors.
    """
    return build_error_records(read_payloads(spark, data_dir, "invoice_messages"))


def replay_enriched_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess the entire invoice topic against the latest product and seller versions.

    Use this after correcting catalog or seller data. Records are written to ``output_dir`` with
    their input keys; the live result topic is not modified. Returns the processed records with
    their lookup results. ``record`` is the JSON, with unknown fields and item order preserved.
    """
    versions = union_lookup_versions(
        read_product_versions(spark, data_dir), read_seller_versions(spark, data_dir)
    )
    messages = read_payloads(spark, data_dir, "invoice_messages")
    with cached(select_enrichment_columns(decode(messages))) as decoded:
        matched = match_latest(extract_lookups(decoded), versions)
        records = result_messages(
            decoded, matched, tasks=estimate_record_tasks(decoded)
        )
        materialized = materialize(records.drop("topic"), output_dir)
    return materialized.filter("status = 'PROCESSED'").selectExpr(
        "offset_no",
        "invoice_id AS original_invoice_id",
        "seller_lookup_status",
        "city AS seller_city",
        "lines_found",
        "payload AS record",
    )
