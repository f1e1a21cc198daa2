"""Invoice parsing. An invoice is a JSON document, possibly double-encoded, with an ``invoiceId``.

These views expose every known field. Column pruning ensures Spark evaluates only those selected.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from salesflow.frames import with_sql_columns
from salesflow.functions import variants
from salesflow.functions.text import is_not_blank
from salesflow.functions.times import utc_day
from salesflow.operators.decoding import decode
from salesflow.operators.ranking import LOG_ORDER, keep_last
from salesflow.sources.tables import read_payloads, read_table

IS_LINE = variants.has_field("item", "itemId")
SKU = variants.literal_text("item", "itemId")

_IS_INVOICE = variants.has_field("doc", "invoiceId")


def _line_items_sql(*fields: str) -> str:
    items = variants.get_array_elements("doc", "items", "itemId", *fields)
    return f"coalesce(filter({items}, item -> item.itemId IS NOT NULL), array())"


def _optional_number_sql(path: str) -> str:
    return (
        f"IF({variants.has_field('doc', path)}, {variants.number('doc', path)}, NULL)"
    )


def _is_usable_ssn_sql(path: str) -> str:
    ssn = variants.get_field("doc", path, "string")
    return f"{variants.is_string('doc', path)} AND {is_not_blank(ssn)}"


_TABLE_FIELDS = {
    "invoice_id": variants.literal_text("doc", "invoiceId"),
    "issue_date": variants.text("doc", "issueDate"),
    "due_date": variants.text("doc", "dueDate"),
    "currency": variants.text("doc", "currency"),
    "status": variants.literal_text("doc", "status"),
    "seller_ssn": variants.literal_text("doc", "seller.ssn"),
    "buyer_ssn": variants.text("doc", "buyer.ssn"),
    "payment_method": variants.text("doc", "paymentMethod"),
    "notes": variants.text("doc", "notes"),
    "subtotal": _optional_number_sql("subtotal"),
    "discount": _optional_number_sql("discount"),
    "total": _optional_number_sql("total"),
    "line_count": f"IF(doc IS NULL, NULL, bigint(size({_line_items_sql()})))",
}

_INTERMEDIATE_FIELDS = {
    "is_invoice": _IS_INVOICE,
    "amount": variants.number("doc", "total"),
    "names_seller": _is_usable_ssn_sql("seller.ssn"),
    "names_buyer": _is_usable_ssn_sql("buyer.ssn"),
    "items": variants.get_array_elements("doc", "items"),
    "skus": f"transform({_line_items_sql()}, line -> {variants.literal_text('line.itemId')})",
    "lines": f"""transform({_line_items_sql("quantity", "unitPrice")}, line -> named_struct(
        'sku', {variants.literal_text("line.itemId")},
        'quantity', {variants.number("line.quantity")},
        'unit_price', {variants.number("line.unitPrice")}))""",
}


def with_invoice_fields(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` and add the invoice fields and an ``is_invoice`` flag.

    ``items`` holds the raw array elements. Those with an ``itemId`` are line items, exposed as
    ``lines`` (sku, quantity, unit_price) and ``skus``. ``amount`` is the total, or 0 if missing or
    invalid. ``names_seller`` and ``names_buyer`` indicate whether the SSN is a non-blank string.
    """
    return with_fields_from_doc(decode(messages), *_TABLE_FIELDS, *_INTERMEDIATE_FIELDS)


def with_fields_from_doc(decoded: DataFrame, *field_names: str) -> DataFrame:
    """Add a subset of the ``with_invoice_fields`` columns from an already decoded ``doc``."""
    fields = _TABLE_FIELDS | _INTERMEDIATE_FIELDS
    return with_sql_columns(decoded, {name: fields[name] for name in field_names})


def parse_invoices(messages: DataFrame) -> DataFrame:
    """Parse the invoice fields and drop messages that are not invoices."""
    return with_invoice_fields(messages).filter("is_invoice")


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoices from the stored invoice topic, including duplicates."""
    return parse_invoices(read_payloads(spark, data_dir, "invoice_messages"))


def get_latest_arrival_date(spark: SparkSession, data_dir: str) -> Column:
    """Return the invoice topic's latest arrival date, which reports use as the current date."""
    return (
        read_table(spark, data_dir, "invoice_messages")
        .agg(utc_day("max(arrived_at)"))
        .scalar()
    )


def current_invoices(invoices: DataFrame, *exprs: str) -> DataFrame:
    """Return the latest message per invoice ID, with its log position and the SQL ``exprs``."""
    return keep_last(
        invoices.selectExpr("invoice_id", *LOG_ORDER, *exprs), ["invoice_id"]
    )


def build_invoice_table(messages: DataFrame) -> DataFrame:
    """Classify each message with an ``outcome`` and extract typed fields for invoices."""
    classified = decode(messages).selectExpr(
        "offset_no",
        f"""CASE WHEN doc IS NULL THEN 'MALFORMED' WHEN {_IS_INVOICE} THEN 'INVOICE'
            ELSE 'NOT_INVOICE' END AS outcome""",
        "unwrapped",
        f"IF({_IS_INVOICE}, doc, NULL) AS doc",
    )
    return with_sql_columns(classified, _TABLE_FIELDS).drop("doc")


def decode_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the invoice topic into a typed table with one row per message.

    ``outcome`` is MALFORMED if the payload is not valid JSON, NOT_INVOICE if it lacks an
    ``invoiceId``, and INVOICE otherwise. Fields are populated only for INVOICE rows. ``unwrapped``
    flags double-encoded JSON. Text is preserved as sent, and a type mismatch in one field does not
    affect the others.
    """
    return build_invoice_table(read_payloads(spark, data_dir, "invoice_messages"))
