"""Consumer-side parsing of the result records published for each invoice message."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.frames import with_sql_columns
from salesflow.functions import variants
from salesflow.operators.decoding import parse_json_column
from salesflow.sources.tables import read_payloads

_ITEMS = variants.get_array_elements(
    "doc", "raw_data.items", "itemId", "product_lookup_status"
)
_LOOKUPS = f"""coalesce(transform({_ITEMS}, item -> named_struct(
    'is_line', item.itemId IS NOT NULL,
    'status', string(item.product_lookup_status))), array())"""


def count_lookups_sql(condition: str) -> str:
    """Return SQL counting the items that meet a condition on ``item.is_line`` and ``item.status``."""
    return f"bigint(size(filter(lookups, item -> {condition})))"


_FIELDS = {
    "invoice_id": variants.text("doc", "original_invoice_id"),
    "status": variants.text("doc", "status"),
    "total_amount": variants.number("doc", "total_amount"),
    "processed_at": variants.get_bigint("doc", "processed_at"),
    "seller_ssn": variants.text("doc", "raw_data.seller.ssn"),
    "seller_lookup_status": variants.text(
        "doc", "raw_data.seller.seller_lookup_status"
    ),
    "salesman": variants.text("doc", "raw_data.seller.seller_name"),
    "city": variants.text("doc", "raw_data.seller.seller_city"),
    "country": variants.text("doc", "raw_data.seller.seller_country"),
    "buyer_ssn": variants.text("doc", "raw_data.buyer.ssn"),
    "items": variants.get_array_elements("doc", "raw_data.items"),
    "lines_found": count_lookups_sql("item.is_line AND item.status = 'FOUND'"),
    "lines_missed": count_lookups_sql("item.is_line AND item.status = 'NOT_FOUND'"),
}


def with_result_fields(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into ``doc`` and flatten the record's fields into columns.

    Missing strings default to null and missing numbers to 0. ``status`` is the processing status,
    not the invoice status.
    """
    return with_sql_columns(
        with_sql_columns(parse_json_column(messages), {"lookups": _LOOKUPS}), _FIELDS
    )


def parse_results(messages: DataFrame) -> DataFrame:
    """Parse the result fields and drop malformed messages."""
    return with_result_fields(messages).filter("doc IS NOT NULL")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the stored result topic, including duplicates."""
    return parse_results(read_payloads(spark, data_dir, "result_messages"))
