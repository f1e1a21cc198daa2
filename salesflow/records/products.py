"""Product catalog rows and their JSON messages.

Each row or message with a non-blank SKU is a product version that supersedes the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, struct, to_json

from salesflow.frames import with_sql_columns
from salesflow.functions import variants
from salesflow.functions.text import is_not_blank
from salesflow.functions.times import as_utc
from salesflow.operators.decoding import decode
from salesflow.sources.tables import read_payloads, read_table
from salesflow.sources.topics import PRODUCT_TOPIC

VERSION_COLUMNS = ("sku", "arrived_at", "offset_no", "name", "category")

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def with_product_fields(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` and add ``sku``, ``name`` and ``category``."""
    fields = {
        "sku": variants.text("doc", "sku"),
        "name": variants.literal_text("doc", "name"),
        "category": variants.literal_text("doc", "category"),
    }
    return with_sql_columns(decode(messages), fields)


def extract_product_versions(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract product versions from product topic messages."""
    valid_products = with_product_fields(messages).filter(is_not_blank("sku"))
    return valid_products.selectExpr(*VERSION_COLUMNS, *extra_columns)


def read_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product versions from the stored product topic."""
    return extract_product_versions(read_payloads(spark, data_dir, "product_messages"))


def extract_catalog_versions(product_rows: DataFrame) -> DataFrame:
    """Return catalog rows with a non-blank SKU, using creation time and ID as the log position."""
    log_position = {"arrived_at": as_utc("created_at"), "offset_no": col("id")}
    return product_rows.filter(is_not_blank("sku")).withColumns(log_position)


def read_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``price`` in US dollars of each product version in the stored catalog."""
    return extract_catalog_versions(
        read_table(spark, data_dir, "product_rows")
    ).selectExpr("sku", "arrived_at", "offset_no", "double(price_usd) AS price")


def rows_to_messages(
    product_rows: DataFrame,
    source_topic: str = f"{PRODUCT_TOPIC}.products",
    route_pattern: str = ".*",
    route_replacement: str = PRODUCT_TOPIC,
) -> DataFrame:
    """Serialize catalog rows as JSON messages.

    If ``route_pattern`` fully matches ``source_topic``, the messages are routed to the topic
    ``route_replacement`` instead, where ``$1`` refers to the first capture group.
    """
    topic = regexp_replace(
        lit(source_topic), rf"^(?:{route_pattern})\z", route_replacement
    )
    return product_rows.select(
        topic.alias("topic"),
        col("id").cast("bigint").alias("offset_no"),
        lit(None).cast("string").alias("msg_key"),
        to_json(struct(*product_rows.columns), _JSON_OPTIONS).alias("payload"),
        as_utc("created_at").alias("arrived_at"),
    )


def classify_product_messages(messages: DataFrame) -> DataFrame:
    """Return each message's SKU key, or the reason the message is dropped."""
    outcome = f"""CASE WHEN doc IS NULL THEN 'MALFORMED' WHEN sku IS NULL THEN 'NO_SKU'
        WHEN {is_not_blank("sku")} THEN 'KEYED' ELSE 'BLANK_SKU' END"""
    return with_sql_columns(
        with_product_fields(messages), {"outcome": outcome}
    ).selectExpr(
        "offset_no",
        "outcome",
        *(
            f"IF(outcome = 'KEYED', {name}, NULL) AS {name}"
            for name in ("sku", "name", "category")
        ),
    )


def key_product_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the product topic by SKU and report the reason for each dropped message.

    Returns one row per message, with an ``outcome`` of MALFORMED, NO_SKU, BLANK_SKU or KEYED. SKU
    case and padding are preserved because invoice lookups use an exact match.
    """
    return classify_product_messages(read_payloads(spark, data_dir, "product_messages"))
