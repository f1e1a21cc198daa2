"""Seller records parsed from SOAP requests, each containing a sale and the seller's details.

Each well-formed request with a non-blank ssn is a seller version that supersedes the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from salesflow.frames import with_sql_columns
from salesflow.functions import variants
from salesflow.functions.soap import extract_element_texts
from salesflow.functions.text import is_not_blank
from salesflow.operators.decoding import decode
from salesflow.sources.tables import read_payloads
from salesflow.sources.topics import SELLER_TOPIC

# Maps each output column to its XML element in the SOAP request.
SELLER_ELEMENTS = {
    "ssn": "ssn",
    "sale_id": "saleId",
    "seller_name": "sellerName",
    "city": "city",
    "country": "country",
    "total_amount": "totalAmount",
    "currency": "currency",
    "sale_date": "saleDate",
}

SELLER_DETAILS = ("seller_name", "city", "country")


def requests_to_messages(requests: DataFrame) -> DataFrame:
    """Decode each ``body`` as UTF-8. Invalid bytes become U+FFFD and set the ``repaired`` flag."""
    return requests.selectExpr(
        "offset_no",
        f"'{SELLER_TOPIC}' AS topic",
        "msg_key",
        "make_valid_utf8(string(body)) AS payload",
        "arrived_at",
        "coalesce(NOT is_valid_utf8(string(body)), false) AS repaired",
    )


def with_seller_fields(messages: DataFrame, accept_json: bool = False) -> DataFrame:
    """Parse each ``payload`` into seller columns and flag valid XML as ``well_formed``.

    If ``accept_json`` is set, JSON objects with the same field names are also parsed. The
    ``format`` column indicates whether the payload was SOAP or JSON.
    """
    # The explode stops the optimizer from duplicating the XML parsing in pushed-down filters.
    parsed_request = explode(array(extract_element_texts("payload", SELLER_ELEMENTS)))
    sellers = messages.withColumn("request", parsed_request).selectExpr(
        *messages.columns,
        "request IS NOT NULL AS well_formed",
        "IF(request IS NULL, 'JSON', 'SOAP') AS format",
        "request.*",
    )
    if not accept_json:
        return sellers
    json_fallback_exprs = {
        name: f"coalesce({name}, {variants.text('doc', element)})"
        for name, element in SELLER_ELEMENTS.items()
    }
    return with_sql_columns(decode(sellers), json_fallback_exprs).select(
        *sellers.columns
    )


def extract_seller_versions(
    messages: DataFrame,
    columns: tuple[str, ...] = SELLER_DETAILS,
    accept_json: bool = False,
) -> DataFrame:
    """Extract seller versions with the given ``columns`` from seller topic messages."""
    sellers_with_ssn = with_seller_fields(messages, accept_json).filter(
        is_not_blank("ssn")
    )
    return sellers_with_ssn.select("ssn", "arrived_at", "offset_no", *columns)


def read_seller_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored SOAP requests as text messages."""
    return requests_to_messages(read_payloads(spark, data_dir, "seller_messages"))


def read_seller_versions(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = SELLER_DETAILS
) -> DataFrame:
    """Read seller versions from the stored SOAP requests."""
    return extract_seller_versions(read_seller_messages(spark, data_dir), columns)


def shred_seller_soap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seller fields from every SOAP request, flagging malformed or unsafe XML.

    Returns one row per request. ``outcome`` is MALFORMED if the XML is not well-formed or has a
    DOCTYPE, NO_SSN if the ssn is missing or blank, and KEYED otherwise. Elements are matched by
    local name because namespace prefixes and nesting vary by sender. Values are kept as strings.
    """
    return with_seller_fields(read_seller_messages(spark, data_dir)).selectExpr(
        "offset_no",
        f"""CASE WHEN NOT well_formed THEN 'MALFORMED' WHEN {is_not_blank("ssn")} THEN 'KEYED'
            ELSE 'NO_SSN' END AS outcome""",
        *SELLER_ELEMENTS,
    )
