"""Invoice enrichment: produce one PROCESSED or ERROR record per invoice message.

Each invoice is decoded once, and only its lookup keys are joined with the product and seller
versions. The matches are then aggregated per message and merged into the document. Documents are
therefore shuffled at most once, by message offset, which avoids skew from hot seller or product
keys. Each record includes flattened columns so downstream consumers do not need to parse it again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.frames import repartition_if_needed, estimate_num_partitions
from salesflow.functions import variants
from salesflow.operators.joins import asof_join, lookup_join
from salesflow.operators.ranking import LOG_ORDER, last_row_struct
from salesflow.records.invoices import IS_LINE, SKU, with_fields_from_doc
from salesflow.sources.topics import RESULT_TOPIC, TOPIC_SCHEMA

VERSIONS_SCHEMA = """
    is_seller BOOLEAN, key STRING, arrived_at TIMESTAMP, offset_no BIGINT,
    name STRING, category STRING, city STRING, country STRING, format STRING"""

# ``source_offset`` is the invoice message's offset in the source topic.
RECORD_SCHEMA = f"""{TOPIC_SCHEMA}, source_offset BIGINT, processed_at BIGINT, status STRING,
    invoice_id STRING, original_status STRING, total_amount DOUBLE, lines_found BIGINT,
    lines_missed BIGINT, seller_ssn STRING, seller_lookup_status STRING, seller_format STRING,
    salesman STRING, city STRING, country STRING"""

WALL_CLOCK = "unix_millis(current_timestamp())"
ERROR_MESSAGE = "IF(doc IS NULL, 'malformed_json', 'missing_invoice_id')"

# Target amount of invoice payload per task when building records.
TASK_PAYLOAD_BYTES = 16 * 2**20

LOOKUP_KEYS = ("is_seller", "key")
_DETAIL_COLUMNS = ("name", "category", "city", "country", "format")


def lookup_status_sql(match: str) -> str:
    """Return SQL for a lookup's status, given its result struct ``match``."""
    return f"IF({match} IS NULL, 'NOT_FOUND', 'FOUND')"


def union_lookup_versions(products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Union product and seller versions so that a single join handles both lookups."""
    product_versions = products.selectExpr(
        "false AS is_seller",
        "sku AS key",
        *LOG_ORDER,
        "name",
        "category",
        "string(NULL) AS format",
    )
    seller_versions = sellers.selectExpr(
        "true AS is_seller",
        "ssn AS key",
        "seller_name AS name",
        "* EXCEPT (ssn, seller_name)",
    )
    return product_versions.unionByName(seller_versions, allowMissingColumns=True)


def select_enrichment_columns(decoded: DataFrame) -> DataFrame:
    """Select the columns needed by ``extract_lookups`` and ``result_messages``.

    Cache the result to avoid parsing the messages twice.
    """
    return with_fields_from_doc(decoded, "is_invoice").selectExpr(
        "offset_no",
        "msg_key",
        "arrived_at",
        "doc",
        "doc IS NOT NULL OR unwrapped AS parses",
        "IF(is_invoice, NULL, payload) AS payload",
        "octet_length(payload) AS payload_bytes",
    )


def extract_lookups(decoded: DataFrame) -> DataFrame:
    """Explode each invoice into lookup keys: its seller at ``place`` 0, then its items in order."""
    keys = (
        f"concat(array(seller_ssn), coalesce(transform(items, item -> {SKU}), array()))"
    )
    return (
        with_fields_from_doc(decoded, "is_invoice", "seller_ssn", "items")
        .filter("is_invoice")
        .selectExpr("offset_no", "arrived_at", f"posexplode({keys}) AS (place, key)")
        .selectExpr("*", "place = 0 AS is_seller")
    )


def match_as_of_arrival(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each lookup to the latest ``version`` that arrived at or before its invoice."""
    return asof_join(lookups, versions, LOOKUP_KEYS, "version")


def match_latest(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each lookup to the latest ``version``, regardless of when the invoice arrived."""
    latest = versions.groupBy(*LOOKUP_KEYS).agg(
        last_row_struct(_DETAIL_COLUMNS).alias("version")
    )
    return lookup_join(lookups, latest, LOOKUP_KEYS)


def estimate_record_tasks(decoded: DataFrame) -> int | None:
    """Estimate ``tasks`` for ``result_messages`` from the payload size. Triggers a Spark action."""
    total_bytes = decoded.selectExpr("nvl(sum(payload_bytes), 0)").first()[0]
    return estimate_num_partitions(
        decoded.sparkSession, total_bytes, TASK_PAYLOAD_BYTES
    )


def result_messages(
    decoded: DataFrame,
    matched: DataFrame,
    clock: str = WALL_CLOCK,
    tasks: int | None = None,
) -> DataFrame:
    """Convert each invoice message to a ``RECORD_SCHEMA`` row with its JSON record as the payload.

    ``matched`` holds the lookups joined to their versions. ``clock`` is a SQL expression for the
    processing time in epoch milliseconds. ``tasks`` is the number of partitions; by default,
    partitioning is left to Spark.
    """
    detail_columns = ", ".join(f"version.{name}" for name in _DETAIL_COLUMNS)
    is_line = "place > 0 AND key IS NOT NULL AS is_line"
    match = f"struct(place, {is_line}, {lookup_status_sql('version')} AS status, {detail_columns})"
    matches = (
        repartition_if_needed(
            matched.selectExpr("offset_no", f"{match} AS match"), tasks, "offset_no"
        )
        .groupBy("offset_no")
        .agg(F.expr("sort_array(collect_list(match)) AS matches"))
    )
    joined = repartition_if_needed(decoded, tasks, "offset_no").join(
        matches, "offset_no", "left"
    )

    def count_lines_sql(status: str) -> str:
        lines = f"filter(matches, match -> match.is_line AND match.status = '{status}')"
        return f"bigint(array_size({lines}))"

    def source_seller_field_sql(field: str) -> str:
        return variants.text("doc", f"seller.seller_{field}")

    def enriched_seller_field_sql(field: str) -> str:
        return f"coalesce(matches[0].{field}, {source_seller_field_sql(field)})"

    invoice_columns = {
        "invoice_id": "invoice_id",
        "original_status": "status",
        "total_amount": "total",
        "lines_found": count_lines_sql("FOUND"),
        "lines_missed": count_lines_sql("NOT_FOUND"),
        "seller_ssn": "seller_ssn",
        "seller_lookup_status": f"nvl2(seller_ssn, matches[0].status, {source_seller_field_sql('lookup_status')})",
        "seller_format": "matches[0].format",
        "salesman": enriched_seller_field_sql("name"),
        "city": enriched_seller_field_sql("city"),
        "country": enriched_seller_field_sql("country"),
    }
    fields = ("is_invoice", "invoice_id", "status", "total", "seller_ssn", "items")
    return with_fields_from_doc(joined, *fields).selectExpr(
        f"'{RESULT_TOPIC}' AS topic",
        "offset_no",
        "msg_key",
        f"IF(is_invoice, {_processed_record_sql(clock)}, {_error_record_sql(clock)}) AS payload",
        "arrived_at",
        "offset_no AS source_offset",
        "payload_bytes",
        f"{clock} AS processed_at",
        "IF(is_invoice, 'PROCESSED', 'ERROR') AS status",
        *(
            f"IF(is_invoice, {expr}, NULL) AS {name}"
            for name, expr in invoice_columns.items()
        ),
    )


def _enriched_document_sql() -> str:
    seller = variants.with_fields(
        variants.get_field("doc", "seller"),
        seller_lookup_status="matches[0].status",
        seller_name="matches[0].name",
        seller_city="matches[0].city",
        seller_country="matches[0].country",
    )
    line = variants.with_fields(
        "item",
        product_lookup_status="matches[i + 1].status",
        product_name="matches[i + 1].name",
        product_category="matches[i + 1].category",
    )
    has_seller = variants.has_field("doc", "seller.ssn")
    items = f"array_join(transform(items, (item, i) -> IF({IS_LINE}, {line}, to_json(item))), ',')"
    return f"""concat(
        '{{',
        IF({has_seller}, concat('"seller":', {seller}, ','), ''),
        IF(items IS NOT NULL, concat('"items":[', {items}, '],'), ''),
        {variants.json_object_suffix("doc", seller=has_seller, items="items IS NOT NULL")})"""


def _processed_record_sql(clock: str) -> str:
    prefix = variants.json_object_prefix(
        original_invoice_id="invoice_id",
        processed_at=clock,
        status="'PROCESSED'",
        total_amount="total",
        original_status="status",
    )
    return f"""concat({prefix}, '"raw_data":', {_enriched_document_sql()}, '}}')"""


def _error_record_sql(clock: str) -> str:
    return f"""to_json(struct(
        'ERROR' AS status,
        {ERROR_MESSAGE} AS error_message,
        {clock} AS processed_at,
        payload AS raw_data), map('ignoreNullFields', 'false'))"""
