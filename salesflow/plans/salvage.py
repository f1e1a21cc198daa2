"""Recovery of the messages that the processor rejects as error records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesflow.frames import with_sql_columns
from salesflow.functions import variants
from salesflow.functions.text import is_not_blank
from salesflow.operators.decoding import decode
from salesflow.operators.joins import lookup_join
from salesflow.records.invoices import with_invoice_fields
from salesflow.scratch import materialize, new_scratch_path
from salesflow.sources.tables import read_payloads
from salesflow.sources.topics import INVOICE_TOPIC, TOPIC_SCHEMA, Topic

_MESSAGE_COLUMNS = ("offset_no", "msg_key", "arrived_at")

_FIELDS = variants.get_field("doc", "", "map<string, variant>")
_ELEMENTS = variants.get_array_elements("doc", "")
_ID_FIELD = rf"array_min(filter(map_keys({_FIELDS}), key -> key RLIKE r'(?i)^invoice[ _-]?id\z'))"
_INVOICE_ID_PATTERN = r"""r'"invoiceId\\*"\s*:\s*\\*"([^"\\]+)\\*"'"""

_FAULT_TYPE = f"""CASE WHEN NOT {is_not_blank("payload")} THEN 'EMPTY'
    WHEN doc IS NULL THEN 'BROKEN_JSON'
    WHEN {variants.is_string("doc", "")} THEN 'OVER_ENCODED'
    WHEN {_ELEMENTS} IS NOT NULL THEN 'ARRAY'
    WHEN id_field IS NOT NULL THEN 'MISNAMED_ID' ELSE 'NO_ID' END"""

_REPAIRED_PAYLOADS = f"""CASE fault WHEN 'OVER_ENCODED' THEN array(string(doc))
    WHEN 'ARRAY' THEN transform({_ELEMENTS}, element -> to_json(element))
    WHEN 'MISNAMED_ID' THEN array(to_json(
        transform_keys({_FIELDS}, (key, _) -> IF(key = id_field, 'invoiceId', key)))) END"""

_RECOVERY_ACTION = """CASE WHEN delivered THEN 'NONE' WHEN payload IS NULL THEN 'ASK_SENDER'
    WHEN (offset_no, part) = first_copy THEN 'REPUBLISH' ELSE 'DUPLICATE' END"""
_DIGEST = "sha2(payload, 256) AS digest"


def repair_rejected_messages(rejected: DataFrame) -> DataFrame:
    """Classify each rejected message's ``fault`` and repair it where possible without data loss.

    ``payload`` becomes the repaired invoice, or null if it is unrecoverable. Arrays are exploded
    into one ``part`` per element. For malformed JSON, only the ``invoice_id`` is extracted, if it
    is still readable.
    """
    parts = (
        with_sql_columns(
            with_sql_columns(decode(rejected), {"id_field": _ID_FIELD}),
            {"fault": _FAULT_TYPE},
        )
        .selectExpr(
            *_MESSAGE_COLUMNS,
            "fault",
            f"IF(doc IS NULL, regexp_extract(payload, {_INVOICE_ID_PATTERN}), NULL) AS id_in_text",
            f"posexplode_outer({_REPAIRED_PAYLOADS}) AS (part, mended)",
        )
        .withColumnRenamed("mended", "payload")
    )
    return with_invoice_fields(parts).selectExpr(
        *_MESSAGE_COLUMNS,
        "zeroifnull(part) AS part",
        "fault",
        "coalesce(invoice_id, nullif(id_in_text, '')) AS invoice_id",
        "IF(is_invoice, json_text, NULL) AS payload",
    )


def rejected_invoice_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover invoices from rejected messages and assign each message a recovery action.

    Returns one row per rejected message, or per element if it is an array. ``action`` is NONE if a
    valid invoice with the same id was also received, and ASK_SENDER if the message cannot be
    repaired. Otherwise it is REPUBLISH for the first occurrence of each repaired payload, and
    DUPLICATE for the rest. Each repaired invoice is appended to the topic in ``output_dir`` only
    once, with its original key and timestamp, so the processor's lookups resolve as of the
    original arrival.
    """
    messages = materialize(
        with_invoice_fields(
            read_payloads(spark, data_dir, "invoice_messages")
        ).selectExpr(
            *_MESSAGE_COLUMNS,
            "is_invoice",
            "invoice_id",
            "IF(is_invoice, NULL, payload) AS payload",
        )
    )
    delivered_ids = messages.filter("is_invoice").selectExpr(
        "invoice_id", "true AS delivered"
    )
    repair_results = materialize(
        repair_rejected_messages(messages.filter("NOT is_invoice"))
    )
    hashed = repair_results.selectExpr("*", _DIGEST)
    first_occurrences = hashed.groupBy("digest").agg(
        expr("min((offset_no, part)) AS first_copy")
    )
    hashed = lookup_join(hashed, first_occurrences, ["digest"])
    classified = materialize(
        lookup_join(hashed, delivered_ids.distinct(), ["invoice_id"]).selectExpr(
            *repair_results.columns, f"{_RECOVERY_ACTION} AS action"
        )
    )
    schema = f"{TOPIC_SCHEMA}, rejected_offset BIGINT, part INT"
    topic = Topic(
        spark, output_dir or new_scratch_path(spark, "salvaged-invoices"), schema
    )
    to_republish = classified.filter("action = 'REPUBLISH'").selectExpr(
        "*", f"'{INVOICE_TOPIC}' AS topic", "offset_no AS rejected_offset", _DIGEST
    )
    published_digests = topic.read().selectExpr(_DIGEST)
    unpublished = to_republish.dropDuplicates(["digest"]).join(
        published_digests, "digest", "anti"
    )
    topic.append_with_new_offsets(topic.next_batch(), unpublished)
    return classified
