"""Extract datasets and their declared schemas from lineage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesflow.operators.decoding import decode, filter_json_objects, parse_json_column
from salesflow.operators.joins import lookup_join
from salesflow.operators.profiling import count_path_presence
from salesflow.operators.ranking import keep_last
from salesflow.operators.sequences import with_previous_row
from salesflow.operators.timelines import apply_with_skew_handling
from salesflow.scratch import materialize
from salesflow.sources.tables import read_payloads, read_table
from salesflow.sources.topics import INVOICE_TOPIC, RESULT_TOPIC

JOB = ["job_namespace", "job_name"]
DATASET_KEYS = ["dataset_namespace", "dataset_name"]

# Break ties between a dataset's declarations at the same timestamp by taking the greatest signature.
_SCHEMA_SIGNATURE_SQL = """array_join(
    transform(fields, f -> concat(nvl(f.name, ''), ':', nvl(f.type, ''))), ',')"""
_DECLARATION_ORDER = ["event_time", _SCHEMA_SIGNATURE_SQL, "fields"]


def extract_dataset_references(events_df: DataFrame) -> DataFrame:
    """Return one row per event and dataset, with its ``direction`` and declared ``fields``."""
    return (
        events_df.selectExpr(
            *JOB,
            "event_time",
            "stack(2, 'input', inputs, 'output', outputs) AS (direction, list)",
        )
        .selectExpr(
            *JOB,
            "event_time",
            "direction",
            f"inline(list) AS ({', '.join(DATASET_KEYS)}, fields)",
        )
        .dropna(subset=DATASET_KEYS)
    )


def get_schema_declarations(events_df: DataFrame) -> DataFrame:
    """Return the dataset references that declare a schema."""
    declarations_df = extract_dataset_references(events_df).filter("size(fields) > 0")
    return declarations_df.select(*DATASET_KEYS, "event_time", "fields")


def get_latest_schema_declarations(events_df: DataFrame) -> DataFrame:
    """Return the latest schema declaration for each dataset."""
    return keep_last(
        get_schema_declarations(events_df), DATASET_KEYS, _DECLARATION_ORDER
    )


def lineage_dataset_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in each dataset's latest declared schema.

    Returns one row per field, with its position in ``field_pos``, regardless of which job declared
    the schema. Events without fields leave the schema unchanged.
    """
    return (
        get_latest_schema_declarations(read_table(spark, data_dir, "lineage_events"))
        .selectExpr(
            *DATASET_KEYS, "event_time", "posexplode(fields) AS (field_pos, field)"
        )
        .selectExpr(
            *DATASET_KEYS,
            "field_pos",
            "field.name AS field_name",
            "field.type AS field_type",
            "event_time AS declared_at",
        )
    )


def lineage_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes in each dataset's declared schema.

    Compares each declaration with the previous one. Returns one row per ADDED, REMOVED or RETYPED
    field, with its old and new types. Changes in field order are ignored.
    """
    events_df = read_table(spark, data_dir, "lineage_events")
    first_type_sql = "element_at(fields.type, int(array_position(fields.name, name)))"
    schemas_df = keep_last(
        get_schema_declarations(events_df),
        [*DATASET_KEYS, "event_time"],
        _DECLARATION_ORDER,
    ).selectExpr(
        *DATASET_KEYS,
        "event_time AS arrived_at",
        f"""map_from_entries(transform(array_distinct(array_compact(fields.name)),
            name -> (name, nvl({first_type_sql}, '')))) AS types""",
    )
    type_pairs_sql = "map_zip_with(previous.types, types, (_, a, b) -> (a AS old_type, b AS new_type))"
    with_previous_df = apply_with_skew_handling(
        schemas_df,
        DATASET_KEYS,
        lambda df, split: with_previous_row(df, DATASET_KEYS, split, ["arrived_at"]),
    )
    return (
        with_previous_df.withColumnRenamed("arrived_at", "changed_at")
        .selectExpr(
            *DATASET_KEYS,
            "changed_at",
            f"explode({type_pairs_sql}) AS (field_name, field)",
        )
        .filter("NOT field.old_type <=> field.new_type")
        .selectExpr(
            *DATASET_KEYS,
            "changed_at",
            "field_name",
            """CASE WHEN field.old_type IS NULL THEN 'ADDED'
                WHEN field.new_type IS NULL THEN 'REMOVED' ELSE 'RETYPED' END AS change""",
            "field.*",
        )
    )


def lineage_stale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each declared field in the invoice and result topics.

    Schemas are declared manually and can drift from the code. Each field name is treated as a
    dotted path; the field is ``stale`` if it is ``present`` in none of the topic's ``documents``.
    """
    payloads_by_topic = {
        INVOICE_TOPIC: (
            decode(read_payloads(spark, data_dir, "invoice_messages")),
            "json_text",
        ),
        RESULT_TOPIC: (
            parse_json_column(read_payloads(spark, data_dir, "result_messages")),
            "payload",
        ),
    }
    declared_fields_df = materialize(
        get_latest_schema_declarations(read_table(spark, data_dir, "lineage_events"))
        .filter(col("dataset_name").isin(*payloads_by_topic))
        .selectExpr(
            *DATASET_KEYS,
            "explode(array_distinct(array_compact(fields.name))) AS field_name",
        )
    )

    def count_field_presence(topic: str) -> DataFrame:
        paths_df = declared_fields_df.filter(col("dataset_name") == topic).selectExpr(
            "field_name AS path"
        )
        parsed_df, json_col = payloads_by_topic[topic]
        return count_path_presence(
            filter_json_objects(parsed_df, json_col), paths_df, json_col
        ).selectExpr(f"'{topic}' AS dataset_name", "path AS field_name", "present")

    presence_df = materialize(
        count_field_presence(INVOICE_TOPIC).unionByName(
            count_field_presence(RESULT_TOPIC)
        )
    )
    document_counts_df = presence_df.filter("field_name IS NULL").selectExpr(
        "dataset_name", "present AS documents"
    )
    field_counts_df = lookup_join(
        declared_fields_df, presence_df, ["dataset_name", "field_name"]
    )
    return (
        lookup_join(field_counts_df, document_counts_df, ["dataset_name"])
        .fillna(0)
        .selectExpr(
            *DATASET_KEYS, "field_name", "documents", "present", "present = 0 AS stale"
        )
    )
