"""Export lineage events in OpenLineage JSON format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json

from salesflow.scratch import new_scratch_path
from salesflow.sources.tables import read_table

PRODUCER = "urn:salesflow"
RUN_EVENT_SPEC = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"
SCHEMA_FACET_SPEC = "https://openlineage.io/spec/facets/1-1-1/SchemaDatasetFacet.json"


def to_openlineage(events_df: DataFrame) -> DataFrame:
    """Add an ``event_json`` column with each event serialized as OpenLineage JSON."""

    def build_datasets_sql(column: str) -> str:
        schema_facet_sql = f"('{PRODUCER}' AS _producer, '{SCHEMA_FACET_SPEC}' AS _schemaURL, d.fields)"
        return f"""transform(filter({column}, d -> d.namespace IS NOT NULL AND d.name IS NOT NULL),
            d -> (d.namespace AS namespace, d.name AS name,
                IF(size(d.fields) > 0, named_struct('schema', {schema_facet_sql}), NULL) AS facets))"""

    event_sql = f"""struct(
        event_type AS eventType,
        event_time AS eventTime,
        named_struct('runId', run_id) AS run,
        (job_namespace AS namespace, job_name AS name) AS job,
        {build_datasets_sql("inputs")} AS inputs,
        {build_datasets_sql("outputs")} AS outputs,
        '{PRODUCER}' AS producer,
        '{RUN_EVENT_SPEC}' AS schemaURL)"""
    options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "true",
    }
    return events_df.withColumn("event_json", to_json(expr(event_sql), options))


def write_openlineage(events_df: DataFrame, folder: str) -> None:
    """Write the events to a new directory, one JSON document per line."""
    to_openlineage(events_df).select("event_json").write.text(folder)


def lineage_event_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored lineage events as JSON lines and return them with their run and job columns.

    ``event_json`` is an OpenLineage run event, ready to be posted to a lineage service. It omits
    inputs and outputs with a null namespace or name.
    """
    events_df = read_table(spark, data_dir, "lineage_events")
    write_openlineage(events_df, output_dir or new_scratch_path(spark, "openlineage"))
    return to_openlineage(events_df).drop("inputs", "outputs")
