"""Profiling of field paths and JSON types in schemaless documents stored as variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, least, lit, regexp_count

from salesflow.operators.joins import semi_join

_OBJECT_FIELDS_SQL = "try_cast(node.value AS MAP<STRING, VARIANT>)"
_ARRAY_ELEMENTS_SQL = "try_cast(node.value AS ARRAY<VARIANT>)"
_NODES_TYPE = "ARRAY<STRUCT<path: STRING, value: VARIANT>>"

# Expand one level of a document into each node's path, type and child nodes.
_EXPANDED_NODES = f"""transform(
    transform(walk.level, node -> (
        node.path AS path, node.value AS value, {_OBJECT_FIELDS_SQL} AS members, {_ARRAY_ELEMENTS_SQL} AS elements)),
    node -> named_struct(
        'seen', named_struct('path', node.path, 'json_type', CASE
            WHEN node.members IS NOT NULL THEN 'object' WHEN node.elements IS NOT NULL THEN 'array'
            ELSE decode(schema_of_variant(node.value),
                'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END),
        'below', coalesce(
            transform(map_entries(node.members), member -> (
                concat_ws('.', node.path, member.key) AS path, member.value AS value)),
            transform(node.elements, element -> (node.path || '[]' AS path, element AS value)),
            array())))"""

# A document's depth is at most its number of opening brackets plus one.
_TRAVERSAL_EXPR = f"""aggregate(
    sequence(0, regexp_count(json_text, r'[\\[{{]')),
    CAST((array((NULL, doc)), array())
        AS STRUCT<level: {_NODES_TYPE}, seen: ARRAY<STRUCT<path: STRING, json_type: STRING>>>),
    (walk, _) -> IF(size(walk.level) = 0, walk, transform(array({_EXPANDED_NODES}), opened -> (
        flatten(opened.below) AS level, concat(walk.seen, opened.seen) AS seen))[0]),
    walk -> array_sort(walk.seen))"""

# Fields of the objects at one level. Names with a dot are skipped: no dotted path can address them.
_CHILD_FIELDS = f"""flatten(transform(walk.level, node -> coalesce(
    transform(filter(map_entries({_OBJECT_FIELDS_SQL}), member -> NOT contains(member.key, '.')),
        member -> (concat_ws('.', node.path, member.key) AS path, member.value AS value)),
    array())))"""

_FIELD_PATHS = f"""aggregate(
    array_repeat(0, depth),
    CAST((array((NULL, doc)), array(NULL)) AS STRUCT<level: {_NODES_TYPE}, seen: ARRAY<STRING>>),
    (walk, _) -> transform(array({_CHILD_FIELDS}), fields -> (
        fields AS level, concat(walk.seen, fields.path) AS seen))[0],
    walk -> walk.seen)"""


def profile_json_fields(objects_df: DataFrame) -> DataFrame:
    """Count values and documents per ``path`` and ``json_type``, with their ``arrived_at`` range.

    ``objects_df`` holds decoded JSON objects. Paths use dot notation, with ``[]`` for array
    elements; the root path is null. Each document is traversed breadth-first, to any depth, within
    its own row, so only partial aggregates are shuffled.
    """
    flag_first_occurrence_sql = """transform(seen, (value, i) -> (
        value.path AS path, value.json_type AS json_type, NOT value <=> get(seen, i - 1) AS new))"""
    return (
        objects_df.selectExpr(
            "arrived_at", f"explode(array({_TRAVERSAL_EXPR})) AS seen"
        )
        .selectExpr("arrived_at", f"inline({flag_first_occurrence_sql})")
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_if("new").alias("documents"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def count_path_presence(
    objects_df: DataFrame, paths_df: DataFrame, column: str = "json_text"
) -> DataFrame:
    """Count the objects in which each dotted ``path`` is ``present``; the root path is null.

    The paths of each object, parsed from ``column``, are enumerated up to the maximum requested
    depth, then counted and joined to ``paths_df``. The cost per object is thus independent of the
    number of requested paths. Arrays are not traversed. Paths that never occur are omitted.
    """
    max_depth = paths_df.selectExpr(
        r"zeroifnull(max(size(split(path, r'\.'))))"
    ).scalar()
    path_counts_df = (
        objects_df.withColumn(
            "depth", least(max_depth, regexp_count(column, lit("[{]")))
        )
        .selectExpr(f"explode({_FIELD_PATHS}) AS path")
        .groupBy("path")
        .agg(count("*").alias("present"))
    )
    root_path_df = objects_df.sparkSession.sql("SELECT string(NULL) AS path")
    return semi_join(
        path_counts_df, paths_df.select("path").union(root_path_df), ["path"]
    )
