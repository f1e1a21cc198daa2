"""Dataset dependency graph. Each output of a job depends on all of that job's inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from salesflow.lineage.datasets import DATASET_KEYS, JOB, extract_dataset_references
from salesflow.operators.components import condense, strong_components
from salesflow.operators.joins import fan_out_join, lookup_join
from salesflow.operators.paths import longest_path_lengths, shortest_path_lengths
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

EDGES_PER_CHUNK = 2**14

_JOB_NODE_SQL = "(true AS is_job, job_namespace AS namespace, job_name AS name)"
_DATASET_NODE_SQL = (
    "(false AS is_job, dataset_namespace AS namespace, dataset_name AS name)"
)


def build_lineage_graph(
    events_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the edges from inputs to their jobs and from jobs to their outputs.

    Nodes are structs of ``is_job``, ``namespace`` and ``name``. Representing jobs as nodes avoids
    creating an edge for every input-output pair. Edges are sorted by job before being split into
    chunks, which colocates the dependency chains of each namespace.
    """
    return materialize(
        extract_dataset_references(events_df)
        .select(*JOB, "direction", *DATASET_KEYS)
        .distinct()
        .orderBy(*JOB, *DATASET_KEYS)
        .selectExpr(
            f"IF(direction = 'input', {_DATASET_NODE_SQL}, {_JOB_NODE_SQL}) AS source",
            f"IF(direction = 'input', {_JOB_NODE_SQL}, {_DATASET_NODE_SQL}) AS target",
            f"monotonically_increasing_id() DIV {edges_per_chunk} AS chunk",
        )
    )


def compute_rebuild_order(edges_df: DataFrame) -> DataFrame:
    """Assign each dataset from ``build_lineage_graph`` a strongly connected component and stage.

    The stage is the length of the longest chain of dataset groups that must be built before it.
    """
    nodes_df, edges_df = _assign_node_ids(edges_df)
    labelled_df = lookup_join(nodes_df, strong_components(edges_df), ["node"])
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("entity").alias("least"),
        expr("count_if(NOT entity.is_job) AS group_size"),
        expr("count(*) > 1 AS in_cycle"),
    )
    weights_df = components_df.selectExpr(
        "component AS source", "int(group_size > 0) AS weight"
    )
    dag_edges_df = materialize(
        lookup_join(condense(edges_df, labelled_df), weights_df, ["source"])
    )
    stages_df = longest_path_lengths(dag_edges_df).withColumnRenamed(
        "node", "component"
    )
    component_stages_df = components_df.join(stages_df, "component", "left")
    return lookup_join(
        labelled_df.filter("NOT entity.is_job"), component_stages_df, ["component"]
    ).selectExpr(
        "entity.namespace AS dataset_namespace",
        "entity.name AS dataset_name",
        "least.namespace AS group_namespace",
        "least.name AS group_name",
        "group_size",
        "in_cycle",
        "int(zeroifnull(distance)) AS stage",
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all datasets downstream of each dataset, with the distance measured in jobs.

    Filter by source to see the impact of bad data or a schema change, or by target to trace
    upstream dependencies. ``hops`` is the shortest path length. Traversal has no depth limit and
    handles cycles.
    """
    edges_df = build_lineage_graph(read_table(spark, data_dir, "lineage_events")).drop(
        "chunk"
    )
    input_edges_df = edges_df.filter("target.is_job").withColumnRenamed("target", "job")
    output_edges_df = edges_df.filter("source.is_job").withColumnRenamed(
        "source", "job"
    )
    return shortest_path_lengths(
        fan_out_join(input_edges_df, output_edges_df, "job")
    ).selectExpr(
        "source.namespace AS source_namespace",
        "source.name AS source_name",
        "target.namespace AS target_namespace",
        "target.name AS target_name",
        "hops",
    )


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign datasets to stages for a full rebuild, grouping those with circular dependencies.

    Returns one row per dataset. Datasets in the same ``stage`` can be built in parallel once all
    earlier stages finish. Datasets flagged ``in_cycle`` must be built together, as a group named
    after the member that sorts first.
    """
    return compute_rebuild_order(
        build_lineage_graph(read_table(spark, data_dir, "lineage_events"))
    )


def _assign_node_ids(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign ``node`` ids in ascending order of in-degree * out-degree, and relabel the edges."""
    nodes_df = materialize(
        edges_df.selectExpr("stack(2, source, true, target, false) AS (entity, leaves)")
        .groupBy("entity")
        .agg(expr("count_if(leaves) * count_if(NOT leaves) AS traffic"))
        .orderBy("traffic", xxhash64("entity"))
        .selectExpr("entity", "monotonically_increasing_id() + 1 AS node")
    )
    for endpoint_col in ("source", "target"):
        joined_df = lookup_join(
            edges_df.withColumnRenamed(endpoint_col, "entity"), nodes_df, ["entity"]
        )
        edges_df = joined_df.drop("entity").withColumnRenamed("node", endpoint_col)
    return nodes_df, materialize(edges_df)
