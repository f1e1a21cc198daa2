"""Detection of directed cycles of length two or three."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize


def find_short_cycles(edges_df: DataFrame) -> DataFrame:
    """Return each cycle once, as ``first``, ``second``, ``third`` and its minimum edge ``weight``.

    ``edges_df`` has one row per ``source`` and ``target``, with a ``weight`` and no self-loops; it
    is read more than once. ``first`` is the cycle's smallest node; ``third`` is null for 2-cycles.

    Triangles are enumerated only from their lowest-degree node. This avoids pairing all neighbours
    of a high-degree node and bounds the work to O(edges^1.5) regardless of skew.
    """
    ranked_df = materialize(_with_direction(edges_df))
    outgoing_df = ranked_df.filter("ascends").selectExpr(
        "source AS a", "target AS b", "weight AS ab"
    )
    incoming_df = ranked_df.filter("NOT ascends").selectExpr(
        "source AS c", "target AS a", "weight AS ca"
    )
    closing_df = ranked_df.selectExpr("source AS b", "target AS c", "weight AS bc")

    two_cycles_df = outgoing_df.join(
        incoming_df.withColumnRenamed("c", "b"), ["a", "b"]
    ).selectExpr(
        "least(a, b) AS first",
        "greatest(a, b) AS second",
        "NULL AS third",
        "least(ab, ca) AS weight",
    )
    rotations_sql = "array(a, b, c), array(b, c, a), array(c, a, b)"
    triangles_df = (
        outgoing_df.join(incoming_df, "a")
        .join(closing_df, ["b", "c"])
        .selectExpr(f"least({rotations_sql}) AS nodes", "least(ab, bc, ca) AS weight")
        .selectExpr(
            "nodes[0] AS first", "nodes[1] AS second", "nodes[2] AS third", "weight"
        )
    )
    return two_cycles_df.unionByName(triangles_df)


def _with_direction(edges_df: DataFrame) -> DataFrame:
    """Keep edges that could be on a cycle; ``ascends`` flags those to a higher (degree, node)."""
    degrees_df = (
        edges_df.selectExpr("stack(2, source, true, target, false) AS (node, leaves)")
        .groupBy("node")
        .agg(count("*").alias("degree"), count_if("leaves").alias("out_degree"))
        .filter("out_degree BETWEEN 1 AND degree - 1")
    )
    for endpoint in ("source", "target"):
        endpoint_df = degrees_df.selectExpr(
            f"node AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        edges_df = lookup_join(edges_df, endpoint_df, [endpoint]).filter(
            f"{endpoint}_degree IS NOT NULL"
        )
    return edges_df.selectExpr(
        "source",
        "target",
        "weight",
        "(source_degree, source) < (target_degree, target) AS ascends",
    )
