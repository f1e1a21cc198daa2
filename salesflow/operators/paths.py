"""Shortest and longest paths of any depth over ``source``/``target`` edge lists."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesflow.operators.joins import fan_out_join, lookup_join
from salesflow.scratch import materialize_and_count

_ENDPOINT_COLUMNS = ("source", "target")


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest path length (``hops``) for every reachable pair of distinct nodes.

    Each iteration doubles the search depth: a shortest path longer than ``max_hops`` has a prefix
    of exactly that length. Extending only those prefixes avoids generating a path twice.
    """
    max_hops = 1
    one_hop_df = (
        edges_df.where("source != target")
        .selectExpr("source", "target", "1 AS hops")
        .distinct()
    )
    paths_df, frontier_size = materialize_and_count(one_hop_df)
    while frontier_size:
        prefixes_df = paths_df.where(f"hops = {max_hops}").selectExpr(
            "source", "target AS via"
        )
        suffixes_df = paths_df.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended_df = (
            fan_out_join(prefixes_df, suffixes_df, "via")
            .where("source != target")
            .drop("via")
        )
        max_hops *= 2
        paths_df, frontier_size = materialize_and_count(
            paths_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops")),
            f"hops = {max_hops}",
        )
    return paths_df


def longest_path_lengths(
    edges_df: DataFrame, head_start: Callable[[str], Column] = lambda _node: lit(0)
) -> DataFrame:
    """Return, for each ``node``, the maximum weight (``distance``) of any path ending at it.

    A path's weight is its first node's initial distance (``head_start``) plus the ``weight`` of its
    edges. Nodes and weights are integers, and cycles must have zero weight. Edges are partitioned
    by ``chunk``, and chunk sizes must be bounded. One task relaxes each chunk's edges, then chunks
    exchange the distances of shared nodes, repeating until convergence. Better edge locality within
    chunks means fewer iterations.
    """

    def relax_edges(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoint_indices, nodes = pd.factorize(
            chunk[["source", "target"]].to_numpy().ravel()
        )
        distance = np.empty(len(nodes), "int64")
        distance[endpoint_indices] = (
            chunk[["source_distance", "target_distance"]].to_numpy().ravel()
        )
        source = endpoint_indices[::2]
        target = endpoint_indices[1::2]
        weight = chunk["weight"].to_numpy()
        while (can_relax := distance[source] + weight > distance[target]).any():
            np.maximum.at(
                distance,
                target[can_relax],
                distance[source[can_relax]] + weight[can_relax],
            )
        return pd.DataFrame({"node": nodes, "distance": distance})

    edge_distances_df = edges_df.withColumns(
        {f"{endpoint}_distance": head_start(endpoint) for endpoint in _ENDPOINT_COLUMNS}
    )
    while True:
        distances_df, conflict_count = materialize_and_count(
            edge_distances_df.groupBy("chunk")
            .applyInPandas(relax_edges, "node BIGINT, distance BIGINT")
            .groupBy("node")
            .agg(F.max("distance").alias("distance"), F.min("distance").alias("least")),
            "distance != least",
        )
        if not conflict_count:
            return distances_df.drop("least")
        edge_distances_df = edges_df
        for endpoint in _ENDPOINT_COLUMNS:
            endpoint_df = distances_df.selectExpr(
                f"node AS {endpoint}", f"distance AS {endpoint}_distance"
            )
            edge_distances_df = lookup_join(edge_distances_df, endpoint_df, [endpoint])
