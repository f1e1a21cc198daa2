"""Connected and strongly connected components of ``source``/``target`` edge lists.

Each iteration uses space linear in the number of edges and is materialized to the shared folder,
which truncates lineage and lets the job survive executor loss.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from salesflow.operators.joins import lookup_join
from salesflow.operators.paths import longest_path_lengths
from salesflow.scratch import materialize, materialize_and_count

# A task contracts at most this many Arrow batches of edges at a time, which bounds its memory.
_BATCHES_PER_CHUNK = 32


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` (string or numeric) with its ``component``, ignoring edge direction.

    Uses randomized contraction: each node is merged into the lowest-hashed node that any task finds
    it connected to, repeating on the contracted graph until no labels conflict. Each iteration
    shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations.
    ``edges_df`` is read twice.
    """
    label_mappings = []
    for iteration in count():
        labels_df, conflict_count = materialize_and_count(
            _find_local_roots(edges_df, iteration)
            .groupBy("node")
            .agg(
                expr("min_by(root, root_hash) AS component"),
                expr("min(root) != max(root) AS disputed"),
            ),
            "disputed",
        )
        label_mappings.append(labels_df.drop("disputed"))
        if not conflict_count:
            break
        edges_df = materialize(condense(edges_df, labels_df))
    return reduce(
        lambda acc, mapping_df: relabel(mapping_df, "component", acc),
        reversed(label_mappings),
    )


def strong_components(edges_df: DataFrame) -> DataFrame:
    """Label nodes with their strongly connected ``component``. Nodes on no cycle may be omitted.

    Node IDs are positive integers, ideally assigned in random order with high-degree nodes last.
    Edges need a ``chunk`` column, as for ``longest_path_lengths``. The maximum upstream and
    downstream node IDs are propagated to each node. If they are equal, that ID is its component.
    An edge whose endpoints have different maxima cannot be on a cycle, so dropping such edges
    splits the remaining graph into progressively smaller subgraphs.
    """
    component_dfs, edges_remaining = [], True
    while edges_remaining:
        # Process the reversed graph in the same pass, using negated node IDs.
        bidirectional_df = edges_df.selectExpr(
            "chunk",
            "stack(2, source, target, -target, -source) AS (source, target)",
            "0 AS weight",
        )
        max_reachable_df = (
            longest_path_lengths(bidirectional_df, head_start=F.abs)
            .groupBy(F.abs("node").alias("node"))
            .agg(
                expr("max(IF(node > 0, distance, NULL)) AS upstream"),
                expr("max(IF(node < 0, distance, NULL)) AS downstream"),
            )
        )
        component_dfs.append(
            max_reachable_df.where("upstream = downstream").selectExpr(
                "node", "upstream AS component"
            )
        )
        unassigned_df = max_reachable_df.where("upstream != downstream")
        for endpoint in ("source", "target"):
            endpoint_df = unassigned_df.selectExpr(
                f"node AS {endpoint}", f"(upstream, downstream) AS {endpoint}_piece"
            )
            edges_df = lookup_join(edges_df, endpoint_df, [endpoint])
        internal_edges_df = edges_df.where("source_piece = target_piece").select(
            "source", "target", "chunk"
        )
        edges_df, edges_remaining = materialize_and_count(internal_edges_df)
    return reduce(DataFrame.unionByName, component_dfs)


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels_df = components_df.selectExpr(f"node AS {column}", "component AS _label")
    labelled_df = lookup_join(df, labels_df, [column])
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def condense(edges_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the distinct edges between different components."""
    relabelled_df = relabel(
        relabel(edges_df, "source", components_df), "target", components_df
    )
    return relabelled_df.where("source != target").distinct()


def _find_local_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, map every node to its lowest-hashed connected node (``root``)."""
    node_type = edges_df.schema["source"].dataType.simpleString()

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints = pa.array(
                pd.concat(chunk).to_numpy().ravel()
            ).dictionary_encode()
            nodes = endpoints.dictionary.to_numpy(zero_copy_only=False)
            base_hashes = pd.util.hash_array(nodes, categorize=False)
            hashes = pd.util.hash_array(base_hashes + seed).view("int64")
            hash_order = np.argsort(hashes)
            local_edges = np.argsort(hash_order)[endpoints.indices].reshape(-1, 2)
            parent = np.arange(len(nodes))
            while (parent[local_edges[:, 0]] != parent[local_edges[:, 1]]).any():
                np.minimum.at(
                    parent,
                    parent[local_edges].max(axis=1),
                    parent[local_edges].min(axis=1),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            root_indices = hash_order[parent]
            yield pd.DataFrame(
                {
                    "node": nodes[hash_order],
                    "root": nodes[root_indices],
                    "root_hash": hashes[root_indices],
                }
            )

    pairs_df = edges_df.select("source", "target")
    return pairs_df.mapInPandas(
        find_roots, f"node {node_type}, root {node_type}, root_hash BIGINT"
    )
