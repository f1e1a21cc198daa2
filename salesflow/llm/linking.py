"""Shared helpers for clustering near-duplicate matches into connected components.

Each search compares a bucket's rows within a single task and emits at most one edge per row, which
avoids shuffling every pair in a cluster of duplicates.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesflow.operators.components import relabel
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of ``left[i]`` and ``right[i]`` using vectorized union-find.

    ``roots`` maps each row to the lowest index in its component and is updated in place.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def with_component_id(nodes: DataFrame, *component_mappings: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the final component of each ``node``.

    Mappings are applied in order: the nodes of each one are the components of the previous one.
    """
    labelled = nodes.withColumn("component", col("node"))
    for mapping in component_mappings:
        labelled = relabel(labelled, "component", mapping)
    labelled = materialize(labelled)
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(labelled, min_ids, ["component"]).drop("component")
