"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al.)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tarn.plans.workspace import ScratchTable


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to a smaller node.

    ``edge_list`` has two columns, one per endpoint. Each step attaches nodes to their minimum
    neighbour using an aggregation, so neither long chains nor high-degree nodes are concentrated
    in a single task. Edges with a null endpoint are ignored.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges_table = ScratchTable()
    neighbours_table = ScratchTable()
    edges = edges_table.write(edges.where(col("high") != col("low")).distinct())
    while not _is_forest_of_stars(edges):
        edges = edges_table.write(_small_star(_large_star(edges, neighbours_table)))
    return edges.toDF("node", "component")


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Apply new edges to task-local ``labels`` in place. A label is the minimum reachable node."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, neighbours_table: ScratchTable) -> DataFrame:
    # Materialize first: Spark only splits a skewed join key if neither side is directly an aggregate.
    joined = edges.join(
        neighbours_table.write(_find_min_neighbours(edges, "low")), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.where((col("is_leaf") == 1) & (col("n") > 1)).count() == 0
