"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count is roughly logarithmic in the graph diameter, and the edge list never grows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import find_hot_keys, salted_join
from wardline.workspace import checkpoint


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, hot_keys: Mapping[str, int]) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return salted_join(edges, min_neighbours, ["node"], "inner", hot_keys)


def _large_star(edges: DataFrame, hot_keys: Mapping[str, int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("other")
    )


def _small_star(edges: DataFrame, hot_keys: Mapping[str, int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges, hot_keys).select(
        src.alias("node"), F.col("lowest").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node id of its ``component``. Nodes with only self-loops are omitted."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), ["node"])
        edges = checkpoint(
            _small_star(_large_star(edges, hot_keys), hot_keys).distinct()
        )
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")
