"""Distributed union-find on DataFrames, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.scratch import ScratchDir


def with_root(df: DataFrame, roots: DataFrame, node_col: str, root: str) -> DataFrame:
    """Set the column ``root`` to the root of ``node_col``. A node missing from ``roots`` is its own root."""
    lookup = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(lookup, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(root, F.coalesce("_root", node_col)).drop("_node", "_root")


def _compress_paths(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Point every node at its root by pointer jumping. Each iteration halves all path lengths.

    Each iteration is materialized as a table. A checkpoint would inherit Spark's size estimate, which
    every self-join squares until the estimate itself is large enough to exhaust memory.
    """
    while True:
        grandparents, num_changed = scratch.counted(
            with_root(parents, parents, "root", "above"), "root != above"
        )
        parents = grandparents.select("node", F.col("above").alias("root"))
        if not num_changed:
            return parents


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def union_find(
    edges: DataFrame, scratch: ScratchDir, roots: DataFrame | None = None
) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Pass ``roots`` to resume from an earlier result; the
    edges must then connect its roots. Each iteration attaches every root to its smallest neighbour,
    compresses paths and keeps only the edges between different trees, so the iteration count is
    logarithmic. No step collects a component in one task: minima use partial aggregation, and all joins
    are between materialized tables, so Spark can split the skewed partition of a root with many nodes.
    """
    edges, num_edges = scratch.counted(_orient_edges(edges))
    while num_edges:
        new_roots = _compress_paths(
            scratch.table(edges.groupBy("node").agg(F.min("other").alias("root"))),
            scratch,
        )
        roots = (
            new_roots
            if roots is None
            else scratch.table(
                with_root(roots, new_roots, "root", "root").union(new_roots)
            )
        )
        root_edges = with_root(
            with_root(edges, new_roots, "node", "node"), new_roots, "other", "other"
        )
        edges, num_edges = scratch.counted(_orient_edges(root_edges))
    return edges.toDF("node", "root") if roots is None else roots
