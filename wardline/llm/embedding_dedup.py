"""Find near-duplicate vectors by range search over a robust-pruned graph.

Identical vectors are deduplicated into one node. A graph is built on each overlapping cluster shard,
and each node's adjacency lists are merged. Each node is queried in its own shards first, then along
the merged edges into other shards while recall on a fixed-size audit sample is below target. If
widening the search cannot reach the target recall, it falls back to comparing all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.cluster_shards import COLUMNS, MIN_CLUSTERS, assign_overlapping_shards
from wardline.llm.rows import bounded_sample
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.shard_search import (
    exact_findings,
    initial_routes,
    search_hop,
    next_routes,
    build_merged_graph,
)
from wardline.llm.union_find import union_find, with_root
from wardline.llm.vectors import is_usable, normalize_rows, vector


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search settings. ``beam`` and ``fanout`` (additional shards visited) are doubled up to ``widenings`` times.

    The recall audit samples ``audit_rows`` vectors and generates a *probe* for each, just above the similarity threshold.
    """

    threshold: float = 0.93
    shard_rows: int = 1_024
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    fanout: int = 2
    recall: float = 0.99
    audit_rows: int = 1_024
    widenings: int = 6

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold < 1
            or self.shard_rows < MIN_CLUSTERS
            or self.audit_rows < 1
        ):
            raise ValueError(
                f"the threshold must be a cosine below 1, a shard hold {MIN_CLUSTERS} rows, the audit one"
            )


def _probes(sample: DataFrame, threshold: float) -> DataFrame:
    """Build probes by randomly rotating each vector until its similarity to the original is just above ``threshold``.

    This gives the audit worst-case links to find, even if the table has no near-duplicates. Probes have zero ``copies``.
    """
    cosine = threshold + (1 - threshold) / 100

    @F.arrow_udf("array<double>")
    def rotate_vectors(node_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        def rotate(node_id: int, values: list[float]) -> np.ndarray:
            unit_vector = normalize_rows(np.array([values]))
            orthogonal = np.random.default_rng(node_id % 2**64).normal(
                size=unit_vector.shape
            )
            orthogonal = normalize_rows(
                orthogonal - (orthogonal @ unit_vector.T) * unit_vector
            )
            return (cosine * unit_vector + math.sqrt(1 - cosine**2) * orthogonal)[0]

        return pa.array(
            map(rotate, node_ids.to_pylist(), vectors.to_pylist()),
            pa.list_(pa.float64()),
        )

    probe_id = F.xxhash64(F.lit("probe"), "node")
    copies = F.lit(0).cast("long")
    return sample.withColumns(
        {"node": probe_id, "copies": copies, "vector": rotate_vectors("node", "vector")}
    )


def _count_links(matches: DataFrame) -> DataFrame:
    return (
        matches.filter("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    )


def _compute_recall(ground_truth: DataFrame, matches: DataFrame) -> float | None:
    """Compute mean per-node recall separately for probes and linked nodes, and return the lower value."""
    # Safe to broadcast: the ground truth has at most 2 * ``audit_rows`` rows.
    link_counts = _count_links(
        matches.join(F.broadcast(ground_truth.select("node")), "node")
    )
    recalls = (
        ground_truth.join(link_counts, "node", "left")
        .groupBy("is_probe")
        .agg(F.expr("avg(coalesce(links, 0) / true_links)"))
    )
    return min((recall for _, recall in recalls.collect()), default=None)


def _count_exact_links(
    nodes: DataFrame, audit_nodes: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Count the vectors linked to each of ``audit_nodes`` by brute force, omitting nodes with no links."""
    counts = _count_links(
        exact_findings(nodes, audit_nodes, config.shard_rows, config.threshold)
    )
    return counts.join(audit_nodes, "node").selectExpr(
        "node", "copies = 0 AS is_probe", "links AS true_links"
    )


def _search_with_recall_audit(
    nodes: DataFrame, config: GraphSearchConfig, scratch: ScratchDir
) -> tuple[DataFrame, float | None]:
    """Run the search for all nodes and return the matches and the audited recall."""
    sample = scratch.table(
        bounded_sample(nodes, config.audit_rows, "node").select(*COLUMNS)
    )
    probes = scratch.table(_probes(sample, config.threshold))
    ground_truth = scratch.table(
        _count_exact_links(nodes, sample.union(probes), config)
    )
    queries = nodes.union(probes)
    shards = assign_overlapping_shards(queries, config.shard_rows, scratch)
    graph = build_merged_graph(shards, config.degree, config.alpha, scratch)

    routes = initial_routes(shards)
    matches = None
    num_widenings = 0
    while matches is None or not routes.isEmpty():
        routed_queries = queries.join(routes, "node")
        beam = config.beam << num_widenings
        fanout = config.fanout << num_widenings
        hop_matches = scratch.table(
            search_hop(
                graph, routed_queries, config.shard_rows, config.threshold, beam, fanout
            )
        )
        matches = hop_matches if matches is None else matches.union(hop_matches)
        recall = _compute_recall(ground_truth, matches)
        is_below_target = recall is not None and recall < config.recall
        should_widen = is_below_target and num_widenings < config.widenings
        routes = scratch.table(
            next_routes(routes, hop_matches, fanout if should_widen else 0)
        )
        num_widenings += should_widen
    if is_below_target:
        return (
            scratch.table(
                exact_findings(nodes, nodes, config.shard_rows, config.threshold)
            ),
            1.0,
        )
    return matches, recall


def similar_vector_components(
    vectors: DataFrame,
    config: GraphSearchConfig = GraphSearchConfig(),
    within: str | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row.

    Rows are linked if the search finds that their double-precision cosine similarity meets the threshold
    and their ``within`` values are equal and non-null. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the lowest id in the connected component, and ``kept`` flags the rows with that id.
    ``audited_recall`` is the recall measured by the audit; it is null only if no vector is usable.

    Vectors that are null, zero, or contain a null or non-finite element have no links, and vectors of
    different lengths never link. Duplicate rows link to each other. Null ids sort last, so a component's
    id is null only if all its ids are null. Empty input returns no rows. Other columns are dropped.
    """
    label = F.lit(0) if within is None else F.col(within)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), vector()
    )
    is_comparable = F.isnotnull("label") & is_usable(F.col("vector"))
    with ScratchDir(vectors.sparkSession, "similar-vectors") as scratch:
        nodes = rows.filter(is_comparable).groupBy("label", "vector")
        nodes = nodes.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        id_columns = {
            "group": F.xxhash64("label", F.size("vector")),
            "node": F.xxhash64("label", "vector", "first_id"),
        }
        nodes = scratch.table(nodes.withColumns(id_columns))
        matches, recall = _search_with_recall_audit(
            nodes.select(*COLUMNS), config, scratch
        )
        roots = union_find(matches.select("node", "other"), scratch)

        nodes = scratch.table(
            with_root(
                nodes.join(_count_links(matches), "node", "left"), roots, "node", "root"
            )
        )
        component_ids = scratch.table(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        nodes = nodes.join(component_ids.hint("shuffle_hash"), "root").hint("merge")
        linked = rows.filter(is_comparable).join(nodes, ["label", "vector"])
        linked = linked.selectExpr(
            "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        components = linked.union(
            rows.filter(~is_comparable).select("vec_id", F.lit(0), "vec_id")
        )
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
        extra_columns = {
            "kept": is_canonical,
            "audited_recall": F.lit(recall).cast("double"),
        }
        return keep(components.withColumns(extra_columns), "similar-vector-components")
