"""Range search over the proximity graphs of overlapping shards, following cross-shard edges.

Each node belongs to two shards, and its adjacency list is the union of its edges in both, so all of its
cross-shard edges lead to its other shard. A search proceeds in *hops*, each of which visits one or
more shards. It must follow cross-shard edges from every node within range, and can optionally
probe the neighbouring shards whose centroids are closest to the query.

A search outputs link counts and enough links to preserve the connected components, so a dense cluster
of near-duplicates is never materialized as pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import from_matrix, mix64, run_bounds, to_lists, to_matrix
from wardline.llm.proximity_graph import build_graph, find_medoids, range_search
from wardline.llm.scratch import ScratchDir
from wardline.llm.tiles import apply_per_tile, tiled
from wardline.llm.vectors import normalize_rows

QUERIES_PER_TILE = 2_048
SEARCHED_AT_ONCE = 256

# A row is either an edge from ``node`` to ``other`` with a partial count of its ``links``, or a candidate next
# shard (``exit``) with an ``entry`` node. Shards that must be visited have infinite ``closeness``.
FINDINGS = pa.schema(
    {
        **dict.fromkeys(["node", "other", "links", "exit", "entry"], pa.int64()),
        "closeness": "double",
    }
)


def _sort_by_node_hash(rows: pa.Table) -> pa.Table:
    return rows.take(np.argsort(mix64(rows["node"].to_numpy().view(np.uint64))))


def build_merged_graph(
    shards: DataFrame, degree: int, alpha: float, scratch: ScratchDir
) -> DataFrame:
    """Return each shard member with its ``neighbours`` from both shards, its ``far_shard`` and the ``far_centre``.

    These are the node's other shard and its centroid, or its own shard if it belongs to only one.
    """

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = _sort_by_node_hash(members)
        vectors = normalize_rows(to_matrix(members["vector"]))
        edges = build_graph(vectors, degree, alpha)
        neighbours = to_lists(
            members["node"].to_numpy()[np.nonzero(edges)[1]], edges.sum(axis=1)
        )
        centroids = (
            normalize_rows(vectors.mean(axis=0, keepdims=True))
            .astype(np.float32)
            .repeat(len(members), axis=0)
        )
        shard_graph = members.select(["group", "node"]).append_column(
            "neighbours", [neighbours]
        )
        return shard_graph.append_column("centre", [from_matrix(centroids)])

    members = shards.where("copies > 0")
    shard_info = F.struct("group", "centre")
    schema = "group long, node long, neighbours array<long>, centre array<float>"
    nodes = (
        members.groupBy("group")
        .applyInArrow(build_shard_graph, schema)
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.min(shard_info).alias("low"),
            F.max(shard_info).alias("high"),
        )
    )
    other_shard = F.when(F.col("group") == F.col("low.group"), F.col("high")).otherwise(
        F.col("low")
    )
    merged_df = members.join(nodes, "node").withColumns(
        {"far_shard": other_shard.group, "far_centre": other_shard.centre}
    )
    return scratch.table(merged_df.drop("low", "high"))


def _min_component_ids(
    links: np.ndarray, query_ids: np.ndarray, member_ids: np.ndarray
) -> np.ndarray:
    """Find the minimum id in the connected component of each query, then each member, by label propagation."""
    query_idx, member_idx = np.nonzero(links)
    endpoints = np.array([query_idx, len(query_ids) + member_idx])
    labels = np.concatenate([query_ids, member_ids])
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints[0], labels[endpoints[1]])
        np.minimum.at(labels, endpoints[1], labels[endpoints[0]])
    return labels


def _build_findings_table(**columns: np.ndarray) -> pa.Table:
    num_rows = len(columns["node"])
    return pa.table(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in FINDINGS],
        schema=FINDINGS,
    )


def _links_to_findings(
    links: np.ndarray, counted: np.ndarray, queries: pa.Table, members: pa.Table
) -> pa.Table:
    """Convert links to ``FINDINGS``. Queries with zero ``copies`` get link counts but join no components."""
    query_ids = queries["node"].to_numpy()
    member_ids = members["node"].to_numpy()
    counts = np.pad(counted @ members["copies"].to_numpy(), (0, len(member_ids)))
    ids = np.concatenate([query_ids, member_ids])
    component_ids = _min_component_ids(
        links & (queries["copies"].to_numpy() > 0)[:, None], query_ids, member_ids
    )
    return _build_findings_table(node=ids, other=component_ids, links=counts).filter(
        (ids != component_ids) | (counts > 0)
    )


def _shard_visit_order(visited: pa.ChunkedArray, shards: np.ndarray) -> np.ndarray:
    """Return sort keys for the order in which each query visits the distinct ``shards``; infinity if unvisited."""
    visited_lists = visited.combine_chunks()
    shard_idx = (
        pc.index_in(visited_lists.flatten(), pa.array(shards))
        .fill_null(len(shards))
        .to_numpy()
    )
    visit_order = np.full((len(visited_lists), len(shards) + 1), np.inf)
    visit_order[visited_lists.value_parent_indices().to_numpy(), shard_idx] = np.arange(
        len(shard_idx)
    )
    return visit_order[:, :-1]


def _search_tile(tile: pa.Table, threshold: float, beam: int, fanout: int) -> pa.Table:
    queries = tile.filter(pc.field("is_query"))
    members = _sort_by_node_hash(tile.filter(~pc.field("is_query")))
    query_ids = queries["node"].to_numpy()
    member_ids = members["node"].to_numpy()
    if not (len(query_ids) and len(member_ids)):
        return FINDINGS.empty_table()
    query_vectors = normalize_rows(to_matrix(queries["vector"]))
    member_vectors = normalize_rows(to_matrix(members["vector"]))
    edges = np.isfinite(_shard_visit_order(members["neighbours"], member_ids))
    entry_mask = queries["entry"].to_numpy()[:, None] == member_ids
    # Start non-member queries at their nearest member, where graph construction would have attached them.
    non_members = np.flatnonzero(~entry_mask.any(axis=1))
    entry_mask[
        non_members, (query_vectors[non_members] @ member_vectors.T).argmax(axis=1)
    ] = True
    entry_mask[:, find_medoids(member_vectors)] = True
    batches = [
        slice(start, start + SEARCHED_AT_ONCE)
        for start in range(0, len(query_vectors), SEARCHED_AT_ONCE)
    ]
    links = [
        range_search(
            query_vectors[batch],
            member_vectors,
            edges | edges.T,
            entry_mask[batch],
            threshold,
            beam,
        )
        for batch in batches
    ]
    links = np.vstack(links) & (query_ids[:, None] != member_ids)

    by_shard = np.argsort(members["far_shard"].to_numpy(), kind="stable")
    starts = run_bounds(members["far_shard"].to_numpy()[by_shard])[:-1]
    boundary_nodes = members.take(by_shard[starts])
    shards = boundary_nodes["far_shard"].to_numpy()
    visit_order = _shard_visit_order(queries["visited"], shards)
    # Count each node only in whichever of its two shards the query visits first.
    is_later = visit_order >= _shard_visit_order(
        queries["visited"], tile["group"][:1].to_numpy()
    )
    counted = links & is_later[:, shards.searchsorted(members["far_shard"].to_numpy())]

    last_linked = np.maximum.reduceat(
        np.where(links[:, by_shard], by_shard, -1), starts, axis=1
    )
    priority = np.where(
        last_linked >= 0,
        np.inf,
        query_vectors @ to_matrix(boundary_nodes["far_centre"]).T,
    )
    priority[np.isfinite(visit_order)] = -np.inf
    is_candidate = (priority == np.inf) | (
        np.argsort(-priority, axis=1).argsort(axis=1) < fanout
    )
    query_idx, shard_idx = np.nonzero(is_candidate & (priority > -np.inf))
    entry_ids = np.where(
        last_linked >= 0, member_ids[last_linked], boundary_nodes["node"].to_numpy()
    )[query_idx, shard_idx]
    candidates = _build_findings_table(
        node=query_ids[query_idx],
        exit=shards[shard_idx],
        entry=entry_ids,
        closeness=priority[query_idx, shard_idx],
    )
    return pa.concat_tables(
        [_links_to_findings(links, counted, queries, members), candidates]
    )


def _build_tiles(members: DataFrame, queries: DataFrame, shard_rows: int) -> DataFrame:
    return tiled(
        *(df.withColumn("weight", F.lit(1)) for df in (members, queries)),
        shard_rows,
        QUERIES_PER_TILE,
    )


def initial_routes(shards: DataFrame) -> DataFrame:
    """Route each ``node`` to its own shards (``stops``) for the first hop; ``visited`` tracks all shards so far."""
    targets = F.sort_array(
        F.collect_list(F.struct("group", F.col("node").alias("entry")))
    )
    return shards.groupBy("node").agg(
        targets.alias("stops"), targets.group.alias("visited")
    )


def search_hop(
    graph: DataFrame,
    queries: DataFrame,
    shard_rows: int,
    threshold: float,
    beam: int,
    fanout: int,
) -> DataFrame:
    """Search each routed query's ``stops`` and return ``FINDINGS``, with up to ``fanout`` optional next shards per stop."""
    tiles = _build_tiles(
        graph,
        queries.select("node", "copies", "vector", "visited", F.inline("stops")),
        shard_rows,
    )
    return apply_per_tile(
        tiles,
        lambda tile: _search_tile(tile, threshold, beam, fanout),
        from_arrow_schema(FINDINGS),
    )


def next_routes(routes: DataFrame, findings: DataFrame, fanout: int) -> DataFrame:
    """Route each active query to all required shards and its top ``fanout`` candidates, dropping finished queries."""
    candidates = findings.where(F.isnotnull("exit")).groupBy(
        "node", F.col("exit").alias("group")
    )
    candidates = candidates.agg(
        F.max(F.struct("closeness", "entry")).alias("best")
    ).groupBy("node")
    candidate_struct = F.struct(
        "best.closeness", F.struct("group", "best.entry").alias("stop")
    )
    ranked = F.sort_array(F.collect_list(candidate_struct), asc=False)
    targets = F.filter(
        ranked,
        lambda candidate, rank: (candidate.closeness == math.inf) | (rank < fanout),
    ).stop
    active_routes = candidates.agg(targets.alias("stops")).where(F.size("stops") > 0)
    return (
        routes.drop("stops")
        .join(active_routes, "node")
        .withColumn("visited", F.concat("visited", "stops.group"))
    )


def exact_findings(
    nodes: DataFrame, queries: DataFrame, tile_rows: int, threshold: float
) -> DataFrame:
    """Compute ``FINDINGS`` by tiled brute-force comparison of each query with every node in its ``group``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile_queries = tile.filter(pc.field("is_query"))
        members = tile.filter(~pc.field("is_query"))
        if not (len(tile_queries) and len(members)):
            return FINDINGS.empty_table()
        links = (
            normalize_rows(to_matrix(tile_queries["vector"]))
            @ normalize_rows(to_matrix(members["vector"])).T
            >= threshold
        )
        links &= tile_queries["node"].to_numpy()[:, None] != members["node"].to_numpy()
        return _links_to_findings(links, links, tile_queries, members)

    return apply_per_tile(
        _build_tiles(nodes, queries, tile_rows),
        compare_tile,
        from_arrow_schema(FINDINGS),
    )
