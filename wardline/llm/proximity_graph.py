"""Build and search a robust-pruned proximity graph over one shard's unit vectors (Subramanya et al., 2019).

A shard is small enough to store its adjacency, and the state of a batch of searches, as dense matrices.
"""

from __future__ import annotations

import numpy as np

CANDIDATES_PER_EDGE = 2
NODE_BATCH_SIZE = 128
PAIR_BATCH_SIZE = 4_096
EXPANSIONS_PER_STEP = 4
NUM_MEDOIDS = 4


def _paired_dot_products(
    queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each query-node pair given by ``query_idx`` and ``node_idx``."""
    products = np.empty(len(query_idx), dtype=queries.dtype)
    for start in range(0, len(query_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i",
            queries.take(query_idx[batch], axis=0),
            nodes.take(node_idx[batch], axis=0),
        )
    return products


def _robust_prune(
    nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Return a mask selecting up to ``degree`` candidates per node. Candidates must be sorted nearest first.

    A candidate is pruned if an already selected one is ``alpha`` times closer to it than the node is.
    """
    distances = 1 - np.einsum("nd,ncd->nc", nodes, candidates)
    occludes = (
        alpha**2 * (1 - candidates @ candidates.transpose(0, 2, 1))
        <= distances[:, None]
    )
    selected = np.ones(distances.shape, dtype=bool)
    for rank in range(distances.shape[1] - 1):
        selected[:, rank + 1 :] &= ~(
            selected[:, rank, None] & occludes[:, rank, rank + 1 :]
        )
    return selected & (selected.cumsum(axis=1) <= degree)


def build_graph(nodes: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build an adjacency matrix with up to ``degree`` pruned nearest-neighbour edges and one ring edge per node.

    The ring links all nodes in input order. It keeps the graph connected and lets searches escape tight
    clusters whose members have only each other as nearest neighbours.
    """
    nodes, node_idx = nodes.astype(np.float32), np.arange(len(nodes))
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
    num_candidates = min(CANDIDATES_PER_EDGE * degree, len(nodes) - 1)
    for batch_idx in np.array_split(node_idx, len(nodes) // NODE_BATCH_SIZE + 1):
        distances = np.where(
            batch_idx[:, None] == node_idx, np.inf, -nodes[batch_idx] @ nodes.T
        )
        closest = np.argpartition(distances, num_candidates, axis=1)[:, :num_candidates]
        closest = np.take_along_axis(
            closest,
            np.take_along_axis(distances, closest, axis=1).argsort(axis=1),
            axis=1,
        )
        adjacency[batch_idx[:, None], closest] = _robust_prune(
            nodes[batch_idx], nodes[closest], degree, alpha
        )
    adjacency[node_idx, np.roll(node_idx, 1)] = True
    return adjacency


def find_medoids(nodes: np.ndarray) -> np.ndarray:
    """Return the node nearest the centroid of each of a few regions, to spread entry points across clusters."""
    assignments = (nodes @ nodes[:NUM_MEDOIDS].T).argmax(axis=1)
    centroids = np.array(
        [nodes[assignments == region].mean(axis=0) for region in np.unique(assignments)]
    )
    return np.unique((centroids @ nodes.T).argmax(axis=1))


def range_search(
    queries: np.ndarray,
    nodes: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-node mask of the matches a greedy search finds with cosine similarity >= ``threshold``.

    Each search starts at its ``entry_points`` and expands its best unexpanded nodes while they are among
    the ``beam`` best visited. The beam grows by one for each node in range, so it does not cap the number
    of matches. Traversal uses single precision; matches are verified in double precision.
    """
    queries_f32 = queries.astype(np.float32)
    nodes_f32 = nodes.astype(np.float32)
    relaxed_threshold = threshold - 1e-4
    matches = np.zeros(entry_points.shape, dtype=bool)
    neighbours = np.packbits(adjacency, axis=1)
    active = np.arange(len(queries))
    to_visit = np.packbits(entry_points, axis=1)
    visited = to_visit.copy()
    scores, frontier = np.full((2, *entry_points.shape), -np.inf, dtype=np.float32)
    while len(active):
        row_idx, node_idx = np.divmod(
            np.flatnonzero(
                np.unpackbits(to_visit, axis=1, count=len(nodes)).view(bool)
            ),
            len(nodes),
        )
        frontier[row_idx, node_idx] = cosines = _paired_dot_products(
            queries_f32, active[row_idx], nodes_f32, node_idx
        )
        matches[active[row_idx], node_idx] = cosines >= relaxed_threshold
        scores[row_idx, node_idx] = np.where(
            cosines >= relaxed_threshold, -np.inf, cosines
        )

        best_scores = frontier.max(axis=1, keepdims=True)
        is_active = np.isfinite(best_scores[:, 0]) & (
            np.count_nonzero(scores > best_scores, axis=1) < beam
        )
        if not is_active.all():
            active = active[is_active]
            scores = scores[is_active]
            frontier = frontier[is_active]
            visited = visited[is_active]
        to_visit = np.zeros_like(visited)
        rows = np.arange(len(active))
        for _ in range(EXPANSIONS_PER_STEP):
            expanded = frontier.argmax(axis=1)
            to_visit |= (
                neighbours[expanded] * np.isfinite(frontier[rows, expanded])[:, None]
            )
            frontier[rows, expanded] = -np.inf
        to_visit &= ~visited
        visited |= to_visit
    query_idx, node_idx = np.nonzero(matches)
    matches[query_idx, node_idx] = (
        _paired_dot_products(queries, query_idx, nodes, node_idx) >= threshold
    )
    return matches
