"""Vector validation, normalisation and exact nearest-neighbour search within a block."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.arrays import concat_ranges, run_bounds

MAX_CELLS_PER_BATCH = 2**20


def vector() -> Column:
    return F.col("embedding").cast("array<double>").alias("vector")


def is_finite(vector_col: Column) -> Column:
    """Return false if the vector is null or has a null or non-finite component."""
    return F.coalesce(
        F.forall(vector_col, lambda value: F.abs(value) < math.inf), F.lit(False)
    )


def is_usable(vector_col: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    return is_finite(vector_col) & F.exists(vector_col, lambda value: value != 0)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows stay zero."""
    tiny = np.finfo(vectors.dtype).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)


def nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indexes, row indexes and Euclidean distances for each query's ``k`` nearest neighbours.

    Rows with the query's own id are excluded. A matrix product selects candidates, with a tolerance for
    rounding error. Exact distances are then computed from the differences, and ties go to the lower id.
    """
    squared_norms = (rows**2).sum(axis=1)
    batch_size = max(MAX_CELLS_PER_BATCH // len(rows), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        is_self_match = query_ids[start : start + batch_size, None] == row_ids
        scores = squared_norms - 2 * batch @ rows.T
        scores[is_self_match] = np.inf
        threshold = np.partition(scores, min(k, len(rows)) - 1, axis=1)[
            :, min(k, len(rows)) - 1
        ]
        threshold += 1e-12 * ((batch**2).sum(axis=1) + squared_norms.max())
        query_idx, row_idx = np.nonzero(~(scores > threshold[:, None]) & ~is_self_match)
        chunks = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * rows.shape[1] // MAX_CELLS_PER_BATCH + 1,
        )
        distances = np.concatenate(
            [
                np.linalg.norm(batch[query_idx[c]] - rows[row_idx[c]], axis=1)
                for c in chunks
            ]
        )
        bounds = run_bounds(query_idx)
        top_k = np.lexsort((row_ids[row_idx], distances, query_idx))[
            concat_ranges(bounds[:-1], np.diff(bounds).clip(max=k))
        ]
        results.append((start + query_idx[top_k], row_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))
