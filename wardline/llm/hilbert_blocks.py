"""Group nearby integer points into flat blocks for exact nearest-neighbour search against a codebook.

Points are sorted along a Hilbert curve and split into blocks, each stored with its bounding box and
its sum. The bounding box prunes most codebook entries for the whole block (Pelleg and Moore, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import from_matrix, to_lists, to_matrix

BLOCK_SCHEMA = "part int, low array<long>, high array<long>, total array<long>, rows array<long>, points array<int>"
POINTS_PER_BLOCK = 128
BLOCKS_AT_ONCE = 256
KEY_BITS = 62
AXIS_BITS = 8


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2**bits`` (Skilling, 2004)."""
    axes = list(coords.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(coords)), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys


def _hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the Hilbert sort order on a grid spanning the points. This affects bounding box size, never results."""
    shifted = (points - points.min(axis=0))[:, :KEY_BITS]
    bits = min(AXIS_BITS, KEY_BITS // shifted.shape[1])
    return np.argsort(hilbert_keys((shifted << bits) // (shifted.max() + 1), bits))


def to_blocks(part: int, rows: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
    """Split one part's ``points`` into blocks. ``rows`` holds the row number of each point."""
    order = _hilbert_order(points)
    points, starts = points[order], np.arange(0, len(points), POINTS_PER_BLOCK)
    sizes = np.diff(starts, append=len(points))
    return pa.record_batch(
        {
            "part": np.full(len(starts), part, dtype=np.int32),
            "low": from_matrix(np.minimum.reduceat(points, starts)),
            "high": from_matrix(np.maximum.reduceat(points, starts)),
            "total": from_matrix(np.add.reduceat(points, starts)),
            "rows": to_lists(rows[order], sizes),
            "points": to_lists(
                points.ravel().astype(np.int32), sizes * points.shape[1]
            ),
        }
    )


def compute_candidate_masks(
    low: np.ndarray, high: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Return a mask per bounding box of the ``entries`` that could be nearest to a point in it, including ties.

    An entry is pruned if its minimum distance to the box exceeds another entry's maximum distance to the box.
    """
    below = low[:, None] - entries
    above = entries - high[:, None]
    min_distances = (np.maximum(below, above).clip(0) ** 2).sum(axis=2)
    max_distances = (np.minimum(below, above) ** 2).sum(axis=2)
    return min_distances <= max_distances.min(axis=1, keepdims=True)


@dataclass(frozen=True)
class Block:
    """A stored block. ``shortlist`` holds the indices of its candidate codebook entries in ascending order."""

    part: int
    rows: np.ndarray
    points: np.ndarray
    total: np.ndarray
    shortlist: np.ndarray

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance to it, breaking ties by lowest index."""
        diffs = (
            self.points.T[:, :, None]
            - codebooks[self.part, self.shortlist].T[:, None, :]
        )
        distances = (diffs * diffs).sum(axis=0)
        return self.shortlist[distances.argmin(axis=1)], distances.min(axis=1)


def iter_blocks_with_candidates(
    batch: pa.RecordBatch, codebooks: np.ndarray
) -> Iterator[Block]:
    """Yield stored blocks with their candidate entries. ``codebooks`` is indexed by part, entry and dimension."""
    for start in range(0, len(batch), BLOCKS_AT_ONCE):
        blocks = batch[start : start + BLOCKS_AT_ONCE]
        parts = blocks["part"].to_numpy()
        totals = to_matrix(blocks["total"])
        candidate_masks = compute_candidate_masks(
            to_matrix(blocks["low"]), to_matrix(blocks["high"]), codebooks[parts]
        )
        offsets = np.cumsum(pc.list_value_length(blocks["rows"]))[:-1]
        rows = np.split(blocks["rows"].flatten().to_numpy(), offsets)
        points = np.split(
            blocks["points"]
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(-1, totals.shape[1]),
            offsets,
        )
        yield from map(
            Block, parts, rows, points, totals, map(np.flatnonzero, candidate_masks)
        )
