"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one; the constants are those of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed pseudo-random odd numbers. Multiplying by one permutes the integers of any width."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, joined together."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    starts = np.ones(len(columns[0]) + 1, dtype=bool)
    starts[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        starts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(starts)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The bytes of one text after the other; null is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def slices_by_bytes(texts: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[slice]:
    """Cut a column of texts into slices that pass ``limit`` bytes by at most one text."""
    offsets = np.cumsum(
        np.append(0, pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    )
    start = 0
    while start < len(texts):
        end = min(int(offsets.searchsorted(offsets[start] + limit)), len(texts))
        yield slice(start, end)
        start = end


def to_lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Cut flat values into consecutive lists."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def from_matrix(rows: np.ndarray) -> pa.ListArray:
    return to_lists(rows.ravel(), np.full(len(rows), rows.shape[1]))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of one or more equally long lists as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def group_bounds(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*(rows[key].to_numpy() for key in keys))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they hold ``size`` bytes. None of the results is empty."""
    waiting, held = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut a stream that is sorted by ``keys`` into batches of about ``rows`` rows which split no group.

    This serves where groups are bounded but so small that one Python call for each would dominate.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        starts = group_bounds(rest, keys)[:-1]
        cuts = starts[run_bounds(starts // rows)[:-1]].tolist()
        for start, end in pairwise(cuts):
            yield rest[start:end]
        rest = rest[cuts[-1] :] if cuts else None
    if rest is not None:
        yield rest
