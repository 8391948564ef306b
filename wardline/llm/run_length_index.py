"""A run-length encoded Burrows-Wheeler transform (BWT) of one shard of strings, sampled at run boundaries.

The layout follows the r-index of Gagie, Navarro and Prezza (2018): besides the strings, it stores a few
integers per run and per string, but no suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from wardline.llm.arrays import concat_ranges, run_bounds

SEPARATOR = 1


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    When it fits, the suffix position is packed into the sort key's low bits, since sort is faster than argsort.
    """
    size = len(text)
    position_bits = size.bit_length()
    symbol_ranks = np.cumsum(np.bincount(text) > 0)
    symbol_bits = int(symbol_ranks[-1]).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.pad(symbol_ranks[text], (0, prefix_length))
    key = np.zeros(size, dtype=np.int64)
    for shift in range(prefix_length):
        key <<= symbol_bits
        key |= padded[shift : shift + size]
    suffix_array = np.empty(size, dtype=np.int64)
    rank = np.zeros(size + 1, dtype=np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        if 3 * position_bits <= 63:
            key = np.sort(key << position_bits | suffixes)
            suffixes = key & (1 << position_bits) - 1
            key >>= position_bits
        else:
            by_key = np.argsort(key)
            key, suffixes = key[by_key], suffixes[by_key]
        suffix_array[rows] = suffixes
        is_boundary = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        key = rank[suffixes] << position_bits | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _concat_with_separators(
    strings: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate strings with a separator after each; return the text, start offsets and lengths."""
    lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    ends = np.cumsum(lengths + 1) - 1
    text = (
        np.frombuffer(b"\0".join([*strings, b""]), dtype=np.uint8).astype(np.int16)
        + SEPARATOR
        + 1
    )
    text[ends] = SEPARATOR
    return text, ends - lengths, lengths


def _build_generalized_suffix_array(
    strings: Sequence[bytes], starts: np.ndarray
) -> np.ndarray:
    """Build the suffix array of all strings. Suffixes of duplicates are adjacent, so only distinct strings are sorted."""
    id_by_string: dict[bytes, int] = {}
    string_ids = np.array(
        [id_by_string.setdefault(string, len(id_by_string)) for string in strings]
    )
    text, distinct_starts, lengths = _concat_with_separators(list(id_by_string))
    suffixes = _build_suffix_array(text)
    counts = np.bincount(string_ids)
    source_ids = np.repeat(np.arange(len(id_by_string)), lengths + 1)[suffixes]
    occurrences = concat_ranges(
        (np.cumsum(counts) - counts)[source_ids], counts[source_ids]
    )
    return starts[np.argsort(string_ids)][occurrences] + np.repeat(
        suffixes - distinct_starts[source_ids], counts[source_ids]
    )


class RunLengthIndex:
    """An r-index of separator-terminated strings. A *position* is a text offset; a *row* is a suffix's sorted rank."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        self.text, self.starts, self.lengths = _concat_with_separators(strings)
        self.ends = self.starts + self.lengths

        suffixes = _build_generalized_suffix_array(strings, self.starts)
        bwt = self.text[suffixes - 1]
        bounds = run_bounds(bwt)
        self.run_starts = bounds[:-1]
        self.first_samples = suffixes[self.run_starts]
        self.last_samples = suffixes[bounds[1:] - 1]
        self.end_rows = np.argsort(suffixes[: len(strings)])

        self.by_symbol = np.argsort(bwt[self.run_starts], kind="stable")
        run_lengths = np.diff(bounds)[self.by_symbol]
        self.run_targets = np.empty_like(self.run_starts)
        self.run_targets[self.by_symbol] = np.cumsum(run_lengths) - run_lengths

    def _restart_lengths(self) -> np.ndarray:
        """Compute the longest common prefix (LCP) length after an LF step from each run's first row.

        The preceding row is then reached from the end of the symbol's previous run, so two samples give
        the text positions to compare. They are compared eight bytes at a time, up to the nearer separator.
        """
        size = len(self.text)
        lengths = np.zeros(len(self.run_starts), dtype=np.int64)
        words = np.ndarray(
            (size,),
            "<u8",
            self.text.astype(np.uint8).tobytes() + bytes(7),
            strides=(1,),
        ).copy()
        remaining_bytes = np.repeat(self.ends, self.lengths + 1) - np.arange(size)
        runs = self.by_symbol[1:]
        left = self.first_samples[runs] - 1
        right = self.last_samples[self.by_symbol[:-1]] - 1
        max_lengths = np.minimum(remaining_bytes[left], remaining_bytes[right])
        matched_bytes = 0
        while len(runs):
            diff_bits = words[left] ^ words[right]
            equal_bytes = (
                np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) >> 3
            )
            lengths[runs] = np.minimum(matched_bytes + equal_bytes, max_lengths)
            matched_bytes += 8
            active = np.flatnonzero((equal_bytes == 8) & (max_lengths > matched_bytes))
            runs = runs[active]
            left = left[active] + 8
            right = right[active] + 8
            max_lengths = max_lengths[active]
        return lengths

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all strings backwards through the index in lockstep.

        Each step yields positions, their rows, and their LCP lengths with the suffix in the preceding row.
        Within a run, that suffix is preceded by the same byte, so the LCP grows by one; a run's first
        row can only shorten it. Since every row is visited, the runs are decompressed during iteration.
        """
        size = len(self.text)
        lf_offsets = np.repeat(
            self.run_targets - self.run_starts, np.diff(self.run_starts, append=size)
        )
        lcp_limits = np.full(size, size, dtype=np.int32)
        lcp_limits[self.run_starts] = self._restart_lengths()
        longest_first = np.argsort(-self.lengths)
        positions = self.ends[longest_first]
        rows = self.end_rows[longest_first]
        lcp = np.zeros(len(rows), dtype=np.int32)
        for num_active in (
            len(self.ends) - np.cumsum(np.bincount(self.lengths))[:-1]
        ).tolist():
            positions = positions[:num_active] - 1
            rows = rows[:num_active]
            lcp = np.minimum(lcp[:num_active] + 1, lcp_limits.take(rows))
            rows = rows + lf_offsets.take(rows)
            yield positions, rows, lcp

    def first_owners(self, owners: np.ndarray, length: int) -> np.ndarray:
        """For each position, return the minimum owner among strings containing the ``length`` bytes starting there.

        A position with fewer bytes remaining gets the owner of its own string.
        """
        size = len(self.text)
        position_by_row = np.full(size, -1, dtype=np.int32)
        matches_prev = np.zeros(size, dtype=bool)
        for positions, rows, lcp in islice(
            self.matching_statistics(), length - 1, None
        ):
            position_by_row[rows], matches_prev[rows] = positions, lcp >= length
        rows = np.flatnonzero(position_by_row >= 0)
        positions = position_by_row[rows].astype(np.int64)
        group_starts = np.flatnonzero(~matches_prev[rows])
        min_owners = np.repeat(owners, self.lengths + 1)
        group_minima = np.minimum.reduceat(min_owners[positions], group_starts)
        min_owners[positions] = np.repeat(
            group_minima, np.diff(group_starts, append=len(rows))
        )
        return min_owners
