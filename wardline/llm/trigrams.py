"""Build an inverted index of byte trigrams and compile regular expressions into Boolean queries against it.

Both are ASCII case-insensitive. A query may return false positives but never false negatives.
Based on Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import iter_utf8_bytes, run_bounds, slices_by_bytes, to_lists
from wardline.llm.rows import text

MAX_EXACT_STRINGS = 16
SEGMENT_TEXTS = 64  # one bit per text in a 64-bit mask
SEGMENT_BYTES = 2**20


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in known
    )


def _analyze_char_class(code_points: Sequence[int], flags: int) -> set[bytes] | Query:
    """Return the strings a character class matches. With Unicode case folding, even i, k and s have non-ASCII forms."""
    characters = "".join(map(chr, code_points))
    unicode_case = flags & re.IGNORECASE and not flags & re.ASCII
    if unicode_case and (
        not characters.isascii() or set(characters.lower()) & set("iks")
    ):
        return MATCH_ALL
    return {
        character.encode(errors="surrogatepass").lower() for character in characters
    }


def _analyze_regex_item(
    opcode: object, value: object, flags: int
) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([value], flags)
        case syntax.IN if all(member is syntax.LITERAL for member, _ in value):
            return _analyze_char_class([code for _, code in value], flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return _analyze_regex_sequence(
                items,
                (flags | add_flags)
                & ~del_flags
                & ~(re.ASCII if add_flags & re.UNICODE else 0),
            )
        case syntax.BRANCH:
            branches = [_analyze_regex_sequence(items, flags) for items in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, items = value
            body = _analyze_regex_sequence(items, flags)
            if max_repeats == 1 and isinstance(body, set):
                return body if min_repeats else body | {b""}
            return _as_query(
                _analyze_regex_sequence(list(items) * min(min_repeats, 3), flags)
            )
    return MATCH_ALL


def _analyze_regex_sequence(items: Iterable[tuple], flags: int) -> set[bytes] | Query:
    """Return the exact strings a sequence matches if there are few, otherwise the AND of its subsequences' queries."""
    exact_strings, required = {b""}, []
    for opcode, value in items:
        known = _analyze_regex_item(opcode, value, flags)
        if not isinstance(known, set):
            exact_strings, required = {b""}, [
                *required,
                _as_query(exact_strings),
                known,
            ]
        elif len(exact_strings) * len(known) > MAX_EXACT_STRINGS:
            exact_strings, required = known, [*required, _as_query(exact_strings)]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in known
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def trigram_query(pattern: re.Pattern[str]) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern requires no trigram."""
    return _as_query(
        _analyze_regex_sequence(
            syntax.parse(pattern.pattern, pattern.flags), pattern.flags
        )
    )


def _build_postings(texts: pa.Array) -> pa.MapArray:
    # The 0xFF terminator never occurs in UTF-8, so no query can match a trigram that spans two texts.
    terminated = [data.lower() + b"\xff" for data in iter_utf8_bytes(texts)]
    four_grams = np.ndarray(
        (sum(map(len, terminated)),),
        ">u4",
        b"".join([*terminated, bytes(3)]),
        strides=(1,),
    )
    doc_indices = np.repeat(
        np.arange(len(terminated), dtype=np.uint8), [len(data) for data in terminated]
    )
    entries = np.sort(four_grams & np.uint32(0xFFFFFF00) | doc_indices)
    starts = run_bounds(entries >> 8)[:-1]
    doc_masks = np.bitwise_or.reduceat(np.int64(1) << (entries & 0xFF), starts)
    return pa.MapArray.from_arrays(
        [0, len(starts)], (entries[starts] >> 8).astype(np.int32), doc_masks
    )


def _index_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SEGMENT_TEXTS):
            docs = batch[start : start + SEGMENT_TEXTS]
            for segment in (
                docs[chunk] for chunk in slices_by_bytes(docs["text"], SEGMENT_BYTES)
            ):
                documents = to_lists(segment.to_struct_array(), [len(segment)])
                yield pa.record_batch(
                    {
                        "postings": _build_postings(segment["text"]),
                        "documents": documents,
                    }
                )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return one row per segment with its ``documents`` and ``postings``, a map from trigram to document bitmask.

    The index is partitioned by document, as in a sharded search engine. Postings are co-located with their
    texts, which avoids a shuffle and keeps common trigrams from becoming hot keys. Persist it for repeated searches.
    """
    schema = (
        "postings map<int, long>, documents array<struct<doc_id: long, text: string>>"
    )
    return docs.select(F.col("doc_id").cast("long"), text()).mapInArrow(
        _index_segments, schema
    )


def candidates(query: Query) -> Column:
    """Return the bitmask of a segment's documents that satisfy the query."""
    if isinstance(query, AllOf):
        return reduce(
            Column.bitwiseAND, map(candidates, query.parts), F.lit(-1).cast("long")
        )
    if isinstance(query, AnyOf):
        return reduce(Column.bitwiseOR, map(candidates, query.parts))
    return F.coalesce(
        F.try_element_at("postings", F.lit(int.from_bytes(query))), F.lit(0)
    )
