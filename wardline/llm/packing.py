"""Pack tokenised documents into training sequences of several context sizes (tiers).

Documents are hash-partitioned into pools of bounded size, which shuffles them and lets each pool be
packed independently. A document is split into full windows of the longest tier, and its remainder is
routed to the shortest tier that fits it. Tiers are packed longest first. Free space is filled with the
largest pending pieces that fit, taken from the shorter tiers, and any final gap by splitting a piece,
so only a pool's last sequence can need padding. Sequences with the same tier and similar attention
cost are batched into training steps.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import group_bounds, slices_by_bytes
from wardline.llm.rows import identity_columns, text
from wardline.llm.tokens import Encoder

PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
                "step_id",
            ],
            pa.int64(),
        ),
        "tier": pa.int32(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: end-of-document token id, context sizes, tokens per step and approximate text bytes per pool."""

    end_id: int
    tiers: Sequence[int] = (512, 1_024, 2_048)
    step_tokens: int = 16_384
    pool_bytes: int = 2**22

    def __post_init__(self) -> None:
        if min(self.tiers, default=0) < 1 or self.step_tokens < max(self.tiers):
            raise ValueError(
                "there must be a tier, and each must hold a token and fit into a step"
            )


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given lengths into context windows, keyed by tier.

    If no piece fits a gap, split the shortest one not already split for a gap, or else the longest.
    """
    tiers = sorted(tiers)
    max_tier = tiers[-1]
    windows = {tier: [] for tier in tiers}
    pending = []
    for doc_idx, length in enumerate(lengths):
        num_full_windows, remainder = divmod(length, max_tier)
        windows[max_tier] += [
            [Piece(max_tier, doc_idx, i * max_tier)] for i in range(num_full_windows)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_idx, num_full_windows * max_tier))
    pending.sort()
    while pending:
        free_space = tier = tiers[bisect_left(tiers, pending[-1].length)]
        windows[tier].append(window := [])
        while free_space and pending:
            if num_fitting := bisect_left(pending, (free_space + 1,)):
                piece = pending.pop(num_fitting - 1)
            else:
                unsplit_indices = (
                    i
                    for i, candidate in enumerate(pending)
                    if candidate.start % max_tier == 0
                )
                piece, remainder = pending.pop(next(unsplit_indices, -1)).cut(
                    free_space
                )
                insort(pending, remainder)
            window.append(piece)
            free_space -= piece.length
    return windows


def attention_cost(window: Sequence[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per pool from a sorted stream, splitting pools that duplicate rows push over ``max_bytes``."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        pools = [
            rows[start:end]
            for start, end in pairwise(group_bounds(rows, ["pool"]).tolist())
        ]
        chunks = [
            pool[row_slice]
            for pool in pools
            for row_slice in slices_by_bytes(pool["text"], max_bytes)
        ]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def _pack_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([packing.end_id], dtype="<u4")
    for pool_id, chunks in groupby(
        _iter_pools(batches, 2 * packing.pool_bytes),
        lambda chunk: chunk["pool"][0].as_py(),
    ):
        sequence_ids = count(pool_id << 32)
        step_ids = count(pool_id << 32)
        for chunk in chunks:
            tokens = [
                np.concatenate([ids, end_token], dtype="<u4")
                for ids in encoder.encode(chunk["text"])
            ]
            doc_ids, rows = chunk["doc_id"].to_pylist(), []
            for tier, windows in fill_windows(
                [len(ids) for ids in tokens], packing.tiers
            ).items():
                steps = batched(
                    sorted(windows, key=attention_cost), packing.step_tokens // tier
                )
                for step, step_id in zip(steps, step_ids):
                    for window, sequence_id in zip(step, sequence_ids):
                        offset = 0
                        for length, doc_idx, start in window:
                            ids = tokens[doc_idx]
                            metadata = (
                                doc_ids[doc_idx],
                                start,
                                length,
                                len(ids),
                                sequence_id,
                                offset,
                                step_id,
                                tier,
                            )
                            rows.append(
                                (*metadata, ids[start : start + length].tobytes())
                            )
                            offset += length
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=PIECES_SCHEMA
            )
    pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its token ``ids`` as little-endian uint32.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``, whose context size is ``tier``. Sequences with the same ``step_id``
    share a tier. Both ids are unique but not consecutive, and are independent of input partitioning.

    Every token belongs to exactly one piece, however long the text. Null or empty text yields only the
    end token. Duplicate rows are packed once per occurrence, and null ids are preserved. Pieces of
    equal length are ordered by text hash, then by id. Empty input returns no rows, and other columns
    are dropped.
    """
    docs = docs.select(*identity_columns(), text())
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "version"), F.lit(total_bytes // packing.pool_bytes + 1)
    )
    pools = (
        docs.withColumn("pool", pool_id)
        .repartition("pool")
        .sortWithinPartitions("pool", "version", "doc_id")
    )
    return pools.mapInArrow(
        partial(_pack_pools, encoder=encoder, packing=packing),
        from_arrow_schema(PIECES_SCHEMA),
    )


def training_sequences(pieces: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence: unpadded ``ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_pieces["length"].alias("lengths"), token_ids.alias("ids")
    )
