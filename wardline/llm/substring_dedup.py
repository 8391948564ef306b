"""Remove long substrings that already occur in an earlier document, using sharded run-length indexes.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the minimum hash
of its half-length substrings. Consecutive windows with the same anchor form a *fragment*. Equal windows
have equal anchors, so fragments can be sharded by anchor and each shard processed independently. A
fragment whose anchor is unique in the corpus cannot match and is not indexed. All other fragments are
indexed and streamed through their shard's index, which alone determines the matches. The result is exact.

Anchors that are close together in one document are remapped, across the corpus, to a single anchor for
that byte range (a *stretch*). Equal windows still have equal anchors, but a duplicated passage then yields
a few long fragments instead of many short ones that each overlap their neighbour by a window's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    iter_utf8_bytes,
    mix64,
    odd_multipliers,
    concat_ranges,
    run_bounds,
    slices_by_bytes,
    to_lists,
    rebatch_by_group,
)
from wardline.llm.rows import IDENTITY_COLUMNS, enrich_documents, identity_columns, text
from wardline.llm.run_length_index import RunLengthIndex
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.tiles import all_block_ids
from wardline.operators.joins import broadcast_if_small

FRAGMENT_WINDOWS = 62
STRETCH_BYTES = 256
JOINED_WINDOWS = STRETCH_BYTES + FRAGMENT_WINDOWS
COPIES_PER_BATCH = 32
HASHED_AT_ONCE = 2**15
POSTED_AT_ONCE = 2**22
TEXT_BYTES_PER_SHARD = 2**22
FRAGMENTS_PER_INDEX = 2_000
SAMPLES_PER_INDEX = 32
MAX_LISTED_ANCHORS = 10_000

# An anchor's distinct fragments may total ``VARIED_BYTES * FRAGMENTS_PER_INDEX`` bytes, which is half of a full index.
VARIED_BYTES = 512

POSTING = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("windows", "i1"),
        ("crowded", "?"),
        ("anchor", "<i4"),
    ]
)

# Spark aggregates primitives much faster than structs, so values are bit-packed, high bits first: a *run* is (start,
# window count) and a *place* is (run, anchor). The high bits of a run that do not fit in a place are its *page*.
COUNT_BITS = JOINED_WINDOWS.bit_length()
PAGE_BITS = 31
PLACE_SCHEMA = "doc_id long, version int, page long, places array<long>"
PARCEL_SCHEMA = "shard long, postings binary"


def _window_anchors(data: bytes, window: int, multipliers: np.ndarray) -> np.ndarray:
    gram_size = window // 2
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * multipliers[0]
    words ^= words >> 32
    num_grams = len(data) - gram_size + 1
    min_hashes = words[gram_size - 8 :].copy()
    for offset in range(0, gram_size - 8, 8):
        min_hashes += words[offset : offset + num_grams] * multipliers[offset + 1]
    covered = 1
    grams_per_window = window - gram_size + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _anchor_runs(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each maximal run of windows with the same anchor."""
    multipliers = odd_multipliers(window)
    chunk_runs = []
    for base in range(0, len(data) - window + 1, HASHED_AT_ONCE):
        anchors = _window_anchors(
            data[base : base + HASHED_AT_ONCE + window - 1], window, multipliers
        )
        starts = run_bounds(anchors)[:-1]
        chunk_runs.append((base + starts, anchors[starts]))
    starts, anchors = map(np.concatenate, zip(*chunk_runs))
    first_indices = run_bounds(anchors)[:-1]
    return starts[first_indices], anchors[first_indices]


def _split_runs(
    max_windows: int, starts: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split runs into parts of at most ``max_windows``; return each part's run index, start and window count."""
    num_parts = -(-windows // max_windows)
    run_ids = np.repeat(np.arange(len(num_parts)), num_parts)
    offsets = concat_ranges(np.zeros_like(num_parts), num_parts) * max_windows
    return (
        run_ids,
        starts[run_ids] + offsets,
        np.minimum(windows[run_ids] - offsets, max_windows),
    )


def _extract_fragments(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return the row, start, window count and anchor of each fragment. Texts must be at least one window long.

    The texts are concatenated for hashing. Runs are then clipped to each text, so adjacent texts have no effect.
    """
    encoded = list(iter_utf8_bytes(texts))
    offsets = np.cumsum([0, *map(len, encoded)])
    run_starts, anchors = _anchor_runs(b"".join(encoded), window)
    text_starts = offsets[:-1]
    ends = offsets[1:] - window + 1
    first_runs = run_starts.searchsorted(text_starts, "right") - 1
    counts = run_starts.searchsorted(ends) - first_runs
    runs = concat_ranges(first_runs, counts)
    rows = np.repeat(np.arange(len(encoded)), counts)
    starts = np.maximum(run_starts[runs], text_starts[rows])
    windows = (
        np.minimum(np.append(run_starts[1:], offsets[-1])[runs], ends[rows]) - starts
    )
    run_ids, starts, windows = _split_runs(
        FRAGMENT_WINDOWS, starts - text_starts[rows], windows
    )
    return rows[run_ids], starts, windows, mix64(anchors[runs[run_ids]])


def _hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards by their upper 32 bits."""
    return ((hashes >> 32) * shards >> 32).astype(np.int64)


def _serialize_postings(postings: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Serialize the postings into one binary row per shard."""
    order = np.argsort(shard, kind="stable")
    packed = postings.take(order).tobytes()
    bounds = run_bounds(shard[order])
    payloads = [
        packed[start:end]
        for start, end in pairwise((bounds * POSTING.itemsize).tolist())
    ]
    return pa.record_batch(
        {
            "shard": shard[order[bounds[:-1]]],
            "postings": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_postings(serialized: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(serialized["postings"].to_pylist()), dtype=POSTING)


def _emit_anchor_postings(
    batches: Iterable[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each fragment, sharded by anchor.

    An anchor that is frequent within the batch (``crowded``) is already known to be shared. One posting goes to
    its shard and the rest are distributed round-robin, so a passage found in every document does not cause skew.
    """
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], POSTED_AT_ONCE):
            docs = batch[chunk]
            fragments = _extract_fragments(docs["text"], window)
            order = np.argsort(fragments[-1])
            rows, starts, windows, anchors = (column[order] for column in fragments)
            bounds = run_bounds(anchors)
            counts = np.diff(bounds)
            shard = _hash_to_shard(anchors, shards)
            is_hot = counts > COPIES_PER_BATCH
            ids = (docs[name].to_numpy()[rows] for name in IDENTITY_COLUMNS)
            postings = np.rec.fromarrays(
                [*ids, starts, windows, np.repeat(is_hot, counts), anchors],
                dtype=POSTING,
            )
            salted_indices = concat_ranges(bounds[:-1][is_hot] + 1, counts[is_hot] - 1)
            shard[salted_indices] = (shard[salted_indices] + salted_indices) % shards
            yield _serialize_postings(postings.view(np.ndarray), shard)


def _route_shared_postings(serialized: pa.Table, shards: int) -> pa.Table:
    """Reshard the postings of shared anchors by document, remapping each anchor to that of a stretch.

    Each anchor uses its stretch with the lowest document hash, so neighbouring anchors usually pick the same one.
    A ``crowded`` or very frequent anchor is not remapped, since its fragments may need to be salted separately.
    """
    postings = _deserialize_postings(serialized)
    sorted_keys = np.sort(
        postings["anchor"].astype(np.int64) << 32 | np.arange(len(postings))
    )
    order = sorted_keys & 2**32 - 1
    bounds = run_bounds(sorted_keys >> 32)
    counts = np.diff(bounds)
    is_hot = np.logical_or.reduceat(postings["crowded"][order], bounds[:-1])
    is_shared = is_hot | (counts > 1)
    shared = postings.take(order[np.repeat(is_shared, counts)])
    counts = counts[is_shared]
    doc_hashes = mix64(shared["doc_id"].astype(np.uint64))
    group_starts = np.cumsum(counts) - counts
    stretch_keys = np.minimum.reduceat(
        doc_hashes << 24 | shared["start"].astype(np.uint64) // STRETCH_BYTES,
        group_starts,
    )
    keep_anchor = is_hot[is_shared] | (2 * counts > FRAGMENTS_PER_INDEX)
    shared["anchor"] = np.repeat(
        np.where(
            keep_anchor,
            shared["anchor"][group_starts],
            mix64(stretch_keys).astype(np.int32),
        ),
        counts,
    )
    return pa.Table.from_batches(
        [_serialize_postings(shared, _hash_to_shard(doc_hashes, shards))]
    )


def _merge_adjacent_fragments(serialized: pa.Table) -> pa.Table:
    """Merge adjacent fragments with the same anchor and return the packed ``places`` per document and page."""
    postings = _deserialize_postings(serialized)
    _, ids = np.unique(postings["doc_id"], return_inverse=True)
    _, doc_indices = np.unique(
        ids << 32 | postings["version"].astype(np.uint32), return_inverse=True
    )
    positions = doc_indices << 32 | postings["start"]
    order = np.argsort(positions)
    order = order[run_bounds(positions[order])[:-1]]
    postings = postings.take(order)
    positions = positions[order]
    windows = postings["windows"].astype(np.int64)
    # Gaps and islands: the start minus the running window count is constant across adjacent fragments.
    group_starts = run_bounds(
        positions - (np.cumsum(windows) - windows),
        doc_indices[order],
        postings["anchor"],
    )[:-1]
    run_ids, starts, windows = _split_runs(
        JOINED_WINDOWS,
        postings["start"][group_starts],
        np.add.reduceat(windows, group_starts),
    )
    merged = postings.take(group_starts[run_ids])
    page, runs = np.divmod(starts << COUNT_BITS | windows, 2**PAGE_BITS)
    keys = {name: merged[name] for name in IDENTITY_COLUMNS} | {"page": page}
    bounds = run_bounds(*keys.values())
    places = to_lists(runs << 32 | merged["anchor"].astype(np.uint32), np.diff(bounds))
    return pa.table(
        {name: key[bounds[:-1]] for name, key in keys.items()} | {"places": places}
    )


def _candidate_fragments(
    docs: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return every fragment whose anchor occurs more than once, with its document, ``start`` and ``bytes``."""
    shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_SHARD + 1
    postings = docs.mapInArrow(
        partial(_emit_anchor_postings, window=window, shards=shards), PARCEL_SCHEMA
    )
    shared = postings.groupBy("shard").applyInArrow(
        lambda table: _route_shared_postings(table, shards), PARCEL_SCHEMA
    )
    places = shared.groupBy("shard").applyInArrow(
        _merge_adjacent_fragments, PLACE_SCHEMA
    )
    run = F.shiftleft("page", PAGE_BITS) + F.shiftright("place", 32)
    start = F.shiftright(run, COUNT_BITS).cast("int")
    windows = run.bitwiseAND(2**COUNT_BITS - 1).cast("int")
    fragment_columns = [
        start.alias("start"),
        F.shiftright(F.shiftleft("place", 32), 32).cast("int").alias("anchor"),
        F.substring("text", start + 1, windows + window - 1).alias("bytes"),
    ]
    with ScratchDir(docs.sparkSession, "shared-anchors") as staging:
        joined = docs.dropDuplicates(list(IDENTITY_COLUMNS)).join(
            staging.table(places).hint("shuffle_hash"), list(IDENTITY_COLUMNS)
        )
        joined = joined.withColumn("text", F.col("text").cast("binary")).withColumn(
            "place", F.explode("places")
        )
        return scratch.table(
            joined.select(*IDENTITY_COLUMNS, *fragment_columns), compression="zstd"
        )


def _filter_hot_anchor_candidates(fragments: DataFrame) -> DataFrame:
    """Keep fragments whose anchor is estimated by sampling to fill half an index, or all if too many anchors qualify.

    A hot anchor missed by the sample makes its index slightly larger. This affects performance, not correctness.
    """
    sample_interval = max(FRAGMENTS_PER_INDEX // SAMPLES_PER_INDEX, 1)
    sample_counts = (
        fragments.filter(F.xxhash64(*IDENTITY_COLUMNS, "start") % sample_interval == 0)
        .groupBy("anchor")
        .count()
    )
    hot_anchors = sample_counts.filter(
        2 * sample_interval * F.col("count") > FRAGMENTS_PER_INDEX
    ).orderBy("anchor")
    anchors = [row.anchor for row in hot_anchors.take(MAX_LISTED_ANCHORS + 1)]
    return (
        fragments
        if len(anchors) > MAX_LISTED_ANCHORS
        else fragments.filter(F.col("anchor").isin(anchors))
    )


def _find_hot_anchor_fragments(
    fragments: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return a first occurrence of each distinct fragment of a hot anchor, with the number of salt ``blocks`` needed.

    An anchor is hot if its fragments overflow one index, and ``is_varied`` if its distinct fragments alone do.
    The number of ``is_varied`` rows is also returned. Distinct fragments are replicated to every block, so
    blocks are sized to receive at least that many occurrences.
    """
    distinct_fragments = (
        _filter_hot_anchor_candidates(fragments)
        .groupBy("anchor", F.xxhash64("bytes").alias("fingerprint"))
        .agg(
            F.count("*").alias("copies"),
            F.max(F.length("bytes")).alias("size"),
            F.min("doc_id").alias("owner"),
            F.min_by("start", "doc_id").alias("owner_start"),
        )
    )
    with ScratchDir(fragments.sparkSession, "fragment-kinds") as staging:
        distinct_fragments = staging.table(distinct_fragments)
        anchor_stats = distinct_fragments.groupBy("anchor").agg(
            F.ceil(
                F.sum("copies") / F.greatest(F.count("*"), F.lit(FRAGMENTS_PER_INDEX))
            ).alias("blocks"),
            (F.sum("size") > FRAGMENTS_PER_INDEX * VARIED_BYTES).alias("is_varied"),
        )
        hot_anchors = staging.table(anchor_stats.filter("blocks > 1 OR is_varied"))
        return scratch.counted(
            distinct_fragments.join(hot_anchors, "anchor"), "is_varied"
        )


def _split_high_cardinality_anchors(
    fragments: DataFrame, hot_fragments: DataFrame, window: int
) -> DataFrame:
    """Split the fragments of high-cardinality anchors into single windows, each re-keyed by its own hash."""
    high_cardinality_anchors = (
        hot_fragments.filter("is_varied").select("anchor", "is_varied").distinct()
    )
    is_varied = F.col("is_varied")
    shifts = F.sequence(
        F.lit(0), F.when(is_varied, F.length("bytes") - window).otherwise(0)
    )
    window_bytes = F.substring("bytes", F.col("shift") + 1, window)
    return (
        fragments.join(broadcast_if_small(high_cardinality_anchors), "anchor", "left")
        .withColumn("shift", F.explode(shifts))
        .select(
            *IDENTITY_COLUMNS,
            (F.col("start") + F.col("shift")).alias("start"),
            F.when(is_varied, F.hash(window_bytes))
            .otherwise(F.col("anchor"))
            .alias("anchor"),
            F.when(is_varied, window_bytes).otherwise(F.col("bytes")).alias("bytes"),
        )
    )


def _salt_hot_anchors(
    fragments: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Salt anchors that have too many fragments for one index.

    The first occurrence of each distinct fragment is replicated to every salted key, so no earlier match is missed.
    """
    hot_fragments, high_cardinality_count = _find_hot_anchor_fragments(
        fragments, scratch
    )
    if high_cardinality_count:
        fragments = _split_high_cardinality_anchors(fragments, hot_fragments, window)
        hot_fragments, _ = _find_hot_anchor_fragments(fragments, scratch)
    hashed_block = F.array(F.pmod(F.xxhash64(*IDENTITY_COLUMNS, "start"), "blocks"))
    blocks = F.when(
        F.expr("doc_id = owner AND start = owner_start"), all_block_ids("blocks")
    ).otherwise(hashed_block)
    return (
        fragments.withColumn("fingerprint", F.xxhash64("bytes"))
        .join(broadcast_if_small(hot_fragments), ["anchor", "fingerprint"], "left")
        .withColumn("block", F.explode(blocks))
        .select(
            *IDENTITY_COLUMNS,
            "start",
            F.xxhash64("anchor", "block").alias("anchor"),
            "bytes",
        )
    )


def _match_fragments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard and emit every ``run`` of a fragment's windows that occur in earlier documents."""
    for shard in rebatch_by_group(batches, ["anchor"], FRAGMENTS_PER_INDEX):
        index = RunLengthIndex(shard["bytes"].to_numpy(zero_copy_only=False))
        doc_ids = shard["doc_id"].to_numpy()
        is_duplicate = index.first_owners(doc_ids, window) < np.repeat(
            doc_ids, index.lengths + 1
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = index.ends.searchsorted(starts)
        runs = (
            shard["start"].to_numpy()[rows] + starts - index.starts[rows]
        ) << COUNT_BITS | ends - starts
        yield shard.select(list(IDENTITY_COLUMNS)).take(rows).append_column(
            "run", pa.array(runs)
        )


def _find_repeated_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Return each document's sorted runs of duplicate windows as ``marks``."""
    shards = fragments.repartition("anchor").sortWithinPartitions("anchor")
    duplicate_runs = shards.mapInArrow(
        partial(_match_fragments, window=window), "doc_id long, version int, run long"
    )
    return duplicate_runs.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set("run")).alias("marks")
    )


def _marks_to_spans(marks: pa.Array | None, window: int) -> np.ndarray:
    """Merge the marked windows into maximal byte spans, returned as (start, end) rows."""
    if marks is None:
        return np.empty((0, 2), dtype=np.int64)
    starts, windows = np.divmod(marks.to_numpy(), 2**COUNT_BITS)
    ends = np.maximum.accumulate(starts + windows + (window - 1))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.column_stack([starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]])


def _remove_marked_spans(duplicates: Column, window: int) -> Column:
    @F.arrow_udf(
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    )
    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        spans = [_marks_to_spans(doc_marks.values, window) for doc_marks in marks]
        kept_bytes = []
        for data, doc_spans in zip(iter_utf8_bytes(texts), spans):
            bounds = [0, *doc_spans.ravel().tolist(), len(data)]
            kept_bytes.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        flat_spans = pa.StructArray.from_arrays(
            list(np.concatenate(spans).T.copy()), ["start", "end"]
        )
        columns = [
            pa.array(kept_bytes, pa.binary()),
            to_lists(flat_spans, [len(doc_spans) for doc_spans in spans]),
        ]
        return pa.StructArray.from_arrays(columns, ["kept_bytes", "removed_spans"])

    return remove_spans(text(), duplicates.marks)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a lower id.

    Adds ``removed_spans``, the maximal removed spans as end-exclusive UTF-8 offsets, and
    ``kept_bytes``, the concatenated remainder. The latter is binary because a span boundary may split a
    character. Matches are computed on the original input, may overlap and never cross documents.

    Every row is returned, and texts are never truncated. Null text is treated as empty. Duplicates
    within a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching: they are left intact and do not affect other rows. Empty input produces empty output.
    """
    if min_bytes < 16:
        raise ValueError("matches must be at least 16 bytes long")
    eligible_docs = docs.select(*identity_columns(), text()).filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= min_bytes)
    )
    with ScratchDir(docs.sparkSession, "repeated-substrings") as scratch:
        fragments = _salt_hot_anchors(
            _candidate_fragments(eligible_docs, min_bytes, scratch), min_bytes, scratch
        )
        duplicates = keep(
            _find_repeated_windows(fragments, min_bytes), "repeated-windows"
        )
    return enrich_documents(
        docs, duplicates, partial(_remove_marked_spans, window=min_bytes)
    )
