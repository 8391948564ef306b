"""Find recurring passages in a corpus and distribute each to the shards that repeat it.

Documents are sorted and mapped into a global *address* space, with one address per word, which is
range-partitioned into *shards*. A *window* is a word n-gram of fixed width. Each shard emits one
fingerprint per distinct window, so a window costs one entry per shard regardless of its frequency.
Fingerprints are shuffled into hash buckets to identify recurring windows and their first occurrences.
Recurring windows that always co-occur within a shard are merged into one *passage*, whose words
are then extracted from that first occurrence.

Fingerprints are 64-bit, and buckets are assigned by a second, independent hash. Because buckets have
a fixed size, a window's collision probability stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    iter_utf8_bytes,
    coalesce_batches,
    group_bounds,
    mix64,
    odd_multipliers,
    concat_ranges,
    run_bounds,
    to_lists,
    rebatch_by_group,
)
from wardline.llm.rows import identity_columns, text
from wardline.llm.scratch import ScratchDir

# A document reserves one address per byte, so these two spans also measure text size in bytes.
SHARD_SPAN = 2**21
BUCKET_SPAN = 2**22
PARTITION_SPAN = 2**40
CHUNK_WINDOWS = 256
LONGEST_SPELT_WORD = 64
MATCHED_BYTES = 2**23

# Each value in ``places`` packs a window's offset within its run of documents with these two low flag bits.
REPEATED, GLUED, FLAG_BITS = 1, 2, 2


def spelt_words(data: bytes) -> list[bytes]:
    """Split text into words, replacing very long ones with a tab and their SHA-256 to bound passage size."""
    words = data.split()
    if max(map(len, words), default=0) <= LONGEST_SPELT_WORD:
        return words
    return [
        (
            word
            if len(word) <= LONGEST_SPELT_WORD
            else b"\t" + hashlib.sha256(word).hexdigest().encode()
        )
        for word in words
    ]


def _assign_addresses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_address = TaskContext.get().partitionId() * PARTITION_SPAN
    for batch in batches:
        chunk_counts = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            // CHUNK_WINDOWS
            + 1
        )
        addresses = (
            next_address + (np.cumsum(chunk_counts) - chunk_counts) * CHUNK_WINDOWS
        )
        next_address += chunk_counts.sum() * CHUNK_WINDOWS
        shards = pa.array(addresses // SHARD_SPAN)
        yield batch.append_column("address", pa.array(addresses)).append_column(
            "shard", shards
        )


def assign_addresses_and_shards(docs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each row's identity columns and text, with the ``address`` of its first word and its ``shard``."""
    sort_keys = [F.asc_nulls_last("doc_id"), "version"]
    # Break ties by input partition id so that large numbers of identical rows do not cause skew.
    keyed_df = docs.select(
        *identity_columns(), text(), F.spark_partition_id().alias("tie")
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys, "tie")
        .drop("tie")
        .sortWithinPartitions(*sort_keys)
    )
    schema = "doc_id long, version int, text string, address long, shard long"
    return scratch.table(
        sorted_df.mapInArrow(_assign_addresses, schema), compression="zstd"
    )


def _distinct_windows(
    run: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the fingerprint, bucket hash and packed first offset of each distinct window in a run of documents.

    A window is flagged ``GLUED`` if it and the preceding window only occur together within the run.
    """
    doc_hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64)
        for data in iter_utf8_bytes(run["text"])
    ]
    sizes = np.array(list(map(len, doc_hashes)))
    word_hashes = np.concatenate(doc_hashes)
    addresses = run["address"].to_numpy()
    window_counts = (sizes - width + 1).clip(0)
    if not window_counts.any():
        return None
    starts = concat_ranges(np.cumsum(sizes) - sizes, window_counts)
    offsets = concat_ranges(addresses - addresses[0], window_counts)
    keys, bucket_hashes = (
        np.correlate(word_hashes, factors)[starts]
        for factors in np.split(odd_multipliers(2 * width), 2)
    )

    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.diff(bounds)
    first_idx = np.minimum.reduceat(order, bounds[:-1])
    window_ids = np.empty_like(order)
    window_ids[order] = np.repeat(np.arange(len(counts)), counts)
    prev_ids = np.where(np.diff(offsets, prepend=-2) == 1, np.roll(window_ids, 1), -1)[
        order
    ]
    min_prev = np.minimum.reduceat(prev_ids, bounds[:-1])
    max_prev = np.maximum.reduceat(prev_ids, bounds[:-1])
    is_mergeable = (
        (min_prev == max_prev) & (min_prev >= 0) & (counts[min_prev] == counts)
    )
    packed_offsets = (
        offsets[first_idx] << FLAG_BITS | GLUED * is_mergeable | REPEATED * (counts > 1)
    )
    return (
        keys[first_idx].view(np.int64),
        mix64(bucket_hashes[first_idx]),
        packed_offsets.astype(np.int32),
    )


def _emit_window_fingerprints(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of documents and ``wanted`` bucket; ``origin`` is the run's first address."""
    for run in rebatch_by_group(batches, ["shard"], 1):
        if windows := _distinct_windows(run, width):
            keys, bucket_hashes, packed_offsets = windows
            bucket_ids = (bucket_hashes % buckets).view(np.int64)
            selected = np.flatnonzero(
                (bucket_ids >= wanted.start) & (bucket_ids < wanted.stop)
            )
            selected = selected[np.argsort(bucket_ids[selected])]
            bounds = run_bounds(bucket_ids[selected])
            sizes = np.diff(bounds)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[selected[bounds[:-1]]],
                    "origin": np.full(len(sizes), run["address"][0].as_py()),
                    "keys": to_lists(keys[selected], sizes),
                    "places": to_lists(packed_offsets[selected], sizes),
                }
            )


class _FirstAddresses:
    """Track the minimum address seen so far for each fingerprint in one bucket."""

    def __init__(self) -> None:
        self._keys = self._firsts = np.empty(0, dtype=np.int64)

    def add(self, keys: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        """Record a batch of windows and return the minimum address seen for each."""
        num_existing = len(self._keys)
        keys = np.append(self._keys, keys)
        addresses = np.append(self._firsts, addresses)
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        self._keys, self._firsts = keys[order[bounds[:-1]]], np.minimum.reduceat(
            addresses[order], bounds[:-1]
        )
        addresses[order] = np.repeat(self._firsts, np.diff(bounds))
        return addresses[num_existing:]


def _filter_recurring_windows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter rows sorted by bucket and origin to recurring windows, adding each window's first address.

    Buckets are streamed, so a window that occurs in every shard uses no more memory than any other.
    """
    current_bucket, seen = None, _FirstAddresses()
    for batch in coalesce_batches(batches, MATCHED_BYTES):
        for start, end in pairwise(group_bounds(batch, ["bucket"]).tolist()):
            bucket_rows = batch[start:end]
            if bucket_rows["bucket"][0] != current_bucket:
                current_bucket = bucket_rows["bucket"][0]
                seen = _FirstAddresses()
            row_idx = np.repeat(
                np.arange(len(bucket_rows)), pc.list_value_length(bucket_rows["places"])
            )
            packed_offsets = bucket_rows["places"].flatten().to_numpy()
            addresses = bucket_rows["origin"].to_numpy()[row_idx] + (
                packed_offsets >> FLAG_BITS
            )
            first_addresses = seen.add(
                bucket_rows["keys"].flatten().to_numpy(), addresses
            )
            is_repeat = (first_addresses < addresses) | (packed_offsets & REPEATED > 0)
            sizes = np.bincount(row_idx[is_repeat], minlength=len(bucket_rows))
            columns = {
                "places": to_lists(packed_offsets[is_repeat], sizes),
                "firsts": to_lists(first_addresses[is_repeat], sizes),
            }
            yield pa.record_batch({"origin": bucket_rows["origin"], **columns}).filter(
                sizes > 0
            )


def _merge_windows(recurring: pa.Table) -> pa.Table:
    """Merge one run's recurring windows into passages, each with a ``first`` address and a count of ``windows``."""
    packed_offsets, first_addresses = (
        pc.list_flatten(recurring[name]).to_numpy() for name in ("places", "firsts")
    )
    order = np.argsort(packed_offsets)
    packed_offsets = packed_offsets[order]
    first_addresses = first_addresses[order]
    is_adjacent = (np.diff(packed_offsets >> FLAG_BITS, prepend=-2) == 1) & (
        np.diff(first_addresses, prepend=-2) == 1
    )
    starts = np.flatnonzero(
        ~is_adjacent
        | (packed_offsets & GLUED == 0)
        | (first_addresses % CHUNK_WINDOWS == 0)
    )
    shard = np.full(len(starts), recurring["origin"][0].as_py() // SHARD_SPAN)
    return pa.table(
        {
            "shard": shard,
            "first": first_addresses[starts],
            "windows": np.diff(starts, append=len(first_addresses)),
        }
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping chunks so that a passage lookup moves only a small part of a long document."""
    for run in rebatch_by_group(batches, ["shard"], 1):
        chunks = {
            address + start: b" ".join(words[start : start + CHUNK_WINDOWS + width - 1])
            for address, words in zip(
                run["address"].to_pylist(),
                map(spelt_words, iter_utf8_bytes(run["text"])),
            )
            for start in range(0, len(words) - width + 1, CHUNK_WINDOWS)
        }
        columns = [
            pa.array(list(chunks), pa.int64()),
            pa.array(list(chunks.values()), pa.binary()),
        ]
        yield pa.record_batch(columns, ["chunk", "spelling"])


def find_recurring_passages(
    sharded_docs: DataFrame, width: int, num_passes: int, scratch: ScratchDir
) -> DataFrame:
    """Return every repeated ``phrase`` per ``shard``, with its length in ``words`` and its ``first`` address.

    Every repeated window in a shard is covered by a full occurrence of one of its phrases. Buckets are
    processed in ``num_passes`` passes over the text, which reduces the largest shuffle by that factor.
    """
    texts = sharded_docs.select("shard", "address", "text")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets_per_pass = corpus_bytes // (BUCKET_SPAN * num_passes) + 1
    num_partitions = min(
        buckets_per_pass,
        int(sharded_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def run_pass(pass_idx: int) -> DataFrame:
        wanted = range(pass_idx * buckets_per_pass, (pass_idx + 1) * buckets_per_pass)
        emit_fingerprints = partial(
            _emit_window_fingerprints,
            width=width,
            buckets=num_passes * buckets_per_pass,
            wanted=wanted,
        )
        fingerprints = texts.mapInArrow(
            emit_fingerprints,
            "bucket long, origin long, keys array<long>, places array<int>",
        )
        fingerprints = fingerprints.repartitionById(
            num_partitions, F.col("bucket").cast("int")
        ).sortWithinPartitions("bucket", "origin")
        recurring = fingerprints.mapInArrow(
            _filter_recurring_windows,
            "origin long, places array<int>, firsts array<long>",
        )
        return scratch.table(recurring, compression="zstd")

    runs = reduce(DataFrame.union, map(run_pass, range(num_passes))).groupBy("origin")
    passages = scratch.table(
        runs.applyInArrow(_merge_windows, "shard long, first long, windows long")
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, width=width), "chunk long, spelling binary"
    )
    passages = passages.selectExpr(
        "shard",
        "first",
        f"int(windows + {width - 1}) AS words",
        f"int(first % {CHUNK_WINDOWS}) AS skipped",
        "first - skipped AS chunk",
    )
    phrase = F.expr(
        "binary(substring_index(substring_index(string(spelling), ' ', skipped + words), ' ', -words))"
    )
    phrases = passages.join(chunks.hint("merge"), "chunk").select(
        "shard", "first", "words", phrase.alias("phrase")
    )
    return scratch.table(phrases, compression="zstd")
