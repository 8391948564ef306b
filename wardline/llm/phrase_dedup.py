"""Deduplicate repeated word sequences by matching documents against recurring phrases with Aho-Corasick.

The phrase dictionary grows with the corpus, so it is sharded along with the documents: each shard's
automaton holds the phrases that recur in that shard, using the text of their first occurrences.
Each document is therefore scanned by one small automaton, and a word is removed only when it is part
of an exact match with an earlier passage.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    iter_utf8_bytes,
    concat_ranges,
    slices_by_bytes,
    to_lists,
)
from wardline.llm.recurring_passages import (
    assign_addresses_and_shards,
    find_recurring_passages,
    spelt_words,
)
from wardline.llm.rows import IDENTITY_COLUMNS, enrich_documents, text
from wardline.llm.scratch import ScratchDir, keep

# An automaton uses about 80 bytes of memory per byte of phrase text. Shards over this limit use several automata.
AUTOMATON_BYTES = 2**20
SPANS = "array<struct<start: long, end: long>>"

_WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")


def occurrences(phrases: pa.ChunkedArray, stream: str) -> tuple[np.ndarray, np.ndarray]:
    """Find all whole-word phrase matches, returning their trailing-space offsets and phrase indices."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_idx, phrase in enumerate(iter_utf8_bytes(phrases)):
        automaton.add_word(f" {phrase.decode('latin-1')} ", phrase_idx)
    automaton.make_automaton()
    matches = np.fromiter(automaton.iter(stream), dtype=(np.int64, 2))
    return matches[:, 0], matches[:, 1]


def _scan_shard(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """Return each document's word spans that match a phrase, excluding the phrase's first occurrence.

    Documents are concatenated into one stream, with one *slot* per word and one per document end.
    """
    normalised_texts = [
        b" ".join([b"", *spelt_words(data), b""])
        for data in iter_utf8_bytes(docs["text"])
    ]
    slot_counts = np.array(
        [doc_text.count(b" ") for doc_text in normalised_texts], dtype=np.int64
    )
    stream = b"\n".join(normalised_texts)
    space_offsets = np.flatnonzero(np.frombuffer(stream, dtype=np.uint8) == ord(" "))
    addresses = concat_ranges(docs["address"].to_numpy(), slot_counts)

    coverage_deltas = np.zeros(len(space_offsets), dtype=np.int64)
    for row_slice in slices_by_bytes(phrases["phrase"], AUTOMATON_BYTES):
        phrase_batch = phrases[row_slice]
        end_offsets, phrase_idx = occurrences(
            phrase_batch["phrase"], stream.decode("latin-1")
        )
        ends = space_offsets.searchsorted(end_offsets)
        starts = ends - phrase_batch["words"].to_numpy()[phrase_idx]
        is_repeat = addresses[starts] > phrase_batch["first"].to_numpy()[phrase_idx]
        np.add.at(coverage_deltas, starts[is_repeat], 1)
        np.add.at(coverage_deltas, ends[is_repeat], -1)

    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    first_slots = np.cumsum(slot_counts) - slot_counts
    doc_idx = first_slots.searchsorted(starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - first_slots[doc_idx], ends - first_slots[doc_idx]], ["start", "end"]
    )
    doc_keys = docs.select([*IDENTITY_COLUMNS, "address"])
    return doc_keys.append_column(
        "spans", [to_lists(spans, np.bincount(doc_idx, minlength=len(slot_counts)))]
    )


def _remove_spans(found: Column) -> Column:
    @F.arrow_udf("binary")
    def remove_words_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def remove_words(data: bytes, spans: list[dict[str, int]]) -> bytes:
            words = _WORD_AND_SPACE.findall(data)
            retained_ranges = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), len(words)],
            )
            return b"".join(
                b"".join(words[start:end]) for start, end in retained_ranges
            )

        pairs = zip(iter_utf8_bytes(texts), span_lists.to_pylist())
        return pa.array(
            [spans and remove_words(data, spans) for data, spans in pairs], pa.binary()
        )

    # Avoid sending text to the Python worker when there are no spans to remove.
    deduplicated_text = remove_words_udf(
        F.when(found.isNotNull(), text()), found.spans
    ).cast("string")
    return F.struct(
        F.coalesce(deduplicated_text, text()).alias("text"),
        F.coalesce(found.spans, F.array().cast(SPANS)).alias("removed_words"),
    )


def remove_repeated_phrases(
    docs: DataFrame, window_words: int = 20, num_passes: int = 2
) -> DataFrame:
    """Remove from ``text`` every run of ``window_words`` consecutive words that also starts earlier in the corpus.

    Earlier means a lower id, or a lower offset in the same document, and is evaluated on the input. Words are
    split on ASCII whitespace and compared verbatim; each is removed along with its trailing whitespace.
    ``removed_words`` lists the removed spans as 0-based word offsets with an exclusive ``end``. Increasing
    ``num_passes`` lowers peak shuffle space at the cost of rehashing the text; it does not change the result.

    Every row is returned, so empty input stays empty. Null, empty and short texts are unchanged, and
    long texts are searched in full. Null ids sort last. Rows with the same id and text are one document and
    get the same result; different texts with the same id are separate documents, ordered by hash.
    """
    if window_words < 1 or num_passes < 1:
        raise ValueError(
            "a window needs at least one word, and the search at least one sweep"
        )
    with ScratchDir(docs.sparkSession, "repeated-phrases") as scratch:
        sharded_docs = assign_addresses_and_shards(docs, scratch)
        phrases = find_recurring_passages(
            sharded_docs, window_words, num_passes, scratch
        )
        shards = sharded_docs.groupBy("shard").cogroup(phrases.groupBy("shard"))
        duplicate_spans = shards.applyInArrow(
            _scan_shard, f"doc_id long, version int, address long, spans {SPANS}"
        )
        duplicate_spans = duplicate_spans.groupBy(*IDENTITY_COLUMNS).agg(
            F.min_by("spans", "address").alias("spans")
        )
        duplicate_spans = keep(
            duplicate_spans.filter(F.size("spans") > 0), "repeated-words"
        )
    return enrich_documents(docs, duplicate_spans, _remove_spans)
