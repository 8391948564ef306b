"""Encode texts to token ids, without truncation, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardline.llm.arrays import slices_by_bytes, to_lists

REMEMBERED_WORDS = 2**19
REMEMBERED_WORD_BYTES = 64
ENCODED_AT_ONCE = 2**16
WORD_BYTES_AT_ONCE = 2**12
DIVIDER = "~"


class Encoder:
    """Reads a tokenizer file on the driver and broadcasts it to the executors.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each Python
    worker then caches the token ids per word, which gives the same result several times faster.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | Path, by_word: bool = False
    ) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._by_word = by_word
        if by_word:
            sample_words = ["It's", "", "two\nlines,", "été", "12"]
            joined_ids, *per_word_ids = _encode(
                Tokenizer.from_str(definition),
                pa.array([" ".join(sample_words), *sample_words]),
            ).to_pylist()
            if joined_ids != list(chain(*per_word_ids)):
                raise ValueError(
                    f"{tokenizer_file} does not encode each word on its own"
                )

    def encode(self, texts: pa.Array) -> Sequence[np.ndarray]:
        """Return the token ids of each text without adding special tokens. Null text is treated as empty."""
        # Arrow's memory pool retains memory freed by earlier tasks, which the tokenizer cannot reuse.
        pa.default_memory_pool().release_unused()
        # A worker's copy of a broadcast value persists between tasks, so it doubles as a per-worker cache.
        cache = self._shared.value
        if "tokenizer" not in cache:
            tokenizer = Tokenizer.from_str(cache["definition"])
            words = pa.array([""])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache.update(
                tokenizer=tokenizer,
                known=(words, _encode(tokenizer, words), np.zeros(1, dtype=np.int64)),
            )
        texts = texts.cast(pa.string()).fill_null("")
        if self._by_word:
            word_lists = pc.split_pattern(texts, " ")
            ids = _encode_words(cache, word_lists.flatten())
            bounds = ids.offsets.take(word_lists.offsets)
        else:
            ids = _encode(cache["tokenizer"], texts)
            bounds = ids.offsets
        flat_ids = ids.values.to_numpy()
        return [flat_ids[start:end] for start, end in pairwise(bounds.to_pylist())]


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, lengths = [np.empty(0, dtype=np.uint32)], []
    for chunk in slices_by_bytes(texts, ENCODED_AT_ONCE):
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(id_lists), dtype=np.uint32))
        lengths += map(len, id_lists)
    return to_lists(np.concatenate(ids), lengths)


def _encode_concatenated(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words as one delimited string to amortize per-call overhead, then split the ids on the delimiter.

    If a word itself produces the delimiter's id, its chunk falls back to encoding each word separately.
    """
    delimiter_ids = tokenizer.encode(DIVIDER, add_special_tokens=False).ids
    encoded_chunks = [_encode(tokenizer, words[:0])]
    for chunk in slices_by_bytes(words, WORD_BYTES_AT_ONCE):
        joined = f" {DIVIDER} ".join(words[chunk].to_numpy(zero_copy_only=False))
        ids = np.array(
            tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
            dtype=np.uint32,
        )
        is_delimiter = np.isin(ids, delimiter_ids)
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1, append=len(ids)) - 1
        is_unambiguous = (
            len(delimiter_ids) == 1 and len(lengths) == chunk.stop - chunk.start
        )
        encoded_chunks.append(
            to_lists(ids[~is_delimiter], lengths)
            if is_unambiguous
            else _encode(tokenizer, words[chunk])
        )
    return pa.concat_arrays(encoded_chunks)


def _encode_words(cache: dict, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word. The most frequent words are cached; the rest are re-encoded as needed."""
    cached_words, ids, counts = cache["known"]
    dict_encoded = words.dictionary_encode()
    # Build the hash table on the input words, which are the smaller side, and probe it with the cached words.
    positions = (
        pc.index_in(cached_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    cache_indices = np.full(len(dict_encoded.dictionary), -1, dtype=np.int32)
    cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    new_words = dict_encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
    cache_indices = cache_indices[dict_encoded.indices.to_numpy()]

    cached_words = pa.concat_arrays([cached_words, new_words])
    ids = pa.concat_arrays([ids, _encode_concatenated(cache["tokenizer"], new_words)])
    counts = np.pad(counts, (0, len(new_words))) + np.bincount(
        cache_indices, minlength=len(cached_words)
    )
    retained = np.flatnonzero(
        pc.binary_length(cached_words).to_numpy() <= REMEMBERED_WORD_BYTES
    )
    if len(retained) > REMEMBERED_WORDS:
        retained = np.sort(
            retained[
                np.argpartition(-counts[retained], REMEMBERED_WORDS)[:REMEMBERED_WORDS]
            ]
        )
    cache["known"] = (cached_words.take(retained), ids.take(retained), counts[retained])
    return ids.take(cache_indices)
