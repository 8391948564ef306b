"""Detect near-duplicate documents using b-bit MinHash (Li and König, 2010).

Documents with identical shingle sets collapse into one node, and LSH banding assigns nodes to buckets.
Within each bucket, signatures holding only the low bits of each MinHash value are compared by popcount.
This groups likely duplicates into candidate clusters while shuffling only a few 64-bit words per document.
Texts are then fetched once per cluster member, and links are verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    iter_utf8_bytes,
    from_matrix,
    mix64,
    odd_multipliers,
    concat_ranges,
    to_lists,
    to_matrix,
)
from wardline.llm.group_links import Matcher, find_spanning_links
from wardline.llm.prefix_filter import PrefixFilter
from wardline.llm.rows import (
    IDENTITY_COLUMNS,
    enrich_documents,
    first_by_identity,
    identity_columns,
    text,
    unique_column_name,
)
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.union_find import union_find, with_root

SHINGLES_AT_ONCE = 1_024
SIGNATURES_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19
MIN_SHINGLE_WEIGHT = SHINGLES_PER_BLOCK // SIGNATURES_PER_BLOCK
ESTIMATE_DEVIATIONS = 5
TESTS_PER_TILE_ROW = 256


@dataclass(frozen=True)
class MinHash:
    """Parameters and operations for b-bit MinHash LSH.

    The default bands have a false negative rate of 1 in 17,000 at a similarity of 0.8, and 1 in 4 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("a signature keeps 1, 2, 4 or 8 bits of each minimum")

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _factors(self) -> np.ndarray:
        return odd_multipliers(max(self.size, self.shingle_words))

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), dtype=np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            np.correlate(
                word_hashes, self._factors[: min(self.shingle_words, len(word_hashes))]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        multipliers = self._factors[: self.size].astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.size, 2**32 - 1, dtype=np.uint32)
        for start in range(0, len(values), SHINGLES_AT_ONCE):
            np.minimum(
                min_hashes,
                (values[start : start + SHINGLES_AT_ONCE, None] * multipliers).min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        weighted = (min_hashes * self._factors[: self.size]).reshape(
            len(min_hashes), self.bands, self.band_rows
        )
        return mix64(weighted.sum(axis=2)).view(np.int64)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of MinHash values into 64-bit words, ordered by bit plane."""
        low_bytes = np.pad(min_hashes.astype(np.uint8), ((0, 0), (0, -self.size % 64)))
        return np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        ).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions in the low bits."""
        bit_planes = (
            (others ^ signature).view(np.uint64).reshape(len(others), self.bits, -1)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / (self.size * (1 - 0.5**self.bits))

    @cached_property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair is pruned as very unlikely to meet the threshold."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_error = math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.size)
        return (
            self.threshold
            - (ESTIMATE_DEVIATIONS * std_error + 2 / self.size) / no_collision_prob
        )

    def likely_links(self, tile: pa.RecordBatch) -> Matcher:
        signatures = to_matrix(tile["signature"])
        return (
            lambda row, candidates: self.estimate(
                signatures[row], signatures[candidates]
            )
            >= self.least_estimate
        )

    def confirmed_links(self, tile: pa.RecordBatch) -> Matcher:
        match_signatures = self.likely_links(tile)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        shingle_sets = [self.shingles(data) for data in iter_utf8_bytes(tile["text"])]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            matches = match_signatures(row, candidates)
            if (candidates := candidates[matches]).size:
                in_query = np.zeros(len(vocabulary), dtype=bool)
                in_query[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = True
                lengths = sizes[candidates]
                is_shared = in_query[
                    shingle_ids[concat_ranges(offsets[candidates], lengths)]
                ]
                overlap = np.add.reduceat(
                    is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
                )
                matches[matches] = (
                    overlap * threshold.denominator
                    >= (sizes[row] + lengths - overlap) * threshold.numerator
                )
            return matches

        return verify_candidates


def _compute_sketch(minhash: MinHash) -> Column:
    @F.arrow_udf(
        "n_shingles long, digest binary, buckets array<long>, signature array<long>"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = []
        digests = []
        min_hashes = np.empty((len(texts), minhash.size), dtype=np.uint32)
        for row, shingles in enumerate(map(minhash.shingles, iter_utf8_bytes(texts))):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            min_hashes[row] = minhash.minima(shingles)
        columns = [
            sizes,
            digests,
            from_matrix(minhash.band_keys(min_hashes)),
            from_matrix(minhash.pack(min_hashes)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "buckets", "signature"]
        )

    return sketch(text())


def _with_texts(shingle_sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each shingle set to the ``text`` of its first document."""
    texts = docs.select(*identity_columns(), text()).join(
        shingle_sets.withColumnsRenamed(
            {"doc_id": "member_id", "version": "member_version"}
        ).hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("member_id"))
        & (F.col("version") == F.col("member_version")),
    )
    return texts.dropDuplicates(["node"])


def _build_prefix_filter(
    get_texts: Callable[[DataFrame], DataFrame], minhash: MinHash
) -> PrefixFilter:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [minhash.shingles(data) for data in iter_utf8_bytes(texts)]
        return to_lists(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )

    return PrefixFilter(
        lambda nodes: get_texts(nodes).withColumn("shingles", compute_shingles("text")),
        minhash.threshold,
        TESTS_PER_TILE_ROW,
    )


def _find_component_roots(
    shingle_sets: DataFrame, docs: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Find the connected component roots of the distinct shingle sets, using verified links."""
    buckets = shingle_sets.select(
        F.explode("buckets").alias("group"), "node", F.lit(1).alias("weight")
    )
    shingle_sets, signatures = shingle_sets.drop(
        "buckets", "digest"
    ), shingle_sets.select("node", "signature")
    prefix_filter = _build_prefix_filter(
        lambda nodes: _with_texts(shingle_sets.join(nodes, "node"), docs), minhash
    )
    candidate_links = find_spanning_links(
        buckets,
        signatures,
        minhash.likely_links,
        SIGNATURES_PER_BLOCK,
        prefix_filter,
        scratch,
    )
    clusters = union_find(candidate_links, scratch)
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )

    members = _with_texts(
        shingle_sets.join(clusters.hint("shuffle_hash"), "node"), docs
    )
    weight = F.greatest("n_shingles", F.lit(MIN_SHINGLE_WEIGHT)).alias("weight")
    members = scratch.table(
        members.select("group", "node", weight, "signature", "text")
    )
    payloads = members.select("node", "signature", "text")
    prefix_filter = _build_prefix_filter(
        lambda nodes: payloads.join(nodes, "node"), minhash
    )
    verified_links = find_spanning_links(
        members,
        payloads,
        minhash.confirmed_links,
        SHINGLES_PER_BLOCK,
        prefix_filter,
        scratch,
    )
    return union_find(verified_links, scratch)


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is
    treated as a single shingle, and long texts are not truncated. Documents are linked if the Jaccard
    similarity of their shingle sets meets the threshold. ``component_id`` is the lowest id in the
    connected component, and ``kept`` flags that document. ``version`` is a hash of the text.

    Null or blank texts have no shingles and no links. Null ids sort last, so ``component_id`` is null only
    if every id in the component is null. Duplicate rows get the same result. Different texts with the same id
    are separate documents; if they are linked, the one with the lower hash is kept. Empty input gives empty output.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.table(
            docs.select(
                *identity_columns(), _compute_sketch(minhash).alias("s")
            ).select(*IDENTITY_COLUMNS, "s.*")
        )
        shingle_sets = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
        shingle_sets = shingle_sets.agg(
            first_by_identity("n_shingles", "buckets", "signature").alias("first")
        )
        shingle_sets = scratch.table(
            shingle_sets.select(
                "digest", "first.*", F.monotonically_increasing_id().alias("node")
            )
        )

        roots = _find_component_roots(shingle_sets, docs, minhash, scratch)
        sets_with_roots = scratch.table(
            with_root(
                shingle_sets.select("digest", "node", *IDENTITY_COLUMNS),
                roots,
                "node",
                "root",
            )
        )
        canonical_docs = scratch.table(
            sets_with_roots.groupBy("root").agg(
                first_by_identity().dropFields("no_id").alias("first")
            )
        )
        canonical_docs = sets_with_roots.join(
            canonical_docs.hint("shuffle_hash"), "root"
        ).select("digest", "first")

        doc_key = F.struct(*IDENTITY_COLUMNS)
        canonical_key = F.coalesce("first", doc_key)
        components = sketches.join(
            canonical_docs.hint("shuffle_hash"), "digest", "left"
        ).select(
            *IDENTITY_COLUMNS,
            "n_shingles",
            canonical_key.doc_id.alias("component_id"),
            canonical_key.eqNullSafe(doc_key).alias("kept"),
        )
        return keep(components, "near-duplicate-components")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document that ``near_duplicate_components`` flags as ``kept``, even if its row is duplicated."""
    canonical_keys = (
        near_duplicate_components(docs, minhash)
        .filter("kept")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    marker_col = unique_column_name(docs, "survivor")
    marked_docs = enrich_documents(
        docs, canonical_keys, lambda canonical: F.struct(canonical.alias(marker_col))
    )
    return (
        marked_docs.filter(F.isnotnull(marker_col))
        .dropDuplicates([marker_col])
        .drop(marker_col)
    )
