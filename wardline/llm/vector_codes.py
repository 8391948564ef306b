"""Compress vectors to one byte per subvector using product quantisation with exact integer arithmetic.

All subvectors are materialised once as Hilbert-sorted blocks. Each training iteration scans the
blocks once and shuffles only the per-centroid sums. A block with a single candidate centroid
contributes its precomputed sum, skipping distance computation for its points. Every step is
exact, so the codes do not depend on partitioning or block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import from_matrix, coalesce_batches, to_matrix
from wardline.llm.hilbert_blocks import (
    BLOCK_SCHEMA,
    iter_blocks_with_candidates,
    to_blocks,
)
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.vectors import is_finite, vector

# Bytes of vector data per sort batch. Larger batches give tighter bounding boxes but need more task memory.
SORT_BATCH_BYTES = 2**25


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation settings.

    Components are multiplied by ``scale`` and floored. Vectors are split into ``parts`` subspaces,
    each with a codebook of ``entries`` centroids trained for ``rounds`` k-means iterations.
    """

    scale: int = 256
    parts: int = 16
    entries: int = 64
    rounds: int = 2

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "there must be at least one part, and 1 to 256 entries for each"
            )

    def levels(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise vectors to an integer array indexed by (subspace, vector, component)."""
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % self.parts)))
        limit = (math.isqrt(2**63 // padded.shape[1]) // 2 - 1) / self.scale
        quantized = np.floor(padded.clip(-limit, limit) * self.scale).astype(np.int64)
        return quantized.reshape(len(vectors), self.parts, -1).transpose(1, 0, 2)


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded ``rows`` and their integer ``codebooks``, indexed by (subspace, centroid, component)."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int
    dimensions: int

    def decoded(self, code: Column | str = "code") -> Column:
        """Reconstruct the approximate vector from its code."""
        centroids = self.codebooks / self.scale
        dimensions = self.dimensions

        @F.arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            indexes = np.frombuffer(
                b"".join(codes.to_pylist()), dtype=np.uint8
            ).reshape(len(codes), -1)
            return from_matrix(
                centroids[np.arange(len(centroids)), indexes].reshape(len(codes), -1)[
                    :, :dimensions
                ]
            )

        return decode(code)


def _build_blocks(
    batches: Iterable[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, SORT_BATCH_BYTES):
        for subspace, points in enumerate(quantizer.levels(to_matrix(batch["vector"]))):
            yield to_blocks(subspace, batch["row"].to_numpy(), points)


def _compute_cluster_sums(
    batches: Iterable[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's component sums followed by its point count, as the nonzero cells of a flat array."""
    num_subspaces, num_centroids, subvector_dim = codebooks.shape
    for batch in batches:
        cluster_stats = np.zeros(
            (num_subspaces, num_centroids, subvector_dim + 1), dtype=np.int64
        )
        for block in iter_blocks_with_candidates(batch, codebooks):
            if len(block.shortlist) == 1:
                cluster_stats[block.part, block.shortlist[0]] += np.append(
                    block.total, len(block.rows)
                )
            else:
                labels, _ = block.nearest(codebooks)
                np.add.at(cluster_stats[block.part, :, :-1], labels, block.points)
                cluster_stats[block.part, :, -1] += np.bincount(
                    labels, minlength=num_centroids
                )
        indexes = np.flatnonzero(cluster_stats)
        yield pa.record_batch(
            {"cell": indexes, "tally": cluster_stats.ravel()[indexes]}
        )


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the new codebooks. The driver collects one value per codebook cell."""
    partial_sums = blocks.mapInArrow(
        partial(_compute_cluster_sums, codebooks=codebooks), "cell long, tally long"
    )
    cluster_stats = np.zeros(
        (*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=object
    )
    for index, total in (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("tally").cast("decimal(38, 0)")))
        .collect()
    ):
        cluster_stats.flat[index] = int(total)
    sums = cluster_stats[..., :-1]
    counts = cluster_stats[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _assign_codes(
    batches: Iterable[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        assignments = [
            (
                block.rows,
                np.full(len(block.rows), block.part),
                *block.nearest(codebooks),
            )
            for block in iter_blocks_with_candidates(batch, codebooks)
        ]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*assignments))),
            ["row", "part", "entry", "error"],
        )


def _codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Compute the code and quantisation error for each ``row``.

    A row's subvectors are stored close together, so most are combined map-side before the shuffle.
    """
    parts = blocks.mapInArrow(
        partial(_assign_codes, codebooks=codebooks),
        "row long, part int, entry long, error long",
    )
    centroid_ids = [
        F.max(F.when(F.col("part") == subspace, F.col("entry")))
        for subspace in range(len(codebooks))
    ]
    code = F.unhex(
        F.concat(*[F.lpad(F.hex(centroid_id), 2, "0") for centroid_id in centroid_ids])
    )
    return parts.groupBy("row").agg(
        F.struct(code.alias("code"), F.sum("error").alias("error")).alias("coded")
    )


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer()
) -> CompressedVectors:
    """Replace each row's ``embedding`` with a binary ``code`` and its squared ``error`` in scaled units.

    Codebooks are initialised from the vectors with the lowest ids. Each iteration assigns every
    subvector to its nearest centroid, breaking ties by lowest index, and updates the centroid of each
    non-empty cluster to the floor of its mean. A final assignment pass produces the codes.

    A row is dropped if its vector is null or empty, has a null or non-finite component, or differs from
    the most common length. Vectors are zero-padded to a multiple of ``quantizer.parts``, and components are
    clipped so the error cannot overflow 64 bits (at about 741,000 for 64 dimensions at the default scale).
    Null ids sort last, ties on id are ordered by vector, and duplicate rows each count. With fewer rows than
    ``quantizer.entries``, each codebook has one centroid per row, so empty input gives empty codebooks.
    """
    vector_col = F.col("vector")
    with ScratchDir(vectors.sparkSession, "vector-codes") as scratch:
        rows = vectors.select(
            F.struct("*").dropFields("embedding").alias("given"), "vec_id", vector()
        )
        rows = rows.filter(is_finite(vector_col) & (F.size(vector_col) > 0))
        # Materialise so that the generated row ids are stable across reads.
        rows = scratch.table(rows.withColumn("row", F.monotonically_increasing_id()))
        dimensions = (
            rows.agg(F.mode(F.size(vector_col), deterministic=True)).first()[0] or 0
        )
        rows = rows.filter(F.size(vector_col) == dimensions)

        blocks = rows.select("row", vector_col).mapInArrow(
            partial(_build_blocks, quantizer=quantizer), BLOCK_SCHEMA
        )
        blocks = scratch.table(blocks)
        codebooks = np.empty((quantizer.parts, 0, 0), dtype=np.int64)
        if dimensions:
            seeds = (
                rows.orderBy(F.asc_nulls_last("vec_id"), vector_col)
                .select(vector_col)
                .take(quantizer.entries)
            )
            codebooks = quantizer.levels(np.array([seed.vector for seed in seeds]))
            for _ in range(quantizer.rounds):
                codebooks = _update_codebooks(blocks, codebooks)

        encoded = (
            rows.select("row", "given")
            .join(_codes(blocks, codebooks), "row")
            .select("given", "coded")
        )
        encoded = keep(encoded, "vector-codes")
    record = (
        F.col("given")
        .withField("code", F.col("coded.code"))
        .withField("error", F.col("coded.error"))
    )
    return CompressedVectors(
        encoded.select(record.alias("given")).select("given.*"),
        codebooks,
        quantizer.scale,
        dimensions,
    )
