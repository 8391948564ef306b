"""Split groups of unit vectors into overlapping shards of bounded size using recursive clustering.

Each vector is assigned to its two nearest clusters. Oversized clusters are split again without
overlap, so a vector belongs to two shards however large its group is, and even a dense cluster of
near-duplicates produces shards that each fit in a single task.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import from_matrix, mix64, odd_multipliers, to_matrix
from wardline.llm.scratch import ScratchDir
from wardline.llm.tiles import apply_per_tile, tiled
from wardline.llm.vectors import normalize_rows

OVERLAP = 2
MIN_CLUSTERS = 8
MAX_CLUSTERS = 256
SAMPLE_PER_CLUSTER = 32
ASSIGNMENT_BATCH_SIZE = 4_096
COLUMNS = ("group", "node", "copies", "vector")


def _fit_spherical_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means on the mean-centred sample, so dense groups split as evenly as dispersed ones."""
    centred = sample - sample.mean(axis=0)
    centroids = normalize_rows(np.resize(centred, (num_clusters, centred.shape[1])))
    for _ in range(5):
        sums = centroids * 1e-12
        np.add.at(sums, (centred @ centroids.T).argmax(axis=1), centred)
        centroids = normalize_rows(sums)
    return centroids


def _fit_clusters(sample: pa.Table) -> pa.Table:
    vectors = normalize_rows(to_matrix(sample.sort_by("draw")["vector"]))
    num_clusters = sample["clusters"][0].as_py()
    centroids = _fit_spherical_kmeans(vectors, num_clusters)
    group_ids = np.full(num_clusters, sample["group"][0].as_py())
    cluster_ids = mix64(group_ids.view(np.uint64) + odd_multipliers(num_clusters)).view(
        np.int64
    )
    offsets = centroids @ vectors.mean(axis=0)
    return pa.table(
        {
            "group": group_ids,
            "node": cluster_ids,
            "vector": from_matrix(centroids),
            "offset": offsets,
        }
    )


def _split(
    rows: DataFrame,
    large_groups: DataFrame,
    capacity: int,
    depth: int,
    scratch: ScratchDir,
) -> DataFrame:
    # Jitter breaks ties between parallel vectors. It increases with depth so that every group eventually splits.
    jitter = 10.0 ** (depth - 8)
    overlap, min_clusters = (1, 2) if depth else (OVERLAP, MIN_CLUSTERS)

    def assign_clusters(tile: pa.Table) -> pa.Table:
        clusters = tile.filter(pc.field("is_query"))
        block = tile.filter(~pc.field("is_query")).select(COLUMNS)
        if not block.num_rows:
            return block
        vectors = normalize_rows(to_matrix(block["vector"]))
        cluster_ids = clusters["node"].to_numpy()
        scores = (
            vectors @ to_matrix(clusters["vector"]).T - clusters["offset"].to_numpy()
        )
        scores += jitter * (
            mix64((block["node"].to_numpy()[:, None] + cluster_ids).view(np.uint64))
            / 2**64
        )
        nearest = np.argsort(-scores, axis=1)[:, :overlap]
        replicated = block.drop_columns("group").take(
            np.arange(len(block)).repeat(overlap)
        )
        return replicated.add_column(0, "group", [cluster_ids[nearest.ravel()]])

    target_clusters = F.ceil(F.col("count") * overlap * 2 / capacity)
    large_groups = large_groups.withColumn(
        "clusters",
        F.least(F.greatest(target_clusters, F.lit(min_clusters)), F.lit(MAX_CLUSTERS)),
    )
    members = rows.filter("copies > 0").join(large_groups.hint("shuffle_hash"), "group")
    members = members.withColumn("draw", F.xxhash64("group", "node"))
    is_sampled = F.pmod("draw", "count") < F.col("clusters") * SAMPLE_PER_CLUSTER
    clusters = scratch.table(members.filter(is_sampled)).groupBy("group")
    clusters = clusters.applyInArrow(
        _fit_clusters, "group long, node long, vector array<double>, offset double"
    )
    weighted_sides = (
        side.withColumn("weight", F.lit(1)) for side in (rows, scratch.table(clusters))
    )
    return apply_per_tile(
        tiled(*weighted_sides, ASSIGNMENT_BATCH_SIZE, MAX_CLUSTERS),
        assign_clusters,
        rows.schema,
    )


def assign_overlapping_shards(
    nodes: DataFrame, capacity: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per node and assigned shard, with ``group`` replaced by the shard id.

    Each shard has at most ``capacity`` members. Rows with zero ``copies`` are assigned but do not count as members.
    """
    rows, shards = nodes.select(*COLUMNS), None
    for depth in count():
        large_groups = scratch.table(
            rows.filter("copies > 0")
            .groupBy("group")
            .count()
            .filter(F.col("count") > capacity)
        )
        if large_groups.isEmpty():
            return rows if shards is None else shards.union(rows)
        completed_shards = scratch.table(
            rows.join(large_groups.hint("shuffle_hash"), "group", "left_anti")
        )
        shards = completed_shards if shards is None else shards.union(completed_shards)
        rows = scratch.table(_split(rows, large_groups, capacity, depth, scratch))
