"""Approximate nearest neighbour search over learned partitions.

Each row is assigned to its most probable partition. Each query probes its most probable partitions
and ranks their rows exactly. The probe threshold depends on the data, so it is tuned: a sample of
queries is answered by brute force, and the highest threshold that meets the target recall is used.
Recall is then audited on a separate, held-out sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.arrays import to_matrix
from wardline.llm.learned_partitions import fit_router
from wardline.llm.partition_index import PartitionIndex, plan_top_partitions
from wardline.llm.rows import bounded_sample
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.tiles import apply_per_tile, tiled
from wardline.llm.vectors import is_usable, nearest, vector

MATCH_SCHEMA = "query_id long, vec_id long, score double, group long"
RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, audited_recall double"
)
VALUES_PER_BLOCK = 2**18


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``sample_rows`` caps each router's training set; ``audit_queries`` caps the tuning and audit sets."""

    k: int = 10
    recall: float = 0.97
    sample_rows: int = 16_384
    graph_neighbours: int = 10
    audit_queries: int = 256

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 < self.recall <= 1:
            raise ValueError("k must be positive, and the recall above 0 and at most 1")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    rows = df.select(F.col("vec_id").cast("long").alias("node"), vector())
    rows = rows.filter(F.isnotnull("node") & is_usable(F.col("vector")))
    return (
        rows.groupBy("node")
        .agg(F.min("vector").alias("vector"))
        .withColumn("weight", F.size("vector"))
    )


def _compute_top_k_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_ids = queries["node"].to_numpy()
    row_ids = rows["node"].to_numpy()
    groups = rows["group"].to_numpy()
    query_idx = np.empty(0, dtype=np.intp)
    row_idx = np.empty(0, dtype=np.intp)
    distances = np.empty(0)
    if len(query_ids) and len(row_ids):
        query_idx, row_idx, distances = nearest(
            to_matrix(queries["vector"]),
            query_ids,
            to_matrix(rows["vector"]),
            row_ids,
            k,
        )
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": distances,
            "group": groups[row_idx],
        }
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` closest matches per query. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rank_in_groups(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours within the groups it was routed to."""

    def rank_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            _compute_top_k_matches(
                tile.filter(pc.field("is_query")), tile.filter(~pc.field("is_query")), k
            )
        )

    tiles = tiled(rows, queries, VALUES_PER_BLOCK, VALUES_PER_BLOCK)
    return _top_k_per_query(apply_per_tile(tiles, rank_tile, MATCH_SCHEMA), k)


def _train_index(
    rows: DataFrame, size: int, config: SearchConfig, scratch: ScratchDir
) -> PartitionIndex:
    sample = bounded_sample(rows, config.sample_rows, "vector")
    sample = sample.select(
        F.col("draw").alias("node"),
        "vector",
        "weight",
        F.lit(0).cast("long").alias("group"),
    )
    sample = scratch.table(sample)
    points = sample.toArrow().sort_by("node")
    knn_graph = (
        _rank_in_groups(sample, sample, config.graph_neighbours)
        .select("query_id", "vec_id")
        .toArrow()
    )
    edges = (
        points["node"]
        .to_numpy()
        .searchsorted([column.to_numpy() for column in knn_graph.columns])
    )
    num_partitions, has_branches = plan_top_partitions(size, len(points))
    index = PartitionIndex(
        fit_router(to_matrix(points["vector"]), edges, num_partitions)
    )
    if has_branches:
        return index.divided(
            rows, math.isqrt(size), config.sample_rows, config.graph_neighbours, scratch
        )
    return index


def _exact_neighbours(indexed: DataFrame, query_sample: DataFrame, k: int) -> DataFrame:
    """Compute exact nearest neighbours for a bounded sample of queries in a single scan."""
    collected_queries = query_sample.select("node", "vector").toArrow()

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_top_k_matches(collected_queries, batch, k) for batch in batches
        )

    return _top_k_per_query(indexed.mapInArrow(search_batches, MATCH_SCHEMA), k)


def _tune_probe_threshold(
    index: PartitionIndex,
    tuning_set: DataFrame,
    ground_truth: DataFrame,
    recall: float,
    scratch: ScratchDir,
) -> float:
    """Return the highest log-probability threshold that meets the target ``recall`` on the tuning queries."""
    all_probes = index.route(tuning_set, scratch, -math.inf).selectExpr(
        "node AS query_id", "group", "odds"
    )
    log_probs = sorted(
        (
            row.odds
            for row in ground_truth.join(all_probes, ["query_id", "group"]).collect()
        ),
        reverse=True,
    )
    return (
        log_probs[math.ceil(recall * len(log_probs)) - 1] - 1e-9
        if log_probs
        else -math.inf
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find approximate top-``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Distances are exact in double precision, ties are broken by the lower id, and self-matches are
    excluded. A query whose probed partitions hold fewer than ``k`` rows falls back to all partitions.
    ``audited_recall`` is the recall measured on the held-out audit queries, or null if there are too
    few queries to hold any out.

    A row or query is dropped if its id is null, if its vector is null, zero or has a null or
    non-finite component, or if its dimension is not the most common among the rows. Duplicate ids
    keep the smallest vector. Empty input returns no rows. Other columns are dropped.
    """
    with ScratchDir(vectors.sparkSession, "nearest-neighbours") as scratch:
        rows = scratch.table(_prepare_vectors(vectors))
        most_common_dim = (
            rows.groupBy("weight").count().orderBy(F.desc("count"), "weight").first()
        )
        if most_common_dim is None:
            return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
        has_expected_dim = F.col("weight") == most_common_dim.weight
        rows, queries = rows.filter(has_expected_dim), scratch.table(
            _prepare_vectors(queries).filter(has_expected_dim)
        )

        index = _train_index(rows, most_common_dim["count"], config, scratch)
        indexed = index.route(rows, scratch)

        # Hold out half of the ids for the audit. If too few queries remain for tuning, top up with indexed rows.
        is_held_out = F.xxhash64(F.lit("audit"), "node") % 2 == 0
        audit_set = scratch.table(
            bounded_sample(queries.filter(is_held_out), config.audit_queries, "node")
        )
        tuning_set = scratch.table(
            bounded_sample(queries.filter(~is_held_out), config.audit_queries, "node")
        )
        extra_queries = bounded_sample(
            rows.filter(~is_held_out), config.audit_queries - tuning_set.count(), "node"
        )
        tuning_set = scratch.table(
            tuning_set.union(extra_queries).dropDuplicates(["node"])
        )
        ground_truth = scratch.table(
            _exact_neighbours(indexed, tuning_set.unionByName(audit_set), config.k)
        )
        min_log_prob = _tune_probe_threshold(
            index, tuning_set, ground_truth, config.recall, scratch
        )

        matches = scratch.table(
            _rank_in_groups(
                indexed, index.route(queries, scratch, min_log_prob), config.k
            )
        )
        complete_ids = matches.filter(F.col("rank") == config.k).select("query_id")
        incomplete_queries = scratch.table(
            queries.join(complete_ids.toDF("node"), "node", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            fallback_matches = _rank_in_groups(
                indexed, index.route(incomplete_queries, scratch, -math.inf), config.k
            )
            matches = scratch.table(
                matches.join(complete_ids, "query_id", "left_semi").unionByName(
                    fallback_matches
                )
            )

        expected = ground_truth.drop("rank").join(
            audit_set.selectExpr("node AS query_id"), "query_id"
        )
        hit_rate = expected.join(matches, ["query_id", "vec_id"], "left").selectExpr(
            "avg(int(rank IS NOT NULL))"
        )
        recall = F.lit(hit_rate.first()[0]).cast("double").alias("audited_recall")
        return keep(
            matches.select("query_id", "rank", "vec_id", "score", recall),
            "nearest-neighbours",
        )
