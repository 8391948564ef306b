"""Route vectors to learned partitions, using a two-level index when one router cannot learn enough of them.

The partition count is about the square root of the row count. A router is trained on a bounded sample,
which limits how many partitions it can learn. Beyond that limit, each top-level partition gets its own
router, trained and kept on the executors. The ``odds`` column is a partition's joint log probability
across both levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import to_lists, to_matrix
from wardline.llm.learned_partitions import Router, fit_router
from wardline.llm.scratch import ScratchDir
from wardline.llm.tiles import apply_per_tile, tiled
from wardline.llm.vectors import nearest

SAMPLE_ROWS_PER_PART = 32
BRANCH_SAMPLE_ROWS_PER_PART = 128
ROUTING_BATCH_SIZE = 1_024
ROUTED_VALUES_PER_TILE = 2**20

_PROBES_TYPE = "array<struct<part: long, odds: double>>"


def plan_top_partitions(num_rows: int, sample_rows: int) -> tuple[int, bool]:
    """Return the top-level partition count for these table and sample sizes, and whether a second level is needed."""
    target_partitions = math.isqrt(num_rows)
    max_partitions = max(sample_rows // SAMPLE_ROWS_PER_PART, 1)
    if target_partitions <= max_partitions or num_rows <= 2 * sample_rows:
        return min(target_partitions, max_partitions), False
    return min(math.isqrt(target_partitions) + 1, max_partitions), True


def _select_probes(
    router: Router,
    vectors: np.ndarray,
    parent_log_probs: np.ndarray,
    min_log_prob: float,
) -> pa.ListArray:
    """Select each vector's most probable partition, plus any others at or above ``min_log_prob``."""
    probe_batches = []
    for batch_idx in np.array_split(
        np.arange(len(vectors)), len(vectors) // ROUTING_BATCH_SIZE + 1
    ):
        log_probs = (
            router.log_odds(vectors[batch_idx]) + parent_log_probs[batch_idx, None]
        )
        selected = log_probs >= min_log_prob
        selected[np.arange(len(batch_idx)), log_probs.argmax(axis=1)] = True
        probes = pa.StructArray.from_arrays(
            [np.nonzero(selected)[1], log_probs[selected]], ["part", "odds"]
        )
        probe_batches.append(to_lists(probes, selected.sum(axis=1)))
    return pa.concat_arrays(probe_batches)


@dataclass(frozen=True)
class PartitionIndex:
    """A ``top`` router and, for large tables, ``branches`` with one serialised ``router`` per top-level partition."""

    top: Router
    branches: DataFrame | None = None

    def route(
        self, rows: DataFrame, scratch: ScratchDir, min_log_prob: float = math.inf
    ) -> DataFrame:
        """Emit each row for its most probable partition and for every other ``group`` with ``odds >= min_log_prob``."""
        top_router = self.top

        @F.arrow_udf(_PROBES_TYPE)
        def select_top_probes(vectors: pa.Array) -> pa.Array:
            return _select_probes(
                top_router, to_matrix(vectors), np.zeros(len(vectors)), min_log_prob
            )

        def select_branch_probes(tile: pa.Table) -> pa.Table:
            router = Router.from_bytes(
                tile.filter(pc.field("is_query"))["router"][0].as_py()
            )
            block = tile.filter(~pc.field("is_query"))
            vectors = (
                to_matrix(block["vector"])
                if len(block)
                else np.empty((0, len(router.centre)))
            )
            probes = _select_probes(
                router, vectors, block["odds"].to_numpy(), min_log_prob
            )
            return block.select(["node", "vector", "weight", "group"]).append_column(
                "choices", [probes]
            )

        def explode_probes(df: DataFrame) -> DataFrame:
            exploded = scratch.table(df).select("*", F.inline("choices"))
            return exploded.selectExpr(
                "node",
                "vector",
                "weight",
                "shiftleft(group, 32) + part AS group",
                "odds",
            )

        routed = explode_probes(
            rows.withColumns(
                {"group": F.lit(0).cast("long"), "choices": select_top_probes("vector")}
            )
        )
        if self.branches is None:
            return routed
        schema = f"node long, vector array<double>, weight int, group long, choices {_PROBES_TYPE}"
        return explode_probes(
            apply_per_tile(
                tiled(routed, self.branches, ROUTED_VALUES_PER_TILE, 1),
                select_branch_probes,
                schema,
            )
        )

    def divided(
        self,
        rows: DataFrame,
        rows_per_partition: int,
        sample_rows: int,
        num_neighbours: int,
        scratch: ScratchDir,
    ) -> PartitionIndex:
        """Return a two-level index targeting ``rows_per_partition``, training each branch on up to about ``sample_rows``."""

        def fit_branch_router(sample: pa.Table) -> pa.Table:
            points = np.unique(to_matrix(sample["vector"]), axis=0)
            point_ids = np.arange(len(points))
            edges = np.array(
                nearest(points, point_ids, points, point_ids, num_neighbours)[:2]
            )
            num_partitions = max(
                min(sample["parts"][0].as_py(), len(points) // SAMPLE_ROWS_PER_PART), 1
            )
            return pa.table(
                {
                    "group": sample["group"][:1],
                    "router": [fit_router(points, edges, num_partitions).to_bytes()],
                }
            )

        routed = self.route(rows, scratch)
        sizes = (
            routed.groupBy("group")
            .count()
            .withColumn("parts", F.ceil(F.col("count") / rows_per_partition))
        )
        sample_size = F.least(
            F.col("parts") * BRANCH_SAMPLE_ROWS_PER_PART, F.lit(sample_rows)
        )
        # Safe to broadcast: sizes has only one row per top-level partition.
        sampled = routed.join(F.broadcast(sizes), "group").filter(
            F.pmod(F.xxhash64("node"), F.col("count")) < sample_size
        )
        routers = sampled.repartition(2 * self.top.parts, "group").groupBy("group")
        routers = routers.applyInArrow(fit_branch_router, "group long, router binary")
        return PartitionIndex(
            self.top,
            scratch.table(routers.selectExpr("*", "group AS node", "1 AS weight")),
        )
