"""Co-partition two DataFrames by group into tiles whose size is bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.workspace import checkpoint

TILE_KEYS = ("group", "block", "query_block")


def hash_block_id(num_blocks_col: str) -> Column:
    """Hash a row's ``node`` to a block id. The seed keeps the hash independent of sampling on the same id."""
    return F.pmod(F.xxhash64(F.lit("block"), "node"), F.col(num_blocks_col))


def all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_blocks_col) - 1)


def tiled(
    rows: DataFrame, queries: DataFrame, capacity: int, query_capacity: int
) -> DataFrame:
    """Union the inputs, flagged by ``is_query``, so that a query shares one tile with each row of its ``group``.

    Both inputs need ``group``, ``node`` and ``weight`` columns. Each side of a group is hash-partitioned into
    blocks whose total weight is roughly bounded by that side's capacity. A tile pairs one block from each side.
    """
    is_query = F.col("is_query")
    combined = rows.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    block_counts = combined.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_query, F.col("weight"))) / capacity).alias("blocks"),
        F.ceil(F.sum(F.when(is_query, F.col("weight"))) / query_capacity).alias(
            "query_blocks"
        ),
    )
    opposite_blocks = F.when(is_query, all_block_ids("blocks")).otherwise(
        all_block_ids("query_blocks")
    )
    replicated = combined.join(
        checkpoint(block_counts.dropna()).hint("shuffle_hash"), "group"
    ).withColumn("across", F.explode(opposite_blocks))
    return replicated.select(
        *combined.columns,
        F.when(is_query, F.col("across"))
        .otherwise(hash_block_id("blocks"))
        .alias("block"),
        F.when(is_query, hash_block_id("query_blocks"))
        .otherwise(F.col("across"))
        .alias("query_block"),
    )


def apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each tile. Repartition first, or Spark would process all of a group's tiles in one task."""
    return tiles.repartition(*TILE_KEYS).groupBy(*TILE_KEYS).applyInArrow(func, schema)
