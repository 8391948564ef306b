"""Find the connected members of each candidate group without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded weight, and each block emits one link per member.
Large groups replicate a few anchor members (flagged ``witness``) to all their blocks. Members that
connect to the primary anchor within their block are transitively connected and need no direct
comparison. Only the unmatched members (flagged ``stray``) are compared with the other blocks or, if
there are many, with the members that share one of their rarest shingles. Cost is therefore roughly
linear for a huge group of near-duplicates or templated texts, and no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import group_bounds, rebatch_by_group
from wardline.llm.prefix_filter import PrefixFilter
from wardline.llm.scratch import ScratchDir
from wardline.llm.tiles import TILE_KEYS, hash_block_id, all_block_ids, tiled

WITNESSES = 16

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a row index and candidate row indices within a tile, and returns a mask of the candidates that match the row."""


def _find_components(rows: np.ndarray, match_rows: Matcher) -> Iterator[list[int]]:
    """Yield connected components using breadth-first search, comparing each row only with unvisited rows."""
    while len(rows):
        component, rows = [int(rows[0])], rows[1:]
        for row in component:
            if not len(rows):
                break
            is_match = match_rows(row, rows)
            component += rows[is_match].tolist()
            rows = rows[~is_match]
        yield component


def _link_tiles(
    batches: Iterable[pa.RecordBatch], matcher: Callable[[pa.RecordBatch], Matcher]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_KEYS, 4_096):
        nodes = batch["node"].to_numpy()
        is_anchor = batch["witness"].to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        is_unmatched = np.zeros(len(nodes), dtype=bool)
        for start, end in pairwise(group_bounds(batch, TILE_KEYS).tolist()):
            match_rows = matcher(batch[start:end])
            tile_roots = roots[start:end]
            for component in _find_components(np.arange(end - start), match_rows):
                tile_roots[component] = tile_roots[component[0]]
            if (anchors := np.flatnonzero(is_anchor[start:end])).size:
                primary_anchor = max(_find_components(anchors, match_rows), key=len)[0]
                is_unmatched[start:end] = tile_roots != tile_roots[primary_anchor]
        columns = {name: batch[name] for name in ("group", "node")} | {
            "other": roots,
            "stray": is_unmatched,
        }
        yield pa.record_batch(columns).filter(is_unmatched | (roots != nodes))


def find_spanning_links(
    members: DataFrame,
    contents: DataFrame,
    matcher: Callable[[pa.RecordBatch], Matcher],
    capacity: int,
    prefix_filter: PrefixFilter,
    scratch: ScratchDir,
) -> DataFrame:
    """Return matching (``node``, ``other``) pairs that transitively connect all similar pairs within each group.

    ``members`` has ``group``, ``node`` and ``weight`` columns. Each block's total weight is about ``capacity``.
    ``contents`` has one row per node, with the columns that ``matcher`` reads from a tile.
    """

    def find_links(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select(*TILE_KEYS, "node", "weight", "witness").join(
            contents.hint("merge"), "node"
        )
        tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "node")
        schema = "group long, node long, other long, stray boolean"
        return scratch.table(
            tiles.mapInArrow(partial(_link_tiles, matcher=matcher), schema)
        )

    members = members.select("group", "node", F.col("weight").cast("long"))
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.ceil(F.sum("weight") / capacity).alias("blocks"),
    )
    groups = scratch.table(
        groups.filter(F.col("size") > 1).withColumn("blocks", F.least("blocks", "size"))
    )
    members = scratch.table(members.join(groups.hint("shuffle_hash"), "group"))

    is_sampled = F.pmod(F.xxhash64("node"), F.col("size")) + 1 <= F.least(
        F.lit(WITNESSES), F.expr("size / blocks / 4")
    )
    blocks = members.withColumn(
        "witness",
        (F.col("blocks") > 1) & (is_sampled | (F.col("node") == F.col("first"))),
    )
    block_ids = F.when(F.col("witness"), all_block_ids("blocks")).otherwise(
        F.array(hash_block_id("blocks"))
    )
    links = find_links(
        blocks.withColumn("block", F.explode(block_ids)).withColumn(
            "query_block", F.lit(0)
        )
    )

    unmatched = links.filter("stray")
    if not unmatched.isEmpty():
        large_group_members = members.filter(F.col("blocks") > 1)
        weights = scratch.table(large_group_members.select("node", "weight").distinct())
        sides = [
            scratch.table(side.join(weights, "node"))
            for side in prefix_filter.regroup(large_group_members, unmatched, scratch)
        ]
        links = links.union(
            find_links(
                tiled(*sides, capacity, capacity).withColumn("witness", F.lit(False))
            )
        )
    return links.select("node", "other")
