import random

import pyarrow as pa
from pyspark import TaskContext

from tests.llm.corpora import brute_force_components
from wardline.llm.scratch import ScratchDir
from wardline.llm.tiles import apply_per_tile, tiled
from wardline.llm.union_find import union_find
from wardline.sources.files import list_names
from wardline.workspace import shared_folder


def test_union_find_matches_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        {(node, node + 1) for node in range(60)}
        | {(300, node) for node in range(100, 160)}
        | {(7, 7), (500, 500)}
    )
    edges |= {(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(60)}
    nodes = sorted({node for edge in edges for node in edge})
    expected = brute_force_components(
        nodes, lambda src, dst: (src, dst) in edges or (dst, src) in edges
    )
    with ScratchDir(spark, "roots") as scratch:
        roots = union_find(
            spark.createDataFrame(sorted(edges), "node long, other long"), scratch
        )
        assert sorted(roots.collect()) == [
            (node, root) for node, root in expected.items() if node != root
        ]
        assert (
            roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**100
        )


def test_scratch_dir_cleans_up_only_its_own_tables(spark):
    with ScratchDir(spark, "outer") as outer:
        outer_df = outer.table(spark.range(3))
        names_before = list_names(spark, shared_folder(spark))
        with ScratchDir(spark, "inner") as inner:
            assert inner.table(outer_df).count() == 3
        assert list_names(spark, shared_folder(spark)) == names_before
        assert outer_df.count() == 3


def test_tiling_distributes_large_group_across_tasks_and_covers_each_pair_once(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1_000).selectExpr("0L AS group", "id AS node", "1 AS weight")

    def count_pairs(tile: pa.Table) -> pa.Table:
        num_queries = tile["is_query"].to_pylist().count(True)
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "pairs": [num_queries * (len(tile) - num_queries)],
            }
        )

    tiles = apply_per_tile(
        tiled(df, df.filter("node < 300"), 100, 100),
        count_pairs,
        "task long, pairs long",
    ).collect()
    assert (
        sum(tile.pairs for tile in tiles) == 300_000
        and max(tile.pairs for tile in tiles) < 20_000
    )
    assert len({tile.task for tile in tiles}) > 4
