import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted_rows
from wardline.llm.prefix_filter import PrefixFilter
from wardline.llm.scratch import ScratchDir


def collect_candidate_pairs(spark, shingle_sets, threshold):
    """Return all candidate pairs after prefix filtering, with every set starting as a member and query of one group."""
    shingles_df = spark.createDataFrame(
        enumerate(map(sorted, shingle_sets)), "node long, shingles array<long>"
    )
    shingles_df = shingles_df.withColumn("group", F.lit(0).cast("long"))
    with ScratchDir(spark, "prefixes") as scratch:
        shingles_df = scratch.table(shingles_df)
        prefix_filter = PrefixFilter(
            lambda nodes_df: shingles_df.join(nodes_df, "node"), threshold, group_cost=1
        )
        members_df, queries_df = prefix_filter.regroup(
            shingles_df, shingles_df, scratch
        )
        return collect_sorted_rows(
            queries_df.join(members_df.withColumnRenamed("node", "other"), "group"),
            "node",
            "other",
        )


@pytest.mark.parametrize("percent", [80, 85])
def test_candidates_include_all_similar_pairs(spark, percent):
    rng = random.Random(percent)
    base_sets = [
        {*range(rng.randrange(5, 25)), *rng.sample(range(100, 400), rng.randrange(8))}
        for _ in range(80)
    ]
    sets = [
        set(rng.sample(sorted(base_set), len(base_set) - rng.randrange(4)))
        for base_set in base_sets
        for _ in range(4)
    ]
    pairs = permutations(range(len(sets)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    candidate_pairs = collect_candidate_pairs(spark, sets, percent / 100)
    assert (
        len(similar_pairs) > 300
        and similar_pairs <= set(candidate_pairs)
        and len(candidate_pairs) < len(sets) ** 2 / 5
    )


def test_candidate_count_scales_linearly_for_templated_sets(spark):
    duplicate_sets = [
        {*range(90), *range(start, start + 20)}
        for start in range(100, 60_001, 100)
        for _ in range(2)
    ]
    assert (
        len(collect_candidate_pairs(spark, duplicate_sets, 0.8))
        == 4 * len(collect_candidate_pairs(spark, duplicate_sets[:300], 0.8))
        < 50 * len(duplicate_sets)
    )
