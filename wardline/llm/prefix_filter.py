"""Exact prefix filtering (Xiao, Wang, Lin and Yu, 2008) for oversized candidate groups.

Texts generated from one template fall into the same MinHash buckets without being similar enough to
match, which would force an all-pairs comparison. With shingles sorted by ascending frequency, two similar
sets must share a shingle within the first ``1 - t`` of the larger set (its *prefix*) and the first
``(1 - t) / (1 + t)`` of the smaller (its *head*). Template shingles are the most frequent and sort
last, so they generate no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.scratch import ScratchDir
from wardline.operators.columns import union_labelled

# A group is oversized once this many of its members must be compared with all the others.
CROWDED_QUERIES = 128


def _prefix_length(overlap: Fraction) -> Column:
    """Return the prefix length guaranteed to contain a shared shingle when a fraction ``overlap`` of the set is shared."""
    return F.expr(
        f"size * {overlap.denominator - overlap.numerator}L div {overlap.denominator} + 1"
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Split oversized candidate groups by shared prefix shingles.

    ``sets`` takes a DataFrame of ``node`` ids and adds each node's distinct ``shingles``.
    ``group_cost`` is the overhead of sending a node to one more group, measured in comparisons.
    """

    sets: Callable[[DataFrame], DataFrame]
    threshold: float
    group_cost: int

    def _shared_prefixes(self, nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return each ``shingle`` in a node's prefix that also occurs in another node, with an ``in_head`` flag."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        with ScratchDir(nodes.sparkSession, "shingle-counts") as counts_scratch:
            shingle_sets = counts_scratch.table(
                self.sets(nodes).select("node", "shingles")
            )
            postings = shingle_sets.select(
                "node",
                F.size("shingles").alias("size"),
                F.explode("shingles").alias("shingle"),
            )
            counts = counts_scratch.table(
                postings.groupBy("shingle").count().filter("count > 1")
            )
            shared = postings.join(counts.hint("shuffle_hash"), "shingle").groupBy(
                "node", "size"
            )
            shared = shared.agg(
                F.sort_array(
                    F.collect_list(F.struct("count", "shingle"))
                ).shingle.alias("shared")
            )
            num_unshared = F.col("size") - F.size("shared")
            prefix = F.slice(
                "shared",
                1,
                F.greatest(_prefix_length(threshold) - num_unshared, F.lit(0)).cast(
                    "int"
                ),
            )
            head_length = (
                _prefix_length(2 * threshold / (1 + threshold)) - num_unshared
            ).alias("head")
            ranked = shared.select(
                "node", head_length, F.posexplode(prefix).alias("rank", "shingle")
            )
            return scratch.table(
                ranked.selectExpr("node", "shingle", "rank < head AS in_head")
            )

    def _better_groups(
        self, prefixes: DataFrame, old_costs: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Return each ``node`` and its prefix ``groups`` where they need fewer comparisons than its ``old_cost``.

        Each shingle has one group for heads and one for the rest of the prefixes. Only heads probe the latter.
        """
        sizes = prefixes.groupBy("shingle").agg(
            F.count_if("in_head").alias("heads"), F.count("*").alias("holders")
        )
        prefix_costs = prefixes.join(
            scratch.table(sizes.filter("heads > 0")), "shingle"
        ).selectExpr(
            "node",
            f"if(in_head, holders, heads) + {self.group_cost} AS cost",
            "array_distinct(array(xxhash64(shingle, true), xxhash64(shingle, NOT in_head))) AS groups",
        )
        nodes = (
            prefix_costs.unionByName(old_costs, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.flatten(F.collect_list("groups")).alias("groups"),
                F.expr("coalesce(sum(cost), 0) < sum(old_cost) AS gains"),
            )
        )
        return scratch.table(nodes.filter("gains").drop("gains"))

    def regroup(
        self, members: DataFrame, queries: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame]:
        """Return members and queries as (``group``, ``node``) rows, replacing oversized groups where that is cheaper.

        A query still shares a group with every similar member of its original groups. The cheaper grouping
        is chosen per query, because true near-duplicates collide on prefixes as much as on MinHash buckets.
        """
        members = members.select("group", "node")
        queries = queries.select("group", "node")
        combined = union_labelled({False: members, True: queries}, "is_query")
        is_query = F.col("is_query")
        sizes = combined.groupBy("group").agg(
            F.count_if(is_query).alias("queries"), F.count_if(~is_query).alias("size")
        )
        oversized_groups, num_oversized = scratch.counted(
            sizes.filter(F.col("queries") >= CROWDED_QUERIES)
        )
        if not num_oversized:
            return members, queries
        old_cost = F.when(is_query, F.col("size") + self.group_cost).alias("old_cost")
        node_costs = combined.join(oversized_groups, "group").select("node", old_cost)
        prefixes = self._shared_prefixes(node_costs.select("node").distinct(), scratch)
        reassignments = self._better_groups(prefixes, node_costs.dropna(), scratch)

        reassigned_nodes = reassignments.selectExpr("node", "true AS moves")
        unchanged = queries.join(oversized_groups, "group", "left").join(
            reassigned_nodes, "node", "left"
        )
        unchanged = unchanged.filter("size IS NULL OR moves IS NULL").select(
            "group", "node"
        )
        prefix_members = prefixes.select(F.xxhash64("shingle", "in_head"), "node")
        return members.union(prefix_members), scratch.table(
            unchanged.union(reassignments.select(F.explode("groups"), "node"))
        )
