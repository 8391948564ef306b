"""Measure overlap between document filters: removal counts for every ordering, and each filter's Shapley value.

Each filter is evaluated once per document. Removal counts for each *coalition* (subset) of filters are
then aggregated per part of the corpus. All metrics derive from that table: per-step counts are
differences between two coalitions, and Shapley values are a least-squares fit over all coalitions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.rows import text
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.shapley import shapley_coefficients

# Seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7

_STEP_SCHEMA = (
    "filter_order string, step int, filter_name string, player int, own int, before int"
)


class ExactDuplicateFilter:
    """Reject a document if one with a lower id has the same text, even if that one is in another part or filtered out."""


@dataclass(frozen=True)
class LossCategories:
    """Categories of removed documents to count separately. ``kinds`` maps output columns to conditions on ``labels``."""

    labels: DataFrame
    kinds: Mapping[str, Column]


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    flags = [
        F.coalesce(condition, F.lit(False)).cast("int") for condition in conditions
    ]
    return sum((F.shiftleft(flag, bit) for bit, flag in enumerate(flags)), F.lit(0))


def _evaluate_filters(
    docs: DataFrame,
    filters: Sequence[Column | ExactDuplicateFilter],
    part: Column,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each document's ``part`` and ``failures`` bitmask. The text column is read once and never shuffled."""
    dedup_mask = sum(
        1 << bit
        for bit, rule in enumerate(filters)
        if isinstance(rule, ExactDuplicateFilter)
    )
    failures = _to_bitmask(
        [
            F.lit(False) if isinstance(rule, ExactDuplicateFilter) else rule
            for rule in filters
        ]
    )
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        part.alias("part"),
        failures.alias("failures"),
    ]
    if not dedup_mask:
        return docs.select(*columns)
    digest = F.unhex(F.sha2(F.coalesce(text(), F.lit("")), 256))
    filter_results = scratch.table(docs.select(*columns, digest.alias("digest")))
    digest_counts = filter_results.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    canonical_ids = scratch.table(digest_counts.filter("copies > 1").drop("copies"))
    is_duplicate = F.isnotnull("first_id") & ~F.col("doc_id").eqNullSafe(
        F.col("first_id")
    )
    failures = F.col("failures") + F.when(is_duplicate, dedup_mask).otherwise(0)
    return filter_results.join(canonical_ids, "digest", "left").select(
        "doc_id", "part", failures.alias("failures")
    )


def _with_loss_kinds(
    filter_results: DataFrame, losses: LossCategories | None, scratch: ScratchDir
) -> DataFrame:
    """Add ``kinds``, a bitmask of the loss categories each document belongs to."""
    if losses is None:
        return filter_results.withColumn("kinds", F.lit(0))
    labels_by_doc = losses.labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    category_masks = labels_by_doc.agg(
        F.bit_or(_to_bitmask(list(losses.kinds.values()))).alias("kinds")
    )
    return filter_results.join(
        scratch.table(category_masks.filter("kinds > 0")), "doc_id", "left"
    ).fillna({"kinds": 0})


def _count_coalition_removals(
    filter_results: DataFrame, num_filters: int, num_categories: int
) -> DataFrame:
    """For each part, count ``documents``, ``removals`` per coalition, and ``losses`` per category and coalition."""
    patterns = filter_results.groupBy("part", "failures", "kinds").agg(
        F.count("*").alias("documents")
    )
    parts = patterns.groupBy("part").agg(
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("failures", "kinds", "documents")).alias("patterns"),
    )

    def count_removals(category_mask: int) -> Column:
        def count_removed_by(coalition: Column) -> Column:
            def add_count(acc: Column, pattern: Column) -> Column:
                in_category = pattern.kinds.bitwiseAND(category_mask) == category_mask
                is_removed = pattern.failures.bitwiseAND(coalition) != 0
                return acc + F.when(
                    in_category & is_removed, pattern.documents
                ).otherwise(0)

            return F.aggregate("patterns", F.lit(0).cast("long"), add_count)

        return F.transform(
            F.sequence(F.lit(0), F.lit(2**num_filters - 1)), count_removed_by
        )

    losses = F.array(*[count_removals(1 << bit) for bit in range(num_categories)]).cast(
        "array<array<long>>"
    )
    return parts.select(
        "part", "documents", count_removals(0).alias("removals"), losses.alias("losses")
    )


def _scaled_shapley_values(removals: Column, num_filters: int) -> Column:
    """Return each filter's Shapley value, multiplied by the number of permutations so that it is an integer."""

    def compute_value(coefficients: Sequence) -> Column:
        weights = F.lit(
            [int(coefficient * factorial(num_filters)) for coefficient in coefficients]
        )
        terms = F.zip_with(weights, removals, lambda weight, count: weight * count)
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term)

    return F.array(*map(compute_value, shapley_coefficients(num_filters)))


def _explode_permutation_steps(filter_names: Sequence[str]) -> Column:
    """Generate a row per permutation and step, with the filter's bit (``own``) and the mask of earlier ones (``before``)."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ">"
    steps = [
        {
            "filter_order": separator.join(
                filter_names[filter_index] for filter_index in order
            ),
            "step": position + 1,
            "filter_name": filter_names[filter_index],
            "player": filter_index,
            "own": 1 << filter_index,
            "before": sum(1 << prior_index for prior_index in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_index in enumerate(order)
    ]
    return F.inline(
        F.from_json(F.lit(json.dumps(steps)), f"array<struct<{_STEP_SCHEMA}>>")
    )


def _count_documents_per_step(
    coalitions: DataFrame, filter_names: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    removals = F.col("removals")
    filter_bit = F.col("own")
    prior_mask = F.col("before")
    full_mask = 2 ** len(filter_names) - 1

    def count_step_removals(counts: Column) -> Column:
        return counts[prior_mask + filter_bit] - counts[prior_mask]

    with_shapley = coalitions.withColumn(
        "values", _scaled_shapley_values(removals, len(filter_names))
    )
    return with_shapley.select("*", _explode_permutation_steps(filter_names)).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - removals[prior_mask + filter_bit]).alias("kept"),
        count_step_removals(removals).alias("removed"),
        (removals[filter_bit] - count_step_removals(removals)).alias("redundant"),
        (removals[full_mask] - removals[full_mask - filter_bit]).alias("unique_fails"),
        *[
            count_step_removals(F.col("losses")[index]).alias(category)
            for index, category in enumerate(categories)
        ],
        F.col("values")[F.col("player")].alias("shapley"),
        "filter_name",
    )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | ExactDuplicateFilter],
    part: Column,
    losses: LossCategories | None = None,
) -> DataFrame:
    """Return one row of document counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions. ``filter_order`` joins the names with ``>``, or with no
    separator if all are single characters. ``kept`` counts the documents remaining after the step and
    ``removed`` those dropped by it. ``redundant`` counts documents that fail the step's filter but were
    already removed, and ``unique_fails`` those that fail only that filter. Each category in ``losses``
    adds a column counting the removed documents in that category. ``shapley`` is the filter's Shapley
    value times the number of permutations, which equals its total removals across all permutations.

    A null condition counts as a pass. ``ExactDuplicateFilter`` compares full texts, treats null text as
    empty, sorts null ids last, and passes all rows tied on the lowest id. Duplicate rows are each counted.
    A document belongs to a category if any of its label rows matches. Null ``part`` values form their own
    group, empty input returns no rows, and other columns are dropped.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    categories = list(losses.kinds) if losses else []
    with ScratchDir(docs.sparkSession, "filter-audit") as scratch:
        filter_results = _with_loss_kinds(
            _evaluate_filters(docs, list(filters.values()), part, scratch),
            losses,
            scratch,
        )
        coalitions = keep(
            _count_coalition_removals(filter_results, len(filters), len(categories)),
            "coalition-removals",
        )
    return _count_documents_per_step(coalitions, list(filters), categories)
