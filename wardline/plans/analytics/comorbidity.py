"""Diagnosis code co-occurrence analysis.

A typical encounter has about a dozen codes, but a reused encounter number can accumulate thousands.
Three steps avoid exploding all pairs of such a skewed encounter in one task, while keeping counts exact:

1. Codes that are too rare to be in any reported pair are pruned.
2. A reported pair needs ``min_support`` encounters, so it must also occur outside the
   ``min_support - 1`` largest ones. Those are never exploded; they are only probed for pairs found
   elsewhere, using a per-code bitmask with one bit per encounter.
3. The remaining code lists are split into tiles of bounded size, which are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.values import or_default
from wardline.layout import ENCOUNTER_KEY
from wardline.operators.joins import (
    broadcast_if_small,
    lookup_join,
    never_broadcast,
    null_safe_join,
)
from wardline.operators.ordering import number_rows
from wardline.workspace import checkpoint

TILE_CODES = 64
_MASK_BITS = 63


def _mark_largest_encounters(codes: DataFrame, count: int) -> DataFrame:
    """Add a ``bit`` column with a unique bit for each of the ``count`` largest encounters, and null for the rest."""
    by_size = [F.desc("size"), *ENCOUNTER_KEY]
    largest = (
        codes.groupBy(*ENCOUNTER_KEY)
        .agg(F.count("*").alias("size"))
        .orderBy(*by_size)
        .limit(count)
    )
    ranked = largest.withColumn("place", F.row_number().over(Window.orderBy(*by_size)))
    bits = ranked.selectExpr(*ENCOUNTER_KEY, "shiftleft(1L, place - 1) AS bit")
    return codes.join(F.broadcast(bits), list(ENCOUNTER_KEY), "left")


def _count_cooccurrences(codes: DataFrame) -> DataFrame:
    """Count the encounters that contain each pair of ``code_no`` values."""
    position = (
        F.row_number().over(Window.partitionBy(*ENCOUNTER_KEY).orderBy("code_no")) - 1
    )
    tiled_codes = codes.withColumn("tile", F.floor(position / TILE_CODES))
    tiles = checkpoint(
        tiled_codes.groupBy(*ENCOUNTER_KEY, "tile").agg(
            F.collect_list("code_no").alias("codes")
        )
    )
    later_tiles = tiles.filter("tile > 0").toDF(
        *ENCOUNTER_KEY, "later_tile", "later_codes"
    )
    tile_pairs = (
        never_broadcast(tiles)
        .join(later_tiles, list(ENCOUNTER_KEY))
        .filter("tile < later_tile")
    )
    tile_pairs = tile_pairs.repartition(*ENCOUNTER_KEY, "tile", "later_tile").select(
        "codes", "later_codes"
    )
    return (
        tile_pairs.union(tiles.select("codes", "codes"))
        .select(F.explode("codes").alias("code_no_a"), "later_codes")
        .select("code_no_a", F.explode("later_codes").alias("code_no_b"))
        .filter("code_no_a < code_no_b")
        .groupBy("code_no_a", "code_no_b")
        .agg(F.count("*").alias("expanded"))
    )


def diagnosis_pairs(diagnoses: DataFrame, min_support: int = 10) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_support`` encounters, with their support and lift."""
    codes = checkpoint(diagnoses.select(*ENCOUNTER_KEY, "dx").dropna().distinct())
    marked = _mark_largest_encounters(codes, min(min_support - 1, _MASK_BITS))
    support = marked.groupBy("dx").agg(
        F.count("*").alias("encounters"), or_default(F.bit_or("bit"), 0).alias("mask")
    )
    # Encode codes as integers in alphabetical order; counting integer pairs is much faster than counting string pairs.
    frequent = number_rows(
        support.filter(F.col("encounters") >= min_support), [], ["dx"], "code_no"
    )
    frequent = broadcast_if_small(checkpoint(frequent))
    pairs = _count_cooccurrences(
        null_safe_join(
            marked.filter(F.isnull("bit")), frequent.select("dx", "code_no"), ["dx"]
        )
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, frequent.toDF(*[f"{name}_{side}" for name in frequent.columns])
        )
    total_encounters = codes.agg(F.count_distinct(*ENCOUNTER_KEY)).scalar()
    lift = (
        F.col("together")
        / F.col("encounters_a")
        * total_encounters
        / F.col("encounters_b")
    )
    return (
        pairs.withColumn("together", F.expr("expanded + bit_count(mask_a & mask_b)"))
        .filter(F.col("together") >= min_support)
        .select(
            "dx_a",
            "dx_b",
            "together",
            "encounters_a",
            "encounters_b",
            lift.alias("lift"),
        )
    )
