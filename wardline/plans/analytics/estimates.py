"""Approximate aggregates and sampling for datasets where exact results are too expensive to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.stays import length_of_stay
from wardline.functions.values import parse_date, parse_number
from wardline.layout import ENCOUNTER_KEY
from wardline.operators.ordering import top_n_per_key
from wardline.plans.analytics.patients import CHART_KEY, valid_mrn
from wardline.plans.encounters import current_encounters

# 2^14 HyperLogLog registers give the distinct patient count a standard error of 0.8%.
PATIENT_SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 95, 99)

# A frequent-items sketch of this size has an error below 0.03% of the row count.
_MAX_TRACKED_CODES = 10_000
_SKETCH_GROUPS = 256


def patient_sketches(extracts: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of distinct patients per provider and discharge year."""
    rows = extracts.select(
        "provnum", valid_mrn(), F.year(parse_date("disdate")).alias("disch_year")
    ).dropna()
    return rows.groupBy("provnum", "disch_year").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*CHART_KEY), PATIENT_SKETCH_BITS).alias("patients"),
    )


def merge_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple loads into one per provider and year, counting repeat patients once."""
    return sketches.groupBy("provnum", "disch_year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("patients").alias("patients"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per provider and year. A null provider or year marks a total over that dimension."""
    return sketches.cube("provnum", "disch_year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def stay_charge_quantiles(
    extracts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate length-of-stay and total charge percentiles per provider.

    The relative rank error is at most 1 / ``accuracy``.
    """
    los = length_of_stay(parse_date("admdate"), parse_date("disdate")).cast("double")
    encounters = current_encounters(
        extracts, los.alias("los"), parse_number("totalclm").alias("totalclm")
    )
    values = encounters.unpivot(
        "provnum", ["los", "totalclm"], "measure_name", "value"
    ).dropna()
    summaries = values.groupBy("provnum", "measure_name").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("approx_value"),
    )
    rows = summaries.withColumn("percent_point", F.lit(list(percentiles))).select(
        "provnum",
        "measure_name",
        "value_count",
        F.inline(F.arrays_zip("percent_point", "approx_value")),
    )
    return rows.select(
        "provnum", "measure_name", "percent_point", "value_count", "approx_value"
    )


def frequent_diagnoses(diagnoses: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find codes with an estimated relative frequency of at least ``min_share``, in a single pass.

    Sketches are merged in two stages to bound the number that the final task has to combine.
    """
    top_k = int(1 / min_share) + 1
    codes = diagnoses.filter(F.isnotnull("dx")).select(
        "dx", (F.spark_partition_id() % _SKETCH_GROUPS).alias("part")
    )
    sketches = codes.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(dx, {_MAX_TRACKED_CODES})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_CODES}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(F.inline("top").alias("dx", "approx_count"), "total_rows")
    return estimates.filter(F.col("approx_count") >= F.col("total_rows") * min_share)


def review_sample(extracts: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified random sample of up to ``size`` encounters per provider, with sampling weights.

    Encounters are ranked by a hash of their key, so the sample does not depend on row order, and a new
    extract displaces few of the previously sampled encounters.
    """
    review_columns = ("line_id", "mrn", "admdate", "disdate", "prdiag")
    encounters = current_encounters(extracts, *review_columns[1:])
    sampled = top_n_per_key(
        encounters,
        ["provnum"],
        [F.xxhash64(F.lit(seed), *ENCOUNTER_KEY), "pcn"],
        size,
        "draw",
    )
    counts = encounters.groupBy("provnum").agg(
        F.count("*").alias("provider_encounters")
    )
    weight = F.greatest(F.col("provider_encounters") / size, F.lit(1.0)).alias(
        "sample_weight"
    )
    return sampled.join(counts, "provnum").select(
        *ENCOUNTER_KEY, *review_columns, "provider_encounters", weight
    )
