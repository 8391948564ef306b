"""Data quality checks across submission formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.recodes import recode_values
from wardline.functions.stays import short_zip
from wardline.functions.values import or_default, parse_date
from wardline.layout import ENCOUNTER_KEY, HEADER_COLUMNS
from wardline.operators.columns import stack, union_by_name, union_labelled
from wardline.operators.dedupe import (
    count_copies,
    duplicate_counts,
    keep_last,
    duplicate_metrics,
)
from wardline.operators.profiling import profile_columns
from wardline.operators.records import record_digest
from wardline.plans.encounters import current_encounters, has_key
from wardline.plans.intake.legacy import RACE_CODES, UNKNOWN_RACE
from wardline.plans.intake.split import DISCHARGES
from wardline.workspace import checkpoint

COMPARED_FIELDS = tuple(name for name in HEADER_COLUMNS if name not in ENCOUNTER_KEY)


def extract_duplicate_counts(extracts: DataFrame) -> DataFrame:
    """Count duplicate extract rows by encounter number alone and by provider and encounter number."""
    record_counts = count_copies(
        extracts.select(*ENCOUNTER_KEY, record_digest().alias("record"))
    )
    keys = {"extracts_by_pcn": ["pcn"], "encounter_extracts": ENCOUNTER_KEY}
    return union_labelled(
        {name: duplicate_counts(record_counts, key) for name, key in keys.items()},
        "check_name",
    )


def split_duplicate_counts(encounters: DataFrame) -> DataFrame:
    """Count duplicates per split file from ``build_encounter_table`` output; child keys use the sequence as a string."""
    check_specs = {
        "split_discharges": (
            DISCHARGES,
            f"int({DISCHARGES}_variants > 0)",
            f"int({DISCHARGES}_variants > 1)",
        ),
        "split_diagnoses": ("dx", "dx_sequences", "dx_conflicts"),
        "split_procedures": ("px", "px_sequences", "px_conflicts"),
    }
    count_exprs = {
        name: (f"{prefix}_copies", f"{prefix}_variants", *exprs)
        for name, (prefix, *exprs) in check_specs.items()
    }
    sums = [
        F.array(*[or_default(F.sum(F.expr(expr)), 0) for expr in exprs]).alias(name)
        for name, exprs in count_exprs.items()
    ]
    checks = {
        name: duplicate_metrics(*[F.col(name)[i] for i in range(len(exprs))])
        for name, exprs in count_exprs.items()
    }
    return encounters.agg(*sums).select(stack("check_name", checks))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile column completeness for each string-typed table. Pass raw tables to count missing-value markers."""
    return union_labelled(
        {name: profile_columns(df, df.columns) for name, df in tables.items()},
        "table_name",
    )


def _aggregate_per_encounter(df: DataFrame, *aggregates: Column) -> DataFrame:
    # Drop rows with null keys after the shuffle: filtering earlier would re-parse every legacy line
    # once per key column.
    return (
        df.groupBy(*ENCOUNTER_KEY)
        .agg(*aggregates, F.bool_and(has_key()).alias("has_key"))
        .filter("has_key")
    )


def source_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count encounters and discharge date conflicts per provider and combination of sources."""
    discharge_date = parse_date("disdate").alias("day")
    combined = union_labelled(
        {
            name: df.select(*ENCOUNTER_KEY, discharge_date)
            for name, df in sources.items()
        },
        "source",
    )
    source_flags = [
        F.bool_or(F.col("source") == name).alias(f"in_{name}") for name in sources
    ]
    encounters = _aggregate_per_encounter(
        combined, *source_flags, (F.min("day") != F.max("day")).alias("dates_differ")
    )
    return encounters.groupBy("provnum", *[f"in_{name}" for name in sources]).agg(
        F.count("*").alias("encounters"),
        F.count_if("dates_differ").alias("date_conflicts"),
    )


def _normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Normalize headers to match legacy conversion: shorten ZIP codes and recode race, with unknown race as null."""
    race = F.nullif(recode_values("race", RACE_CODES), F.lit(UNKNOWN_RACE))
    return df.select(*HEADER_COLUMNS).withColumns(
        {"zip": short_zip("zip"), "race": race}
    )


def source_disagreements(
    extracts: DataFrame, converted: DataFrame, discharges: DataFrame
) -> DataFrame:
    """Count encounters whose current values differ between submission formats, per provider and header field.

    Extracts and legacy lines use their latest row, so corrections are not reported as conflicts. Split
    discharges are unordered and contribute a value only if their rows agree on it. An encounter counts
    as ``compared`` for a field when at least two formats have a non-null value.
    """
    # Conversion assigns the patient type itself, so exclude the legacy value from the comparison.
    legacy = keep_last(
        converted.select("line_id", *HEADER_COLUMNS), ENCOUNTER_KEY, ["line_id"]
    )
    legacy = checkpoint(legacy.withColumn("spttype", F.lit(None).cast("string")))
    consistent_values = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in COMPARED_FIELDS
    ]
    source_values = union_by_name(
        [
            _normalize_for_comparison(current_encounters(extracts, *COMPARED_FIELDS)),
            _normalize_for_comparison(legacy),
            _normalize_for_comparison(discharges)
            .groupBy(*ENCOUNTER_KEY)
            .agg(*consistent_values),
        ]
    )
    mismatch_flags = [
        F.when(F.count(name) > 1, F.min(name) != F.max(name)).alias(name)
        for name in COMPARED_FIELDS
    ]
    encounters = (
        source_values.filter(has_key()).groupBy(*ENCOUNTER_KEY).agg(*mismatch_flags)
    )
    comparisons = encounters.unpivot(
        "provnum", list(COMPARED_FIELDS), "field_name", "differs"
    ).dropna()
    return comparisons.groupBy("provnum", "field_name").agg(
        F.count("*").alias("compared"), F.count_if("differs").alias("disagreements")
    )
