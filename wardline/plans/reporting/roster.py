"""Validation of the manually maintained facility roster against the metric sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import or_default, parse_integer
from wardline.operators.joins import lookup_join
from wardline.plans.reporting.catalog import LENGTH_OF_STAY


def find_name_mismatches(results: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Find results that are omitted from their facility's report bundle or share it with another facility.

    Results are assigned to bundles by facility name, so a spelling mismatch silently leaves a dashboard empty.
    """
    facility_keys = ["medicare_id", "facility_name"]
    roster_df = hospitals.select(*facility_keys).distinct()
    roster_by_id = (
        roster_df.dropna(subset="medicare_id")
        .groupBy("medicare_id")
        .agg(F.min("facility_name").alias("rostered_name"))
    )
    roster_by_name = (
        roster_df.dropna(subset="facility_name")
        .groupBy("facility_name")
        .agg(
            F.count("medicare_id").alias("owners"), F.min("medicare_id").alias("owner")
        )
    )
    counts = results.groupBy(*facility_keys).agg(F.count("*").alias("row_count"))
    problem = (
        F.when(F.col("owners") > 1, "shared_name")
        .when(F.isnull("medicare_id"), F.when(F.isnull("owners"), "no_id"))
        .when(F.col("owner") != F.col("medicare_id"), "name_of_another")
        .when(~F.col("rostered"), "not_rostered")
        .when(F.isnull("rostered_name"), "rostered_without_name")
        .when(F.isnull("owner"), "name_differs")
    )
    joined_df = lookup_join(
        lookup_join(counts, roster_by_id, marker="rostered"), roster_by_name
    )
    return joined_df.select(
        *facility_keys, "rostered_name", problem.alias("problem"), "row_count"
    ).dropna(subset=["problem"])


def quarters_available_audit(facts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compare each facility's quarter count in the roster with its number of distinct length-of-stay periods."""
    length_of_stay_df = facts.filter(F.col("metric_code") == LENGTH_OF_STAY)
    actual_counts = length_of_stay_df.groupBy("medicare_id").agg(
        F.count_distinct("year_quarter").alias("quarters_found")
    )
    stated_counts = hospitals.select(
        "medicare_id", parse_integer("quarters_available").alias("quarters_stated")
    )
    joined_df = lookup_join(
        stated_counts.dropna(subset=["medicare_id"]).distinct(), actual_counts
    ).fillna({"quarters_found": 0})
    return joined_df.withColumn(
        "passed", or_default(F.expr("quarters_stated = quarters_found"), False)
    )
