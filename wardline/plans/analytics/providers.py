"""Volume, data quality and outcome metrics per provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import stays
from wardline.functions.measures import percent
from wardline.functions.periods import quarter_label
from wardline.functions.values import flag, or_default, parse_date, parse_number
from wardline.layout import DIAGNOSES, HEADER_DATES, PROCEDURES, UNKNOWN_PAYER
from wardline.operators.columns import stack, union_by_name
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import fill_calendar, cumulative_frame
from wardline.plans.encounters import current_encounters

CONSULTANTS = ("conmd1", "conmd2", "conmd3")
PHYSICIAN_ROLES = ("attmd", "opermd", *CONSULTANTS)


def _parse_dates(*names: str) -> list[Column]:
    return [parse_date(name).alias(name) for name in names]


def quarter_scorecard(extracts: DataFrame) -> DataFrame:
    """Summarize date range, coding depth, date errors, deaths, length of stay and charges per provider and quarter."""
    encounters = current_encounters(
        extracts,
        *_parse_dates(*HEADER_DATES),
        "prdiag",
        "prproc",
        "status",
        parse_number("totalclm").alias("charges"),
        *[
            stays.count_filled_slots(family.codes).alias(family.name)
            for family in (DIAGNOSES, PROCEDURES)
        ],
    )
    dates_in_order = or_default(F.expr("dob <= admdate AND admdate <= disdate"), False)
    quarter_columns = [
        F.year("disdate").alias("disch_year"),
        F.quarter("disdate").alias("disch_qtr"),
    ]
    return encounters.groupBy("provnum", *quarter_columns).agg(
        F.count("*").alias("discharges"),
        F.min("disdate").alias("first_discharge"),
        F.max("disdate").alias("last_discharge"),
        F.count("prdiag").alias("with_pdx"),
        F.count("prproc").alias("with_ppx"),
        F.count_if(stays.died()).alias("deaths"),
        F.count_if(~dates_in_order).alias("date_errors"),
        F.avg("diagnoses").alias("mean_diagnoses"),
        F.avg("procedures").alias("mean_procedures"),
        F.avg(stays.length_of_stay("admdate", "disdate")).alias("mean_stay"),
        F.sum("charges").alias("total_charges"),
    )


def physician_summary(extracts: DataFrame, physicians: DataFrame) -> DataFrame:
    """Count encounters by role per provider and physician, flagging whether the ID exists in ``physicians``."""
    exploded_ids = F.explode(
        F.array_distinct(F.array_compact(F.array(*PHYSICIAN_ROLES)))
    )
    physician_id = F.col("phy_id")
    physician_encounters = current_encounters(extracts, *PHYSICIAN_ROLES).withColumn(
        "phy_id", exploded_ids
    )
    counts = physician_encounters.groupBy("provnum", "phy_id").agg(
        F.count_if(physician_id == F.col("attmd")).alias("attending"),
        F.count_if(physician_id == F.col("opermd")).alias("operating"),
        F.count_if(physician_id.isin(*map(F.col, CONSULTANTS))).alias("consulting"),
        F.count("*").alias("encounters"),
    )
    nulls_last = F.struct(
        F.isnull("phy_name"), "phy_name", F.isnull("specialty"), "specialty"
    )
    physician_lookup = physicians.groupBy("phy_id").agg(
        F.min(nulls_last).alias("listing")
    )
    return lookup_join(counts, physician_lookup, marker="listed").select(
        *counts.columns,
        "listed",
        *[
            or_default(f"listing.{name}", "").alias(name)
            for name in ("phy_name", "specialty")
        ],
    )


def payer_mix_rollup(extracts: DataFrame) -> DataFrame:
    """Roll up discharges and charges by provider, year and payer, with each row's share of its parent's discharges."""
    levels = ("provnum", "disch_year", "payer")
    encounters = current_encounters(
        extracts,
        F.year(parse_date("disdate")).alias("disch_year"),
        or_default("paycode1", UNKNOWN_PAYER).alias("payer"),
        parse_number("totalclm").alias("charges"),
    )
    by_payer = encounters.groupBy(*levels).agg(
        F.count("*").alias("cases"), F.sum("charges").alias("charges")
    )
    sums = [
        or_default(F.sum("cases"), 0).alias("discharges"),
        F.sum("charges").alias("total_charges"),
    ]
    level = (
        F.when(F.grouping("disch_year") == 1, "provider")
        .when(F.grouping("payer") == 1, "year")
        .otherwise("payer")
    )
    subtotals = by_payer.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        level.alias("total_level"), *sums
    )
    total = by_payer.agg(
        F.lit("all").alias("total_level"),
        *sums,
        F.lit(100.0).alias("percent_of_parent"),
    )
    level = F.col("total_level")
    parent_window = Window.partitionBy(
        "provnum", level, F.when(level == "payer", F.col("disch_year"))
    )
    parent_total = F.when(
        level == "provider", total.select("discharges").scalar()
    ).otherwise(F.sum("discharges").over(parent_window))
    rollup = union_by_name(
        [
            subtotals.withColumn(
                "percent_of_parent", percent("discharges", parent_total)
            ),
            total,
        ]
    )
    return rollup.select(
        "total_level", *levels, "discharges", "total_charges", "percent_of_parent"
    )


def monthly_volume_gaps(extracts: DataFrame) -> DataFrame:
    """Count discharges per provider and month, filling in missing months.

    Months with no discharges, or fewer than half the mean of the previous three months, are flagged.
    """
    encounters = current_encounters(
        extracts, F.trunc(parse_date("disdate"), "month").alias("month_start")
    )
    counts = (
        encounters.dropna()
        .groupBy("provnum", "month_start")
        .agg(F.count("*").alias("discharges"))
    )
    prior_months = (
        Window.partitionBy("provnum").orderBy("month_start").rowsBetween(-3, -1)
    )
    discharges = F.col("discharges")
    volume_flag = (
        F.when(discharges == 0, "gap")
        .when(discharges < F.col("prior_mean") / 2, "drop")
        .otherwise("ok")
    )
    months = fill_calendar(counts, ["provnum"], "month_start", "month")
    return months.withColumn(
        "prior_mean", F.avg(discharges).over(prior_months)
    ).withColumn("volume_flag", volume_flag)


def daily_census(extracts: DataFrame) -> DataFrame:
    """Compute daily admissions, discharges and midnight census per provider.

    Each stay produces two events regardless of its length. The census is the running sum of
    admissions minus discharges.
    """
    encounters = current_encounters(
        extracts, *_parse_dates("admdate", "disdate")
    ).filter("admdate <= disdate")
    events = stack(
        "arrives", {True: {"census_date": "admdate"}, False: {"census_date": "disdate"}}
    )
    counts = (
        encounters.select("provnum", events)
        .groupBy("provnum", "census_date")
        .agg(
            F.count_if("arrives").alias("admissions"),
            F.count_if(~F.col("arrives")).alias("discharges"),
        )
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("provnum").orderBy("census_date")
    )
    days = fill_calendar(counts, ["provnum"], "census_date", "day")
    return days.withColumn(
        "midnight_census",
        F.sum(F.expr("admissions - discharges")).over(cumulative_window),
    )


def observed_expected_outcomes(extracts: DataFrame) -> DataFrame:
    """Compare observed and expected deaths and patient days per provider and quarter.

    Expected values apply system-wide rates to the provider's case mix.
    """
    stratum = ("category", "admtype")
    encounters = current_encounters(
        extracts,
        *_parse_dates("admdate", "disdate"),
        stays.diagnosis_category("prdiag").alias("category"),
        "admtype",
        "status",
    ).withColumn("los", stays.length_of_stay("admdate", "disdate"))
    quarter = quarter_label(F.year("disdate"), F.quarter("disdate")).alias(
        "year_quarter"
    )
    stratum_totals = (
        encounters.filter("los > 0 AND category IS NOT NULL AND status IS NOT NULL")
        .groupBy("provnum", quarter, *stratum)
        .agg(
            F.count("*").alias("cases"),
            F.sum(flag(stays.died())).alias("deaths"),
            F.sum("los").alias("days"),
        )
    )
    rates = stratum_totals.groupBy(*stratum).agg(
        *[
            (F.sum(outcome) / F.sum("cases")).alias(f"{outcome}_per_case")
            for outcome in ("deaths", "days")
        ]
    )

    def compare(outcome: str, ratio_name: str) -> list[Column]:
        observed = F.sum(outcome)
        expected = F.sum(F.col("cases") * F.col(f"{outcome}_per_case"))
        return [
            observed.alias(f"observed_{outcome}"),
            expected.alias(f"expected_{outcome}"),
            F.try_divide(observed, expected).alias(ratio_name),
        ]

    return (
        lookup_join(stratum_totals, rates, stratum)
        .groupBy("provnum", "year_quarter")
        .agg(
            F.sum("cases").alias("qualified"),
            *compare("deaths", "death_ratio"),
            *compare("days", "stay_ratio"),
        )
    )
