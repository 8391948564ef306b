"""Diagnosis and procedure coding statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import percent
from wardline.functions.stays import reported_poa
from wardline.functions.values import parse_date
from wardline.layout import DIAGNOSES, PROCEDURES, SlotFamily
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import top_n_per_key
from wardline.operators.records import unpivot_slots
from wardline.plans.encounters import current_encounters


def _code_occurrences(
    encounters: DataFrame, family: SlotFamily, *keep: str
) -> DataFrame:
    """Return one row per code occurrence in the given slot family.

    ``first_use`` flags a code's first occurrence in an encounter, so distinct encounters can be counted
    without shuffling by encounter key.
    """
    slots = unpivot_slots(
        encounters, family, [*keep, F.col(family.codes).alias("all_codes")]
    )
    return slots.withColumn(
        "first_use", F.array_position("all_codes", F.col("code")) == F.col("seq") + 1
    )


def _occurrence_counts() -> list[Column]:
    return [
        F.count_if(F.col("seq") == 0).alias("principal_count"),
        F.count_if(F.col("seq") > 0).alias("secondary_count"),
        F.count_if("first_use").alias("encounters"),
    ]


def diagnosis_code_summary(extracts: DataFrame) -> DataFrame:
    """Count each diagnosis code's occurrences by principal or secondary position and by present-on-admission value."""
    encounters = current_encounters(extracts, DIAGNOSES.codes, DIAGNOSES.details)
    poa = F.col("detail")
    return (
        _code_occurrences(encounters, DIAGNOSES, "provnum")
        .groupBy(F.col("code").alias("dx"))
        .agg(
            *_occurrence_counts(),
            F.count_distinct("provnum").alias("providers"),
            F.count_if(poa == "Y").alias("poa_yes"),
            F.count_if(poa == "N").alias("poa_no"),
            F.count_if(poa.isin("1", "E")).alias("poa_exempt"),
            F.count_if(poa.isNull()).alias("poa_missing"),
            F.count_if(~poa.isin("Y", "N", "1", "E")).alias("poa_other"),
        )
    )


def misspelt_diagnoses(extracts: DataFrame) -> DataFrame:
    """Find the diagnosis codes that each provider submits with dots, spaces or lowercase letters.

    Codes are matched exactly everywhere, so these occurrences are not included in the counts for ``standard_dx``.
    """
    slots = current_encounters(extracts, DIAGNOSES.codes).select(
        "provnum", F.explode(DIAGNOSES.codes).alias("dx")
    )
    counts = slots.dropna().groupBy("provnum", "dx").agg(F.count("*").alias("uses"))
    system_counts = counts.groupBy(F.col("dx").alias("standard_dx")).agg(
        F.sum("uses").alias("standard_uses")
    )
    misspelt = counts.withColumn(
        "standard_dx", F.upper(F.translate("dx", ". ", ""))
    ).filter("dx != standard_dx")
    return lookup_join(misspelt, system_counts).fillna({"standard_uses": 0})


def procedure_code_summary(extracts: DataFrame) -> DataFrame:
    """Summarize each procedure code's occurrences, distinct operating physicians and mean days from admission."""
    admit_date = parse_date("admdate").alias("admitted")
    encounters = current_encounters(
        extracts, "opermd", admit_date, PROCEDURES.codes, PROCEDURES.details
    )
    return (
        _code_occurrences(encounters, PROCEDURES, "opermd", "admitted")
        .groupBy(F.col("code").alias("px"))
        .agg(
            *_occurrence_counts(),
            F.count_distinct("opermd").alias("operators"),
            F.count_if(F.isnull("detail")).alias("undated"),
            F.avg(F.datediff(parse_date("detail"), "admitted")).alias(
                "mean_days_from_admission"
            ),
        )
    )


def poa_by_quarter(extracts: DataFrame) -> DataFrame:
    """Compute the distribution of present-on-admission values per provider and discharge quarter."""
    discharge_date = parse_date("disdate").alias("discharged")
    encounters = current_encounters(
        extracts, discharge_date, DIAGNOSES.codes, DIAGNOSES.details
    )
    quarter_columns = [
        F.year("discharged").alias("disch_year"),
        F.quarter("discharged").alias("disch_qtr"),
    ]
    period_key = ["provnum", "disch_year", "disch_qtr"]
    counts = (
        unpivot_slots(encounters, DIAGNOSES, ["provnum", *quarter_columns])
        .groupBy(*period_key, reported_poa("detail").alias("poa"))
        .agg(F.count("*").alias("diagnoses"))
    )
    period_total = F.sum("diagnoses").over(Window.partitionBy(*period_key))
    return counts.withColumn("percent_of_diagnoses", percent("diagnoses", period_total))


def top_principal_diagnoses(extracts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each provider's most frequent principal diagnoses with their provider and system-wide percentages."""
    encounters = current_encounters(extracts, F.col("prdiag").alias("dx")).filter(
        F.isnotnull("dx")
    )
    counts = encounters.groupBy("provnum", "dx").agg(F.count("*").alias("encounters"))
    top_codes = top_n_per_key(
        counts, ["provnum"], [F.desc("encounters"), "dx"], limit, "dx_rank"
    )
    for key, total_name in (("provnum", "at_provider"), ("dx", "with_code")):
        top_codes = lookup_join(
            top_codes,
            counts.groupBy(key).agg(F.sum("encounters").alias(total_name)),
            [key],
        )
    return top_codes.select(
        "provnum",
        "dx_rank",
        "dx",
        "encounters",
        percent("encounters", "at_provider").alias("provider_percent"),
        percent("with_code", counts.agg(F.sum("encounters")).scalar()).alias(
            "system_percent"
        ),
    )
