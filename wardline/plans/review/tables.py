"""Review tables, each derived with narrow transformations (no joins or shuffles)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import stays
from wardline.functions.values import flag, or_default, parse_date, parse_number
from wardline.layout import (
    DIAGNOSES,
    ENCOUNTER_KEY,
    HEADER_DATES,
    PLACEHOLDER_PROVIDER,
    PROCEDURES,
)
from wardline.operators.columns import union_by_name
from wardline.operators.records import unpivot_slots


@dataclass(frozen=True)
class ReviewRules:
    """Organization-specific rules for loading the review tables."""

    dropped_providers: tuple[str, ...] = ()
    missing_charge: float | None = None
    round_age: bool = True


STANDARD_RULES = ReviewRules()
HOSPITAL_SYSTEM_RULES = ReviewRules(
    dropped_providers=(PLACEHOLDER_PROVIDER,), missing_charge=0.0, round_age=False
)


def discharge_facts(
    records: DataFrame, rules: ReviewRules = STANDARD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record and add date parts, length of stay, age and error flags. Null strings become empty."""
    typed = records.withColumns(
        {
            **{name: parse_date(name) for name in HEADER_DATES},
            "totalclm": F.when(F.isnull("totalclm"), rules.missing_charge).otherwise(
                parse_number("totalclm")
            ),
            "pdx": F.col("prdiag"),
            "ppx": F.col("prproc"),
            "payer": F.col("paycode1"),
        }
    )
    base_columns = (
        "provnum",
        "pcn",
        "mrn",
        "admdate",
        "disdate",
        "totalclm",
        "pdx",
        "ppx",
        "sex",
        "race",
        "admtype",
        "admsrc",
        "status",
        "payer",
        "dob",
        "attmd",
        "opermd",
    )
    derived_columns = {
        "disch_year": F.year("disdate"),
        "disch_qtr": F.quarter("disdate"),
        "disch_month": F.month("disdate"),
        "discharges": F.lit(1),
        "cases_w_pdx": flag(F.isnotnull("pdx")),
        "cases_w_ppx": flag(F.isnotnull("ppx")),
        "los": stays.length_of_stay("admdate", "disdate"),
        "age_in_days": F.datediff("admdate", "dob"),
        "age_in_years": stays.age_in_years("dob", "admdate", rules.round_age),
        "dob_gt_admdt": flag(F.expr("dob > admdate")),
        "admdt_gt_dischdt": flag(F.expr("admdate > disdate")),
        "dob_null": flag(F.isnull("dob")),
        "admit_date_null": flag(F.isnull("admdate")),
        "disch_date_null": flag(F.isnull("disdate")),
        "died": flag(stays.died()),
    }
    return typed.select(*keep, *base_columns).withColumns(derived_columns).fillna("")


def _match_status() -> Column:
    """Return ``left_only`` if the slot's detail is null, otherwise ``both``."""
    return (
        F.when(F.isnull("detail"), "left_only").otherwise("both").alias("match_status")
    )


def diagnosis_long(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot diagnosis slots to one row per non-null code, with the corresponding POA value."""
    slots = unpivot_slots(
        records,
        DIAGNOSES,
        [*keep, *ENCOUNTER_KEY, parse_date("disdate").alias("disdate")],
    )
    poa = stays.reported_poa("detail").alias("poa")
    return slots.select(
        *keep,
        *ENCOUNTER_KEY,
        "disdate",
        "seq",
        F.col("code").alias("dx"),
        poa,
        _match_status(),
    )


def procedure_long(records: DataFrame) -> DataFrame:
    """Unpivot procedure slots to one row per non-null code. ``match_status`` flags dates imputed from admission."""
    dates = [
        parse_date("disdate").alias("disch_date"),
        parse_date("admdate").alias("admit_date"),
    ]
    return unpivot_slots(records, PROCEDURES, [*ENCOUNTER_KEY, *dates]).select(
        *ENCOUNTER_KEY,
        "disch_date",
        "admit_date",
        "seq",
        F.col("code").alias("px"),
        stays.procedure_date("detail", "admit_date").alias("px_date"),
        _match_status(),
    )


def physician_table(physicians: DataFrame) -> DataFrame:
    """Return the physician list with null strings replaced by empty strings."""
    return physicians.fillna("")


def control_totals(
    discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Aggregate the three review tables by provider for reconciliation with the submitter's totals."""
    combined = union_by_name(
        [
            discharges.selectExpr(
                "nullif(provnum, '') AS provnum",
                "died",
                "totalclm",
                "los",
                "age_in_years",
            ),
            diagnoses.select("provnum", "poa"),
            procedures.select("provnum", "match_status"),
        ]
    )
    return combined.groupBy("provnum").agg(
        F.count("died").alias("discharges"),
        or_default(F.sum("died"), 0).alias("deaths"),
        F.sum("totalclm").alias("total_charges"),
        F.sum("los").alias("total_stay"),
        F.sum(F.round("age_in_years").cast("long")).alias("total_age"),
        F.count("poa").alias("diagnoses"),
        F.count_if(F.col("poa") == "1").alias("exempt_diagnoses"),
        F.count("match_status").alias("procedures"),
        F.count_if(F.col("match_status") == "left_only").alias("undated_procedures"),
    )
