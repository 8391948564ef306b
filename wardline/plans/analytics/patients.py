"""Longitudinal patient analyses. None of these plans compares a patient's encounters pairwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.stays import died, short_zip
from wardline.functions.values import is_in, or_default, parse_date
from wardline.layout import (
    STATUS_DIED,
    ENCOUNTER_KEY,
    PLACEHOLDER_MRN,
    STATUS_TRANSFERRED,
)
from wardline.operators.columns import stack
from wardline.operators.components import connected_components
from wardline.operators.joins import never_broadcast, salted_join
from wardline.plans.encounters import current_encounters
from wardline.workspace import checkpoint

CHART_KEY = ("provnum", "mrn")
PERSON_KEY = ("dob", "sex", "zip")


def valid_mrn() -> Column:
    """Return the medical record number (MRN), or null if it is the placeholder value."""
    return F.nullif("mrn", F.lit(PLACEHOLDER_MRN)).alias("mrn")


def _person_key_columns() -> list[Column | str]:
    return [parse_date("dob").alias("dob"), "sex", short_zip("zip").alias("zip")]


def _stays_with_valid_dates(extracts: DataFrame, *columns: Column | str) -> DataFrame:
    dates = [parse_date(name).alias(name) for name in ("admdate", "disdate")]
    return current_encounters(extracts, *dates, "status", *columns).filter(
        "admdate <= disdate"
    )


def readmissions(extracts: DataFrame, within_days: int = 30) -> DataFrame:
    """Return each discharge with the first readmission to the same provider in the next ``within_days`` days.

    Deaths and transfers do not count as index discharges. Stays are first aggregated to one row per
    patient and day, so a window partition is bounded by the number of calendar days even when millions
    of encounters share an MRN.
    """
    stays = checkpoint(
        _stays_with_valid_dates(extracts, valid_mrn()).filter(F.isnotnull("mrn"))
    )
    events = stack("arrives", {True: {"day": "admdate"}, False: {"day": "disdate"}})
    daily_events = (
        stays.select(*CHART_KEY, "pcn", events)
        .groupBy(*CHART_KEY, "day")
        .agg(F.min(F.when(F.col("arrives"), F.struct("day", "pcn"))).alias("admission"))
    )
    later_days = (
        Window.partitionBy(*CHART_KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_admissions = (
        daily_events.withColumn("next", F.min("admission").over(later_days))
        .selectExpr(
            *CHART_KEY,
            "day AS disdate",
            "next.pcn AS readmit_pcn",
            "datediff(next.day, day) AS days_to_readmit",
        )
        .filter(F.col("days_to_readmit") <= within_days)
    )
    index_stays = stays.filter(~is_in("status", (STATUS_DIED, STATUS_TRANSFERRED)))
    is_readmitted = F.isnotnull("readmit_pcn").alias("readmitted")
    return salted_join(index_stays, next_admissions, [*CHART_KEY, "disdate"]).select(
        *ENCOUNTER_KEY,
        "mrn",
        "disdate",
        is_readmitted,
        "readmit_pcn",
        "days_to_readmit",
    )


def overlapping_stays(extracts: DataFrame) -> DataFrame:
    """Flag stays that begin before an earlier stay of the same patient at the same provider has ended.

    Stays are ordered by admission date, discharge date and ``pcn``. ``earlier_pcn`` is the earlier stay
    with the latest discharge. Stays with the same dates are aggregated to one row first, so a window
    partition is bounded by the number of distinct date ranges.
    """
    stays = checkpoint(
        _stays_with_valid_dates(extracts, valid_mrn()).filter(F.isnotnull("mrn"))
    )
    span_key = [*CHART_KEY, "admdate", "disdate"]
    latest_discharge_first = F.struct(
        -F.unix_date("disdate"), "admdate", "pcn", "disdate"
    )
    earlier_spans = (
        Window.partitionBy(*CHART_KEY)
        .orderBy("admdate", "disdate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = stays.groupBy(*span_key).agg(F.min(latest_discharge_first).alias("first"))
    spans = spans.withColumn("before", F.min("first").over(earlier_spans))

    earlier_stay = F.least(
        "before", F.when(F.col("pcn") != F.col("first.pcn"), F.col("first"))
    )
    overlaps = or_default(earlier_stay["disdate"] > F.col("admdate"), False)
    return salted_join(stays, spans, span_key).select(
        *ENCOUNTER_KEY,
        *span_key[1:],
        overlaps.alias("overlapping"),
        F.when(overlaps, earlier_stay["pcn"]).alias("earlier_pcn"),
        F.when(
            overlaps, F.datediff(F.least("disdate", earlier_stay["disdate"]), "admdate")
        ).alias("overlap_days"),
    )


def link_patients(extracts: DataFrame) -> DataFrame:
    """Assign patient IDs by transitively linking encounters on provider and MRN, or on birth date, sex and ZIP.

    For each of the two match keys, an encounter is linked only to the first encounter with the same
    value. This yields the same connected components as linking all pairs.
    """
    encounters = checkpoint(
        current_encounters(extracts, valid_mrn(), *_person_key_columns())
    )

    def build_edges(match_key: tuple[str, ...]) -> DataFrame:
        members = encounters.select("line_id", *match_key).dropna()
        groups = members.groupBy(*match_key).agg(
            F.min("line_id").alias("first"), F.count("*").alias("size")
        )
        return salted_join(
            members, groups.filter("size > 1"), match_key, "inner"
        ).select("line_id", "first")

    components = connected_components(
        build_edges(CHART_KEY).union(build_edges(PERSON_KEY)), "line_id", "first"
    )
    labelled = never_broadcast(encounters).join(
        components, F.col("line_id") == F.col("node"), "left"
    )
    patients = checkpoint(
        labelled.select(
            *ENCOUNTER_KEY, F.coalesce("component", "line_id").alias("patient_id")
        )
    )
    patient_stats = patients.groupBy("patient_id").agg(
        F.count("*").alias("patient_encounters"),
        F.count_distinct("provnum").alias("patient_providers"),
    )
    return salted_join(patients, patient_stats, ["patient_id"], "inner")


def _transfer_links(stays: DataFrame) -> DataFrame:
    """Build edges with the same connected components as the full transfer graph, at most two per stay and day.

    Sending and receiving stays are joined on person and day. Each is linked to the other side's stays
    with the lowest and highest provider number, excluding its own provider. Those two providers differ
    whenever that side has more than one, so every stay with a transfer match gets an edge.
    """
    is_transfer_out = F.col("status") == STATUS_TRANSFERRED
    sides = {
        "admission": {"day": "admdate", "sends": F.lit(False)},
        "same day": {
            "day": F.when(is_transfer_out, F.col("disdate")),
            "sends": F.lit(True),
        },
        "next day": {
            "day": F.when(is_transfer_out, F.date_add("disdate", 1)),
            "sends": F.lit(True),
        },
    }
    join_key = [*PERSON_KEY, "day"]
    events = stays.select(
        *PERSON_KEY, F.struct("provnum", "line_id").alias("stay"), stack("side", sides)
    ).dropna()

    def get_min_max_stays(condition: Column) -> Column:
        return F.array(
            F.min(F.when(condition, F.col("stay"))),
            F.max(F.when(condition, F.col("stay"))),
        )

    candidates = events.groupBy(*join_key).agg(
        get_min_max_stays(F.col("sends")).alias("senders"),
        get_min_max_stays(~F.col("sends")).alias("receivers"),
    )
    candidates = candidates.filter(
        "senders[0] IS NOT NULL AND receivers[0] IS NOT NULL"
    )
    edges = salted_join(events, candidates, join_key, "inner").selectExpr(
        "stay", "explode(IF(sends, receivers, senders)) AS partner"
    )
    return edges.filter("stay.provnum != partner.provnum").selectExpr(
        "stay.line_id", "partner.line_id AS partner"
    )


def transfer_episodes(extracts: DataFrame) -> DataFrame:
    """Group stays into episodes of care, following inter-hospital transfer chains of any length."""
    stays = checkpoint(
        _stays_with_valid_dates(extracts, *_person_key_columns()).dropna(
            subset=PERSON_KEY
        )
    )
    components = connected_components(_transfer_links(stays), "line_id", "partner")
    episode_stays = never_broadcast(stays).join(
        components, F.col("line_id") == F.col("node")
    )
    return episode_stays.groupBy(F.col("component").alias("episode_id")).agg(
        F.count("*").alias("encounters"),
        F.count_distinct("provnum").alias("providers"),
        F.min("admdate").alias("first_admission"),
        F.max("disdate").alias("last_discharge"),
        F.bool_or(died()).alias("died"),
    )
