"""Profile an encounter file and overwrite the review tables with its contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.stays import count_filled_slots
from wardline.functions.values import is_in, or_default, parse_date
from wardline.layout import (
    CODED_FAMILIES,
    ENCOUNTER_KEY,
    FLAT_COLUMNS,
    PRINCIPAL_CODES,
    RECORD_COLUMNS,
    REQUIRED_FIELDS,
)
from wardline.operators.checks import reconcile_counts, totals
from wardline.operators.columns import null_missing
from wardline.operators.dedupe import duplicate_counts
from wardline.operators.profiling import describe_dates, profile_columns, value_counts
from wardline.plans.review import attributes, audits, tables
from wardline.plans.review.tables import STANDARD_RULES, ReviewRules
from wardline.sources.encounters import open_extracts
from wardline.sources.releases import Draft, Release, open_release
from wardline.sources.tables import Source, open_source, read_table
from wardline.workspace import checkpoint, run_concurrently, stage

REVIEW_TABLES = ("discharges", "diagnoses", "procedures", "physicians")


def stage_records(extracts: DataFrame) -> DataFrame:
    """Deduplicate records, keeping each one's occurrence count (``copies``) and first line ID.

    The result is staged so that the wide input is scanned only once.
    """
    records = extracts.groupBy(*RECORD_COLUMNS, *PRINCIPAL_CODES).agg(
        F.count("*").alias("copies"),
        F.min("line_id").alias("line_id"),
        F.min_by("batch_no", "line_id").alias("batch_no"),
    )
    return stage(records, "records")


def describe_step(
    draft: Draft, records: DataFrame, lookups: DataFrame, organization: str
) -> DataFrame:
    """Enrich records with attribute descriptions and write the match audit for each code lookup."""
    draft.write("lookup_matches", attributes.lookup_match_audit(records, lookups))
    return attributes.describe_records(records, lookups, organization)


def load_step(
    draft: Draft,
    records: DataFrame,
    rules: ReviewRules,
    physicians: DataFrame | None = None,
) -> None:
    """Overwrite the review tables and reconcile each table's row count with its source."""
    outputs = {
        "discharges": tables.discharge_facts(records, rules),
        "diagnoses": tables.diagnosis_long(records),
        "procedures": tables.procedure_long(records),
    }
    slot_counts = {
        family.name: or_default(F.sum(count_filled_slots(family.codes)), 0)
        for family in CODED_FAMILIES
    }
    expected_counts = totals(records, {"discharges": F.count("*"), **slot_counts})
    if physicians is not None:
        outputs["physicians"], expected_counts["physicians"] = (
            tables.physician_table(physicians),
            physicians.count(),
        )
    draft.write_all(outputs)
    actual_counts = dict(
        zip(
            outputs,
            run_concurrently(
                draft.spark, *[draft.read(name).count for name in outputs]
            ),
        )
    )
    reconcile_counts(actual_counts, expected_counts)
    draft.report(stored_rows=actual_counts)


def run_review(
    spark: SparkSession,
    encounters: Source | Sequence[str],
    code_lookups: Source,
    physicians: Source,
    output: str,
    organization: str,
    rules: ReviewRules = STANDARD_RULES,
    strict: bool = False,
) -> Release:
    """Publish the four review tables and the source file's data quality reports as a single release.

    Malformed dates and amounts are reported and loaded as null. If ``strict`` is set, they fail the run.
    """
    extracts = open_extracts(
        spark,
        encounters,
        required=[*REQUIRED_FIELDS, *attributes.ATTRIBUTES],
        ordered=False,
    )
    lookups = read_table(spark, code_lookups, "code_lookups")
    physician_records = null_missing(open_source(spark, physicians))
    is_excluded = is_in("provnum", rules.dropped_providers)
    records, profile = run_concurrently(
        spark,
        lambda: stage_records(extracts.rows.filter(~is_excluded)),
        lambda: checkpoint(
            profile_columns(extracts.flat.filter(~is_excluded), FLAT_COLUMNS)
        ),
    )
    malformed = audits.malformed_values(records)
    if strict:
        audits.raise_if_malformed(malformed)

    draft = open_release(spark, output).draft()
    draft.report(
        extracts=extracts.findings,
        dropped_provider_rows=extracts.rows.filter(is_excluded).count(),
    )
    draft.write_all(
        {
            "malformed_values": malformed,
            "column_profile": profile,
            "discharge_dates": describe_dates(
                records, parse_date("disdate"), weight="copies"
            ),
            "duplicates": duplicate_counts(records, ENCOUNTER_KEY),
            "provider_records": audits.records_per_provider(records),
            "attribute_values": value_counts(records, attributes.ATTRIBUTES),
            "lookup_matches": attributes.lookup_match_audit(records, lookups),
            "attribute_summary": attributes.attribute_summary(
                records, lookups, organization
            ),
        }
    )
    draft.report(malformed_values=draft.read("malformed_values").count())
    load_step(draft, records, rules, physician_records)
    return draft.publish()


def control_totals(release: Release) -> DataFrame:
    """Return per-provider control totals for the release's review tables."""
    return tables.control_totals(
        release.read("discharges"),
        release.read("diagnoses"),
        release.read("procedures"),
    )
