"""Intake jobs that produce a standard encounter file by appending, converting or assembling inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.errors import CheckFailed
from wardline.functions.measures import percent
from wardline.functions.values import parse_date
from wardline.layout import FLAT_COLUMNS, RECORD_COLUMNS
from wardline.operators.checks import reconcile_counts
from wardline.operators.columns import detect_schema_drift, null_missing
from wardline.operators.dedupe import duplicate_counts
from wardline.operators.profiling import describe_dates, value_counts
from wardline.plans.intake import extracts as extract_plans
from wardline.plans.intake import legacy, split, split_checks, submissions
from wardline.plans.review.attributes import ATTRIBUTES
from wardline.sources.delimited import PIPE
from wardline.sources.encounters import (
    sort_for_export,
    open_extracts,
    read_encounter_file,
    write_encounter_file,
)
from wardline.sources.legacy import read_legacy_lines
from wardline.sources.releases import Draft, Release, open_release
from wardline.sources.tables import Source, read_raw
from wardline.workspace import checkpoint, run_concurrently, stage

ENCOUNTER_FILE = "encounters"


def read_output(release: Release) -> DataFrame:
    """Read the records from a release's encounter file."""
    return read_encounter_file(release.spark, release.path(ENCOUNTER_FILE))


def _write_records(draft: Draft, records: DataFrame) -> int:
    rows_written = write_encounter_file(records, draft.new_path(ENCOUNTER_FILE))
    draft.report(rows_written=rows_written)
    return rows_written


def _write_with_reports(
    draft: Draft, records: DataFrame, reports: Mapping[str, DataFrame]
) -> int:
    rows_written, _ = run_concurrently(
        draft.spark,
        lambda: _write_records(draft, records),
        lambda: draft.write_all(reports),
    )
    return rows_written


def combine_step(
    draft: Draft,
    deliveries: Mapping[int, DataFrame],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Union flat deliveries into one table of records, reporting each delivery's missing and extra columns."""
    draft.report(
        layouts={
            delivery_no: detect_schema_drift(df, [*passthrough_columns, *FLAT_COLUMNS])
            for delivery_no, df in deliveries.items()
        }
    )
    return extract_plans.combine_deliveries(deliveries, passthrough_columns)


def merge_step(draft: Draft, extracts: DataFrame, keys: Sequence[str]) -> None:
    """Write the merged encounter file and reconcile its row count against an independent count of the keys."""
    row_counts = checkpoint(extract_plans.count_extract_rows(extracts, keys))
    reports = {
        "discharge_dates": extract_plans.discharge_date_profile(
            extracts, keys, row_counts
        ),
        "reconciliation": extract_plans.append_reconciliation(
            extracts, keys, row_counts
        ),
    }
    rows_written = _write_with_reports(
        draft, sort_for_export(extract_plans.merge_extracts(extracts, keys)), reports
    )
    last_append = draft.read("reconciliation").orderBy(F.desc("batch_no")).first()
    expected_rows = (
        last_append.final_rows
        if last_append
        else (row_counts.agg(F.sum("kept")).first()[0] or 0)
    )
    reconcile_counts({"merged rows": rows_written}, {"merged rows": expected_rows})


def append_extracts(
    spark: SparkSession,
    sources: Source | Sequence[str],
    output: str,
    keys: Sequence[str] = ("pcn",),
) -> Release:
    """Merge a base extract and later overlapping extracts into one file, keeping the latest record per key."""
    extracts = open_extracts(spark, sources, required=[*keys, "disdate"])
    draft = open_release(spark, output).draft()
    draft.report(extracts=extracts.findings)
    merge_step(draft, extracts.rows, keys)
    return draft.publish()


def convert_legacy(
    spark: SparkSession, source: Source, output: str, providers: Mapping[str, str]
) -> Release:
    """Convert a legacy submission into an encounter file. ``providers`` maps submitter ids to provider numbers."""
    submitted_records = legacy.parse_submitted_records(read_legacy_lines(spark, source))
    records = stage(legacy.convert_records(submitted_records, providers), "converted")
    reports = {
        "recodes": legacy.audit_recodes(submitted_records, providers),
        "duplicates": duplicate_counts(records, ["pcn"]),
        "discharge_dates": describe_dates(records, parse_date("disdate")),
        "campus_month_counts": legacy.campus_month_counts(records),
    }
    draft = open_release(spark, output).draft()
    rows_written = _write_with_reports(
        draft, sort_for_export(records.select(*RECORD_COLUMNS)), reports
    )
    duplicate_stats = draft.read("duplicates").first().asDict()
    draft.report(duplicates=duplicate_stats)
    reconcile_counts(
        {"converted rows": rows_written},
        {"converted rows": duplicate_stats["distinct_rows"]},
    )
    return draft.publish()


def quarantine_step(draft: Draft, assembly: split.Assembly) -> DataFrame:
    """Store the child rows rejected during assembly as ``quarantine`` and return them."""
    return draft.store("quarantine", assembly.rejected_rows())


def _file_reports_step(draft: Draft, submission: split.SplitSubmission) -> DataFrame:
    """Write the per-file reports and return the child row counts."""
    child_counts = checkpoint(split.count_child_rows(submission))
    draft.write_all(
        {
            "attribute_values": value_counts(submission.discharges, ATTRIBUTES),
            "discharge_dates": describe_dates(
                submission.headers, parse_date("disdate")
            ),
            "sequence_profile": split.sequence_profile(child_counts),
            "poa_values": split_checks.poa_values(child_counts),
        }
    )
    return child_counts


def _encounter_reports_step(
    draft: Draft, assembly: split.Assembly, child_counts: DataFrame
) -> None:
    def percent_matched(family: str) -> Column:
        sums = [
            F.sum(F.when(F.col("family") == family, F.col(name)))
            for name in ("matched", "discharges")
        ]
        return percent(*sums).alias(family)

    coverage_observation = Observation()
    failure_observation = Observation()
    checks = split_checks.provider_summary(child_counts, assembly.records_per_key())
    draft.write_all(
        {
            "duplicates": submissions.split_duplicate_counts(assembly.encounters),
            "coverage": assembly.coverage().observe(
                coverage_observation, *map(percent_matched, split.EXPECTED_COVERAGE)
            ),
            "repeated_keys": assembly.records_per_key().filter("records > 1"),
            "provider_checks": checks.observe(
                failure_observation,
                F.count_if(~F.col("passed")).alias("providers_failing_checks"),
            ),
        }
    )
    draft.report(
        percent_with_children=coverage_observation.get,
        expected_percent=split.EXPECTED_COVERAGE,
        **failure_observation.get,
    )


def _profile_step(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write the ``column_profile`` of the tables and return each table's row count."""
    observation = Observation()
    row_count_exprs = [
        F.max(F.when(F.col("table_name") == name, F.col("total_rows"))).alias(name)
        for name in tables
    ]
    draft.write(
        "column_profile",
        submissions.profile_tables(tables).observe(observation, *row_count_exprs),
    )
    return observation.get


def _assemble_step(
    draft: Draft, tables: Mapping[str, DataFrame], row_counts: Mapping[str, int]
) -> None:
    submission = split.SplitSubmission.of(
        *map(null_missing, tables.values()),
        discharge_rows=row_counts["split_discharges"],
        child_rows=row_counts["split_diagnoses"] + row_counts["split_procedures"],
    ).staged()
    assembly, child_counts = run_concurrently(
        draft.spark,
        lambda: split.Assembly.of(submission),
        lambda: _file_reports_step(draft, submission),
    )
    run_concurrently(
        draft.spark,
        lambda: _write_records(draft, assembly.records()),
        lambda: quarantine_step(draft, assembly),
        lambda: _encounter_reports_step(draft, assembly, child_counts),
    )


def assemble_split(
    spark: SparkSession,
    discharges: Source,
    diagnoses: Source,
    procedures: Source,
    output: str,
) -> Release:
    """Assemble the three files of a split submission into an encounter file, quarantining invalid child rows.

    Each input is read twice: once for profiling and once for the deduplicated rows that all later steps
    use. A provider that fails the ``provider_checks`` is reported but does not fail the run.
    """
    sources = {
        "split_discharges": discharges,
        "split_diagnoses": diagnoses,
        "split_procedures": procedures,
    }
    tables = {name: read_raw(spark, source, name) for name, source in sources.items()}
    draft = open_release(spark, output).draft()
    _assemble_step(draft, tables, _profile_step(draft, tables))
    if spark.read.text(draft.path(ENCOUNTER_FILE)).first().value != PIPE.join(
        FLAT_COLUMNS
    ):
        raise CheckFailed(
            "the assembled file does not have the columns of the standard layout"
        )
    return draft.publish()
