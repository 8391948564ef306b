"""Entry points that run the intake audits against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import LEGACY_PROVIDERS
from wardline.operators.columns import union_by_name
from wardline.plans.intake import extracts, legacy, split, submissions
from wardline.sources.encounters import LINEAGE_COLUMNS, load_extracts
from wardline.sources.tables import load_raw, load_table

SPLIT_TABLES = ("split_discharges", "split_diagnoses", "split_procedures")


def _load_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.parse_submitted_records(load_raw(spark, data_dir, "legacy_records"))


def load_split_submission(spark: SparkSession, data_dir: str) -> split.SplitSubmission:
    """Load the discharge, diagnosis and procedure files of the split submission."""
    return split.SplitSubmission.of(
        *[load_table(spark, data_dir, table) for table in SPLIT_TABLES]
    )


def _load_all_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "extracts": load_extracts(spark, data_dir),
        "legacy": legacy.recode_records(
            _load_legacy_records(spark, data_dir), LEGACY_PROVIDERS
        ),
        "split": load_table(spark, data_dir, "split_discharges"),
    }


def append_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for each appended extract to check that no rows were lost or duplicated."""
    return extracts.append_reconciliation(load_extracts(spark, data_dir))


def discharge_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the discharge date distribution of each extract and of the merged file."""
    return extracts.discharge_date_profile(load_extracts(spark, data_dir))


def pcn_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter numbers shared by multiple providers."""
    return extracts.pcn_collisions(load_extracts(spark, data_dir))


def discharge_sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's position in the exported file and in chronological order."""
    return extracts.sort_positions(load_extracts(spark, data_dir))


def delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each provider's delivery."""
    return extracts.delivery_preview(load_extracts(spark, data_dir))


def legacy_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each legacy line by field count and as a first line, a continuation or an exact duplicate."""
    return legacy.audit_lines(load_raw(spark, data_dir, "legacy_records"))


def legacy_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy values before and after recoding."""
    return legacy.audit_recodes(_load_legacy_records(spark, data_dir), LEGACY_PROVIDERS)


def legacy_campus_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converted legacy records separately by campus, month and provider."""
    return legacy.campus_month_counts(
        legacy.convert_records(_load_legacy_records(spark, data_dir), LEGACY_PROVIDERS)
    )


def child_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's percentage of discharges with diagnoses and with procedures."""
    discharges, *children = (
        load_table(spark, data_dir, table) for table in SPLIT_TABLES
    )
    return split.child_coverage(discharges.distinct(), split.union_children(*children))


def sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosis and procedure rows per sequence number."""
    return split.sequence_profile(
        split.count_child_rows(load_split_submission(spark, data_dir))
    )


def poa_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's fraction of diagnoses marked present on admission (POA) or exempt."""
    return split.poa_fill_rate(load_table(spark, data_dir, "split_diagnoses"))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by key and by full row in each submission."""
    return union_by_name(
        [
            submissions.extract_duplicate_counts(load_extracts(spark, data_dir)),
            submissions.split_duplicate_counts(
                split.build_encounter_table(load_split_submission(spark, data_dir))
            ),
        ]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every column in the extracts and the split files."""
    tables = {
        table: load_raw(spark, data_dir, table)
        for table in ("encounter_extracts", *SPLIT_TABLES)
    }
    return submissions.profile_tables(
        {table: df.drop(*LINEAGE_COLUMNS) for table, df in tables.items()}
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's encounters by the sources they appear in."""
    return submissions.source_overlap(_load_all_sources(spark, data_dir))


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields with conflicting values across sources, per provider."""
    return submissions.source_disagreements(
        *_load_all_sources(spark, data_dir).values()
    )


def padded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters whose key has leading or trailing spaces."""
    return extracts.padded_keys(load_extracts(spark, data_dir))
