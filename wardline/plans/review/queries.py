"""Queries that build the review tables and audits from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import ORGANIZATION
from wardline.functions.recodes import recode_values
from wardline.layout import (
    DIAGNOSES,
    ENCOUNTER_KEY,
    HEADER_COLUMNS,
    PRINCIPAL_CODES,
    PROCEDURES,
)
from wardline.operators.columns import union_by_name
from wardline.operators.profiling import value_distribution
from wardline.plans.encounters import distinct_records
from wardline.plans.reporting.catalog import REPORT_CODES
from wardline.plans.review import attributes, audits, tables
from wardline.sources.encounters import load_extracts
from wardline.sources.tables import load_table


def _records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_records(load_extracts(spark, data_dir), *columns)


def discharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed discharge fact table."""
    return tables.discharge_facts(
        _records(spark, data_dir, *HEADER_COLUMNS, *PRINCIPAL_CODES)
    )


def diagnosis_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format diagnosis table."""
    columns = (*ENCOUNTER_KEY, "disdate", DIAGNOSES.codes, DIAGNOSES.details)
    return tables.diagnosis_long(_records(spark, data_dir, *columns))


def procedure_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format procedure table."""
    columns = (
        *ENCOUNTER_KEY,
        "admdate",
        "disdate",
        PROCEDURES.codes,
        PROCEDURES.details,
    )
    return tables.procedure_long(_records(spark, data_dir, *columns))


def physician_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the physician review table."""
    return tables.physician_table(load_table(spark, data_dir, "physicians"))


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by admission source, admission type, payer, discharge status, sex and race."""
    records = _records(spark, data_dir, *attributes.ATTRIBUTES)
    return attributes.attribute_summary(
        records, load_table(spark, data_dir, "code_lookups"), ORGANIZATION
    )


def attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank submitted values of the six attributes by descending frequency, including those not in a code list."""
    return value_distribution(
        _records(spark, data_dir, *attributes.ATTRIBUTES), attributes.ATTRIBUTES
    )


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's matched and unmatched values against the five code lists."""
    records = _records(spark, data_dir, "provnum", *attributes.LISTED_ATTRIBUTES)
    return attributes.lookup_match_audit(
        records, load_table(spark, data_dir, "code_lookups")
    )


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for nulls in the seven required fields."""
    return audits.required_fields_check(load_extracts(spark, data_dir))


def malformed_value_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report malformed dates and amounts. With ``strict``, raise an error if there are any."""
    malformed = audits.malformed_values(load_extracts(spark, data_dir))
    if strict:
        audits.raise_if_malformed(malformed)
    return malformed


def provider_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per provider and compare the providers with the roster."""
    records = _records(spark, data_dir, *ENCOUNTER_KEY)
    return audits.provider_record_counts(
        records, load_table(spark, data_dir, "hospitals")
    )


def slot_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-slot counts between the wide file and the long-format tables."""
    columns = (DIAGNOSES.codes, DIAGNOSES.details, PROCEDURES.codes, PROCEDURES.details)
    return audits.slot_count_reconciliation(_records(spark, data_dir, *columns))


def procedure_date_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures whose date is missing, malformed or outside the stay."""
    return audits.procedure_date_exceptions(load_extracts(spark, data_dir))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile detail charges with the total charge of each itemized encounter."""
    return audits.charge_reconciliation(load_extracts(spark, data_dir))


def code_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate, incomplete or unused code list entries."""
    metrics = union_by_name(
        load_table(spark, data_dir, table)
        for table in ("facility_metrics", "quarterly_metrics")
    )
    metric_codes = metrics.select(recode_values("metric_code", REPORT_CODES))
    lookups = load_table(spark, data_dir, "code_lookups")
    return attributes.code_list_audit(
        load_extracts(spark, data_dir), metric_codes, lookups
    )
