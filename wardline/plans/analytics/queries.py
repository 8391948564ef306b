"""Entry points that load tables from a data directory and run the analytics plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.layout import FLAT_COLUMNS
from wardline.operators.profiling import estimate_cardinalities
from wardline.plans.analytics import (
    coding,
    comorbidity,
    corrections,
    estimates,
    patients,
    providers,
)
from wardline.sources.encounters import load_extracts
from wardline.sources.tables import load_raw, load_table


def diagnosis_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of each diagnosis code."""
    return coding.diagnosis_code_summary(load_extracts(spark, data_dir))


def misspelt_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's dotted, padded or lowercase diagnosis codes with their normalized form."""
    return coding.misspelt_diagnoses(load_extracts(spark, data_dir))


def procedure_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage and timing of each procedure code."""
    return coding.procedure_code_summary(load_extracts(spark, data_dir))


def poa_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize present-on-admission coding per provider and quarter."""
    return coding.poa_by_quarter(load_extracts(spark, data_dir))


def top_principal_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's ten most frequent principal diagnoses."""
    return coding.top_principal_diagnoses(load_extracts(spark, data_dir))


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis code pairs that co-occur in at least ten encounters."""
    return comorbidity.diagnosis_pairs(load_table(spark, data_dir, "split_diagnoses"))


def provider_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's quarterly data quality scorecard."""
    return providers.quarter_scorecard(load_extracts(spark, data_dir))


def physician_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each physician's encounters by provider and role."""
    return providers.physician_summary(
        load_extracts(spark, data_dir), load_table(spark, data_dir, "physicians")
    )


def payer_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discharges and charges by provider, year and payer, with subtotals."""
    return providers.payer_mix_rollup(load_extracts(spark, data_dir))


def monthly_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a provider's submissions appear missing or incomplete."""
    return providers.monthly_volume_gaps(load_extracts(spark, data_dir))


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily admissions, discharges and midnight census per provider."""
    return providers.daily_census(load_extracts(spark, data_dir))


def observed_expected_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's quarterly deaths and patient days with the values expected for its case mix."""
    return providers.observed_expected_outcomes(load_extracts(spark, data_dir))


def field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per extract and column."""
    return corrections.field_corrections(load_extracts(spark, data_dir))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's lag from discharge to submission."""
    return corrections.late_submissions(load_extracts(spark, data_dir))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discharge, excluding deaths and transfers, with its 30-day readmission, if any."""
    return patients.readmissions(load_extracts(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stays in the monthly deliveries that begin during an earlier stay of the same patient."""
    return patients.overlapping_stays(
        load_extracts(spark, data_dir, "monthly_deliveries")
    )


def patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a patient ID to each encounter using record linkage."""
    return patients.link_patients(load_extracts(spark, data_dir))


def transfer_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of care that span multiple hospitals."""
    return patients.transfer_episodes(load_extracts(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each encounter column."""
    return estimate_cardinalities(
        load_raw(spark, data_dir, "encounter_extracts"), FLAT_COLUMNS
    )


def approx_stay_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay and total charge percentiles per provider."""
    return estimates.stay_charge_quantiles(load_extracts(spark, data_dir))


def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent diagnosis codes in the split submission."""
    return estimates.frequent_diagnoses(load_table(spark, data_dir, "split_diagnoses"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 encounters per provider."""
    return estimates.review_sample(load_extracts(spark, data_dir))
