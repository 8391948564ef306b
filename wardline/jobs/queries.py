"""Run jobs and individual job steps against a data directory. Any output goes to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.defaults import (
    FIRST_SCORED_DAY,
    LEGACY_PROVIDERS,
    ORGANIZATION,
    REPORT_SETTINGS,
)
from wardline.jobs import (
    discharge_months,
    encounter_store,
    extract_files,
    facility_export,
    facility_reports,
    handover,
    intake,
    modelling,
    monthly,
    report_steps,
    review,
)
from wardline.layout import VERSION_ORDER
from wardline.operators.records import to_nested
from wardline.plans.analytics.estimates import estimate_distinct_patients
from wardline.plans.intake.queries import SPLIT_TABLES, load_split_submission
from wardline.plans.intake.split import Assembly
from wardline.plans.reporting import trends
from wardline.plans.reporting.queries import load_facts, load_four_quarters, load_titles
from wardline.plans.review.attributes import DESCRIPTION_COLUMNS
from wardline.plans.review.tables import (
    HOSPITAL_SYSTEM_RULES,
    STANDARD_RULES,
    ReviewRules,
)
from wardline.sources.encounters import load_extracts
from wardline.sources.releases import Release, run_step
from wardline.sources.tables import load_raw, load_table, table_path
from wardline.workspace import scratch_folder


def append_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts into one encounter file and return its records."""
    source = table_path(data_dir, "encounter_extracts")
    return to_nested(
        intake.read_output(
            intake.append_extracts(spark, source, scratch_folder(spark, "append"))
        )
    )


def single_file_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts, export them as a single file, and return its header and records in file order."""
    work_dir = scratch_folder(spark, "handover")
    intake.append_extracts(
        spark, table_path(data_dir, "encounter_extracts"), f"{work_dir}/merged"
    )
    handover.export_single_file(
        spark, f"{work_dir}/merged", f"{work_dir}/delivered/encounters.txt"
    )
    return handover.read_single_file(spark, f"{work_dir}/delivered/encounters.txt")


def convert_legacy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy submission into an encounter file and return its records."""
    source = table_path(data_dir, "legacy_records")
    output_dir = scratch_folder(spark, "convert")
    return to_nested(
        intake.read_output(
            intake.convert_legacy(spark, source, output_dir, LEGACY_PROVIDERS)
        )
    )


def _run_assembly(spark: SparkSession, data_dir: str) -> Release:
    sources = [table_path(data_dir, table) for table in SPLIT_TABLES]
    return intake.assemble_split(spark, *sources, scratch_folder(spark, "assemble"))


def assemble_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the split submission into an encounter file and return its records."""
    return to_nested(intake.read_output(_run_assembly(spark, data_dir)))


def split_submission_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the split submission and return each provider's duplicate keys, sequence errors and POA fill rate."""
    return _run_assembly(spark, data_dir).read("provider_checks")


def split_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine diagnosis and procedure rows that cannot be assembled and return them with rejection reasons."""
    return run_step(
        spark,
        intake.quarantine_step,
        Assembly.of(load_split_submission(spark, data_dir).staged()),
    )


def _run_review(spark: SparkSession, data_dir: str, rules: ReviewRules) -> Release:
    sources = [
        table_path(data_dir, table)
        for table in ("encounter_extracts", "code_lookups", "physicians")
    ]
    return review.run_review(
        spark, *sources, scratch_folder(spark, "review"), ORGANIZATION, rules
    )


def quality_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review tables and return their control totals per provider."""
    return review.control_totals(_run_review(spark, data_dir, STANDARD_RULES))


def system_quality_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review tables using the hospital system rules and return the discharges table."""
    return _run_review(spark, data_dir, HOSPITAL_SYSTEM_RULES).read("discharges")


def prepared_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records with standardized POA values and attribute descriptions."""
    records = review.stage_records(load_extracts(spark, data_dir))
    lookups = load_table(spark, data_dir, "code_lookups")
    enriched = run_step(spark, review.describe_step, records, lookups, ORGANIZATION)
    return to_nested(enriched, after=["facility_name", *DESCRIPTION_COLUMNS])


def monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline and return the record source for each encounter number."""
    sources = [
        table_path(data_dir, table)
        for table in ("legacy_records", "encounter_extracts")
    ]
    release = monthly.refresh_month(
        spark, *sources, scratch_folder(spark, "monthly"), "first", LEGACY_PROVIDERS
    )
    return release.read("summary")


def encounter_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earliest, latest and then intermediate batches into an encounter store and return its contents."""
    extracts = load_extracts(spark, data_dir)
    store_dir = scratch_folder(spark, "store")
    earliest, latest = extracts.agg(F.min("batch_no"), F.max("batch_no")).first()
    batch = F.col("batch_no")
    predicates = [
        batch == earliest,
        (batch > earliest) & (batch == latest),
        (batch > earliest) & (batch < latest),
    ]
    releases = [
        encounter_store.upsert_extracts(extracts.filter(predicate), store_dir)
        for predicate in predicates
    ]
    return to_nested(
        encounter_store.read_store(releases[-1]),
        after=[*VERSION_ORDER, "first_batch_no"],
    )


def encounter_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all encounter versions to a history table and return it."""
    extracts = load_extracts(spark, data_dir)
    output_dir = scratch_folder(spark, "history")
    return encounter_store.write_history(extracts, output_dir).read("history")


def review_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write discharges partitioned by month, apply the latest extract, and return the changes per month."""
    extracts = load_extracts(spark, data_dir)
    output_dir = scratch_folder(spark, "months")
    is_latest = F.col("batch_no") == extracts.agg(F.max("batch_no")).first()[0]
    before = discharge_months.refresh_months(extracts.filter(~is_latest), output_dir)
    after = discharge_months.refresh_months(extracts.filter(is_latest), output_dir)
    return discharge_months.compare_months(before, after)


def extract_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each extract as delimited files, ingest them, and return the resulting records."""
    raw_extracts = load_raw(spark, data_dir, "encounter_extracts")
    release = extract_files.export_extracts(
        raw_extracts, scratch_folder(spark, "extract-files")
    )
    return to_nested(
        run_step(spark, extract_files.ingest_step, release),
        before=["batch_no", "record_no"],
    )


def _build_bundles(spark: SparkSession, data_dir: str, reports_dir: str) -> Release:
    sources = {table: table_path(data_dir, table) for table in facility_reports.INPUTS}
    return facility_reports.build_bundles(spark, sources, reports_dir, REPORT_SETTINGS)


def facility_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each facility's report bundle and return its row counts per table."""
    return facility_reports.count_bundle_rows(
        _build_bundles(spark, data_dir, scratch_folder(spark, "reports"))
    )


def facility_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each facility's tables as CSV files and return control totals per column."""
    reports_dir = scratch_folder(spark, "reports")
    output_dir = scratch_folder(spark, "export")
    _build_bundles(spark, data_dir, reports_dir)
    export = facility_export.export_bundles(
        spark, reports_dir, REPORT_SETTINGS.suffix, output_dir
    )
    return export.read("control_totals").drop("bundle_rows")


def prepared_facility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the four-quarter sheet for reporting and log its data quality findings."""
    sheet = load_raw(spark, data_dir, "facility_metrics")
    return run_step(spark, report_steps.facility_sheet_step, sheet, REPORT_SETTINGS)


def prepared_quarterly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the quarterly sheet for reporting and log its data quality findings."""
    sheet = load_raw(spark, data_dir, "quarterly_metrics")
    return run_step(spark, report_steps.quarterly_sheet_step, sheet, REPORT_SETTINGS)


def trend_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility, metric and period combinations for the trend charts and validate cohort row counts."""
    return run_step(
        spark,
        report_steps.scaffold_step,
        load_facts(spark, data_dir),
        load_titles(spark, data_dir),
    )


def trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled trend table, reconcile it with its scaffold, and write an inspection CSV."""
    facts = load_facts(spark, data_dir)
    return run_step(
        spark,
        report_steps.trend_step,
        facts,
        trends.trend_scaffold(facts, load_titles(spark, data_dir)),
    )


def current_quarter_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current results with the award winner and non-winner benchmarks for each facility's class."""
    facts = load_facts(spark, data_dir)
    benchmarks = load_table(spark, data_dir, "peer_benchmarks")
    return run_step(
        spark, report_steps.current_quarter_step, facts, benchmarks, REPORT_SETTINGS
    )


def hai_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the infection report, audit its lookup joins, and write an inspection CSV."""
    counts, hospitals, benchmarks = (
        load_table(spark, data_dir, table)
        for table in ("infection_counts", "hospitals", "peer_benchmarks")
    )
    titles = load_titles(spark, data_dir)
    return run_step(
        spark,
        report_steps.infection_step,
        counts,
        titles,
        hospitals,
        benchmarks,
        REPORT_SETTINGS,
    )


def mortality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the mortality model, and return a risk score for each encounter in the scoring period."""
    extracts = load_extracts(spark, data_dir)
    output_dir = scratch_folder(spark, "mortality")
    return modelling.train_mortality(extracts, output_dir, FIRST_SCORED_DAY).read(
        "scores"
    )


def expected_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the length-of-stay model, and return a prediction for each encounter in the scoring period."""
    extracts = load_extracts(spark, data_dir)
    output_dir = scratch_folder(spark, "stay")
    return modelling.train_stay(extracts, output_dir, FIRST_SCORED_DAY).read("scores")


def provider_stay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's effect on length of stay, adjusted for diagnosis mix."""
    return run_step(spark, modelling.stay_effects_step, load_extracts(spark, data_dir))


def facility_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into five peer groups and return the assignments."""
    return run_step(
        spark, modelling.peer_clusters_step, load_four_quarters(spark, data_dir)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write patient sketches and return approximate distinct patient counts by provider and year, with rollups."""
    release = modelling.add_patient_sketches(
        load_extracts(spark, data_dir), scratch_folder(spark, "patients")
    )
    return estimate_distinct_patients(release.read("sketches"))
