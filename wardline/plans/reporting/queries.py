"""Read-only report queries and checks that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import REPORT_SETTINGS
from wardline.operators.columns import union_by_name
from wardline.plans.reporting import infections, metrics, roster, trends
from wardline.sources.tables import load_raw, load_table


def load_four_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four-quarter sheet and prepare it for reporting."""
    return metrics.prepare_facility_metrics(
        load_raw(spark, data_dir, "facility_metrics"), REPORT_SETTINGS.benchmark
    )


def load_facts(
    spark: SparkSession, data_dir: str, keep_infections: bool = False
) -> DataFrame:
    """Load the quarterly sheet and prepare it for reporting."""
    sheet = load_raw(spark, data_dir, "quarterly_metrics")
    return metrics.prepare_quarterly_metrics(
        sheet, REPORT_SETTINGS.benchmark, keep_infections
    )


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the title of each report code."""
    return trends.metric_titles(load_table(spark, data_dir, "code_lookups"))


def _load_metric_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table: load_raw(spark, data_dir, table)
        for table in ("facility_metrics", "quarterly_metrics")
    }


def performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent performance and improvement for the eleven headline metrics."""
    return metrics.performance_matrix(load_four_quarters(spark, data_dir))


def current_four_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest four-quarter results and per-case averages."""
    return metrics.current_four_quarters(load_four_quarters(spark, data_dir))


def facility_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods on the time axis of each facility's dashboard."""
    return metrics.facility_quarters(load_facts(spark, data_dir))


def benchmark_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each facility's metric row count is equal across benchmarks."""
    return metrics.benchmark_balance(_load_metric_sheets(spark, data_dir))


def metric_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metric codes and titles before and after recoding."""
    return metrics.recode_audit(
        _load_metric_sheets(spark, data_dir), REPORT_SETTINGS.benchmark
    )


def trend_lost_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarterly results that the trend table drops or zero-fills."""
    return trends.lost_facts(load_facts(spark, data_dir), load_titles(spark, data_dir))


def rolling_four_quarter_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed-to-expected ratio over the trailing four quarters."""
    return trends.rolling_four_quarter_ratio(
        load_facts(spark, data_dir, keep_infections=True)
    )


def metric_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-quarter trend slope of each facility's ratios."""
    return trends.trend_slopes(load_facts(spark, data_dir, keep_infections=True))


def peer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each facility within its benchmark class."""
    return trends.peer_rankings(load_facts(spark, data_dir))


def hai_yearly_sir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardized infection ratios (SIRs) per facility, measure and rolling year."""
    return infections.yearly_sir(
        load_table(spark, data_dir, "infection_counts"),
        REPORT_SETTINGS.infection_quarter,
    )


def hai_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's composite SIR per rolling year."""
    return infections.composite_sir(hai_yearly_sir(spark, data_dir))


def hai_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility-years whose infection report is incomplete."""
    return infections.incomplete_years(
        hai_yearly_sir(spark, data_dir), load_table(spark, data_dir, "hospitals")
    )


def hai_system_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled SIRs by benchmark class and for the whole system."""
    counts, hospitals = (
        load_table(spark, data_dir, table)
        for table in ("infection_counts", "hospitals")
    )
    return infections.system_rollup(
        counts, hospitals, REPORT_SETTINGS.infection_quarter
    )


def hai_sir_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SIRs with their 95% confidence intervals and statistical significance."""
    return infections.sir_confidence_intervals(hai_yearly_sir(spark, data_dir))


def roster_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose facility name maps to no report bundle, or to one used by another facility."""
    results = union_by_name(
        [load_four_quarters(spark, data_dir), load_facts(spark, data_dir)]
    )
    return roster.find_name_mismatches(
        results, load_table(spark, data_dir, "hospitals")
    )


def quarters_available_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each facility's quarter count in the roster against the quarterly results."""
    return roster.quarters_available_audit(
        load_facts(spark, data_dir), load_table(spark, data_dir, "hospitals")
    )
