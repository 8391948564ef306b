"""Standardized infection ratios (SIR): observed over expected infections, per rolling year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import observed_expected_ratio
from wardline.functions.periods import quarter_label, rolling_year
from wardline.functions.recodes import recode_values
from wardline.functions.values import flag, or_default, parse_number
from wardline.operators.columns import union_by_name
from wardline.operators.dedupe import count_copies
from wardline.operators.joins import broadcast_if_small, lookup_join
from wardline.plans.reporting.catalog import (
    INFECTION_CODES,
    INFECTION_COMPOSITE,
    INFECTION_CODE_ALIASES,
)
from wardline.sources.tables import FACILITY_COLUMNS, INFECTION_MEASURES

# Report placeholders for suppressed ratios and for counts, which composite rows do not have.
SUPPRESSED_NOTE = "Expected < 1"
NO_COUNTS_NOTE = "N/A"

YEARLY_KEY = ("medicare_id", "measure_name", "rolling_year")
LOOKUP_MATCH_FLAGS = ("has_title", "has_facility", "has_benchmark")


def _report_code() -> Column:
    return F.concat(
        F.lit("I-"), recode_values("measure_name", INFECTION_CODE_ALIASES)
    ).alias("metric_code")


def pooled_ratio() -> list[Column]:
    """Return aggregates for the observed and expected sums and their ratio (not a mean of quarterly ratios)."""
    observed, expected = (or_default(F.sum(name), 0.0) for name in INFECTION_MEASURES)
    return [
        observed.alias("observed_c"),
        expected.alias("expected_c"),
        observed_expected_ratio(observed, expected).alias("sir"),
    ]


def assign_rolling_years(counts: DataFrame, last_quarter: str) -> DataFrame:
    """Parse infection counts and assign them to the four rolling years ending at ``last_quarter``.

    Rows outside that range, or with a null facility or measure, are dropped.
    """
    quarter = quarter_label("report_year", "quarter_number")
    return counts.select(
        F.col("facility_id").alias("medicare_id"),
        "measure_name",
        rolling_year(quarter, last_quarter).alias("rolling_year"),
        "quarter_number",
        *[parse_number(name).alias(name) for name in INFECTION_MEASURES],
    ).dropna(subset=YEARLY_KEY)


def yearly_sir(counts: DataFrame, last_quarter: str) -> DataFrame:
    """Compute the SIR per facility, measure and rolling year, suppressing it if the expected count is below 1."""
    yearly_df = (
        assign_rolling_years(counts, last_quarter)
        .groupBy(*YEARLY_KEY)
        .agg(*pooled_ratio())
    )
    note = F.when(F.isnull("sir"), SUPPRESSED_NOTE).alias("sir_note")
    label_columns = ["medicare_id", "measure_name", _report_code(), "rolling_year"]
    return yearly_df.select(*label_columns, *INFECTION_MEASURES, "sir", note)


def composite_sir(yearly_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of valid SIRs per facility-year, omitting facility-years with none."""
    return (
        yearly_df.groupBy(
            "medicare_id",
            F.lit(INFECTION_COMPOSITE).alias("metric_code"),
            "rolling_year",
        )
        .agg(
            F.avg("sir").alias("sir"),
            F.count("sir").alias("valid_measures"),
            F.count_if(F.isnull("sir")).alias("suppressed_measures"),
        )
        .filter("valid_measures > 0")
    )


def sir_confidence_intervals(yearly_df: DataFrame, z: float = 1.96) -> DataFrame:
    """Return each valid SIR with its confidence interval and whether it differs significantly from 1.

    The bounds use Byar's approximation for a Poisson count. The default ``z`` gives a 95% interval.
    """

    def compute_bound(events: Column, sign: int) -> Column:
        cube_root = 1 - 1 / (9 * events) + sign * z / (3 * F.sqrt(events))
        return F.greatest(
            F.when(events > 0, events * cube_root**3 / F.col("expected_c")), F.lit(0.0)
        )

    observed = F.col("observed_c")
    valid_df = yearly_df.filter("sir >= 0").drop("sir_note")
    finding = (
        F.when(F.col("sir_low") > 1, "worse")
        .when(F.col("sir_high") < 1, "better")
        .otherwise("as_expected")
    )
    intervals_df = valid_df.withColumns(
        {
            "sir_low": compute_bound(observed, -1),
            "sir_high": compute_bound(observed + 1, 1),
        }
    )
    return intervals_df.withColumn("finding", finding)


def infection_report(
    yearly_df: DataFrame,
    titles: DataFrame,
    hospitals: DataFrame,
    peer_benchmarks: DataFrame,
) -> DataFrame:
    """Join yearly and composite SIRs to titles, facilities and target SIRs, with a match flag per lookup."""
    report_df = union_by_name(
        [
            yearly_df,
            composite_sir(yearly_df).withColumn("counts_note", F.lit(NO_COUNTS_NOTE)),
        ]
    )
    targets = peer_benchmarks.filter(F.col("sheet_name") == "infection").select(
        "metric_code", "expected_sir"
    )
    lookups = titles, hospitals.select(*FACILITY_COLUMNS), broadcast_if_small(targets)
    for match_flag, lookup_df in zip(LOOKUP_MATCH_FLAGS, lookups):
        report_df = lookup_join(report_df, lookup_df, marker=match_flag)
    return report_df.select(
        *FACILITY_COLUMNS,
        *("metric_code", "metric_description", "rolling_year", "sir", "expected_sir"),
        *INFECTION_MEASURES,
        *("sir_note", "counts_note"),
        *LOOKUP_MATCH_FLAGS,
    )


def incomplete_years(yearly_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Find facility-years with fewer report rows than infection codes, ignoring unnamed facilities."""
    facility_years = yearly_df.groupBy("medicare_id", "rolling_year").agg(
        F.count("*").alias("measures"), (F.count("sir") > 0).alias("has_composite")
    )
    roster_counts = count_copies(
        hospitals.select("facility_name", "medicare_id").dropna()
    )
    row_count = (
        (F.col("measures") + flag(F.col("has_composite"))) * F.col("copies")
    ).alias("metric_rows")
    report_counts = facility_years.join(roster_counts, "medicare_id").select(
        "facility_name", "medicare_id", "rolling_year", row_count, "has_composite"
    )
    return report_counts.filter(F.col("metric_rows") < len(INFECTION_CODES))


def system_rollup(
    counts: DataFrame, hospitals: DataFrame, last_quarter: str
) -> DataFrame:
    """Compute yearly pooled SIRs by benchmark class and infection code; a null class or code marks a subtotal."""
    facility_classes = hospitals.groupBy("medicare_id").agg(
        F.min("benchmark_class").alias("benchmark_class")
    )
    facility_totals = (
        assign_rolling_years(counts, last_quarter)
        .groupBy("medicare_id", "rolling_year", _report_code())
        .agg(*[F.sum(name).alias(name) for name in INFECTION_MEASURES])
    )
    classified_df = lookup_join(facility_totals, facility_classes).fillna(
        {"benchmark_class": "Unclassified"}
    )
    year = "rolling_year"
    peer_class = "benchmark_class"
    code = "metric_code"
    grouping_sets = [[year, peer_class, code], [year, peer_class], [year, code], [year]]
    return classified_df.groupingSets(grouping_sets, year, peer_class, code).agg(
        F.count_distinct("medicare_id").alias("facilities"), *pooled_ratio()
    )
