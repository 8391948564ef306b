"""Preparation of the two metric sheets and the dashboard tables selected directly from them.

Pass raw sheets, with missing-value markers intact, so the benchmark filter is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import average_per_case
from wardline.functions.recodes import map_values, recode_values
from wardline.functions.values import is_in, parse_number
from wardline.operators.columns import null_missing, union_labelled
from wardline.operators.joins import broadcast_if_small, lookup_join
from wardline.plans.reporting import catalog
from wardline.sources.tables import (
    FACILITY_COLUMNS,
    FACILITY_MEASURES,
    METRIC_LABELS,
    QUARTERLY_MEASURES,
)


def is_infection_row() -> Column:
    """Return a predicate for infection metric rows, which reports derive from the infection counts instead."""
    return is_in("metric_code", catalog.INFECTION_CODES)


def _filter_report_rows(
    sheet: DataFrame, benchmark: str, keep_infections: bool = False
) -> DataFrame:
    filtered_df = sheet.filter(F.col("benchmark_name") == benchmark)
    return null_missing(
        filtered_df if keep_infections else filtered_df.filter(~is_infection_row())
    )


def _prepare_metrics(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    typed_df = df.withColumns(
        {
            "metric_code": recode_values("metric_code", catalog.REPORT_CODES),
            "metric_description": recode_values(
                "metric_description", catalog.REPORT_TITLES
            ),
            **{name: parse_number(name) for name in measures},
        }
    )
    return typed_df.withColumns(
        {
            "average_observed": average_per_case("observed_src", "qualified"),
            "average_expected": average_per_case("expected_src", "qualified"),
        }
    )


def prepare_facility_metrics(
    sheet: DataFrame, benchmark: str = catalog.TOP_DECILE
) -> DataFrame:
    """Return one benchmark's four-quarter results with typed measures, report codes and per-case averages."""
    return _prepare_metrics(
        _filter_report_rows(sheet, benchmark), FACILITY_MEASURES
    ).selectExpr("metric_code AS lu_key", "*")


def prepare_quarterly_metrics(
    sheet: DataFrame, benchmark: str = catalog.TOP_DECILE, keep_infections: bool = False
) -> DataFrame:
    """Return one benchmark's quarterly results with typed measures, report codes and per-case averages.

    ``bench`` is the chart reference line at a ratio of 1. Dashboards exclude the sheet's infection rows;
    set ``keep_infections`` for analyses that cover every metric.
    """
    filtered_df = _filter_report_rows(sheet, benchmark, keep_infections)
    return _prepare_metrics(filtered_df, QUARTERLY_MEASURES).withColumn(
        "bench", F.lit(1)
    )


def performance_matrix(metrics_df: DataFrame) -> DataFrame:
    """Select recent performance and improvement of the headline metrics for a quadrant chart."""
    return metrics_df.filter(
        F.col("metric_code").isin(*catalog.HEADLINE_LABELS)
    ).select(
        "lu_key",
        *FACILITY_COLUMNS,
        "benchmark_name",
        "metric_code",
        "recent",
        "improvement",
        map_values("metric_code", catalog.HEADLINE_LABELS).alias("metric_abbrv"),
    )


def current_four_quarters(metrics_df: DataFrame) -> DataFrame:
    """Select four-quarter results for every metric except the overall score, which has no cases."""
    measures = (
        "qualified",
        "observed_src",
        "expected_src",
        "recent_src",
        "average_observed",
        "average_expected",
    )
    return metrics_df.filter(~F.col("metric_code").eqNullSafe(catalog.OVERALL)).select(
        "lu_key", *METRIC_LABELS, *measures
    )


def facility_quarters(facts: DataFrame) -> DataFrame:
    """Select the periods with a length-of-stay result, which form the time axis of a facility's dashboard."""
    length_of_stay_df = facts.filter(F.col("metric_code") == catalog.LENGTH_OF_STAY)
    return length_of_stay_df.select(
        "facility_name", "facility_abbreviation", "year_quarter"
    )


def current_quarter(
    facts: DataFrame, peer_benchmarks: DataFrame, latest_periods: Mapping[str, str]
) -> DataFrame:
    """Join each metric's latest results to the award winner and non-winner benchmarks for the facility's class.

    ``has_class_benchmark`` flags the rows that matched a benchmark.
    """
    join_keys = ["metric_code", "benchmark_class"]
    current_df = facts.filter(
        F.col("year_quarter") == map_values("metric_code", latest_periods)
    ).selectExpr(
        "metric_code AS lu_key",
        *FACILITY_COLUMNS,
        *(
            "benchmark_class",
            "year_quarter",
            "benchmark_name",
            "metric_code",
            "metric_description",
        ),
        *(
            "qualified",
            "observed_src",
            "expected_src",
            "oe_ratio_src",
            "average_observed",
        ),
    )
    class_benchmarks = peer_benchmarks.filter(F.col("sheet_name") == "class").select(
        *join_keys, "winners", "non_winners"
    )
    return lookup_join(
        current_df,
        broadcast_if_small(class_benchmarks),
        join_keys,
        marker="has_class_benchmark",
    )


def _union_metric_labels(sheets: Mapping[str, DataFrame]) -> DataFrame:
    return union_labelled(
        {name: sheet.select(*METRIC_LABELS) for name, sheet in sheets.items()},
        "table_name",
    )


def benchmark_balance(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each facility's row count is equal across benchmarks, excluding top-decile spending rows."""
    labels_df = (
        null_missing(_union_metric_labels(sheets))
        .dropna(subset=["medicare_id", "benchmark_name"])
        .filter(~is_infection_row())
    )
    is_exempt = (F.col("metric_code") == catalog.SPENDING) & (
        F.col("benchmark_name") == catalog.TOP_DECILE
    )
    counts = labels_df.groupBy("table_name", "medicare_id", "benchmark_name").agg(
        F.count("*").alias("row_count"), F.count_if(is_exempt).alias("allowance")
    )
    adjusted_count = F.col("row_count") - F.col("allowance")
    expected_count = F.max(adjusted_count).over(
        Window.partitionBy("table_name", "medicare_id")
    )
    return counts.withColumn("expected_rows", expected_count).withColumn(
        "passed", adjusted_count == F.col("expected_rows")
    )


def recode_audit(
    sheets: Mapping[str, DataFrame], benchmark: str = catalog.TOP_DECILE
) -> DataFrame:
    """Return each sheet's metric codes and titles before and after recoding, with row counts."""
    source_columns = [
        F.col("metric_code").alias("code_before"),
        F.col("metric_description").alias("title_before"),
    ]
    counts = (
        _filter_report_rows(_union_metric_labels(sheets), benchmark)
        .groupBy("table_name", *source_columns)
        .agg(
            recode_values("metric_code", catalog.REPORT_CODES).alias("code_after"),
            recode_values("metric_description", catalog.REPORT_TITLES).alias(
                "title_after"
            ),
            F.count("*").alias("row_count"),
            F.count("medicare_id").alias("rows_with_id"),
        )
    )
    return counts.withColumn(
        "changed",
        F.expr("NOT (code_before <=> code_after AND title_before <=> title_after)"),
    )
