"""Facility reporting steps. Each builds one table and reports audit metrics; some also write an inspection CSV."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardline.functions.values import is_malformed, or_default, parse_number
from wardline.operators.checks import count_where, join_audit, reconcile_counts, totals
from wardline.operators.columns import null_missing, union_labelled
from wardline.plans.reporting import infections, metrics, trends
from wardline.plans.reporting.catalog import COHORTS, ReportSettings
from wardline.sources.delimited import COMMA, write_delimited
from wardline.sources.releases import Draft
from wardline.sources.tables import (
    FACILITY_MEASURES,
    INFECTION_MEASURES,
    QUARTERLY_MEASURES,
)
from wardline.workspace import run_concurrently, stage


def write_inspection_csv(draft: Draft, name: str, df: DataFrame) -> None:
    """Write a table as CSV for manual inspection in a spreadsheet."""
    write_delimited(df, draft.new_path(f"{name}.csv"), COMMA)


def _malformed_conditions(measures: Sequence[str]) -> dict[str, Column]:
    return {f"malformed_{name}": is_malformed(name, parse_number) for name in measures}


def _count_sheet_findings(sheet: DataFrame, measures: Sequence[str]) -> dict[str, int]:
    row_conditions = {
        "rows": F.lit(True),
        "infection_rows_removed": metrics.is_infection_row(),
    }
    return count_where(
        null_missing(sheet), {**row_conditions, **_malformed_conditions(measures)}
    )


def facility_sheet_step(
    draft: Draft, sheet: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Prepare the four-quarter sheet and report counts of removed rows and malformed measures."""
    draft.report(facility_metrics=_count_sheet_findings(sheet, FACILITY_MEASURES))
    return metrics.prepare_facility_metrics(sheet, settings.benchmark)


def quarterly_sheet_step(
    draft: Draft, sheet: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Prepare the quarterly sheet and report counts of removed rows and malformed measures."""
    draft.report(quarterly_metrics=_count_sheet_findings(sheet, QUARTERLY_MEASURES))
    return metrics.prepare_quarterly_metrics(sheet, settings.benchmark)


def _count_rows_per_code(df: DataFrame, codes: Iterable[str]) -> dict[str, int]:
    return count_where(df, {code: F.col("metric_code") == code for code in codes})


def _expected_cohort_rows(facts: DataFrame, titles: DataFrame) -> dict[str, int]:
    """Multiply each parent metric's row count by its cohort count. A cohort with two title rows counts twice."""
    title_counts = _count_rows_per_code(titles, chain.from_iterable(COHORTS.values()))
    return {
        parent: row_count
        * sum(max(title_counts[cohort], 1) for cohort in COHORTS[parent])
        for parent, row_count in _count_rows_per_code(facts, COHORTS).items()
    }


def scaffold_step(draft: Draft, facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Stage the trend scaffold, check that each parent row appears once per cohort, and report codes with no title."""
    code = F.col("metric_code")
    observation = Observation()
    # The scaffold only contains catalog codes, so the collected set is small.
    untitled_codes = F.sort_array(
        F.collect_set(F.when(F.isnull("metric_description"), code))
    )
    agg_exprs = [
        F.count_if(code.isin(*cohorts)).alias(parent)
        for parent, cohorts in COHORTS.items()
    ]
    agg_exprs += [
        F.count("*").alias("rows"),
        untitled_codes.alias("codes_without_description"),
    ]
    scaffold, expected = run_concurrently(
        draft.spark,
        lambda: stage(
            trends.trend_scaffold(facts, titles).observe(observation, *agg_exprs),
            "scaffold",
        ),
        lambda: _expected_cohort_rows(facts, titles),
    )
    observed_metrics = observation.get
    cohort_counts = {parent: observed_metrics.pop(parent) for parent in COHORTS}
    reconcile_counts(cohort_counts, expected)
    draft.report(scaffold={**observed_metrics, "cohort_rows": cohort_counts})
    return scaffold.drop("has_title")


def _expected_trend_rows(facts: DataFrame, scaffold: DataFrame) -> dict[str, int]:
    """Compute the trend table's expected row counts from per-key counts, without running the join."""
    grouped = union_labelled({True: facts, False: scaffold}, "is_fact").groupBy(
        *trends.TREND_KEY
    )
    counts = grouped.agg(
        F.count_if("is_fact").alias("facts"),
        F.count_if(~F.col("is_fact")).alias("slots"),
    )
    count_exprs = {
        "scaffold": "slots",
        "matched": "slots * facts",
        "unmatched": "IF(facts = 0, slots, 0)",
    }
    return totals(
        counts,
        {
            name: or_default(F.sum(F.expr(expr)), 0)
            for name, expr in count_exprs.items()
        },
    )


def trend_step(
    draft: Draft,
    facts: DataFrame,
    scaffold: DataFrame,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the gap-filled trend table. Any rows in excess of the scaffold row count come from duplicate facts."""
    joined, expected = run_concurrently(
        draft.spark,
        lambda: draft.store(
            "trend_table", trends.trend_table(facts, scaffold, hot=hot)
        ),
        lambda: _expected_trend_rows(facts, scaffold),
    )
    table = joined.drop("has_fact")
    audit, _ = run_concurrently(
        draft.spark,
        lambda: join_audit(joined, ["has_fact"]),
        lambda: write_inspection_csv(draft, "trend_table", table),
    )
    counts = audit["has_fact"]
    scaffold_count = expected.pop("scaffold")
    reconcile_counts(counts, expected)
    draft.report(
        trend={
            **counts,
            "scaffold_rows": scaffold_count,
            "beyond_scaffold": sum(counts.values()) - scaffold_count,
        }
    )
    return table


def current_quarter_step(
    draft: Draft, facts: DataFrame, benchmarks: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Join current results to their class benchmarks and report matched and unmatched row counts."""
    joined = metrics.current_quarter(facts, benchmarks, settings.current_periods)
    draft.report(current_quarter=join_audit(joined, ["has_class_benchmark"]))
    return joined.drop("has_class_benchmark")


def infection_step(
    draft: Draft,
    counts: DataFrame,
    titles: DataFrame,
    hospitals: DataFrame,
    benchmarks: DataFrame,
    settings: ReportSettings,
) -> DataFrame:
    """Build the infection report, recording malformed counts and unmatched rows in its three lookup joins."""
    yearly = infections.yearly_sir(counts, settings.infection_quarter)
    joined = draft.store(
        "hai_report", infections.infection_report(yearly, titles, hospitals, benchmarks)
    )
    report = joined.drop(*infections.LOOKUP_MATCH_FLAGS)
    sort_keys = [
        F.asc_nulls_last(name)
        for name in ("facility_name", "metric_code", "rolling_year", "medicare_id")
    ]
    malformed, lookup_audit, _ = run_concurrently(
        draft.spark,
        lambda: count_where(counts, _malformed_conditions(INFECTION_MEASURES)),
        lambda: join_audit(joined, infections.LOOKUP_MATCH_FLAGS),
        lambda: write_inspection_csv(draft, "hai_report", report.orderBy(*sort_keys)),
    )
    draft.report(infection_counts=malformed, infection_lookups=lookup_audit)
    return report
