"""Quarterly trends. ``facts`` refers to the output of ``prepare_quarterly_metrics``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import snap_to_zero
from wardline.functions.periods import quarter_index
from wardline.functions.recodes import map_values
from wardline.functions.values import is_in
from wardline.operators.dedupe import count_copies
from wardline.operators.joins import (
    broadcast_if_small,
    fill_gaps,
    lookup_join,
    never_broadcast,
    salted_join,
)
from wardline.operators.ordering import running_total
from wardline.operators.quantiles import quantile
from wardline.plans.reporting.catalog import COHORTS, MAJOR_METRICS
from wardline.sources.tables import FACILITY_COLUMNS, METRIC_LABELS, QUARTERLY_MEASURES

TREND_KEY = (*METRIC_LABELS, "year_quarter")
TREND_VALUES = (*QUARTERLY_MEASURES, "bench", "average_observed", "average_expected")

# Default values for periods without a result, so charts still plot a point for them.
GAP_FILLS = {
    "observed_src": 0.0,
    "expected_src": 0.0,
    "oe_ratio_src": 0.0,
    "observed": 0.0,
    "expected": 0.0,
    "oe_ratio": 0.0,
    "bench": 1,
}

_SERIES = ("medicare_id", "metric_code")
_PEER_GROUP = ("benchmark_class", "metric_code", "year_quarter")
_RATIO_NOISE = 1e-9


def metric_titles(lookups: DataFrame) -> DataFrame:
    """Return the ``metric_description`` of each report ``metric_code`` from the code lists."""
    metric_lookup = lookups.filter(F.col("list_name") == "metric")
    return broadcast_if_small(
        metric_lookup.selectExpr(
            "code AS metric_code", "description AS metric_description"
        )
    )


def _is_major_metric() -> Column:
    return is_in("metric_code", MAJOR_METRICS)


def expand_cohorts(rows: DataFrame, cohorts: Mapping[str, Sequence[str]]) -> DataFrame:
    """Explode each row into the original plus one row per cohort of its metric."""
    codes_by_parent = {
        parent: [parent, *children] for parent, children in cohorts.items()
    }
    codes = F.coalesce(
        map_values("metric_code", codes_by_parent), F.array("metric_code")
    )
    return rows.withColumn("metric_code", F.explode(codes))


def trend_scaffold(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Build every facility, metric and period combination shown in the charts.

    ``has_title`` flags codes found in ``titles``. Cohorts inherit all periods of their parent metric;
    periods absent from the facts are not generated.
    """
    major_metrics_df = facts.filter(_is_major_metric()).select(
        *FACILITY_COLUMNS, "year_quarter", "metric_code", "benchmark_name"
    )
    return lookup_join(
        expand_cohorts(major_metrics_df, COHORTS), titles, marker="has_title"
    )


def trend_facts(facts: DataFrame) -> DataFrame:
    """Select the fact columns used by the charts."""
    return facts.select(*TREND_KEY, *TREND_VALUES)


def trend_table(
    facts: DataFrame,
    scaffold: DataFrame,
    on: Sequence[str] = TREND_KEY,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join facts onto the scaffold and zero-fill the gaps; ``has_fact`` flags the matched rows.

    The default join key includes the title, so a fact whose title differs from the code list's appears
    as a gap. ``lost_facts`` reports those facts; omit ``metric_description`` from ``on`` to keep them.
    ``hot`` is passed through to ``fill_gaps``.
    """
    filled_df = fill_gaps(
        scaffold.select(*TREND_KEY),
        facts.select(*on, *TREND_VALUES),
        on,
        GAP_FILLS,
        "has_fact",
        hot,
    )
    lookup_key = F.concat("metric_code", "year_quarter").alias("lu_key")
    return filled_df.select(lookup_key, *TREND_KEY, *TREND_VALUES, "has_fact")


def lost_facts(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Count the facts that the trend table drops or zero-fills, by facility, metric and reason."""
    period_keys = [*FACILITY_COLUMNS, "year_quarter"]
    label_counts = count_copies(
        facts.select(*period_keys, "metric_code", "metric_description")
    )
    parent_by_cohort = {
        cohort: parent for parent, cohorts in COHORTS.items() for cohort in cohorts
    }
    parents = (
        facts.filter(F.col("metric_code").isin(*COHORTS))
        .selectExpr(*period_keys, "metric_code AS parent")
        .distinct()
    )
    classified_df = label_counts.withColumn(
        "parent", map_values("metric_code", parent_by_cohort)
    )
    classified_df = lookup_join(
        classified_df, never_broadcast(parents), marker="has_parent"
    )
    classified_df = lookup_join(
        classified_df, titles.select("metric_code").distinct(), marker="code_listed"
    )
    classified_df = lookup_join(classified_df, titles.distinct(), marker="title_listed")
    is_cohort = F.isnotnull("parent")
    title_matches = F.when(F.col("code_listed"), F.col("title_listed")).otherwise(
        F.isnull("metric_description")
    )
    reason = (
        F.when(~_is_major_metric() & ~is_cohort, "not_trended")
        .when(is_cohort & ~F.col("has_parent"), "no_parent")
        .when(~title_matches, "title_mismatch")
    )
    return (
        classified_df.withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .groupBy(*_SERIES, "reason")
        .agg(
            F.sum("copies").alias("lost_rows"),
            F.count_distinct("year_quarter").alias("periods"),
        )
    )


def _quarterly_points(facts: DataFrame, *measures: str) -> DataFrame:
    points = facts.select(
        *_SERIES,
        "year_quarter",
        quarter_index("year_quarter").alias("quarter"),
        *measures,
    )
    return points.dropna()


def rolling_four_quarter_ratio(facts: DataFrame) -> DataFrame:
    """Compute the observed-to-expected ratio over each quarter and the three preceding calendar quarters."""
    quarterly_totals = (
        _quarterly_points(facts, "observed_src", "expected_src")
        .groupBy(*_SERIES, "year_quarter", "quarter")
        .agg(
            F.sum("observed_src").alias("observed"),
            F.sum("expected_src").alias("expected"),
        )
    )
    rolling_window = Window.partitionBy(*_SERIES).orderBy("quarter").rangeBetween(-3, 0)
    return quarterly_totals.select(
        *_SERIES,
        "year_quarter",
        F.sum("observed").over(rolling_window).alias("observed_sum"),
        F.sum("expected").over(rolling_window).alias("expected_sum"),
        F.count("*").over(rolling_window).cast("int").alias("quarters_present"),
    ).withColumn(
        "oe_ratio",
        F.when(F.col("expected_sum") > 0, F.try_divide("observed_sum", "expected_sum")),
    )


def trend_slopes(facts: DataFrame) -> DataFrame:
    """Compute the least-squares slope of the ratio per quarter for each facility and metric."""
    slope = F.when(
        F.min("quarter") < F.max("quarter"), F.regr_slope("oe_ratio_src", "quarter")
    )
    return (
        _quarterly_points(facts, "oe_ratio_src")
        .groupBy(*_SERIES)
        .agg(
            F.count("*").alias("points"),
            F.min("year_quarter").alias("first_quarter"),
            F.max("year_quarter").alias("last_quarter"),
            snap_to_zero(F.avg("oe_ratio_src"), _RATIO_NOISE).alias("mean_ratio"),
            snap_to_zero(slope, _RATIO_NOISE).alias("slope_per_quarter"),
        )
    )


def peer_rankings(facts: DataFrame) -> DataFrame:
    """Rank facilities within their benchmark class per major metric and period, and add the exact peer median."""
    ratios = (
        facts.filter(_is_major_metric())
        .dropna(subset=[*_PEER_GROUP, "medicare_id", "oe_ratio_src"])
        .groupBy(*_PEER_GROUP, "medicare_id")
        .agg(F.min("oe_ratio_src").alias("oe_ratio"))
    )
    ratio_counts = running_total(
        count_copies(ratios.drop("medicare_id")), _PEER_GROUP, ["oe_ratio"], "copies"
    )
    medians = ratio_counts.groupBy(*_PEER_GROUP).agg(
        quantile("oe_ratio", "copies", 0.5).alias("peer_median")
    )
    return lookup_join(
        salted_join(ratios, ratio_counts, [*_PEER_GROUP, "oe_ratio"]), medians
    ).selectExpr(
        *ratios.columns,
        "int(running - copies + 1) AS ratio_rank",
        "total AS peers",
        "peer_median",
    )
