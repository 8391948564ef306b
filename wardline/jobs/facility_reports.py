"""Build the quarterly bundle of 14 dashboard tables for every facility on the roster.

Each table is computed once for all facilities. The output is partitioned by facility: each directory
holds only that facility's rows of all 14 tables, so it can be read or delivered independently.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.values import flag
from wardline.jobs import report_steps as steps
from wardline.operators.columns import union_labelled
from wardline.operators.joins import broadcast_if_small, find_hot_keys, lookup_join
from wardline.plans.reporting import infections, metrics, trends
from wardline.plans.reporting.catalog import INFECTION_CODES, ReportSettings
from wardline.sources.releases import Draft, Release, open_release
from wardline.sources.tables import FACILITY_COLUMNS, Source, read_raw, read_table
from wardline.workspace import run_concurrently, stage

SHEETS = ("facility_metrics", "quarterly_metrics")
INPUTS = (*SHEETS, "infection_counts", "hospitals", "code_lookups", "peer_benchmarks")

# A partition name combines a truncated slug of the facility name with a hash of the full name. Partitions
# are sharded across 256 hash prefixes so that no directory grows too large to list quickly.
_NOT_PLAIN = "[^A-Za-z0-9]+"
_PLAIN_LENGTH, _DIGEST_LENGTH = 40, 24


def facility_partition_columns() -> dict[str, Column]:
    """Return the partition column expressions derived from ``facility_name``."""
    slug = F.substring(
        F.regexp_replace("facility_name", _NOT_PLAIN, "-"), 1, _PLAIN_LENGTH
    )
    digest = F.substring(F.sha2("facility_name", 256), 1, _DIGEST_LENGTH)
    return {
        "shelf": F.substring(digest, 1, 2),
        "facility": F.concat_ws("_", slug, digest),
    }


def bundle_path(release: Release, facility_name: str) -> str:
    """Return the partition path of a facility's stored or exported bundle."""
    slug = re.sub(_NOT_PLAIN, "-", facility_name)[:_PLAIN_LENGTH]
    digest = hashlib.sha256(facility_name.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"{release.path('bundles')}/shelf={digest[:2]}/facility={slug}_{digest}"


def _build_quarterly_tables(
    draft: Draft,
    sheet: DataFrame,
    titles: DataFrame,
    benchmarks: DataFrame,
    settings: ReportSettings,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the staged facts, trend table and current-quarter table from the quarterly sheet."""
    facts = stage(metrics.prepare_quarterly_metrics(sheet, settings.benchmark), "facts")
    scaffold, hot_keys, current_quarter, _ = run_concurrently(
        draft.spark,
        lambda: steps.scaffold_step(draft, facts, titles),
        lambda: find_hot_keys(facts, trends.TREND_KEY),
        lambda: steps.current_quarter_step(draft, facts, benchmarks, settings),
        lambda: steps.write_inspection_csv(
            draft, "trend_facts", trends.trend_facts(facts)
        ),
    )
    trend_table, _ = run_concurrently(
        draft.spark,
        lambda: steps.trend_step(draft, facts, scaffold, hot_keys),
        lambda: steps.write_inspection_csv(draft, "trend_scaffold", scaffold),
    )
    return facts, trend_table, current_quarter


def _build_dashboard_tables(
    draft: Draft, inputs: Mapping[str, DataFrame], settings: ReportSettings
) -> dict[str, DataFrame]:
    """Build the tables for all facilities, except the per-infection tables. Record check results in the draft."""
    hospitals = inputs["hospitals"]
    benchmarks = inputs["peer_benchmarks"]
    infection_counts = inputs["infection_counts"]
    sheets = {name: inputs[name] for name in SHEETS}
    titles = trends.metric_titles(inputs["code_lookups"])
    checks = {
        "benchmark_balance": metrics.benchmark_balance(sheets),
        "incomplete_infection_years": infections.incomplete_years(
            infections.yearly_sir(infection_counts, settings.infection_quarter),
            hospitals,
        ),
    }
    (facts, trend_table, current_quarter), four_quarters, infection_report, *_ = (
        run_concurrently(
            draft.spark,
            lambda: _build_quarterly_tables(
                draft, sheets["quarterly_metrics"], titles, benchmarks, settings
            ),
            lambda: steps.facility_sheet_step(
                draft, sheets["facility_metrics"], settings
            ),
            lambda: steps.infection_step(
                draft, infection_counts, titles, hospitals, benchmarks, settings
            ),
            lambda: steps.quarterly_sheet_step(
                draft, sheets["quarterly_metrics"], settings
            ),
            lambda: draft.write_all(checks),
        )
    )
    return {
        "facility_quarters": metrics.facility_quarters(facts),
        "performance_matrix": metrics.performance_matrix(four_quarters),
        "current_four_quarters": metrics.current_four_quarters(four_quarters),
        "trend_table": trend_table,
        "current_quarter_benchmarks": current_quarter,
        "facility_details": hospitals.select(
            *FACILITY_COLUMNS, "fac_id", "benchmark_class", "quarters_available"
        ),
        "hai_report": infection_report,
    }


def build_bundles(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    settings: ReportSettings,
    roster: DataFrame | None = None,
) -> Release:
    """Publish one period's bundles under ``<output>/period<suffix>``, leaving other periods unchanged.

    ``sources`` needs an entry for each of ``INPUTS``. ``roster`` limits the run to its ``facility_name`` values.
    """
    inputs = {
        name: (read_raw if name in SHEETS else read_table)(spark, sources[name], name)
        for name in INPUTS
    }
    draft = open_period(spark, output, settings.suffix).draft()
    facilities = (
        (inputs["hospitals"] if roster is None else roster)
        .select("facility_name")
        .dropna()
        .distinct()
    )
    facilities, partition_columns = (
        facilities.withColumn(
            "bundle_name", F.concat("facility_name", F.lit(settings.suffix))
        ),
        facility_partition_columns(),
    )
    tables, facility_partitions = run_concurrently(
        spark,
        lambda: _build_dashboard_tables(draft, inputs, settings),
        lambda: broadcast_if_small(
            draft.store("roster", facilities).withColumns(partition_columns)
        ),
    )
    # Include the roster rows so that facilities with no results still get a partition.
    rows = union_labelled(
        {**tables, "roster": draft.read("roster").select("facility_name")}, "table_name"
    )
    # Copy each infection report row into the corresponding per-infection table.
    table_name = F.col("table_name")
    metric_code = F.col("metric_code")
    is_infection = (table_name == "hai_report") & metric_code.isin(*INFECTION_CODES)
    table_names = F.slice(
        F.array(table_name, F.concat(F.lit("hai_"), metric_code)),
        1,
        1 + flag(is_infection),
    )
    rows = rows.withColumn("table_name", F.explode(table_names)).join(
        facility_partitions, "facility_name"
    )
    draft.write(
        "bundles",
        rows.hint("rebalance", "facility"),
        partition_by=list(partition_columns),
    )
    layouts = {name: table.columns for name, table in tables.items()}
    draft.report(
        bundle_tables=layouts
        | {f"hai_{infection}": layouts["hai_report"] for infection in INFECTION_CODES}
    )
    return draft.publish()


def open_period(spark: SparkSession, output: str, suffix: str) -> Release:
    """Open the latest bundle release for the period identified by ``suffix``."""
    return open_release(spark, f"{output.rstrip('/')}/period{suffix}")


def read_bundle(release: Release, facility_name: str) -> dict[str, DataFrame]:
    """Read a rostered facility's 14 tables, scanning only its partition."""
    rows = release.spark.read.parquet(bundle_path(release, facility_name))
    layouts = release.figures["bundle_tables"]
    return {
        name: rows.filter(F.col("table_name") == name).select(*columns)
        for name, columns in layouts.items()
    }


def count_bundle_rows(release: Release, rows: DataFrame | None = None) -> DataFrame:
    """Count the stored rows in each table of each bundle, including empty tables.

    To avoid reading the bundles again, pass the ``facility_name`` and ``table_name`` of all stored rows as ``rows``.
    """
    rows = release.read("bundles") if rows is None else rows
    table_names = F.explode(F.lit(list(release.figures["bundle_tables"]))).alias(
        "table_name"
    )
    row_counts = rows.groupBy("facility_name", "table_name").agg(
        F.count("*").alias("row_count")
    )
    return lookup_join(
        release.read("roster").select("*", table_names), row_counts
    ).fillna({"row_count": 0})
