"""Tests for the physical plan properties that queries rely on at scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparing import rows
from wardline.operators import dedupe
from wardline.plans.intake import split, submissions
from wardline.plans.intake.queries import load_split_submission
from wardline.plans.review import tables
from wardline.queries import discover_queries
from wardline.sources.encounters import load_extracts

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 100_000)

    def explain(query) -> str:
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("append_reconciliation", 2),
        ("daily_census", 6),
        ("top_principal_diagnoses", 5),
        ("review_sample", 8),
        ("diagnosis_code_summary", 4 + 82),
        ("facility_quarters", 5),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert (
        max(
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
        )
        == columns
    )


@pytest.mark.parametrize(
    "name", ["performance_matrix", "metric_trend_slopes", "metric_recode_audit"]
)
def test_benchmark_filter_is_pushed_down(plan_of, name):
    assert all(
        "EqualTo(benchmark_name,Top Decile)" in scan
        for scan in re.findall(r"FileScan.*", plan_of(name))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("malformed_value_report", 0),
        ("current_four_quarters", 0),
        ("discharge_facts", 1),
        ("diagnosis_long", 1),
        ("charge_reconciliation", 1),
        ("required_fields_check", 1),
        ("provider_quarter_scorecard", 2),
        ("daily_census", 3),
        ("child_coverage", 3),
    ],
)
def test_join_free_queries_have_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert not re.search(r"Join\b", plan)
    assert plan.count("Exchange ") == shuffles


def test_long_tables_are_built_without_shuffle(spark, sample_dir, plan_of):
    extracts_df = load_extracts(spark, sample_dir)
    assert "Exchange" not in plan_of(tables.diagnosis_long(extracts_df)) + plan_of(
        tables.procedure_long(extracts_df)
    )


@pytest.mark.parametrize(
    "name", ["delivery_preview", "review_sample", "top_principal_diagnoses"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "attribute_summary",
        "column_profile",
        "diagnosis_pairs",
        "legacy_line_audit",
        "payer_mix_rollup",
        "readmissions_30_day",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["pcn_collisions", "padded_keys", "readmissions_30_day", "transfer_episodes"],
)
def test_encounters_are_not_broadcast_despite_small_size_estimate(plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_rejected_rows_join_does_not_salt_broadcast_side(
    spark, odd_dir, small_hot_keys, plan_of
):
    assembly = split.Assembly.of(load_split_submission(spark, odd_dir))
    plan = plan_of(assembly.rejected_rows())
    assert "BroadcastExchange" in plan and "explode" not in plan
    assert rows(replace(assembly, troubled_bytes=2**40).rejected_rows()) == rows(
        assembly.rejected_rows()
    )
    for report_df in (
        assembly.coverage(),
        submissions.split_duplicate_counts(assembly.encounters),
    ):
        assert plan_of(report_df).count("Exchange ") == 1


def test_deduplication_bounds_rows_per_task(spark, sample_dir, plan_of, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 200)
    submission = load_split_submission(spark, sample_dir)
    for distinct_df in (submission.children, submission.discharges):
        partition_sizes = [
            row["count"]
            for row in distinct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) > 2_000 and max(partition_sizes) < 300
        plan = plan_of(distinct_df)
        assert plan.count("Exchange ") == 1 and plan.rindex("Aggregate") < plan.index(
            "Exchange "
        )


@pytest.mark.parametrize(
    "name", ["discharge_sort_positions", "legacy_line_audit", "review_sample"]
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(
    spark, odd_dir, small_hot_keys, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = QUERIES[name](spark, odd_dir)
    expected = rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(result_df) == expected
