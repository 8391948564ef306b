"""Test the most error-prone business rules against hand-calculated results. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tests.comparing import assert_matches_sql, create_df, rows
from wardline.plans.analytics import comorbidity, corrections, patients
from wardline.plans.analytics import queries as analytics_queries
from wardline.plans.analytics import sql as analytics_sql
from wardline.plans.intake import extracts, split
from wardline.plans.intake.queries import SPLIT_TABLES
from wardline.plans.reporting import infections, trends
from wardline.plans.reporting import queries as reporting_queries
from wardline.plans.review import attributes, tables
from wardline.sources.tables import load_table

KEY = {"provnum": "1", "pcn": "1"}


def test_append_deduplicates_within_and_across_files(make_extracts):
    lines = zip((1, 1, 1, 2, 2, 2), "AABBBC", "012345")
    records = make_extracts(
        *[
            {"batch_no": batch_no, "pcn": pcn, "mrn": mrn}
            for batch_no, pcn, mrn in lines
        ]
    )
    assert rows(extracts.merge_extracts(records), "pcn", "mrn") == [
        ("A", "1"),
        ("B", "4"),
        ("C", "5"),
    ]
    assert rows(extracts.append_reconciliation(records)) == [(2, 3, 3, 3, 1, 3, True)]


def test_child_rows_fill_slots_by_sequence_and_conflicts_leave_nulls(
    spark, make_tables
):
    diagnoses = [
        ("1", "A"),
        ("01", "A"),
        ("2", "B"),
        ("2", "C"),
        ("4", "D"),
        ("42", "E"),
    ]
    data_dir = make_tables(
        split_discharges=[KEY, {"provnum": "1_2", "pcn": "3"}],
        split_diagnoses=[{**KEY, "dxsqn": seq, "dx": code} for seq, code in diagnoses]
        + [{"provnum": "1", "pcn": "2_3", "dxsqn": "1", "dx": "F"}],
    )
    submission = split.SplitSubmission.of(
        *[load_table(spark, data_dir, table) for table in SPLIT_TABLES]
    )
    assembly = split.Assembly.of(submission)
    assert rows(assembly.records(), "pcn", "admsrc", "paycode1", "dx_codes") == [
        ("1", "9", "90", ["A", None, None, "D"]),
        ("3", "9", "90", []),
    ]
    expected_rejections = [
        ("B", "conflict"),
        ("C", "conflict"),
        ("E", "over_limit"),
        ("F", "orphan"),
    ]
    assert rows(assembly.rejected_rows(), "code", "reason") == expected_rejections


def test_attribute_summary_excludes_codes_without_descriptions(spark, make_extracts):
    records = make_extracts(
        *[{"sex": sex, "race": "1"} for sex in ("M", "M", "M", "F", "X", None)]
    )
    lookups = create_df(spark, list_name=["race"], code=["2"], description=["Unused"])
    summary = attributes.attribute_summary(records, lookups, "Somewhere")
    assert rows(summary, "code_description", "percent_of_cases") == [
        ("Female", 25),
        ("Male", 75),
    ]


def test_long_tables_handle_partially_populated_slots(make_extracts):
    diagnoses = {"prdiag": "A", "prdiagpoa": "E", "secdx2": "B", "secdx3poa": "Y"}
    procedures = {
        "prproc": "P",
        "secprc1": "Q",
        "secdat1": "02302023",
        "secdat2": "01012023",
    }
    records = make_extracts({"admdate": "01052023", **diagnoses, **procedures})
    diagnoses = rows(tables.diagnosis_long(records), "seq", "poa", "match_status")
    assert diagnoses == [(0, "1", "both"), (2, "", "left_only")]
    assert rows(tables.procedure_long(records), "seq", "px_date", "match_status") == [
        (0, date(2023, 1, 5), "left_only"),
        (1, None, "both"),
    ]


def test_system_rules_default_missing_charges_to_zero_and_leave_malformed_null(
    make_extracts,
):
    records = make_extracts(
        {"pcn": "1", "totalclm": "N/A"}, {"pcn": "2", "totalclm": "1,204.50"}
    )
    assert rows(tables.discharge_facts(records), "totalclm") == [(None,), (None,)]
    system_facts = tables.discharge_facts(records, tables.HOSPITAL_SYSTEM_RULES)
    assert rows(system_facts, "pcn", "totalclm") == [("1", 0), ("2", None)]


def test_cohorts_use_only_parent_metric_periods(spark, make_tables):
    observations = [
        ("M30", "Q1", "1"),
        ("M30", "Q2", None),
        ("M30-HF", "Q1", "3"),
        ("M30-HF", "Q3", "4"),
    ]
    metric_rows = [
        {
            "benchmark_name": "Top Decile",
            "metric_code": code,
            "year_quarter": period,
            "observed": observed,
        }
        for code, period, observed in observations
    ]
    data_dir = make_tables(quarterly_metrics=metric_rows)
    facts = reporting_queries.load_facts(spark, data_dir)
    titles = reporting_queries.load_titles(spark, data_dir)
    trend_df = trends.trend_table(facts, trends.trend_scaffold(facts, titles))
    assert rows(trend_df.filter("has_fact"), "lu_key", "observed") == [
        ("30D MQ1", 1),
        ("30D MQ2", None),
        ("M30-HFQ1", 3),
    ]
    assert (
        rows(trend_df.filter("NOT has_fact"), "observed", "qualified", "bench")
        == [(0, None, 1)] * 11
    )
    assert rows(trends.lost_facts(facts, titles), "metric_code", "reason") == [
        ("M30-HF", "no_parent")
    ]

    retitled_df = trends.trend_scaffold(
        facts,
        create_df(spark, metric_code=["30D M"], metric_description=["Another title"]),
    )
    keys_without_title = [
        name for name in trends.TREND_KEY if name != "metric_description"
    ]
    assert trends.trend_table(facts, retitled_df).filter("has_fact").count() == 1
    assert (
        trends.trend_table(facts, retitled_df, on=keys_without_title)
        .filter("has_fact")
        .count()
        == 3
    )


def test_trends_include_infection_metrics_and_skip_missing_quarters(spark, make_tables):
    series = {
        "benchmark_name": "Top Decile",
        "medicare_id": "1",
        "metric_code": "I-MRSA",
        "expected_src": "1",
    }
    ratios = {"2021 Q4": "1", "2022 Q3": "4", "2022 Q4": "5"}
    data_dir = make_tables(
        quarterly_metrics=[
            series
            | {"year_quarter": quarter, "observed_src": ratio, "oe_ratio_src": ratio}
            for quarter, ratio in ratios.items()
        ]
    )
    rolling_df = reporting_queries.rolling_four_quarter_ratio(spark, data_dir)
    assert rows(rolling_df, "observed_sum", "quarters_present") == [
        (1, 1),
        (5, 2),
        (9, 2),
    ]
    assert rows(
        reporting_queries.metric_trend_slopes(spark, data_dir), "slope_per_quarter"
    ) == [(pytest.approx(1),)]


def test_sir_uses_summed_counts_and_composite_excludes_suppressed_ratios(
    spark, make_tables
):
    counts = [
        ("A", "CDIF", "1", "0.5"),
        ("A", "CDIF", "1", "0.5"),
        ("A", "MRSA", "1", "2"),
    ]
    counts += [("A", "CAUTI", "9", "0.75"), ("B", "MRSA", "1", None)]
    columns = ("facility_id", "measure_name", "observed_c", "expected_c")
    period = {"report_year": "2023", "quarter_number": "1"}
    data_dir = make_tables(
        infection_counts=[dict(zip(columns, row)) | period for row in counts]
    )
    yearly_df = reporting_queries.hai_yearly_sir(spark, data_dir)
    assert rows(yearly_df, "medicare_id", "metric_code", "sir", "sir_note") == [
        ("A", "I-CAUTI", None, "Expected < 1"),
        ("A", "I-CDIFF", 2.0, None),
        ("A", "I-MRSA", 0.5, None),
        ("B", "I-MRSA", None, "Expected < 1"),
    ]
    assert rows(infections.composite_sir(yearly_df)) == [
        ("A", "I", "Year 4", 1.25, 2, 1)
    ]


def test_reverting_to_earlier_values_creates_new_version(make_extracts):
    records = make_extracts(
        *[
            {**KEY, "batch_no": batch, "status": status}
            for batch, status in zip((1, 2, 2, 5), "aaba")
        ]
    )
    history = corrections.version_history(records)
    assert rows(
        history,
        "version_no",
        "status",
        "copies",
        "last_batch_no",
        "superseded_batch_no",
    ) == [
        (1, "a", 2, 2, 2),
        (2, "b", 1, 2, 5),
        (3, "a", 1, 5, None),
    ]


def test_readmission_window_is_one_to_thirty_days_after_discharge(make_extracts):
    stays = {
        "a": "01012023",
        "b": "01012023",
        "c": "01312023",
        "d": "01312023",
        "e": "03032023",
    }
    patient = {"provnum": "1", "mrn": "m"}
    records = make_extracts(
        *[
            {**patient, "pcn": pcn, "admdate": day, "disdate": day}
            for pcn, day in stays.items()
        ]
    )
    assert rows(
        patients.readmissions(records), "pcn", "readmit_pcn", "days_to_readmit"
    ) == [
        ("a", "c", 30),
        ("b", "c", 30),
        *[(pcn, None, None) for pcn in "cde"],
    ]


def test_hub_edges_produce_same_episodes_as_all_transfer_pairs(spark, make_tables):
    """Cover every sender/receiver combination of four providers for one patient on one day."""
    provider_sets = [
        providers for size in range(1, 5) for providers in combinations("ABCD", size)
    ]
    stays = [
        {
            "provnum": provider,
            "status": status,
            "admdate": admit_date,
            "zip": f"{sender_idx:02d}{receiver_idx:03d}",
        }
        for sender_idx, senders in enumerate(provider_sets)
        for receiver_idx, receivers in enumerate(provider_sets)
        for providers, status, admit_date in (
            (senders, "02", "01012023"),
            (receivers, "01", "01052023"),
        )
        for provider in (*providers, providers[0])
    ]
    common_fields = {
        "batch_no": 1,
        "dob": "01011950",
        "sex": "F",
        "disdate": "01052023",
    }
    lines = [
        {**stay, **common_fields, "line_id": line_id, "pcn": str(line_id)}
        for line_id, stay in enumerate(stays)
    ]
    data_dir = make_tables(encounter_extracts=lines)
    assert_matches_sql(
        analytics_queries.transfer_episodes(spark, data_dir),
        analytics_sql.TRANSFER_EPISODES,
        data_dir,
    )


@pytest.mark.parametrize("min_together", [1, 4])
def test_diagnosis_pair_counts_are_exact_for_oversized_encounters(
    spark, monkeypatch, min_together
):
    monkeypatch.setattr(comorbidity, "TILE_CODES", 4)
    rng = random.Random(0)
    encounters = [
        rng.sample(range(10, 40), size) for size in [30, 25, 20, 20, 15, *[3] * 40, 1]
    ]
    dx_rows = [
        (str(encounter_id), str(code))
        for encounter_id, codes in enumerate(encounters)
        for code in codes * 2
    ]
    diagnoses = create_df(
        spark,
        provnum=["1"] * len(dx_rows),
        pcn=[pcn for pcn, _ in dx_rows],
        dx=[dx for _, dx in dx_rows],
    )
    pair_counts = Counter(
        pair
        for codes in encounters
        for pair in combinations(sorted(map(str, codes)), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_together
    )
    assert (
        rows(
            comorbidity.diagnosis_pairs(diagnoses, min_together),
            "dx_a",
            "dx_b",
            "together",
        )
        == expected
    )
