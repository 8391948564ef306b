"""Test audit and analytics queries against hand-calculated expected results. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.comparing import rows
from tests.odd_tables import build_legacy_line
from wardline.queries import discover_queries

QUERIES = discover_queries()


def table(columns: str, *values: tuple | str, **constants: object) -> list[dict]:
    """Build rows from tuples, or from strings with one character per column."""
    return [{**constants, **dict(zip(columns.split(), row))} for row in values]


def sent(columns: str, *values: tuple | str) -> list[dict]:
    """Build extract rows, defaulting to sequentially numbered encounters for provider 1 in batch 1."""
    numbered_rows = enumerate(table(columns, *values), start=1)
    return [
        {"line_id": line_id, "batch_no": 1, "provnum": "1", "pcn": str(line_id), **row}
        for line_id, row in numbered_rows
    ]


def legacy(*lines: bytes) -> list[dict]:
    return table("line_id raw_line", *enumerate(lines, start=1))


def build_sheet_rows(
    columns: str, *values: tuple | str, **constants: str
) -> list[dict]:
    return table(columns, *values, benchmark_name="Top Decile", **constants)


@pytest.fixture
def run(spark, make_tables):
    return lambda name, extracts=(), **tables: QUERIES[name](
        spark, make_tables(encounter_extracts=extracts, **tables)
    )


def test_child_coverage(run):
    result = run(
        "child_coverage",
        split_discharges=table("provnum pcn", "1A", "1A", "1B"),
        split_diagnoses=table("provnum pcn dxsqn", "1A1", "1A2", "1Z1", "1B0"),
        split_procedures=table("provnum pcn prcsqn", "1B1"),
    )
    assert rows(result) == [
        ("1", "dx", 2, 2, 100, 1, 1, 1, True),
        ("1", "px", 2, 1, 50, 1, 1, 0, False),
    ]


def test_sequence_profile(run):
    diagnoses = table("pcn dxsqn", "A1", "A1", "A3", ("B", "03"), ("A", "42"), "Ax")
    assert rows(run("sequence_profile", split_diagnoses=diagnoses)) == [
        ("dx", None, 1, 0.2, 42, False, None),
        ("dx", 1, 1, 0.2, 42, False, None),
        ("dx", 3, 2, 0.4, 42, False, False),
        ("dx", 42, 1, 0.2, 42, True, True),
    ]


def test_poa_fill_rate(run):
    diagnoses = table(
        "provnum dxsqn dxpoa", *[f"1{seq}Y" for seq in range(9)], "19E", "211", "22"
    )
    assert rows(run("poa_fill_rate", split_diagnoses=diagnoses)) == [
        ("1", 10, 9, 1, 0, 0.9, True),
        ("2", 2, 1, 0, 1, 0.5, False),
    ]


def test_duplicate_counts(run):
    diagnoses = table("dxsqn dx", "1X", "1X", "1Y")
    result = run(
        "duplicate_counts", sent("provnum pcn", "1A", "2A"), split_diagnoses=diagnoses
    )
    assert rows(result.filter("total_rows > 0")) == [
        ("encounter_extracts", 2, 2, 0, 0, 0, True),
        ("extracts_by_pcn", 2, 2, 0, 1, 1, False),
        ("split_diagnoses", 3, 2, 1, 2, 1, False),
    ]


def test_required_fields_check(run):
    result = run("required_fields_check", sent("mrn", "m", ("NULL",))).filter(
        "field_name IN ('mrn', 'pcn')"
    )
    assert rows(result) == [
        (1, "1", "mrn", 2, 1, 2, False),
        (1, "1", "pcn", 2, 0, None, True),
    ]


def test_legacy_line_audit(run):
    first = build_legacy_line({"pcn": "A|"})
    continuation = build_legacy_line({"pcn": "A|"}, fields=522, remark="more")
    lines = legacy(
        first,
        continuation,
        b"",
        continuation,
        build_legacy_line({"pcn": "B"}, fields=3),
    )
    assert rows(run("legacy_line_audit", legacy_records=lines)) == [
        (1, 521, "standard", 1, "first"),
        (2, 522, "long", 1, "continuation"),
        (3, 0, "empty", None, None),
        (4, 522, "long", 1, "resent"),
        (5, 3, "short", 5, "first"),
    ]


def test_pcn_collisions(run):
    extracts = sent(
        "provnum pcn batch_no",
        ("1", "A", 2),
        ("1", "A", 1),
        ("2", "A", 1),
        ("2", "B", 1),
        (None, "B", 1),
    )
    assert rows(run("pcn_collisions", extracts)) == [
        ("A", "1", 2, 2, 2, 1, True),
        ("A", "2", 2, 1, 1, 3, False),
    ]


def test_discharge_sort_positions(run):
    result = run(
        "discharge_sort_positions",
        sent("disdate", (None,), ("12312022",), ("02302023",), ("01012023",)),
    )
    assert rows(result, "pcn", "text_position", "date_position") == [
        ("1", 4, 3),
        ("2", 3, 1),
        ("3", 2, 4),
        ("4", 1, 2),
    ]


def test_padded_keys(run):
    result = run("padded_keys", sent("pcn", "A", ("A ",), "B"))
    assert rows(result, "pcn", "trimmed_pcn", "spellings", "is_newest") == [
        ("A", "A", 2, False),
        ("A ", "A", 2, True),
    ]


def test_source_disagreements(run):
    result = run(
        "source_disagreements",
        sent(
            "pcn sex admsrc zip spttype",
            ("A", "M", "1"),
            ("A", "F", "1", "12345-6789", "2"),
        ),
        split_discharges=table("provnum pcn sex admsrc status", "1AF21", "1AF22"),
        legacy_records=legacy(
            build_legacy_line(
                {"provnum": "1", "pcn": "A", "zip": "12345-0000", "status": "1"}
            )
        ),
    )
    assert rows(result) == [
        ("1", "admsrc", 1, 1),
        ("1", "sex", 1, 0),
        ("1", "zip", 1, 0),
    ]


def test_lookup_match_audit(run):
    lookups = table("code", "1", "1", list_name="race")
    result = run(
        "lookup_match_audit",
        sent("provnum race", "11", "18", "17", "1", "21"),
        code_lookups=lookups,
    )
    assert rows(result.filter("field_name = 'race'")) == [
        ("1", "race", 1, 3, 2, "7", False),
        ("2", "race", 1, 0, 0, None, True),
    ]


def test_code_list_audit(run):
    lookups = table("code description", "1a", "2", "3c", list_name="race")
    lookups += table("code description", "Ax", "Ay", "Mm", "Cc", list_name="metric")
    metrics = {
        "facility_metrics": build_sheet_rows("metric_code", "L", "M"),
        "quarterly_metrics": build_sheet_rows("metric_code", "L"),
    }
    assert rows(
        run("code_list_audit", sent("race", "1", "2"), code_lookups=lookups, **metrics)
    ) == [
        ("metric", "A", "listed_twice", 2, 2, 2),
        ("metric", "C", "unused", 1, 1, 0),
        ("race", "2", "no_description", 1, 0, 1),
        ("race", "3", "unused", 1, 1, 0),
    ]


def test_slot_count_reconciliation(run):
    result = run(
        "slot_count_reconciliation",
        sent("secdx1 prdiag prdiagpoa", "XAY", "XA", ("X", None, "Y"), ()),
    )
    assert result.count() == 72
    assert rows(result.filter("family = 'dx' AND seq < 3")) == [
        ("dx", 0, 4, 1, 1, 1, 1, 2, None),
        ("dx", 1, 4, 0, 3, 0, 1, 3, False),
        ("dx", 2, 4, 0, 0, 0, 4, 0, True),
    ]


def test_charge_reconciliation(run):
    extracts = sent(
        "totalclm charge1 charge2 revcod1 revcod2",
        "312RR",
        "94xRS",
        (None, "0.5", "-0.5"),
        "7",
    )
    assert rows(run("charge_reconciliation", extracts).drop("provnum")) == [
        ("1", 2, 1, 3, 3, 0, "balanced"),
        ("2", 1, 1, 4, 9, 5, "unbalanced"),
        ("3", 2, 0, 0, None, None, "no_total"),
    ]


def test_physician_table(run):
    physicians = table(
        "phy_id phy_name specialty",
        ("007", "N/A"),
        ("007", "N/A"),
        (None, "Ng", "Renal"),
    )
    assert rows(run("physician_table", physicians=physicians)) == [
        ("", "Ng", "Renal"),
        *[("007", "", "")] * 2,
    ]


def test_benchmark_balance(run):
    metrics = build_sheet_rows("metric_code", "M", "C", "I", ("MSPB",), medicare_id="1")
    metrics += table("metric_code", "M", medicare_id="1", benchmark_name="Peer Median")
    assert rows(
        run("benchmark_balance", facility_metrics=metrics).drop("table_name")
    ) == [
        ("1", "Peer Median", 1, 0, 2, False),
        ("1", "Top Decile", 3, 1, 2, True),
    ]


def test_prepared_facility_metrics(run):
    metrics = build_sheet_rows(
        "metric_code qualified observed_src expected_src", "L468", "M01x", "I111"
    )
    metrics += table("metric_code", "C")
    result = run("prepared_facility_metrics", facility_metrics=metrics)
    assert rows(result, "lu_key", "average_observed", "average_expected") == [
        ("A", 1.5, 2),
        ("M", None, None),
    ]


def test_current_quarter_benchmarks(run):
    periods = [
        ("M", "2023 Q2"),
        ("M", "2022 Q2"),
        ("M30", "2022 Q2"),
        ("M30", "2023 Q2"),
        ("MSPB", "2020"),
    ]
    peers = table(
        "metric_code winners benchmark_class",
        ("M", 0.8),
        ("30D M", 0.7, "A"),
        sheet_name="class",
    )
    result = run(
        "current_quarter_benchmarks",
        quarterly_metrics=build_sheet_rows(
            "metric_code year_quarter", *periods, qualified="4", observed_src="2"
        ),
        peer_benchmarks=peers,
    )
    assert rows(result, "lu_key", "year_quarter", "average_observed", "winners") == [
        ("30D M", "2022 Q2", 0.5, None),
        ("M", "2023 Q2", 0.5, 0.8),
        ("MSPB", "2020", 0.5, None),
    ]


def test_peer_rankings(run):
    peer_group = {"metric_code": "M", "benchmark_class": "A", "year_quarter": "2023 Q1"}
    metrics = build_sheet_rows(
        "medicare_id oe_ratio_src", "a1", "a9", "b1", "c2", "d5", "ex", **peer_group
    )
    result = run("peer_rankings", quarterly_metrics=metrics).drop(*peer_group)
    assert rows(result) == [
        ("a", 1, 1, 4, 1.5),
        ("b", 1, 1, 4, 1.5),
        ("c", 2, 3, 4, 1.5),
        ("d", 5, 4, 4, 1.5),
    ]


def test_roster_name_mismatches(run):
    hospitals = table("medicare_id facility_name", "1A", "2", "3S", "4S", "5E")
    metrics = build_sheet_rows(
        "medicare_id facility_name",
        "1A",
        "1a",
        "2B",
        "3S",
        "5A",
        "6F",
        (None, "A"),
        (None, "G"),
    )
    assert rows(
        run(
            "roster_name_mismatches", hospitals=hospitals, facility_metrics=metrics
        ).drop("row_count")
    ) == [
        (None, "G", None, "no_id"),
        ("1", "a", "A", "name_differs"),
        ("2", "B", None, "rostered_without_name"),
        ("3", "S", "S", "shared_name"),
        ("5", "A", "E", "name_of_another"),
        ("6", "F", None, "not_rostered"),
    ]


def test_quarters_available_audit(run):
    result = run(
        "quarters_available_audit",
        hospitals=table("medicare_id quarters_available", "12", "22", "3x"),
        quarterly_metrics=build_sheet_rows(
            "medicare_id metric_code year_quarter", "1La", "1La", "1Lb", "2La", "2Mb"
        ),
    )
    assert rows(result) == [
        ("1", 2, 2, True),
        ("2", 2, 1, False),
        ("3", None, 0, False),
    ]


def infections(*counts: tuple | str) -> list[dict]:
    return table(
        "facility_id measure_name observed_c expected_c",
        *counts,
        report_year="2023",
        quarter_number="1",
    )


def test_hai_completeness(run):
    counts = infections(
        *[f"1{measure}12" for measure in "abcdef"], "2a12", "3a10", "4a12"
    )
    hospitals = table("medicare_id facility_name", "1A", "2B", "3C")
    result = run("hai_completeness", infection_counts=counts, hospitals=hospitals)
    assert rows(result) == [
        ("B", "2", "Year 4", 2, True),
        ("C", "3", "Year 4", 1, False),
    ]


def test_hai_sir_intervals(run):
    result = run(
        "hai_sir_intervals",
        infection_counts=infections(("1", "a", "10", "4"), "2a05", "3a34", "4a10"),
    )
    assert rows(result, "medicare_id", "finding") == [
        ("1", "worse"),
        ("2", "better"),
        ("3", "as_expected"),
    ]
    # The exact 95% Poisson confidence interval is [4.795, 18.39] for ten events and [0, 3.689] for zero events.
    zero_events_ci, _, ten_events_ci = rows(result, "sir_low", "sir_high")
    assert [*ten_events_ci, *zero_events_ci] == pytest.approx(
        [4.795 / 4, 18.39 / 4, 0, 3.689 / 5], rel=0.01
    )


def test_misspelt_diagnoses(run):
    result = run(
        "misspelt_diagnoses",
        sent("prdiag secdx1", ("e11.9", "I10"), ("E119", "E119"), ("e11.9", " Z9")),
    )
    assert rows(result, "dx", "uses", "standard_dx", "standard_uses") == [
        (" Z9", 1, "Z9", 0),
        ("e11.9", 2, "E119", 2),
    ]


def test_payer_mix_rollup(run):
    dated_rows = [("1", "5", "01012023"), ("1", "7", "02012023", "10")]
    extracts = sent("provnum totalclm disdate paycode1", *dated_rows, "21", "2")
    assert rows(run("payer_mix_rollup", extracts)) == [
        ("all", None, None, None, 4, 13, 100),
        ("payer", "1", 2023, "10", 1, 7, 50),
        ("payer", "1", 2023, "90", 1, 5, 50),
        ("payer", "2", None, "90", 2, 1, 100),
        ("provider", "1", None, None, 2, 12, 50),
        ("provider", "2", None, None, 2, 1, 50),
        ("year", "1", 2023, None, 2, 12, 100),
        ("year", "2", None, None, 2, 1, 100),
    ]


def january_date(day: int) -> str:
    return f"01{day:02}2023"


def test_daily_census(run):
    extracts = sent(
        "admdate disdate",
        *[
            (january_date(start), january_date(end))
            for start, end in ((1, 4), (2, 2), (9, 8))
        ],
    )
    assert rows(run("daily_census", extracts)) == [
        ("1", date(2023, 1, 1), 1, 0, 1),
        ("1", date(2023, 1, 2), 1, 1, 1),
        ("1", date(2023, 1, 3), 0, 0, 1),
        ("1", date(2023, 1, 4), 0, 1, 0),
    ]


def test_overlapping_stays(run):
    intervals = [(1, 10), (2, 3), (5, 12), (5, 12), (6, 6), (12, 14)]
    stays = sent(
        "mrn admdate disdate",
        *[("m", january_date(start), january_date(end)) for start, end in intervals],
    )
    result = run("overlapping_stays", monthly_deliveries=stays)
    assert rows(result, "pcn", "overlapping", "earlier_pcn", "overlap_days") == [
        ("1", False, None, None),
        ("2", True, "1", 1),
        ("3", True, "1", 5),
        ("4", True, "3", 7),
        ("5", True, "3", 0),
        ("6", False, None, None),
    ]


def test_observed_expected_outcomes(run):
    cases = [("1", "A011", "20", 7), ("2", "A012", "01", 3), ("2", "B02", "01", 1)]
    stays = [(*case, january_date(1), january_date(end)) for *case, end in cases]
    extracts = sent("provnum prdiag status admdate disdate", *stays)
    assert rows(run("observed_expected_outcomes", extracts)) == [
        ("1", "2023 Q1", 1, 1, 0.5, 2, 6, 4, 1.5),
        ("2", "2023 Q1", 2, 0, 0.5, 0, 3, 5, 0.6),
    ]


def test_late_submissions(run):
    march = datetime(2023, 3, 3, 23)
    april = datetime(2023, 4, 1)
    submissions = [
        ("H", 1, march, 1),
        ("H", 2, march, 1),
        ("A", 3, march, 1),
        ("A", 2, april, 1),
        ("B", 2, march, 2),
    ]
    extracts = sent(
        "pcn batch_no received_at disdate",
        *[(*submission, january_date(day)) for *submission, day in submissions],
    )
    assert rows(run("late_submissions", extracts)) == [("1", 2, 1, 60.5, 60.5, 61)]


def test_field_corrections(run):
    versions = [("A", 1, "F", "0"), ("A", 3, "F", "0.00"), ("A", 2, None, "0", "X")]
    extracts = sent("pcn batch_no sex totalclm secdx2", *versions)
    assert rows(run("field_corrections", extracts)) == [
        (2, "secdx2", 1, 0, 0, 1),
        (2, "sex", 0, 1, 0, 1),
        (3, "secdx2", 0, 1, 0, 1),
        (3, "sex", 1, 0, 0, 1),
        (3, "totalclm", 0, 0, 1, 1),
    ]


def test_patient_linkage(run):
    demographics = ("01011950", "F")
    placeholder = ("1", "000000000")
    records = [
        "1m",
        ("1", "m", *demographics, "12345-6789"),
        ("2", "n", *demographics, "12345"),
        "2m",
        placeholder,
        placeholder,
    ]
    assert rows(
        run("patient_linkage", sent("provnum mrn dob sex zip", *records)).drop(
            "provnum"
        )
    ) == [
        *[(pcn, 1, 3, 2) for pcn in "123"],
        *[(pcn, int(pcn), 1, 1) for pcn in "456"],
    ]
