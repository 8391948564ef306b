"""Test job output ordering, reports, validation checks, reruns and failure recovery, using synthetic data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import chain
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, rows
from tests.odd_tables import build_legacy_line
from wardline.defaults import REPORT_SETTINGS
from wardline.errors import CheckFailed, InputError
from wardline.jobs import (
    discharge_months,
    encounter_store,
    extract_files,
    facility_export,
    facility_reports,
    intake,
    monthly,
    report_steps,
    review,
)
from wardline.layout import FLAT_COLUMNS
from wardline.operators.dedupe import keep_last
from wardline.plans.intake import extracts as extract_plans
from wardline.plans.intake.queries import SPLIT_TABLES
from wardline.plans.reporting import trends
from wardline.plans.reporting.queries import load_facts, load_titles
from wardline.plans.review import tables
from wardline.sources import delimited, releases, small_files
from wardline.sources.releases import Draft, open_release
from wardline.sources.tables import SCHEMAS, load_raw, table_path


def stay(pcn: str | None, batch_no: int, **values: str) -> dict:
    return {"provnum": "1", "pcn": pcn, "batch_no": batch_no, **values}


def test_merged_output_is_sorted_by_date_string_across_part_files(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    release = intake.append_extracts(
        spark, table_path(sample_dir, "encounter_extracts"), str(tmp_path)
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(release.path("encounters")).glob("*.csv"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"|".join(FLAT_COLUMNS)}
    date_offset_from_end = len(FLAT_COLUMNS) - FLAT_COLUMNS.index("disdate")
    dates = [
        line.split("|")[-date_offset_from_end]
        for line in chain.from_iterable(part[1:] for part in parts)
    ]
    assert dates == sorted(dates, key=lambda date_str: (not date_str, date_str))
    assert len(dates) == release.figures["rows_written"]
    assert rows(
        release.read("discharge_dates").filter("batch_no IS NULL"), "total_rows"
    ) == [(len(dates),)]


def test_merge_is_not_published_on_row_or_line_count_mismatch(spark, odd_dir, tmp_path):
    original_merge = extract_plans.merge_extracts
    fault_patches = [
        mock.patch.object(
            extract_plans,
            "merge_extracts",
            lambda *args: original_merge(*args).limit(5),
        ),
        mock.patch.object(
            extract_plans, "keep_last", lambda *args: keep_last(*args).limit(5)
        ),
        mock.patch.object(delimited, "count_data_lines", return_value=5),
    ]
    for fault_patch in fault_patches:
        with fault_patch, pytest.raises(CheckFailed):
            intake.append_extracts(
                spark, table_path(odd_dir, "encounter_extracts"), str(tmp_path)
            )
    assert open_release(spark, str(tmp_path)).number == 0


def test_extract_export_preserves_row_order_across_files(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_df = load_raw(spark, odd_dir, "encounter_extracts")
    release = extract_files.export_extracts(
        raw_df.withColumn("spttype", raw_df.line_id.cast("string")), str(tmp_path)
    )
    draft = release.draft()
    ingested_rows = rows(
        extract_files.ingest_step(draft, release), "batch_no", "record_no", "spttype"
    )
    assert [(batch_no, int(line_id)) for batch_no, _, line_id in ingested_rows] == rows(
        raw_df, "batch_no", "line_id"
    )
    line_counts = draft.read("line_counts").collect()
    assert len(line_counts) > len({file.batch_no for file in line_counts})
    assert all(file.lines > file.records for file in line_counts)


def test_assembly_publishes_quality_reports_even_when_checks_fail(
    spark, make_tables, tmp_path
):
    def make_row(provnum: str, **values: str | None) -> dict:
        return {"provnum": provnum, "pcn": "A", **values}

    discharges = [
        make_row("1", paycode1=payer, disdate="01022023")
        for payer in ("NULL", "90", "10")
    ]
    diagnoses = [
        ("1", "1", "Y"),
        ("1", "1", "Y"),
        ("1", "3", "N/A"),
        ("2", "1", "1"),
        ("2", "50", "Y"),
    ]
    data_dir = make_tables(
        split_discharges=[*discharges, make_row("2")],
        split_diagnoses=[
            make_row(provnum, dxsqn=seq, dxpoa=poa) for provnum, seq, poa in diagnoses
        ],
        split_procedures=[make_row("3", prcsqn="x")],
    )
    release = intake.assemble_split(
        spark, *[table_path(data_dir, table) for table in SPLIT_TABLES], str(tmp_path)
    )
    assert rows(release.read("provider_checks")) == [
        ("1", 2, 1, 1, 2, 0, 3, None, 1, 0, 0.5, False),
        ("2", 1, 0, 0, 2, 0, 50, None, 1, 0, 1.0, True),
        ("3", 0, 0, 0, 0, 1, None, None, 0, 0, None, False),
    ]
    assert (
        release.figures["rows_written"],
        release.figures["providers_failing_checks"],
    ) == (3, 2)
    assert rows(release.read("repeated_keys")) == [("1", "A", 2)]
    assert rows(release.read("poa_values")) == [
        (None, 1, 0.25),
        ("1", 1, 0.25),
        ("Y", 2, 0.5),
    ]
    sequences = rows(release.read("sequence_profile"), "family", "seq", "row_count")
    assert sequences == [("dx", 1, 2), ("dx", 3, 1), ("dx", 50, 1), ("px", None, 1)]
    assert rows(release.read("discharge_dates"), "total_rows", "date_count") == [(3, 2)]
    null_markers_df = release.read("column_profile").filter("marker_count > 0")
    assert rows(null_markers_df, "column_name", "marker_count") == [
        ("dxpoa", 1),
        ("paycode1", 1),
    ]


class TestReview:
    @pytest.fixture
    def run(self, spark, odd_dir, tmp_path):
        sources = [
            table_path(odd_dir, table)
            for table in ("encounter_extracts", "code_lookups", "physicians")
        ]
        return lambda **options: review.run_review(
            spark, *sources, str(tmp_path), "Somewhere", **options
        )

    def test_strict_mode_fails_before_writing_output(self, run, tmp_path):
        with pytest.raises(InputError, match="malformed values"):
            run(strict=True)
        assert not list(tmp_path.iterdir())

    def test_failed_run_preserves_release_and_rerun_replaces_it(
        self, run, spark, tmp_path
    ):
        first = run()
        with mock.patch.object(
            tables, "physician_table", lambda df: df.limit(1)
        ), pytest.raises(CheckFailed):
            run(rules=tables.HOSPITAL_SYSTEM_RULES)
        assert open_release(spark, str(tmp_path)).tables == first.tables

        second = run(rules=tables.HOSPITAL_SYSTEM_RULES)
        retained_totals_df = review.control_totals(first).filter(
            "NOT provnum <=> '000000'"
        )
        expected_totals = rows(retained_totals_df, "provnum", "discharges", "diagnoses")
        assert (
            rows(review.control_totals(second), "provnum", "discharges", "diagnoses")
            == expected_totals
        )
        rows_read = [
            release.read("duplicates").first().total_rows for release in (first, second)
        ]
        assert (
            second.figures["dropped_provider_rows"] == rows_read[0] - rows_read[1] > 0
        )
        assert second.read("column_profile").count() == len(FLAT_COLUMNS)
        assert {row.facility for row in second.read("attribute_summary").collect()} == {
            "Somewhere"
        }


def test_monthly_pipeline_resumes_from_first_incomplete_stage(
    spark, make_tables, tmp_path
):
    lines = [
        build_legacy_line({"pcn": pcn, "totalclm": charge})
        for pcn, charge in ("B1", "B2", "B1", "C3")
    ]
    data_dir = make_tables(
        legacy_records=[
            {"line_id": index, "raw_line": line} for index, line in enumerate(lines)
        ],
        encounter_extracts=[
            stay(pcn, 7, totalclm="9") | {"line_id": 90 + index}
            for index, pcn in enumerate("AB")
        ],
    )
    sources = [
        table_path(data_dir, table)
        for table in ("legacy_records", "encounter_extracts")
    ]
    for failing_step, completed_stages in (
        ("merge_step", ["convert"]),
        ("load_step", ["convert", "append"]),
    ):
        with mock.patch.object(
            monthly, failing_step, side_effect=OSError("stopped")
        ), pytest.raises(OSError):
            monthly.refresh_month(spark, *sources, str(tmp_path), "July", {})
        assert (
            list(open_release(spark, str(tmp_path)).figures["stages"])
            == completed_stages
        )

    release = monthly.refresh_month(spark, *sources, str(tmp_path), "July", {})
    assert release.number == 3
    assert release.figures["stages"]["review"]["stored_rows"]["discharges"] == 3
    assert rows(release.read("summary"), "pcn", "origin", "replaced", "totalclm") == [
        ("A", "extract", False, 9),
        ("B", "legacy", True, 1),
        ("C", "legacy", False, 3),
    ]
    assert monthly.refresh_month(spark, *sources, str(tmp_path), "July", {}).number == 3


def test_upsert_handles_out_of_order_batches_replays_and_failures(
    spark, make_extracts, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_FOLDERS", 2)
    extracts_df = make_extracts(
        stay("A", 1, sex="F"),
        stay("B", 1, sex="F"),
        stay("A", 2, sex="M"),
        stay(None, 2),
        stay("A", 3),
        stay("C", 3),
    )
    store_path = str(tmp_path)

    def upsert_batch(batch_no: int) -> releases.Release:
        return encounter_store.upsert_extracts(
            extracts_df.filter(extracts_df.batch_no == batch_no), store_path
        )

    upsert_batch(2)
    with mock.patch.object(
        Draft, "publish", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        upsert_batch(3)
    with pytest.raises(InputError):
        encounter_store.upsert_extracts(extracts_df.drop("sex"), store_path)
    assert rows(
        encounter_store.read_store(open_release(spark, store_path)), "pcn", "sex"
    ) == [("A", "M")]

    *_, release = map(upsert_batch, (3, 1, 2))
    assert rows(
        encounter_store.read_store(release), "pcn", "sex", "batch_no", "first_batch_no"
    ) == [
        ("A", None, 3, 1),
        ("B", "F", 1, 1),
        ("C", None, 3, 3),
    ]
    assert rows(release.read("quarantine"), "line_id") == [(4,)]
    loads = rows(release.read("loads"), "load_no", "batch_no", "inserted", "replaced")
    assert loads == [(1, 2, 1, 0), (2, 3, 1, 1), (3, 1, 1, 0), (4, 2, 0, 0)]


def test_month_refresh_moves_encounters_and_rewrites_only_affected_partitions(
    make_extracts, tmp_path
):
    extracts_df = make_extracts(
        stay("A", 1, disdate="01152023"),
        stay("B", 1, disdate="02152023"),
        stay("C", 1),
        stay("B", 2, disdate="03152023", totalclm="5"),
    )
    before, after, replayed, late = (
        discharge_months.refresh_months(
            extracts_df.filter(extracts_df.batch_no == batch_no), str(tmp_path)
        )
        for batch_no in (1, 2, 2, 1)
    )
    assert rows(discharge_months.compare_months(before, after)) == [
        (None, 1, 1, None, False),
        (date(2023, 1, 1), 1, 1, None, False),
        (date(2023, 2, 1), 1, 0, None, True),
        (date(2023, 3, 1), 0, 1, 5, True),
    ]
    assert (
        after.partitions("discharges")["2023-01"]
        == before.partitions("discharges")["2023-01"]
    )
    assert "2023-02" not in after.partitions("discharges")
    assert (
        rows(after.read("discharges"))
        == rows(replayed.read("discharges"))
        == rows(late.read("discharges"))
    )


def test_report_fails_when_scaffold_or_trend_table_loses_rows(spark, odd_dir, tmp_path):
    facts_df = load_facts(spark, odd_dir)
    titles_df = load_titles(spark, odd_dir)
    draft = open_release(spark, str(tmp_path)).draft()
    scaffold_df = trends.trend_scaffold(facts_df, titles_df)
    with mock.patch.object(
        trends, "expand_cohorts", lambda parents, _: parents
    ), pytest.raises(CheckFailed):
        report_steps.scaffold_step(draft, facts_df, titles_df)
    matched_df = trends.trend_table(facts_df, scaffold_df).filter("has_fact")
    with mock.patch.object(
        trends, "trend_table", return_value=matched_df
    ), pytest.raises(CheckFailed):
        report_steps.trend_step(draft, facts_df, scaffold_df)


def test_bundles_are_self_contained_and_periods_are_isolated(spark, odd_dir, tmp_path):
    sources = {table: table_path(odd_dir, table) for table in facility_reports.INPUTS}
    release = facility_reports.build_bundles(
        spark, sources, str(tmp_path), REPORT_SETTINGS
    )
    row_counts = {
        (name, table): count
        for name, _, table, count in rows(facility_reports.count_bundle_rows(release))
    }
    for name in {name for name, _ in row_counts}:
        bundle = facility_reports.read_bundle(release, name)
        assert len(bundle) == 14
        assert bundle["hai_I-MRSA"].columns == bundle["hai_report"].columns
        assert (
            rows(bundle["trend_table"], "facility_name")
            == [(name,)] * row_counts[name, "trend_table"]
        )
    for extract in ("trend_facts", "trend_scaffold", "trend_table", "hai_report"):
        assert (
            "facility_name,"
            in next(Path(release.path(f"{extract}.csv")).glob("*.csv"))
            .read_text()
            .splitlines()[0]
        )
    trend_metrics = release.figures["trend"]
    assert (
        trend_metrics["matched"] + trend_metrics["unmatched"]
        == release.read("trend_table").count()
    )

    q1_settings = replace(REPORT_SETTINGS, quarter="2023 Q1", suffix="_2023q1")
    roster_df = create_df(spark, facility_name=["007", "Closed last year"])
    q1_release = facility_reports.build_bundles(
        spark, sources, str(tmp_path), q1_settings, roster_df
    )
    bundle_names = rows(q1_release.read("bundles").select("bundle_name").distinct())
    assert bundle_names == [("007_2023q1",), ("Closed last year_2023q1",)]
    assert facility_reports.read_bundle(q1_release, "Closed last year")[
        "hai_I"
    ].isEmpty()
    assert (
        facility_reports.open_period(spark, str(tmp_path), "_2023q2").tables
        == release.tables
    )


def test_single_run_exports_all_facilities_and_preserves_values(
    spark, make_tables, tmp_path
):
    name = ' Clínica "Sol", Este'
    counts = [("MRSA", "2023", "0.5"), ("CAUTI", "2023", "3"), ("CAUTI", "2020", "4")]
    data_dir = make_tables(
        hospitals=[
            {"medicare_id": "007", "facility_name": name, "quarters_available": "4 "},
            {"facility_name": "New"},
        ],
        infection_counts=[
            dict(
                zip(
                    SCHEMAS["infection_counts"].names,
                    ("007", measure, year, "1", "1", expected),
                )
            )
            for measure, year, expected in counts
        ],
    )
    sources = {table: table_path(data_dir, table) for table in facility_reports.INPUTS}
    facility_reports.build_bundles(
        spark, sources, f"{tmp_path}/reports", REPORT_SETTINGS
    )
    export = facility_export.export_bundles(
        spark, f"{tmp_path}/reports", "_2023q2", f"{tmp_path}/export"
    )

    def read_lines(facility: str, table: str) -> list[str]:
        (file,) = Path(
            facility_reports.bundle_path(export, facility), f"table_name={table}"
        ).glob("part-*")
        return file.read_text(encoding="utf-8").splitlines()

    assert read_lines(name, "facility_details")[1:] == [
        '007," Clínica ""Sol"", Este",,,4 '
    ]
    assert read_lines(name, "hai_I-CAUTI")[1:] == [
        "I-CAUTI,Year 1,0.25,,1.0,4.0",
        f"I-CAUTI,Year 4,{1 / 3},,1.0,3.0",
    ]
    assert read_lines(name, "hai_I-MRSA")[1:] == ["I-MRSA,Year 4,Expected < 1,,1.0,0.5"]
    assert read_lines(name, "hai_I")[1] == "I,Year 1,0.25,,N/A,N/A"
    assert read_lines("New", "hai_I") == [
        "metric_code,rolling_year,sir,expected_sir,observed_c,expected_c"
    ]

    with mock.patch.object(
        facility_export, "_line", lambda _: F.lit("a\nb")
    ), pytest.raises(CheckFailed):
        facility_export.export_bundles(
            spark, f"{tmp_path}/reports", "_2023q2", f"{tmp_path}/export"
        )
    assert (
        facility_reports.open_period(spark, f"{tmp_path}/export", "_2023q2").tables
        == export.tables
    )


def test_direct_task_export_matches_spark_writer_without_sidecar_files(
    spark, make_tables, tmp_path
):
    names = ['Two\nlines, "quoted"', " Añejo\r", "Plain"]
    data_dir = make_tables(
        hospitals=[{"medicare_id": "007", "facility_name": name} for name in names]
    )
    sources = {table: table_path(data_dir, table) for table in facility_reports.INPUTS}
    facility_reports.build_bundles(
        spark, sources, f"{tmp_path}/reports", REPORT_SETTINGS
    )

    def run_export(folder: str) -> tuple[list, dict[Path, bytes], int]:
        release = facility_export.export_bundles(
            spark, f"{tmp_path}/reports", "_2023q2", f"{tmp_path}/{folder}"
        )
        root = Path(release.path("bundles"))
        contents = {
            file.parent.relative_to(root): file.read_bytes()
            for file in root.rglob("part-*")
        }
        return (
            rows(release.read("control_totals")),
            contents,
            sum(file.is_file() for file in root.rglob("*")),
        )

    totals, contents, file_count = run_export("mounted")
    assert file_count == len(contents) == 14 * len(names)
    with mock.patch.object(small_files, "mounted_path", return_value=None):
        assert run_export("remote")[:2] == (totals, contents)
