"""End-to-end CLI tests, from input text files to published outputs. All file contents are synthetic."""

from __future__ import annotations

import json
import shutil
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, rows
from tests.odd_tables import build_legacy_line
from tests.test_streams import delete_last_commit
from wardline import cli
from wardline.cli import main
from wardline.jobs import encounter_store, facility_reports
from wardline.jobs.sql import FACILITY_REPORT_JOB
from wardline.layout import FLAT_COLUMNS
from wardline.plans.reporting.catalog import ReportSettings
from wardline.sources.delimited import COMMA
from wardline.sources.releases import open_release
from wardline.sources.tables import SCHEMAS, table_path
from wardline.sources.text_scan import read_delimited
from wardline.streaming.deliveries import StreamOutput
from wardline.streaming.extracts import LATEST_ENCOUNTERS, WEEKLY_QUALITY
from wardline.streaming.infections import YEARLY_RATIOS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with an output directory named after it, and return its stdout parsed as JSON."""

    def run_command(name: str, *args: object) -> dict:
        assert main([name, *map(str, args), "--output", str(tmp_path / name)]) == 0
        return json.loads(capsys.readouterr().out or "{}")

    return run_command


@pytest.fixture
def text_file(tmp_path):
    def write(name: str, *lines: str) -> Path:
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return tmp_path / name

    return write


def test_loads_submission_files_into_review_tables(spark, tmp_path, run, text_file):
    header = "PROVNUM|PCN|DISDATE|ADMSRC|ADMTYPE|PAYCODE1|STATUS|RACE"
    assembled = run(
        "assemble",
        text_file(
            "disch.txt", header, "007|A|01022023|||NA|20|1", "007|B|01032023||||01|1"
        ),
        text_file(
            "dx.txt",
            "PROVNUM|PCN|DXSQN|DX|DXPOA",
            "007|A|1|X1|E",
            "007|A|3|X3|",
            "007|B|1|old|Y",
        ),
        text_file("px.txt", "PROVNUM|PCN|PRCSQN|PROC|PRCDATE", "007|A|1|P1|01012023"),
    )
    assert assembled["figures"]["percent_with_children"] == {"dx": 100, "px": 50}

    resent = {
        "provnum": "999007",
        "pcn": "B",
        "sex": "Female",
        "mrn": "é|€",
        "prdiag": "new",
    }
    (tmp_path / "legacy.txt").write_bytes(
        b"\n".join(
            [build_legacy_line(resent), build_legacy_line(resent, remark="continued")]
        )
    )
    converted = run("convert", tmp_path / "legacy.txt", "--provider", "999007=007")
    assert converted["figures"]["duplicates"]["full_duplicates"] == 1

    merged = run(
        "append",
        *assembled["outputs"]["encounters"],
        *converted["outputs"]["encounters"],
    )
    assert run("handover", tmp_path / "append")["records"] == 2
    assert [line[:11] for line in (tmp_path / "handover").read_text().splitlines()] == [
        "PROVNUM|PCN",
        "007|A||||01",
        '007|B|"é|€"',
    ]
    run(
        "review",
        *merged["outputs"]["encounters"],
        *(
            "--code-lookups",
            f"race={text_file('race.txt', 'RACE|Race Description', '1|Alpha', '9|Not known')}",
        ),
        *(
            "--code-lookups",
            f"paycode1={text_file('payer.txt', 'PAYCODE1|Payer Description', '90|Other')}",
        ),
        *("--physicians", text_file("physicians.txt", "NPI|Last Name", "001|")),
        *(
            "--organization",
            "Somewhere",
            "--missing-charge",
            0,
            "--strict",
            "--database",
            "default",
        ),
    )
    review = open_release(spark, str(tmp_path / "review"))
    assert rows(
        review.read("discharges"), "provnum", "pcn", "mrn", "sex", "totalclm", "died"
    ) == [
        ("007", "A", "", "", 0, 1),
        ("007", "B", "é|€", "F", 0, 0),
    ]
    diagnoses = rows(spark.table("diagnoses"), "pcn", "seq", "dx", "poa")
    assert diagnoses == [("A", 0, "X1", "1"), ("A", 2, "X3", ""), ("B", 0, "new", "")]
    assert rows(review.read("physicians")) == [("001", "")]
    summary = rows(
        review.read("attribute_summary"), "code_description", "percent_of_cases"
    )
    assert summary == [
        ("Alpha", 50),
        ("Female", 100),
        ("Not known", 50),
        ("Other", 100),
    ]


def test_review_reads_flat_table_and_copies_to_jdbc(
    spark, tmp_path, run, text_file, make_tables
):
    data_dir = make_tables(
        encounter_extracts=[{"pcn": "A", "secdx3": "NULL"}, {"pcn": "A", "mrn": "N/A"}]
    )
    flat_df = spark.read.parquet(table_path(data_dir, "encounter_extracts")).select(
        *FLAT_COLUMNS
    )
    flat_df.createOrReplaceTempView("plain_encounters")
    with mock.patch.object(cli, "copy_to_jdbc") as mock_copy:
        run(
            *("review", "table:plain_encounters", "--organization", "Somewhere"),
            *("--code-lookups", table_path(data_dir, "code_lookups")),
            *("--physicians", table_path(data_dir, "physicians")),
            *(
                "--jdbc-url",
                "jdbc:example",
                "--jdbc-properties",
                text_file("login.txt", "user=nobody", ""),
            ),
        )
    review, *jdbc_args = mock_copy.call_args.args
    assert jdbc_args == [
        ("discharges", "diagnoses", "procedures", "physicians"),
        "jdbc:example",
        {"user": "nobody"},
    ]
    assert rows(review.read("discharges"), "pcn") == [("A",)]
    null_markers_df = review.read("column_profile").where("marker_count > 0")
    assert rows(null_markers_df, "column_name", "total_rows", "marker_count") == [
        ("mrn", 2, 1),
        ("secdx3", 2, 1),
    ]


def test_rejects_file_missing_key_column(spark, tmp_path, text_file, capsys):
    assert (
        main(
            [
                "append",
                str(text_file("bad.txt", "PROVNUM|DISDATE", "1|")),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "lacks the required columns pcn" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_upsert_uses_explicit_batch_number(spark, tmp_path, run, text_file):
    newer_file, older_file = (
        text_file(f"{sex}.txt", "PROVNUM|PCN|SEX", f"1|A|{sex}") for sex in "FM"
    )
    assert main(["upsert", str(newer_file), "--output", str(tmp_path / "upsert")]) == 1
    run("upsert", newer_file, "--batch-no", 8)
    run("upsert", older_file, "--batch-no", 7)
    stored_df = encounter_store.read_store(
        open_release(spark, str(tmp_path / "upsert"))
    )
    assert rows(stored_df, "sex", "batch_no", "first_batch_no") == [("F", 8, 7)]


def test_show_includes_partitions_from_earlier_runs(tmp_path, run, text_file, capsys):
    for month in (1, 2):
        extract = text_file(
            f"{month}.txt", "PROVNUM|PCN|DISDATE", f"1|{month}|0{month}152023"
        )
        run("refresh-months", extract, "--batch-no", month)
    assert main(["show", "--output", str(tmp_path / "refresh-months")]) == 0
    partition_dirs = json.loads(capsys.readouterr().out)["outputs"]["discharges"]
    assert [Path(partition_dir).name for partition_dir in partition_dirs] == [
        "month=2023-01",
        "month=2023-02",
    ]


def test_builds_reports_from_csv_sheets(spark, tmp_path, run, odd_dir):
    headers = {
        "benchmark_name": "Benchmark",
        "year_quarter": "YearQuarter",
        "report_year": "Year",
    }
    for name in facility_reports.INPUTS:
        sheet = pd.read_parquet(table_path(odd_dir, name))
        sheet.columns = [
            headers.get(column, column.replace("_", " ").title())
            for column in sheet.columns
        ]
        sheet.to_csv(
            tmp_path / f"{name}.csv",
            index=False,
            encoding="utf-8-sig",
            lineterminator="\r\n",
        )
    source_args = [
        f"--{name.replace('_', '-')}={tmp_path / name}.csv"
        for name in facility_reports.INPUTS
    ]
    period_args = [
        "--quarter=2023 Q2",
        "--claims-quarter=2022 Q2",
        "--spending-year=2020",
        "--infection-quarter=2023 Q2",
    ]
    run("report", *source_args, *period_args, "--suffix=_2023q2")
    release = facility_reports.open_period(spark, str(tmp_path / "report"), "_2023q2")
    assert_matches_sql(
        facility_reports.count_bundle_rows(release), FACILITY_REPORT_JOB, odd_dir
    )

    run("export", tmp_path / "report", "_2023q2")
    bundle_dir = facility_reports.bundle_path(
        facility_reports.open_period(spark, f"{tmp_path}/export", "_2023q2"), "007"
    )
    exported_df = read_delimited(
        spark, f"{bundle_dir}/table_name=facility_details", COMMA
    )
    assert (
        rows(exported_df)
        == rows(
            facility_reports.read_bundle(release, "007")["facility_details"].drop(
                "fac_id"
            )
        )
        != []
    )


def test_report_settings_come_from_cli_arguments(run):
    source_args = [
        f"--{name.replace('_', '-')}={name}.csv" for name in facility_reports.INPUTS
    ]
    period_args = [
        "--quarter=1999 Q1",
        "--claims-quarter=1998 Q2",
        "--spending-year=1997",
        "--infection-quarter=1996 Q4",
    ]
    with mock.patch.object(
        facility_reports, "build_bundles", return_value=None
    ) as mock_build:
        run(
            "report",
            *source_args,
            *period_args,
            "--suffix=_trial",
            "--benchmark=Peer Median",
        )
    settings = mock_build.call_args.args[3]
    assert settings == ReportSettings(
        "Peer Median", "1999 Q1", "1998 Q2", "1997", "1996 Q4", "_trial"
    )
    assert [settings.current_periods[code] for code in ("M", "30D M", "MSPB")] == [
        "1999 Q1",
        "1998 Q2",
        "1997",
    ]


def test_query_and_stream_commands_write_results(spark, tmp_path, run, odd_dir):
    assert list(run("query", "poa_fill_rate", odd_dir)["outputs"]) == ["poa_fill_rate"]
    (tmp_path / "arrivals").mkdir()
    input_path = shutil.copy(
        table_path(odd_dir, "encounter_extracts"), tmp_path / "arrivals"
    )
    run("stream", "monitor", tmp_path / "arrivals")
    weekly_df = WEEKLY_QUALITY.read(open_release(spark, str(tmp_path / "stream")))
    assert (
        sum(week.row_count for week in weekly_df.collect())
        == spark.read.parquet(input_path).count()
    )


def test_stream_quarantines_file_with_extra_fields_and_continues(
    spark, tmp_path, run, text_file
):
    def run_ratio_stream() -> list[tuple]:
        run(
            "stream",
            "infections",
            tmp_path / "arrivals",
            "--text",
            "--infection-quarter=2023 Q1",
        )
        return rows(
            YEARLY_RATIOS.read(open_release(spark, f"{tmp_path}/stream")),
            "medicare_id",
            "rolling_year",
            "sir",
        )

    (tmp_path / "arrivals").mkdir()
    header = "|".join(SCHEMAS["infection_counts"].names)
    malformed_file = text_file(
        "arrivals/first.txt", header, "007|MRSA|2022|4|9|1", "007|MRSA|2023|1|3|7|2"
    )
    text_file("arrivals/second.txt", header, "008|MRSA|2023|1|1|2")
    assert run_ratio_stream() == [("008", "Year 4", 0.5)]
    (quarantine_dir,) = (
        tmp_path / "stream/refused/infection_counts/first.txt"
    ).iterdir()
    assert (quarantine_dir / "first.txt").read_bytes() == malformed_file.read_bytes()
    assert (
        "7 fields under a header of 6"
        in json.loads((quarantine_dir / "_reason.json").read_text())["reason"]
    )
    text_file("arrivals/first, mended.txt", header, "007|MRSA|2023|1|3|2")
    assert run_ratio_stream() == [("007", "Year 4", 1.5), ("008", "Year 4", 0.5)]


def test_stream_reads_headerless_legacy_files_across_restart(spark, tmp_path, run):
    (tmp_path / "arrivals").mkdir()
    output = StreamOutput(spark, str(tmp_path / "stream"))
    for name, pcns in (("may", "AB"), ("june", "BC")):
        lines = [
            build_legacy_line({"pcn": pcn, "mrn": "é|€"}, remark=name) for pcn in pcns
        ]
        (tmp_path / "arrivals" / f"{name}.txt").write_bytes(b"\r\n".join(lines))
        run("stream", "legacy", tmp_path / "arrivals", "--text")
        delete_last_commit(output)
    assert rows(output.appended("records"), "pcn", "mrn") == [
        (pcn, "é|€") for pcn in "ABC"
    ]


def test_stream_assigns_batch_numbers_in_arrival_order_across_restart(
    spark, tmp_path, run, text_file
):
    (tmp_path / "arrivals").mkdir()
    output = StreamOutput(spark, str(tmp_path / "stream"))
    for name, lines in (
        ("may 2023", ["1|A|old", "1|B|old"]),
        ("june", ["1|B|wrong", "1|B|new"]),
    ):
        text_file(
            f"arrivals/{name}.txt",
            "|".join(FLAT_COLUMNS).upper(),
            *[line + "|" * 261 for line in lines],
        )
        run("stream", "encounters", tmp_path / "arrivals", "--text")
        delete_last_commit(output)
    latest = rows(
        LATEST_ENCOUNTERS.read(output.release()), "pcn", "mrn", "batch_no", "times_sent"
    )
    assert latest == [("A", "old", 1, 1), ("B", "new", 2, 3)]
