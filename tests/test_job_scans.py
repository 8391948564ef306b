"""Test job scan counts and the correctness of metrics computed in a shared scan, using synthetic data."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.comparing import rows
from tests.costs import event_log, count_rows_read
from tests.odd_tables import build_legacy_line
from wardline.errors import CheckFailed
from wardline.jobs import extract_files, intake, monthly
from wardline.operators import dedupe
from wardline.plans.intake import extracts, split
from wardline.plans.intake.queries import SPLIT_TABLES
from wardline.sources.encounters import load_extracts
from wardline.sources.releases import Release
from wardline.sources.tables import load_raw, table_path

ROWS = 2_000


def assemble(spark, data_dir: str, output_dir) -> Release:
    return intake.assemble_split(
        spark, *[table_path(data_dir, table) for table in SPLIT_TABLES], str(output_dir)
    )


def test_assembly_sizes_partitions_without_extra_count_scan(
    spark, make_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", ROWS // 20)
    data_dir = make_tables(
        split_discharges=[{"pcn": "A"}],
        split_diagnoses=[{"pcn": "A", "dxsqn": "1", "dx": "X"}] * (ROWS // 2),
        split_procedures=[{"pcn": "A", "prcsqn": "1", "prccode": "P"}] * (ROWS // 2),
    )
    with event_log(spark, tmp_path / "log"), mock.patch.object(
        split, "count_copies", wraps=split.count_copies
    ) as spy:
        assemble(spark, data_dir, tmp_path / "out")
    assert count_rows_read(tmp_path / "log") // ROWS == 2
    cores = spark.sparkContext.defaultParallelism
    assert sorted(
        call.args[0].rdd.getNumPartitions() for call in spy.call_args_list
    ) == [cores, max(cores, 20)]


def test_assembly_handles_empty_files_null_keys_and_duplicates(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(
        split_discharges=[{}, {"pcn": "NULL"}],
        split_diagnoses=[{"dxsqn": "2", "dx": "X"}, {}, {}],
    )
    release = assemble(spark, data_dir, tmp_path / "odd")
    assert rows(intake.read_output(release), "pcn", "dx_codes", "px_codes") == [
        (None, [None, "X"], [])
    ]
    assert rows(release.read("quarantine"), "reason", "copies") == [("bad_sequence", 2)]
    assert dict(
        rows(release.read("column_profile"), "table_name", "total_rows")
    ) == dict(zip(SPLIT_TABLES, (2, 3, 0)))
    assert (
        assemble(spark, make_tables(), tmp_path / "empty").figures["rows_written"] == 0
    )


@pytest.fixture
def refresh(spark, make_tables, tmp_path_factory):
    def run_refresh(history: list[tuple], submitted: list[str | None]) -> Release:
        lines = [build_legacy_line({"pcn": pcn}) for pcn in submitted]
        data_dir = make_tables(
            legacy_records=[
                {"line_id": index, "raw_line": line} for index, line in enumerate(lines)
            ],
            encounter_extracts=[
                {"line_id": index, "batch_no": batch_no, "pcn": pcn}
                for index, (batch_no, pcn) in enumerate(history)
            ],
        )
        sources = [
            table_path(data_dir, table)
            for table in ("legacy_records", "encounter_extracts")
        ]
        return monthly.refresh_month(
            spark, *sources, str(tmp_path_factory.mktemp("monthly")), "July", {}
        )

    return run_refresh


def test_monthly_pipeline_scans_history_three_times(spark, refresh, tmp_path):
    with event_log(spark, tmp_path / "log"):
        release = refresh([(3, None)] * ROWS + [(7, "A")], [None, "B", "B"])
    assert rows(release.read("summary"), "pcn", "origin", "replaced") == [
        (None, "legacy", True),
        ("A", "extract", False),
        ("B", "legacy", False),
    ]
    assert rows(release.read("reconciliation")) == [
        (7, ROWS, 1, ROWS - 1, 1, 2, True),
        (8, 2, 2, 1, 1, 3, True),
    ]
    assert count_rows_read(tmp_path / "log") // ROWS == 3


@pytest.mark.parametrize(
    ("history", "submitted", "batches"),
    [
        ([], [], []),
        ([], ["A"], [(None, 1), (1, 1)]),
        ([(4, "A"), (4, "A")], [], [(None, 1), (4, 2)]),
    ],
)
def test_monthly_pipeline_handles_empty_history_or_submission(
    refresh, history, submitted, batches
):
    release = refresh(history, submitted)
    assert rows(release.read("discharge_dates"), "batch_no", "total_rows") == batches
    assert rows(release.read("submitted")) == [(pcn, False) for pcn in submitted]


@pytest.mark.parametrize("keys", [["pcn"], ["provnum", "pcn"]])
def test_merge_reports_match_with_and_without_precomputed_counts(
    spark, odd_dir, make_extracts, keys
):
    records = [
        (None, "A", "01012023"),
        (None, "B", "01022023"),
        (2, "A", "03012023"),
        (2, "A", "02012023"),
        (2, "A", "03012023"),
        (1, "A", "04012023"),
        (1, None, "02302023"),
        (3, "NULL", None),
    ]
    edge_cases_df = make_extracts(
        *[dict(zip(("batch_no", "pcn", "disdate"), record)) for record in records]
    )
    for extracts_df in (edge_cases_df, load_extracts(spark, odd_dir)):
        row_counts = extracts.count_extract_rows(extracts_df, keys)
        for build_report in (
            extracts.append_reconciliation,
            extracts.discharge_date_profile,
        ):
            assert rows(build_report(extracts_df, keys, row_counts)) == rows(
                build_report(extracts_df, keys)
            )


def test_ingest_shares_one_count_for_record_numbers_and_line_counts(
    spark, make_tables, tmp_path
):
    pairs = [(1, None)] * ROWS + [(2, "two\nlines"), (2, "NULL")]
    records = [
        {"line_id": index, "batch_no": batch_no, "pcn": pcn}
        for index, (batch_no, pcn) in enumerate(pairs)
    ]
    raw_df = load_raw(
        spark, make_tables(encounter_extracts=records), "encounter_extracts"
    )
    exported = extract_files.export_extracts(raw_df, str(tmp_path / "out"))
    draft = exported.draft()
    with event_log(spark, tmp_path / "log"):
        ingested_df = extract_files.ingest_step(draft, exported)
    null_pcn_rows = [(1, index + 1, None) for index in range(ROWS)]
    assert rows(ingested_df, "batch_no", "record_no", "pcn") == [
        *null_pcn_rows,
        (2, 1, "two\nlines"),
        (2, 2, None),
    ]
    assert rows(draft.read("line_counts"), "batch_no", "records", "lines") == [
        (1, ROWS, ROWS + 1),
        (2, 2, 4),
    ]
    assert count_rows_read(tmp_path / "log") // ROWS == 3


def test_ingest_accepts_empty_table_and_rejects_null_batch_numbers(
    spark, make_tables, tmp_path
):
    def ingest(*records: dict) -> list[tuple]:
        raw_df = load_raw(
            spark, make_tables(encounter_extracts=records), "encounter_extracts"
        )
        exported = extract_files.export_extracts(raw_df, str(tmp_path))
        return rows(extract_files.ingest_step(exported.draft(), exported))

    assert ingest() == []
    with pytest.raises(CheckFailed, match="records read: 1 instead of 2"):
        ingest({"line_id": 1, "batch_no": 1}, {"line_id": 2})
