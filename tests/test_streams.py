"""Test streaming queries that restart after each delivery, including simulated failures just before a batch commit."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparing import rows
from tests.odd_tables import build_legacy_line
from wardline.sources import releases
from wardline.sources.tables import SCHEMAS
from wardline.streaming import extracts, infections, submissions
from wardline.streaming.deliveries import StreamOutput, await_all, read_parquet_stream


class StreamInputFolder:
    """A streaming source directory where tests write synthetic rows for one table."""

    def __init__(self, spark, parent: Path, table: str) -> None:
        self.spark = spark
        self.table = table
        self.folder = parent / table
        self.folder.mkdir()

    def deliver(self, *records: dict) -> None:
        arrow_table = pa.Table.from_pylist(
            list(records), to_arrow_schema(SCHEMAS[self.table])
        )
        pq.write_table(arrow_table, self.folder / f"{uuid.uuid4().hex}.parquet")

    def stream(self):
        if self.table == "encounter_extracts":
            return extracts.read_arriving_extracts(self.spark, str(self.folder))
        return read_parquet_stream(self.spark, str(self.folder), SCHEMAS[self.table])


@pytest.fixture
def output(spark, tmp_path, configure) -> StreamOutput:
    configure("spark.sql.shuffle.partitions", 2)
    return StreamOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path, "encounter_extracts")


def delete_last_commit(output: StreamOutput) -> None:
    """Delete each checkpoint's latest commit to simulate a failure between writing and committing a micro-batch."""
    for commits_dir in Path(output.root).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()


def line(line_id: int, batch_no: int, pcn: str | None = "A", **values: str) -> dict:
    return {
        "line_id": line_id,
        "batch_no": batch_no,
        "provnum": "1",
        "pcn": pcn,
        **values,
    }


def test_late_arriving_row_is_counted_without_overwriting_newer_values(inbox, output):
    def run_stream() -> list[tuple]:
        await_all(extracts.track_latest_encounters(inbox.stream(), output))
        return rows(
            extracts.LATEST_ENCOUNTERS.read(output.release()),
            "batch_no",
            "sex",
            "times_sent",
        )

    inbox.deliver(line(1, 2), line(2, 2, pcn="NULL"))
    assert run_stream() == [(2, None, 1)]
    delete_last_commit(output)
    inbox.deliver(line(3, 1, sex="F"))
    assert run_stream() == [(2, None, 2)]
    assert rows(output.release().read("quarantine"), "line_id") == [(2,)]


def test_correction_retracts_previous_contribution_exactly(inbox, output, monkeypatch):
    monkeypatch.setattr(releases, "MAX_FOLDERS", 2)

    def run_stream() -> list[tuple]:
        await_all(extracts.track_monthly_totals(inbox.stream(), output))
        return rows(extracts.read_monthly_totals(output.release()).drop("provnum"))

    inbox.deliver(
        line(1, 1, disdate="01152023", totalclm="9999999999999999", status="20"),
        line(2, 1, pcn="B", disdate="01202023", totalclm="0.25"),
    )
    assert run_stream() == [(date(2023, 1, 1), 2, 1, 1e16)]
    inbox.deliver(line(3, 2, disdate="02152023", totalclm="7"))
    assert run_stream() == [(date(2023, 1, 1), 1, 0, 0.25), (date(2023, 2, 1), 1, 0, 7)]
    delete_last_commit(output)
    inbox.deliver(line(4, 2, pcn="B"))
    assert run_stream() == [(None, 1, 0, 0), (date(2023, 2, 1), 1, 0, 7)]


def test_diagnoses_and_quarantined_rows_are_written_exactly_once(inbox, output):
    inbox.deliver(
        line(1, 1, disdate="01152023", prdiag="X"),
        line(2, 1, disdate="02302023", prdiag="Y"),
    )
    await_all(extracts.load_diagnoses(inbox.stream(), output))
    delete_last_commit(output)
    inbox.deliver(line(3, 2, disdate="01152023", secdx40="Z"), line(4, 2, pcn=None))
    await_all(extracts.load_diagnoses(inbox.stream(), output))
    assert rows(output.appended("diagnoses"), "line_id", "seq", "dx") == [
        (1, 0, "X"),
        (3, 40, "Z"),
    ]
    assert rows(output.appended("quarantine"), "line_id", "reason") == [
        (2, "malformed_disdate"),
        (4, "missing_pcn"),
    ]


def test_continuation_lines_are_deduplicated_across_batches(spark, tmp_path, output):
    inbox = StreamInputFolder(spark, tmp_path, "legacy_records")
    inbox.deliver(
        {"line_id": 1, "raw_line": build_legacy_line({"pcn": "A", "sex": "Male"})}
    )
    await_all(submissions.convert_legacy_lines(inbox.stream(), output, {}))
    inbox.deliver(
        {
            "line_id": 2,
            "raw_line": build_legacy_line(
                {"pcn": "A", "sex": "Male"}, remark="continued"
            ),
        },
        {"line_id": 3, "raw_line": build_legacy_line({"pcn": "A", "sex": "Female"})},
    )
    delete_last_commit(output)
    await_all(submissions.convert_legacy_lines(inbox.stream(), output, {}))
    assert rows(output.appended("records"), "pcn", "sex") == [("A", "F"), ("A", "M")]


def test_procedures_join_discharges_regardless_of_arrival_order(
    spark, tmp_path, output
):
    discharges, procedures = (
        StreamInputFolder(spark, tmp_path, table)
        for table in ("split_discharges", "split_procedures")
    )

    def run_stream() -> list[tuple]:
        await_all(
            submissions.match_procedures(
                discharges.stream(), procedures.stream(), output
            )
        )
        return rows(output.release().read("matches"), "pcn", "px_date")

    def make_procedure(pcn: str, procedure_date: str | None = None) -> dict:
        return {
            "provnum": "1",
            "pcn": pcn,
            "prcsqn": "1",
            "prccode": "P",
            "prcdate": procedure_date,
        }

    discharges.deliver({"provnum": "1", "pcn": "A", "admdate": "01012023"})
    procedures.deliver(make_procedure("B"))
    assert run_stream() == []
    discharges.deliver({"provnum": "1", "pcn": "B", "admdate": "02012023"})
    procedures.deliver(make_procedure("A"))
    expected = [("A", date(2023, 1, 1)), ("B", date(2023, 2, 1))]
    assert run_stream() == expected
    delete_last_commit(output)
    procedures.deliver(make_procedure("A"), make_procedure("B", "02012023"))
    assert run_stream() == expected


def test_sir_is_suppressed_until_expected_infections_reach_one(spark, tmp_path, output):
    inbox = StreamInputFolder(spark, tmp_path, "infection_counts")
    base_row = {
        "facility_id": "1",
        "measure_name": "MRSA",
        "report_year": "2023",
        "observed_c": "1",
        "expected_c": "0.5",
    }
    for quarter, expected in (("1", (None, 1)), ("2", (2.0, 2))):
        inbox.deliver({**base_row, "quarter_number": quarter})
        await_all(infections.track_infection_ratios(inbox.stream(), output, "2023 Q2"))
        assert rows(
            infections.YEARLY_RATIOS.read(output.release()), "sir", "quarters_reported"
        ) == [expected]
        delete_last_commit(output)
