"""Tests for exporting encounters as a single file. All encounters are synthetic."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from tests.comparing import create_df, rows
from wardline.errors import CheckFailed, InputError
from wardline.jobs.handover import HEADER, export_single_file, read_single_file
from wardline.jobs.intake import append_extracts
from wardline.layout import FLAT_COLUMNS
from wardline.sources import files

EDGE_CASE_VALUES = [
    "#1",
    " padded ",
    "a|b",
    'say "hi"',
    '"',
    "two\nlines",
    "\n\n",
    "\r",
    "a\r\nb",
    "back\\",
    "é😀",
    None,
]


def written(value: str | None) -> str:
    if value and set(value) & set('|"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value or ""


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory) -> tuple[str, list[str]]:
    """Return the path of a multi-part append output and the records expected in its single-file export."""
    rng, count = random.Random(0), 200
    columns = {
        "provnum": rng.choices(EDGE_CASE_VALUES, k=count),
        "pcn": [None, *(f"{rng.choice('aZé😀�')}{index}" for index in range(1, count))],
        "disdate": rng.choices(["12312022", "01012023", "1012023", None], k=count),
        "charge50": rng.choices(EDGE_CASE_VALUES, k=count),
    }
    encounters = [dict(zip(columns, values)) for values in zip(*columns.values())]
    encounters.sort(
        key=lambda row: [
            (row[name] is None, row[name] or "") for name in ("disdate", "pcn")
        ]
    )
    session = spark.newSession()
    output_dir = str(tmp_path_factory.mktemp("merged"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    append_extracts(
        session,
        create_df(session, batch_no=[1] * count, line_id=list(range(count)), **columns),
        output_dir,
    )
    return output_dir, [
        HEADER,
        *(
            "|".join(written(row.get(name)) for name in FLAT_COLUMNS)
            for row in encounters
        ),
    ]


def test_export_matches_expected_bytes_and_reads_back_across_splits(
    spark, merged, tmp_path, configure
):
    output_dir, records = merged
    file = tmp_path / "encounters [july].txt"
    counts = export_single_file(spark, output_dir, str(file))
    assert file.read_bytes() == "".join(f"{record}\n" for record in records).encode()
    assert counts == {"records": 200, "lines": file.read_bytes().count(b"\n")}
    assert [path for path in tmp_path.iterdir() if path.suffix != ".crc"] == [file]
    configure("spark.sql.files.maxPartitionBytes", 1_500)
    configure("spark.sql.files.openCostInBytes", 0)
    assert rows(read_single_file(spark, str(file))) == list(enumerate(records))


def test_native_filesystem_concat_produces_same_bytes(spark, merged, tmp_path):
    original_locate = files._locate

    def locate_without_checksums(*args):
        fs, path = original_locate(*args)
        return fs.getRawFileSystem(), path

    with mock.patch.object(
        files, "_locate", locate_without_checksums
    ), mock.patch.object(files, "COPY_BUFFER_BYTES", None):
        export_single_file(spark, merged[0], f"{tmp_path}/joined.txt")
    assert (tmp_path / "joined.txt").read_bytes() == "".join(
        f"{record}\n" for record in merged[1]
    ).encode()


def test_failed_export_preserves_existing_file_and_rerun_replaces_it(
    spark, merged, tmp_path
):
    file = tmp_path / "encounters.txt"
    join_files = files.join_files
    file.write_text("earlier")
    with mock.patch.object(
        files,
        "join_files",
        lambda spark, parts, target: join_files(spark, parts[:-1], target),
    ):
        with pytest.raises(CheckFailed, match="lines"):
            export_single_file(spark, merged[0], str(file))
    assert list(tmp_path.iterdir()) == [file] and file.read_text() == "earlier"
    export_single_file(spark, merged[0], str(file))
    assert file.read_text().startswith(HEADER)
    assert [path.read_text() for path in (tmp_path / "_replaced").iterdir()] == [
        "earlier"
    ]


def test_empty_input_exports_header_only(spark, make_tables, tmp_path):
    append_extracts(
        spark, f"{make_tables()}/encounter_extracts.parquet", f"{tmp_path}/merged"
    )
    assert export_single_file(spark, f"{tmp_path}/merged", f"{tmp_path}/empty.txt") == {
        "records": 0,
        "lines": 1,
    }
    assert rows(read_single_file(spark, f"{tmp_path}/empty.txt")) == [(0, HEADER)]


def test_rejects_directory_target_and_source_without_encounter_file(
    spark, merged, tmp_path
):
    with pytest.raises(InputError, match="is a folder"):
        export_single_file(spark, merged[0], str(tmp_path))
    with pytest.raises(InputError, match="has no encounter file"):
        export_single_file(spark, str(tmp_path), f"{tmp_path}/encounters.txt")
