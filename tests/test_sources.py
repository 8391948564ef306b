"""Test reading and writing files, tables and releases. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import create_df, rows
from tests.odd_tables import EDGE_CASE_STRINGS, build_legacy_line
from wardline import workspace
from wardline.errors import CheckFailed, InputError
from wardline.sources import (
    databases,
    delimited,
    encounters,
    legacy,
    releases,
    tables,
    text_scan,
)

SPECIAL_CHARACTER_TEXT = st.text('a |"\\\r\n\t\x00\ufeff,#é😀', min_size=1, max_size=6)


@given(values=st.lists(SPECIAL_CHARACTER_TEXT, min_size=60, max_size=60))
@example(values=[*EDGE_CASE_STRINGS, "007", None])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
def test_delimited_round_trip_preserves_special_characters(
    spark, tmp_path_factory, values
):
    df = create_df(spark, first=values, last=values[::-1])
    path = str(tmp_path_factory.mktemp("text") / "file")
    assert delimited.write_and_verify(df, path) == len(values)
    assert rows(delimited.read_delimited_output(spark, path, df.schema)) == rows(df)


def test_delimited_output_has_header_empty_nulls_and_escaped_quotes(spark, tmp_path):
    delimited.write_delimited(
        create_df(spark, a=[None, "x|y"], b=[" 1", 'say "hi"']).coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == 'a|b\n| 1\n"x|y"|"say ""hi"""\n'


def test_records_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    configure("spark.sql.files.openCostInBytes", 0)
    parts = {
        "00002": range(1, 4),
        "99999": range(4, 1_500),
        "100000": range(1_500, 1_600),
    }
    for part_id, numbers in parts.items():
        (tmp_path / f"part-{part_id}-x.txt").write_text(
            "\n".join(["n", *map(str, numbers)])
        )
    lines = delimited.with_file_position(
        spark.read.text(str(tmp_path)).filter("value != 'n'")
    )
    assert lines.rdd.getNumPartitions() > len(parts)
    expected = [(number, str(number)) for number in range(1, 1_600)]
    assert (
        rows(delimited.number_records(lines, [], "place"), "place", "value") == expected
    )
    scan = text_scan.TextScan(
        spark,
        text_scan.read_headers(spark, [text_scan.TextSource(str(tmp_path))]),
        ["n"],
    )
    assert rows(scan.rows(), text_scan.RECORD_NO, "n") == expected


def test_extract_columns_are_aligned_by_per_file_headers(spark, tmp_path):
    (tmp_path / "old.txt").write_bytes(
        b"PROVNUM|PCN|SECDX2\r\n007|1|A\r\n\r\n007|2|NA\r\n"
    )
    (tmp_path / "new.txt").write_text("Note|PCN|PROVNUM\nlate|3|008\n")
    extracts = encounters.open_extracts(
        spark, [str(tmp_path / "old.txt"), str(tmp_path / "new.txt")]
    )
    assert rows(extracts.rows, "batch_no", "line_id", "provnum", "pcn", "dx_codes") == [
        (1, 1, "007", "1", [None, None, "A"]),
        (1, 2, "007", "2", []),
        (2, 3, "008", "3", []),
    ]
    assert [
        (finding["lines"], finding["extra"], len(finding["absent"]))
        for finding in extracts.findings
    ] == [
        (2, [], 261),
        (1, ["note"], 262),
    ]


def test_multiline_mode_is_opt_in_and_detects_unclosed_quotes(spark, tmp_path):
    (tmp_path / "broken.txt").write_text(
        'provnum|mrn|pcn\n1|5" tall|A\n1|"a|b"|B\n1|"two\nlines"|C\n'
    )
    extracts = encounters.open_extracts(spark, f"multiline:{tmp_path}/broken.txt")
    assert rows(extracts.rows, "line_id", "mrn") == [
        (1, '5" tall'),
        (2, "a|b"),
        (3, "two\nlines"),
    ]
    with pytest.raises(InputError, match="read it as multiline"):
        encounters.open_extracts(spark, str(tmp_path / "broken.txt"))
    (tmp_path / "stray.txt").write_text('provnum|mrn|pcn\n1|"open|A\n1|m|B\n1|m|C\n')
    with pytest.raises(CheckFailed, match="3 lines but gave 1 rows"):
        encounters.open_extracts(spark, f"multiline:{tmp_path}/stray.txt")
    (tmp_path / "long.txt").write_text('provnum|mrn|pcn\n1|"two\nlines"|old|A\n')
    with pytest.raises(InputError, match="header's 3 fields"):
        encounters.open_extracts(spark, f"multiline:{tmp_path}/long.txt")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ('1|A|1|"I10|Y', "1 lines with a quoted value"),
        ('1|A|1|"I"10|Y', "1 lines with a quoted value"),
        ('1|5" x|A|1|I10|Y', "6 fields under a header of 5"),
        ('1|"A|""B"""|old|1|I10|', "6 fields under a header of 5"),
    ],
)
def test_rejects_lines_with_malformed_quotes_or_extra_fields(
    spark, tmp_path, line, message
):
    (tmp_path / "dx.txt").write_text(
        "\n".join(["provnum|pcn|dxsqn|dx|dxpoa", line, "1|A|2|E11|Y", '1|A|3|J45"|Y'])
    )
    with pytest.raises(InputError, match=message):
        tables.read_table(spark, str(tmp_path / "dx.txt"), "split_diagnoses")


def test_large_file_with_unescaped_quote_is_read_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    lines = ['"n"|note', '0|5" tall', *[f'{n}|"a|""b"' for n in range(1, 5_000)]]
    (tmp_path / "large.txt").write_text("\n".join(lines))
    df = text_scan.read_delimited(spark, str(tmp_path / "large.txt"))
    assert df.select(F.spark_partition_id()).distinct().count() > 3
    assert rows(df.groupBy("note").count()) == [('5" tall', 1), ('a|"b', 4_999)]


def test_pads_short_lines_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.txt").write_text("provnum|pcn|mrn\n1|A\n")
    assert rows(
        encounters.open_extracts(spark, str(tmp_path / "short.txt")).rows, "pcn", "mrn"
    ) == [("A", None)]
    (tmp_path / "long.txt").write_text("provnum|mrn|pcn\n1|m|old|A\n")
    with pytest.raises(InputError, match="4 fields under a header of 3"):
        encounters.open_extracts(spark, str(tmp_path / "long.txt"))


def test_sheet_headers_map_to_schema_columns(spark, tmp_path):
    (tmp_path / "counts.csv").write_text(
        "Facility ID,Measure,Year,Quarter Number,Observed_c,Expected_c,Remark\n000417,MRSA,2023,1,#N/A,0.5,x\n"
    )
    counts = tables.read_table(spark, str(tmp_path / "counts.csv"), "infection_counts")
    assert rows(counts) == [("000417", "MRSA", "2023", "1", None, "0.5")]


def test_measures_may_be_numeric_but_identifiers_must_be_strings(spark):
    counts = {
        "facility_id": ["01"],
        "measure_name": ["MRSA"],
        "report_year": ["2023"],
        "quarter_number": ["1"],
    }
    counts |= {"observed_c": [2], "expected_c": [float("nan")]}
    create_df(spark, **counts).createOrReplaceTempView("typed_counts")
    df = tables.read_table(spark, "table:typed_counts", "infection_counts")
    assert rows(df) == [("01", "MRSA", "2023", "1", "2", None)]
    with pytest.raises(InputError, match="facility_id must be text"):
        tables.read_table(
            spark, create_df(spark, **counts | {"facility_id": [1]}), "infection_counts"
        )
    with pytest.raises(InputError, match="expected_c"):
        tables.read_table(
            spark, create_df(spark, **counts).drop("expected_c"), "infection_counts"
        )


def test_reads_code_lists_and_benchmarks_from_separate_sources(spark):
    code_lists = {
        "race": create_df(spark, RACE=["1"], Text=["Alpha"]),
        "status": create_df(spark, STATUS=["01"], Text=["NULL"]),
    }
    assert rows(tables.read_code_lists(spark, code_lists)) == [
        ("race", "1", "Alpha"),
        ("status", "01", None),
    ]
    class_benchmarks = {
        "Metric Code": ["M"],
        "Benchmark Class": ["A"],
        "Winners": ["0.9"],
        "Non Winners": ["?"],
    }
    sheets = {
        "class": create_df(spark, **class_benchmarks),
        "infection": create_df(
            spark, **{"Metric Code": ["I"], "Expected SIR": ["0.5"]}
        ),
    }
    assert rows(tables.read_peer_benchmarks(spark, sheets)) == [
        ("class", "M", "A", 0.9, None, None),
        ("infection", "I", None, None, None, 0.5),
    ]


def test_every_byte_decodes_as_windows_1252(spark):
    raw = bytes(range(256))
    decoded_df = create_df(spark, raw=[raw]).select(legacy.decode_windows_1252("raw"))
    assert rows(decoded_df) == [(raw.decode("cp1252", "replace"),)]


@given(fields=st.lists(st.text('a |"', max_size=5), min_size=80, max_size=80))
@example(fields=["", '"|' * 20_000, ""])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
def test_legacy_field_splitting_respects_csv_quoting(spark, fields):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="").writerow(fields)
    assert rows(
        create_df(spark, line=[buffer.getvalue()]).select(
            delimited.format_delimited_line(F.col("line"))
        )
    ) == [(fields,)]


def test_legacy_reader_preserves_bytes_and_line_order(spark, tmp_path):
    lines = [
        build_legacy_line({"pcn": "1", "mrn": '€ "x" é'}),
        b"",
        build_legacy_line({"pcn": "2", "secdat30": "d"}, fields=600),
    ]
    (tmp_path / "legacy.txt").write_bytes(b"\r\n".join(lines))
    parsed_df = legacy.parse_legacy_lines(
        legacy.read_legacy_lines(spark, str(tmp_path / "legacy.txt"))
    )
    assert rows(parsed_df, "line_id", "field_count", "pcn", "mrn", "px_details") == [
        (1, 521, "1", '€ "x" é', []),
        (2, 0, None, None, []),
        (3, 600, "2", None, [None] * 30 + ["d"]),
    ]


def test_unpublished_draft_is_isolated_and_old_releases_remain_readable(
    spark, tmp_path
):
    first_draft = releases.open_release(spark, str(tmp_path)).draft()
    first_draft.write_all({"kept": spark.range(1), "changed": spark.range(2)})
    second_draft = first_draft.publish().draft()
    second_draft.write("changed", spark.range(3))
    assert releases.open_release(spark, str(tmp_path)).read("changed").count() == 2
    second_draft.publish()
    latest = releases.open_release(spark, str(tmp_path))
    assert (
        latest.number,
        latest.read("kept").count(),
        latest.read("changed").count(),
    ) == (2, 1, 3)
    assert releases.open_release(spark, str(tmp_path), 1).read("changed").count() == 2


def test_second_publish_from_same_base_release_fails(spark, tmp_path):
    base_release = releases.open_release(spark, str(tmp_path))
    base_release.draft().publish()
    with pytest.raises(FileExistsError):
        base_release.draft().publish()


def test_appended_folders_are_compacted_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_FOLDERS", 2)
    release = releases.open_release(spark, str(tmp_path))
    for start in range(4):
        draft = release.draft()
        draft.append(
            "numbers", spark.range(start, start + 2), compact=lambda df: df.distinct()
        )
        release = draft.publish()
    assert len(release.folders("numbers")) == 2
    assert rows(release.read("numbers")) == [(0,), (1,), (2,), (3,), (3,), (4,)]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert workspace.scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)


@pytest.fixture
def release(spark, tmp_path: Path) -> releases.Release:
    draft = releases.open_release(spark, str(tmp_path)).draft()
    draft.write("stays", spark.range(3))
    return draft.publish()


def test_catalog_views_point_to_registered_release(spark, release):
    databases.register_views(release, ["stays"], "default")
    draft = release.draft()
    draft.append("stays", spark.range(2))
    assert spark.table("default.stays").count() == 3
    databases.register_views(draft.publish(), ["stays"], "default")
    assert spark.table("default.stays").count() == 5


def test_jdbc_copy_truncates_and_detects_row_count_mismatch(spark, release):
    # The mocked database reports one row fewer than was written.
    with (
        mock.patch.object(DataFrameWriter, "jdbc") as mock_write,
        mock.patch.object(
            DataFrameReader, "jdbc", return_value=create_df(spark, n=[2])
        ),
        pytest.raises(CheckFailed, match="stays: 2 instead of 3"),
    ):
        databases.copy_to_jdbc(release, ["stays"], "jdbc:example")
    url, table, mode, options = mock_write.call_args.args
    assert (url, table, mode, options["truncate"]) == (
        "jdbc:example",
        "stays",
        "overwrite",
        "true",
    )
