"""Tests for bulk loading text files and excluding unreadable ones. All files are synthetic and some are corrupt."""

from __future__ import annotations

import gzip
import json
import random
from pathlib import Path

import pytest

from tests.comparing import rows
from tests.costs import event_log, count_spark_jobs
from wardline.sources.encounters import open_extracts
from wardline.sources.releases import open_release
from wardline.sources.text_scan import (
    RECORD_NO,
    SOURCE,
    TextScan,
    TextSource,
    read_headers,
)


def deliver(input_dir: Path, contents: dict[str, bytes]) -> Path:
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    return input_dir


def test_job_count_is_independent_of_file_count_with_mixed_column_orders(
    spark, tmp_path
):
    job_counts = []
    for file_count in (5, 50):
        contents = {}
        for index in range(file_count):
            values = {
                "provnum": "1",
                "pcn": str(index),
                "mrn": "m",
                "sex": "F",
                "prdiag": "X",
            }
            columns = random.Random(index).sample(list(values), len(values))
            contents[f"{index:02}.txt"] = (
                f"{'|'.join(columns)}\n{'|'.join(map(values.get, columns))}".encode()
            )
        paths = sorted(
            map(str, deliver(tmp_path / f"files-{file_count}", contents).iterdir())
        )
        with event_log(spark, log_path := tmp_path / f"log-{file_count}"):
            actual = rows(
                open_extracts(spark, paths).rows,
                "batch_no",
                "line_id",
                "pcn",
                "sex",
                "dx_codes",
            )
        assert actual == [
            (index + 1, index + 1, str(index), "F", ["X"])
            for index in range(file_count)
        ]
        job_counts.append(count_spark_jobs(log_path))
    assert job_counts[0] == job_counts[1]


def test_text_scan_reads_once_and_reports_per_file_counts(spark, tmp_path):
    contents = {
        "plain [1] 100%.txt": b'\xef\xbb\xbf"a"|b\r\n\r\n1|"x|y"\r\n2\r\n\x1a',
        "packed.txt.gz": gzip.compress(b"\n \nb|a\n3|4\n"),
        "long.txt": b"a|b\n5|6|\n7|8|9|0\n1|2\n",
        "open.txt": b'a|b\n5|"6\n',
        "not packed.txt.gz": b"a|b\n1|2\n",
        "cut short.txt.gz": gzip.compress(
            b"a|b\n" + b"".join(b"%d|x\n" % index for index in range(99_999))
        )[:-99],
    }
    deliver(tmp_path, contents)
    sources = [TextSource(f"{tmp_path}/{name[:4]}*") for name in contents]
    scan = TextScan(spark, read_headers(spark, sources), ["a", "b"])
    for name in contents:
        (tmp_path / name).write_bytes(b"")
    counts = [
        (file.records, file.long_records, file.short_records, file.open_quotes)
        for (file,) in scan.files
    ]
    assert counts == [
        (2, 0, 1, 0),
        (1, 0, 0, 0),
        (3, 2, 0, 0),
        (1, 0, 0, 1),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
    ]
    errors = scan.faults(["a"])
    assert [errors[source].outcome for source in (2, 3, 4)] == [
        "bad_records",
        "bad_records",
        "bad_header",
    ]
    assert errors[5].reason == "cannot be read to its end"
    valid_rows = rows(scan.rows(without=errors), SOURCE, RECORD_NO, "a", "b")
    assert valid_rows == [(0, 1, "1", "x|y"), (0, 2, "2", None), (1, 1, "4", "3")]
