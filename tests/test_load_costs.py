"""Test that the cost of a small incremental load stays roughly constant as history grows, using synthetic data."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import rows
from tests.costs import event_log, count_rows_read, count_rows_shuffled_or_written
from wardline.jobs.discharge_months import refresh_months
from wardline.jobs.encounter_store import upsert_extracts
from wardline.sources import keyed, releases
from wardline.sources.encounters import open_extracts
from wardline.sources.keyed import KeyedTable
from wardline.streaming import extracts, submissions
from wardline.streaming.deliveries import StreamOutput, await_all, read_parquet_stream


def encounters(spark, num_rows: int, batch_no: int) -> DataFrame:
    """Generate 500 encounters per month. Any 20 consecutive rows span all providers and the encounter number range."""
    date_expr = "date_format(add_months(DATE'2023-06-01', -(id div 500)), 'MMddyyyy')"
    return spark.range(num_rows, numPartitions=1).selectExpr(
        *(
            "id AS line_id",
            f"{batch_no} AS batch_no",
            "string(id % 20) AS provnum",
            "md5(string(id)) AS pcn",
        ),
        *(f"{date_expr} AS {name}" for name in ("admdate", "disdate", "prcdate")),
        *(
            f"'{batch_no}' AS {name}"
            for name in ("status", "totalclm", "prcsqn", "prccode")
        ),
    )


def make_batch_loader(job: Callable) -> Callable[[DataFrame, Path], None]:
    return lambda df, folder: job(open_extracts(df.sparkSession, df).rows, str(folder))


def make_streaming_loader(start_job: Callable) -> Callable[[DataFrame, Path], None]:
    def load_batch(df: DataFrame, folder: Path) -> None:
        spark = df.sparkSession
        inbox = str(folder / "inbox")
        df.write.mode("append").parquet(inbox)
        await_all(
            start_job(
                read_parquet_stream(spark, inbox, df.schema),
                StreamOutput(spark, str(folder / "output")),
            )
        )

    return load_batch


LOADS = {
    "upsert": make_batch_loader(upsert_extracts),
    "month refresh": make_batch_loader(refresh_months),
    "monthly totals": make_streaming_loader(extracts.track_monthly_totals),
    "procedure matches": make_streaming_loader(
        lambda df, output: submissions.match_procedures(df, df, output)
    ),
}


@pytest.mark.parametrize("name", LOADS)
def test_incremental_load_io_is_stable_with_20x_larger_history(spark, tmp_path, name):
    rows_read, rows_shuffled_or_written = [], []
    for history_size in (5_000, 100_000):
        store_dir = tmp_path / f"store-{history_size}"
        log_dir = tmp_path / f"log-{history_size}"
        LOADS[name](encounters(spark, history_size, 1), store_dir)
        with event_log(spark, log_dir):
            LOADS[name](encounters(spark, 20, 2), store_dir)
        rows_read.append(count_rows_read(log_dir))
        rows_shuffled_or_written.append(count_rows_shuffled_or_written(log_dir))
    assert 20 <= rows_shuffled_or_written[1] <= 1.2 * rows_shuffled_or_written[0]
    assert 20 <= rows_read[1] <= 1.25 * rows_read[0] < 5_000


def test_key_lookup_matches_full_scan(spark, tmp_path, monkeypatch):
    for name, value in {
        "BUCKET_ROWS": 400,
        "PAGE_ROWS": 8,
        "HASHES_PER_SCAN": 16,
    }.items():
        monkeypatch.setattr(keyed, name, value)
    monkeypatch.setattr(releases, "MAX_FOLDERS", 3)
    table = KeyedTable("numbers", ["key"], DataFrame.distinct)
    release = releases.open_release(spark, str(tmp_path))

    def make_numbers(start: int, end: int, step: int = 1) -> DataFrame:
        return spark.range(start, end, step).selectExpr(
            "nullif(string(id div 2), '0') AS key", "id"
        )

    draft = release.draft()
    draft.append("numbers", make_numbers(0, 9_000, 3))
    for start, end in ((0, 3_000), (0, 0), (2_990, 3_010), (4_000, 4_002)):
        draft = draft.publish().draft()
        table.append(draft, make_numbers(start, end))
        release, keys_df = releases.open_release(spark, str(tmp_path)), make_numbers(
            0, 12_000, 250
        )
        keys = {key for key, _ in rows(keys_df)}
        assert rows(table.fetch(draft, keys_df)) == [
            row for row in rows(draft.read("numbers")) if row[0] in keys
        ]
    assert (
        table.fetch(release, make_numbers(0, 12_000)).count()
        == release.read("numbers").count()
    )
    assert table.fetch(release, make_numbers(0, 0)).isEmpty()


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    table = KeyedTable("numbers", ["id"])
    draft = releases.open_release(spark, str(tmp_path)).draft()
    table.append(draft, spark.range(1_500))
    matching_file = (
        draft.read("numbers")
        .filter("id = 7")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not matching_file.endswith(str(file))
    ]
    for file in other_files:
        file.write_bytes(b"spoilt for the test")
    assert len(other_files) == 15 and rows(table.fetch(draft, spark.range(7, 8))) == [
        (7,)
    ]


def test_compaction_merges_small_loads_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_FOLDERS", 3)
    release = releases.open_release(spark, str(tmp_path))
    base_folders = []
    for num_rows in (50_000, 1, 1, 1, 1, 40_000, 1):
        draft = release.draft()
        draft.append("numbers", spark.range(num_rows))
        release = draft.publish()
        base_folders.append(release.folders("numbers")[0])
    assert len(set(base_folders[:-1])) == 1 and base_folders[-1] != base_folders[0]
    assert len(rows(release.read("numbers"))) == 90_005
