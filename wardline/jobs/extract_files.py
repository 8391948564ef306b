"""Export extracts as delimited files and read them back, preserving record order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.layout import FLAT_COLUMNS, VERSION_ORDER
from wardline.operators.checks import reconcile_counts
from wardline.operators.records import to_records
from wardline.sources import delimited
from wardline.sources.releases import Draft, Release, open_release
from wardline.workspace import stage

EXTRACT_FILES = "extracts"


def export_extracts(flat_df: DataFrame, output: str) -> Release:
    """Write extracts partitioned by ``batch_no`` and sorted by ``line_id``, omitting the ``line_id`` column."""
    draft = open_release(flat_df.sparkSession, output).draft()
    sorted_df = flat_df.orderBy(*VERSION_ORDER).selectExpr("batch_no", *FLAT_COLUMNS)
    rows_written = delimited.write_delimited(
        sorted_df, draft.new_path(EXTRACT_FILES), partition_by="batch_no"
    )
    draft.report(rows_written=rows_written)
    return draft.publish()


def ingest_step(draft: Draft, export_release: Release) -> DataFrame:
    """Read the exported records, deriving ``batch_no`` and ``record_no`` from the files alone.

    Stores each file's physical line count and parsed record count in ``line_counts``.
    """
    spark = draft.spark
    path = export_release.path(EXTRACT_FILES)
    raw_df = delimited.read_delimited_output(
        spark, path, delimited.text_schema(FLAT_COLUMNS).add("batch_no", "integer")
    )
    records = to_records(
        delimited.with_file_position(raw_df), ["batch_no", *delimited.POSITION_COLUMNS]
    )
    records = stage(records, "positioned")
    split_counts = delimited.count_records_per_split(records, ["batch_no"])
    # Records with a null batch_no cannot be numbered, so exclude them from the read count.
    file_counts = (
        split_counts.dropna(subset="batch_no")
        .groupBy("batch_no", "file")
        .agg(F.sum("records").alias("records"))
    )
    line_counts = draft.store(
        "line_counts", file_counts.join(delimited.count_lines(spark, path), "file")
    )
    records_read = line_counts.agg(F.sum("records")).first()[0] or 0
    reconcile_counts(
        {"records read": records_read},
        {"records read": export_release.figures["rows_written"]},
    )
    return delimited.number_records(
        records, ["batch_no"], "record_no", splits=split_counts
    )
