"""Readers for legacy submissions: headerless windows-1252 lines with positional fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.layout import (
    HEADER_COLUMNS,
    LEGACY_HEADER_POSITIONS,
    LEGACY_SLOT_POSITIONS,
)
from wardline.operators.records import build_records
from wardline.sources.delimited import (
    POSITION_COLUMNS,
    number_records,
    format_delimited_line,
    with_file_position,
)
from wardline.sources.tables import Source, is_text_file, read_raw

# Spark can decode ISO-8859-1, which differs from windows-1252 only in this byte range.
_CP1252_BYTES = bytes(range(0x80, 0xA0))


def read_legacy_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``line_id`` and the undecoded ``raw_line`` from legacy files or a table of legacy lines."""
    return (
        read_legacy_files(spark, [source])
        if is_text_file(source)
        else read_raw(spark, source, "legacy_records")
    )


def read_legacy_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw lines from legacy files, numbering them in file name order."""
    lines = with_file_position(spark.read.text(list(paths))).selectExpr(
        "binary(value) AS raw_line", *POSITION_COLUMNS
    )
    return number_records(lines, [], "line_id").select("line_id", "raw_line")


def decode_windows_1252(raw_bytes: Column | str) -> Column:
    """Decode windows-1252 bytes to a string, replacing unassigned bytes with U+FFFD."""
    latin1_text = F.decode(raw_bytes, "ISO-8859-1")
    cp1252_text = F.translate(
        latin1_text,
        _CP1252_BYTES.decode("latin-1"),
        _CP1252_BYTES.decode("cp1252", "replace"),
    )
    is_ascii = F.octet_length(latin1_text) == F.octet_length(raw_bytes)
    return F.when(is_ascii, latin1_text).otherwise(cp1252_text)


def parse_legacy_lines(
    lines: DataFrame, keep_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse each line into a record of its submitted values and ``field_count``. Missing fields are null."""
    decoded_df = lines.select(*keep_cols, decode_windows_1252("raw_line").alias("line"))
    line = F.col("line")
    split_df = decoded_df.select(
        *keep_cols,
        F.when(line == "", F.array())
        .otherwise(format_delimited_line(line))
        .alias("fields"),
    )
    parsed_df = split_df.withColumn("field_count", F.size("fields"))
    header_exprs = dict.fromkeys(HEADER_COLUMNS, "CAST(NULL AS STRING)")
    header_exprs.update(
        {
            name: f"get(fields, {index})"
            for name, index in LEGACY_HEADER_POSITIONS.items()
        }
    )
    slot_exprs = {
        array_col: [f"get(fields, {index})" for index in indices]
        for array_col, indices in LEGACY_SLOT_POSITIONS.items()
    }
    return build_records(
        parsed_df,
        header_exprs,
        slot_exprs,
        [*keep_cols, "field_count"],
        is_filled="!= ''",
    )
