"""Read and write delimited files with a header. All values are strings and round-trip unchanged."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardline.functions.values import or_default
from wardline.operators.checks import reconcile_counts
from wardline.operators.joins import broadcast_if_small
from wardline.operators.ordering import cumulative_frame
from wardline.workspace import checkpoint, stage

PIPE, COMMA = "|", ","
POSITION_COLUMNS = ("file", "_split", "_row")

# Quotes are escaped by doubling them, and whitespace is preserved.
QUOTED = r'"(?:[^"]++|"")*+"'
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def count_occurrences(text: Column, character: str) -> Column:
    """Count occurrences of an ASCII character in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def format_delimited_line(line: Column, separator: str = PIPE) -> Column:
    """Parse a delimited line into an array of fields. Only lines containing a quote use the slow path."""
    separator_pattern = re.escape(separator)

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{QUOTED}\z"), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(rf"({QUOTED}|[^{separator_pattern}]*+){separator_pattern}"),
        1,
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, separator_pattern)
    )


def delimited_line(columns: Sequence[str], separator: str = PIPE) -> Column:
    """Join string columns into a line, with nulls as empty. Quote only fields with a separator, quote or line break."""
    fields = F.expr(f"array({', '.join(columns)})")
    special_chars = rf'[{re.escape(separator)}"\r\n]'

    def quote_field(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(special_chars), quoted).otherwise(field)

    escaped = F.when(
        F.concat_ws("", fields).rlike(special_chars), F.transform(fields, quote_field)
    ).otherwise(fields)
    return F.array_join(escaped, separator, "")


def read_delimited_output(
    spark: SparkSession, path: str, schema: StructType, separator: str = PIPE
) -> DataFrame:
    """Read ``write_delimited`` output with one task per part file. Fails if a header does not match the schema."""
    reader = spark.read.schema(schema).options(**DIALECT)
    return reader.csv(
        path, sep=separator, enforceSchema=False, multiLine=True, lineSep="\n"
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = PIPE, partition_by: str | None = None
) -> int:
    """Write part files to a new directory, with nulls as empty fields, and return the row count.

    Reading the part files in file name order preserves the row order of ``df``.
    """
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **DIALECT
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path, sep=separator, emptyValue="", lineSep="\n")
    return observation.get["rows"]


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count the physical ``lines`` in each ``file``, including the header."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("lines")
    )


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Count the lines in all files at ``path``, excluding headers."""
    return (
        count_lines(spark, path)
        .agg(or_default(F.sum(F.col("lines") - 1), 0))
        .first()[0]
    )


def write_and_verify(df: DataFrame, path: str, separator: str = PIPE) -> int:
    """Write delimited files, reconcile their line count with the rows written, and return the row count."""
    spark = df.sparkSession
    row_count = write_delimited(df, path, separator)
    line_count = count_data_lines(spark, path)
    if line_count != row_count:
        written_df = read_delimited_output(
            spark, path, text_schema(df.columns), separator
        )
        embedded_newlines = F.regexp_count(F.concat_ws("", *df.columns), F.lit("\n"))
        line_count -= written_df.agg(or_default(F.sum(embedded_newlines), 0)).first()[0]
    reconcile_counts({"written lines": line_count}, {"written lines": row_count})
    return row_count


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add the source ``file``, split offset and row ID to each row of a file scan, for ``number_records``."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def count_records_per_split(
    staged_df: DataFrame, within: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Count materialized ``records`` per file split and compute the offset that maps row IDs to row numbers."""
    # Spark pads part numbers to five digits only; pad them further so that part 100000 sorts last.
    file_sort_key = F.regexp_replace("file", r"/part-(?=[0-9]{5}-[^/]*\z)", "/part-0")
    split_keys = [*within, *order_by, "file", "_split"]
    split_counts = staged_df.groupBy(*split_keys).agg(
        F.count("*").alias("records"), F.min("_row").alias("_first")
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy(*within).orderBy(*order_by, file_sort_key, "_split")
    )
    offset = (
        F.sum("records").over(cumulative_window)
        - F.col("records")
        - F.col("_first")
        + 1
    )
    return checkpoint(
        split_counts.select(*split_keys, "records", offset.alias("_shift"))
    )


def number_records(
    rows: DataFrame,
    within: Sequence[str],
    place: str,
    order_by: Sequence[str] = (),
    splits: DataFrame | None = None,
) -> DataFrame:
    """Assign 1-based row numbers by ``order_by``, file name and position in the file, without sorting the rows.

    Row IDs are consecutive only within a file split, so each split is offset by the row count of the
    preceding splits. Split boundaries depend on the available executors, so the input is scanned once
    and materialized. If the rows are already materialized and counted, pass the result of
    ``count_records_per_split`` as ``splits``.
    """
    if splits is None:
        rows = stage(rows, "positioned")
        splits = count_records_per_split(rows, within, order_by)
    joined = rows.join(
        broadcast_if_small(splits.drop("records")),
        [*within, *order_by, "file", "_split"],
    )
    return joined.withColumn(place, F.col("_row") + F.col("_shift")).drop(
        "_split", "_row", "_shift"
    )
