"""Input table schemas and readers for each supported source type."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardline.errors import InputError
from wardline.functions.values import parse_number
from wardline.layout import FLAT_COLUMNS, HEADER_COLUMNS
from wardline.operators.columns import (
    conform_to_schema,
    null_missing,
    require_columns,
    union_labelled,
)
from wardline.sources.delimited import COMMA, PIPE, text_schema
from wardline.sources.text_scan import TextSource, read_delimited

# A DataFrame, a catalog table given as ``table:<name>``, or a path. Paths ending in ``.parquet`` are
# read as Parquet, ``.csv`` as comma-separated, and anything else as pipe-delimited. Use
# ``multiline:<path>`` for text files with newlines inside quoted values.
Source = DataFrame | str

CATALOG_PREFIX = "table:"
MULTILINE_PREFIX = "multiline:"

FACILITY_COLUMNS = ("medicare_id", "facility_name", "facility_abbreviation")
METRIC_LABELS = (
    *FACILITY_COLUMNS,
    "benchmark_name",
    "metric_code",
    "metric_description",
)
FACILITY_MEASURES = (
    "qualified",
    "observed_src",
    "expected_src",
    "improvement_src",
    "recent_src",
    "observed",
    "expected",
    "improvement",
    "recent",
)
QUARTERLY_MEASURES = (
    "qualified",
    "observed_src",
    "expected_src",
    "oe_ratio_src",
    "observed",
    "expected",
    "oe_ratio",
)
INFECTION_MEASURES = ("observed_c", "expected_c")
_MEASURES = {*FACILITY_MEASURES, *QUARTERLY_MEASURES, *INFECTION_MEASURES}

_EXTRACT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        *text_schema(FLAT_COLUMNS),
    ]
)

SCHEMAS = {
    "encounter_extracts": _EXTRACT_SCHEMA,
    "monthly_deliveries": _EXTRACT_SCHEMA,
    "legacy_records": StructType(
        [StructField("line_id", LongType()), StructField("raw_line", BinaryType())]
    ),
    "split_discharges": text_schema(HEADER_COLUMNS),
    "split_diagnoses": text_schema(["provnum", "pcn", "dxsqn", "dx", "dxpoa"]),
    "split_procedures": text_schema(["provnum", "pcn", "prcsqn", "prccode", "prcdate"]),
    "physicians": text_schema(["phy_id", "phy_name", "specialty"]),
    "code_lookups": text_schema(["list_name", "code", "description"]),
    "hospitals": text_schema(
        [*FACILITY_COLUMNS, "fac_id", "benchmark_class", "quarters_available"]
    ),
    "facility_metrics": text_schema([*METRIC_LABELS, *FACILITY_MEASURES]),
    "quarterly_metrics": text_schema(
        [*METRIC_LABELS, "benchmark_class", "year_quarter", *QUARTERLY_MEASURES]
    ),
    "infection_counts": text_schema(
        [
            "facility_id",
            "measure_name",
            "report_year",
            "quarter_number",
            *INFECTION_MEASURES,
        ]
    ),
    "peer_benchmarks": StructType(
        [
            *text_schema(["sheet_name", "metric_code", "benchmark_class"]),
            *[
                StructField(name, DoubleType())
                for name in ("winners", "non_winners", "expected_sir")
            ],
        ]
    ),
}

# Schema columns that a source may omit; missing ones are read as null.
OPTIONAL_COLUMNS = {
    "split_discharges": (
        "mrn",
        "spttype",
        "admdate",
        "totalclm",
        "zip",
        "dob",
        "sex",
        "attmd",
        "opermd",
        "conmd1",
        "conmd2",
        "conmd3",
    ),
    "hospitals": ("fac_id",),
}

# Maps source headers, after snake_case normalization, to schema column names.
COLUMN_ALIASES = {
    "proc": "prccode",
    "benchmark": "benchmark_name",
    "yearquarter": "year_quarter",
    "measure": "measure_name",
    "year": "report_year",
}


def is_text_file(source: Source) -> bool:
    """Return whether the source is a text file, whose lines are ordered and can be counted."""
    if isinstance(source, DataFrame):
        return False
    return not source.startswith(CATALOG_PREFIX) and not source.rstrip("/").endswith(
        ".parquet"
    )


def text_source(source: str) -> TextSource:
    """Build a ``TextSource``, inferring the delimiter from the extension and multiline mode from the prefix."""
    path = source.removeprefix(MULTILINE_PREFIX)
    return TextSource(
        path,
        COMMA if path.rstrip("/").endswith(".csv") else PIPE,
        multiline=path != source,
    )


def standard_names(headers: Sequence[str]) -> list[str]:
    """Normalize headers to snake_case and apply column aliases, unless the target name is already present."""
    normalized = [re.sub(r"\W+", "_", header.strip().lower()) for header in headers]
    return [
        (
            name
            if COLUMN_ALIASES.get(name) in normalized
            else COLUMN_ALIASES.get(name, name)
        )
        for name in normalized
    ]


def required_columns(table: str) -> list[str]:
    """Return the schema columns that every source for ``table`` must provide."""
    return [
        name
        for name in SCHEMAS[table].names
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source as is, normalizing only the column names (e.g. ``Medicare ID`` to ``medicare_id``)."""
    if isinstance(source, DataFrame):
        df = source
    elif is_text_file(source):
        text_spec = text_source(source)
        df = read_delimited(
            spark, text_spec.path, text_spec.separator, text_spec.multiline
        )
    elif source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.parquet(source)
    names = standard_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column:
    """Cast to the declared type. Only measures may be cast to string: numeric IDs have lost their leading zeros."""
    if field.dataType == StringType() and field.name not in _MEASURES:
        raise InputError(f"{field.name} must be text, not {actual_type.simpleString()}")
    if (actual_type, field.dataType) == (StringType(), DoubleType()):
        return parse_number(field.name)
    return F.col(field.name).cast(field.dataType)


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast the columns of ``df`` that appear in the schema of ``table`` to their declared types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_to_declared_type(field, actual_types[field.name])
        for field in SCHEMAS[table]
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def read_raw(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source and conform it to the schema of ``table``, preserving missing-value markers.

    Text sources are parsed once and materialized as Parquet, because jobs scan their inputs several times.
    """
    df = open_source(spark, source)
    require_columns(df, required_columns(table), table)
    return conform_to_schema(with_declared_types(df, table), SCHEMAS[table].names)


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source with the schema of ``table``, converting missing-value markers to null."""
    return null_missing(read_raw(spark, source, table))


def read_code_lists(spark: SparkSession, code_lists: Mapping[str, Source]) -> DataFrame:
    """Build ``code_lookups`` from one source per code list, whose first two columns are code and description."""
    source_dfs = {
        name: open_source(spark, source) for name, source in code_lists.items()
    }
    lookup_dfs = {
        name: df.select(*df.columns[:2]).toDF("code", "description")
        for name, df in source_dfs.items()
    }
    return read_table(spark, union_labelled(lookup_dfs, "list_name"), "code_lookups")


def read_peer_benchmarks(
    spark: SparkSession, sheets: Mapping[str, Source]
) -> DataFrame:
    """Build ``peer_benchmarks`` from the union of the ``class`` and ``infection`` sheets."""
    sheet_dfs = {name: open_source(spark, source) for name, source in sheets.items()}
    return read_table(spark, union_labelled(sheet_dfs, "sheet_name"), "peer_benchmarks")


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path within a data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from a data directory, preserving missing-value markers."""
    return read_raw(spark, table_path(data_dir, table), table)


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from a data directory, converting missing-value markers to null."""
    return read_table(spark, table_path(data_dir, table), table)
