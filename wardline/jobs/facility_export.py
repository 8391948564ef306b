"""Export each facility's 14 dashboard tables as CSV files for its workbook.

The tables have different schemas, so their rows are formatted as CSV lines in a single scan of the bundles.
One shuffle and one write produce a directory per facility with a file per table, and one pass reads them all back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.errors import CheckFailed, InputError
from wardline.functions.recodes import map_values
from wardline.functions.values import or_default
from wardline.jobs.facility_reports import (
    count_bundle_rows,
    facility_partition_columns,
    open_period,
)
from wardline.operators.joins import lookup_join
from wardline.plans.reporting.catalog import INFECTION_CODES
from wardline.sources.delimited import DIALECT
from wardline.sources.releases import Draft, Release
from wardline.sources.small_files import (
    read_partitioned_fields,
    write_partitioned_lines,
)
from wardline.sources.tables import INFECTION_MEASURES
from wardline.workspace import checkpoint, stage

# Maps each numeric column to the note column that replaces it in the spreadsheet when set.
NOTES = {"sir": "sir_note", **dict.fromkeys(INFECTION_MEASURES, "counts_note")}

_OMITTED = {
    "facility_quarters": ["facility_name"],
    "facility_details": ["fac_id"],
    "hai_report": NOTES.values(),
}
_INFECTION_PANEL = (
    "metric_code",
    "rolling_year",
    "sir",
    "expected_sir",
    *INFECTION_MEASURES,
)
_FILE = ("shelf", "facility", "table_name")
_ROW_ORDER = ("metric_code", "rolling_year", "year_quarter")

Layouts = Mapping[str, Sequence[str]]


def _get_layouts(bundles: Release) -> Layouts:
    stored_layouts = bundles.figures["bundle_tables"]
    export_layouts = {
        table: [
            name
            for name in stored_layouts[table]
            if name not in _OMITTED.get(table, ())
        ]
        for table in stored_layouts
    }
    return export_layouts | {
        f"hai_{code}": _INFECTION_PANEL for code in INFECTION_CODES
    }


def _line(columns: Sequence[str]) -> Column:
    cells = [
        F.coalesce(NOTES[name], F.col(name).cast("string")) if name in NOTES else name
        for name in columns
    ]
    return F.to_csv(
        F.struct(*cells), {name: str(value) for name, value in DIALECT.items()}
    )


def _format_csv_lines(rows: DataFrame, layouts: Layouts) -> DataFrame:
    line = F.coalesce(
        *[
            F.when(F.col("table_name") == table, _line(columns))
            for table, columns in layouts.items()
        ]
    )
    data_rows = rows.filter(F.col("table_name").isin(*layouts))
    return data_rows.select("facility_name", *_FILE, *_ROW_ORDER, line.alias("line"))


def _write_files(
    data_lines: DataFrame, tables: DataFrame, layouts: Layouts, path: str
) -> None:
    header = map_values(
        "table_name", {table: ",".join(columns) for table, columns in layouts.items()}
    )
    data_lines = data_lines.drop("facility_name").withColumn("is_row", F.lit(True))
    lines = data_lines.unionByName(
        tables.select(*_FILE, header.alias("line")), allowMissingColumns=True
    )
    write_partitioned_lines(lines, _FILE, ["is_row", *_ROW_ORDER, "line"], path)


def _compute_control_totals(
    draft: Draft, tables: DataFrame, layouts: Layouts, dtypes: Mapping[str, str]
) -> DataFrame:
    """Read the exported files back and return per-column control totals with each table's ``bundle_rows``."""
    records = read_partitioned_fields(
        tables.select(*_FILE), draft.path("bundles"), max(map(len, layouts.values()))
    )
    # Failed casts are slow, so only cast the numeric columns.
    numeric_flags = {
        table: [dtypes[name] == "double" for name in columns]
        for table, columns in layouts.items()
    }
    records = records.withColumn("has_numbers", map_values("table_name", numeric_flags))
    cells = records.select(
        *_FILE, "has_numbers", F.posexplode("fields").alias("place", "cell")
    )
    cells = cells.withColumn("cell", F.nullif("cell", F.lit("")))
    numeric_value = F.when(
        F.get("has_numbers", "place"), F.col("cell").try_cast("double")
    )
    column_stats = cells.groupBy(*_FILE, "place").agg(
        F.count("*").alias("rows"),
        F.count("cell").alias("filled"),
        F.count(numeric_value).alias("numbers"),
        F.sum(F.abs(numeric_value)).alias("total"),
        F.sum(F.length("cell")).alias("length"),
    )
    column_names = F.posexplode(
        map_values(
            "table_name", {table: list(columns) for table, columns in layouts.items()}
        )
    )
    is_numeric, is_text = (
        map_values("column_name", dtypes) == dtype for dtype in ("double", "string")
    )
    return lookup_join(
        tables.select("*", column_names.alias("place", "column_name")), column_stats
    ).select(
        "facility_name",
        "table_name",
        "column_name",
        (F.col("place") + 1).alias("column_no"),
        or_default("rows", 0).alias("row_count"),
        or_default("filled", 0).alias("filled_cells"),
        or_default(F.when(is_numeric, F.col("filled") - F.col("numbers")), 0).alias(
            "note_cells"
        ),
        or_default(F.when(is_numeric, F.col("total")), 0.0).alias("number_total"),
        or_default(F.when(is_text, F.col("length")), 0).alias("text_length"),
        F.col("row_count").alias("bundle_rows"),
    )


def export_bundles(
    spark: SparkSession, reports_path: str, suffix: str, output: str
) -> Release:
    """Export a period's bundles, as stored by ``build_bundles``, to ``<output>/period<suffix>``.

    The files are read back to compute ``control_totals``, and their row counts must match the bundles.
    """
    bundles = open_period(spark, reports_path, suffix)
    draft = open_period(spark, output, suffix).draft()
    if not bundles.number:
        raise InputError(f"{reports_path} has no bundles with the suffix {suffix}")
    if draft.root == bundles.root:
        raise InputError("the export needs an output folder of its own")
    rows = bundles.read("bundles")
    layouts = _get_layouts(bundles)
    data_lines = stage(_format_csv_lines(rows, layouts), "export-lines")
    tables = checkpoint(
        count_bundle_rows(bundles, data_lines).withColumns(facility_partition_columns())
    )
    _write_files(data_lines, tables, layouts, draft.new_path("bundles"))
    control_totals = draft.store(
        "control_totals",
        _compute_control_totals(draft, tables, layouts, dict(rows.dtypes)),
    )
    if mismatch_count := control_totals.filter(
        "column_no = 1 AND row_count != bundle_rows"
    ).count():
        raise CheckFailed(
            f"{mismatch_count} exported tables do not have the rows of their bundles"
        )
    return draft.publish()
