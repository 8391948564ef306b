"""Readers and writers for the standard encounter layout.

Plans consume *extracts*: records tagged with the ``batch_no`` of their extract and a unique
``line_id`` that increases within each batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.layout import ENCOUNTER_KEY, FLAT_COLUMNS, VERSION_ORDER
from wardline.operators.columns import (
    conform_to_schema,
    detect_schema_drift,
    require_columns,
)
from wardline.operators.records import to_flat, to_records
from wardline.sources import delimited
from wardline.sources.tables import (
    Source,
    is_text_file,
    load_raw,
    open_source,
    standard_names,
    text_source,
    with_declared_types,
)
from wardline.sources.text_scan import (
    OVERALL_NO,
    RECORD_NO,
    SOURCE,
    TextFile,
    read_headers,
    scan_and_validate,
)

LINEAGE_COLUMNS = ("line_id", "batch_no", "received_at")


@dataclass(frozen=True)
class Extracts:
    """Records from one or more extracts, their ``flat`` columns as submitted, and per-source validation findings."""

    rows: DataFrame
    flat: DataFrame
    findings: list[dict[str, Any]]


def load_extracts(
    spark: SparkSession, data_dir: str, table: str = "encounter_extracts"
) -> DataFrame:
    """Load extracts from a data directory, including their arrival timestamps."""
    return to_records(load_raw(spark, data_dir, table), LINEAGE_COLUMNS)


def open_extracts(
    spark: SparkSession,
    sources: Source | Sequence[str],
    required: Sequence[str] = ENCOUNTER_KEY,
    first_batch_no: int = 1,
    ordered: bool = True,
    number_apart: bool = False,
) -> Extracts:
    """Read extracts from one table with ``batch_no`` and ``line_id``, or from delimited files listed oldest first.

    Files are aligned by their own headers and validated in a single scan. Missing layout columns are
    reported and read as null unless they are ``required``. If ``ordered`` is false, a table may also omit
    ``batch_no`` and ``line_id``. With ``number_apart``, line numbering restarts at 1 for each extract, so
    its IDs do not depend on which other extracts are read with it.
    """
    sources = [sources] if isinstance(sources, Source) else list(sources)
    if len(sources) == 1 and not is_text_file(sources[0]):
        source_df = open_source(spark, sources[0])
        require_columns(
            source_df,
            [*VERSION_ORDER, *required] if ordered else required,
            "the extract table",
        )
        flat_df = with_declared_types(
            conform_to_schema(source_df, [*VERSION_ORDER, *FLAT_COLUMNS]),
            "encounter_extracts",
        )
        drift = detect_schema_drift(source_df.drop(*LINEAGE_COLUMNS), FLAT_COLUMNS)
        return Extracts(
            to_records(flat_df, VERSION_ORDER), flat_df.drop(*VERSION_ORDER), [drift]
        )
    if not sources or not all(map(is_text_file, sources)):
        raise InputError(
            "give either one table of extracts or any number of delimited files"
        )
    headers = read_headers(spark, list(map(text_source, sources)), standard_names)
    if empty_sources := [
        source for source, text_files in zip(sources, headers) if not text_files
    ]:
        raise InputError(f"{empty_sources[0]} has no header")
    scan = scan_and_validate(spark, headers, FLAT_COLUMNS, required)
    lineage = {
        "batch_no": F.col(SOURCE) + first_batch_no,
        "line_id": F.col(RECORD_NO if number_apart else OVERALL_NO),
    }
    flat_df = scan.rows().withColumns(lineage).drop(SOURCE, RECORD_NO, OVERALL_NO)
    findings = list(map(_summarize_source, sources, scan.files))
    return Extracts(
        to_records(flat_df, VERSION_ORDER), flat_df.drop(*VERSION_ORDER), findings
    )


def _summarize_source(source: str, text_files: Sequence[TextFile]) -> dict[str, Any]:
    headers = dict.fromkeys(file.header for file in text_files)
    return {
        "source": source,
        "lines": sum(file.lines for file in text_files),
        "rows": sum(file.records for file in text_files),
        "absent": [
            name
            for name in FLAT_COLUMNS
            if any(name not in header for header in headers)
        ],
        "extra": list(
            dict.fromkeys(
                name
                for header in headers
                for name in header
                if name not in FLAT_COLUMNS
            )
        ),
    }


def sort_for_export(records: DataFrame) -> DataFrame:
    """Sort records in encounter file order: by discharge date as a string, then by encounter number.

    The tie-breakers let Spark split a skewed encounter number across partitions.
    """
    return records.orderBy(
        F.asc_nulls_last("disdate"),
        F.asc_nulls_last("pcn"),
        "provnum",
        F.hash(*records.columns),
    )


def write_encounter_file(records: DataFrame, path: str) -> int:
    """Write records as a 264-column pipe-delimited file, then verify and return its row count."""
    return delimited.write_and_verify(to_flat(records), path)


def read_encounter_file(
    spark: SparkSession, path: str, place: str | None = None
) -> DataFrame:
    """Read records written by ``write_encounter_file``; ``place`` names an optional row number column."""
    flat_df = delimited.read_delimited_output(
        spark, path, delimited.text_schema(FLAT_COLUMNS)
    )
    if place is None:
        return to_records(flat_df)
    records = to_records(
        delimited.with_file_position(flat_df), delimited.POSITION_COLUMNS
    )
    return delimited.number_records(records, [], place)
