"""Building blocks of the DuckDB statements with which the tests compare each query.

The statements say what a query returns as plainly as they can, with no regard for scale. They expect
one view per input table. No job runs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from wardline.functions.values import MISSING_MARKERS
from wardline.layout import (
    DIAGNOSES,
    FAMILIES,
    FLAT_COLUMNS,
    HEADER_COLUMNS,
    LEGACY_HEADER_POSITIONS,
    PROCEDURES,
    SlotFamily,
)


def quote_literals(values: Iterable[str]) -> str:
    """A comma-separated list of text literals."""
    return ", ".join(f"'{value}'" for value in values)


def date(text: str) -> str:
    """The date that a text expression names, or null."""
    valid = f"regexp_full_match({text}, '[0-9]{{8}}') AND right({text}, 4) BETWEEN '1678' AND '2261'"
    return f"(CASE WHEN {valid} THEN try_strptime({text}, '%m%d%Y')::DATE END)"


def number(text: str) -> str:
    """The number that a text expression names, or null."""
    valid = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {valid} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END)"


def parse_integer_sql(text: str) -> str:
    """The whole number that a text expression names, or null."""
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]{{1,9}} *') THEN try_cast({text} AS INTEGER) END)"


def same(left: str, right: str, *columns: str) -> str:
    """A join condition in which null matches null."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def count_if(condition: str) -> str:
    """The number of rows that meet a condition."""
    return f"count(*) FILTER ({condition})"


def slots(source: str, family: SlotFamily, keep: str) -> str:
    """A subquery with the ``keep`` columns and ``seq``, ``code`` and ``detail`` of every slot, empty or not."""
    return f"""(
        SELECT {keep}, unnest(range({family.size}))::INTEGER AS seq,
               unnest([{", ".join(family.code_columns)}]) AS code,
               unnest([{", ".join(family.detail_columns)}]) AS detail
        FROM {source})"""


def coded(family: SlotFamily) -> str:
    """The number of a row's slots that have a code."""
    return f"list_count([{', '.join(family.code_columns)}])::INTEGER"


def _struct_array_sql(family: SlotFamily) -> str:
    pairs = zip(family.code_columns, family.detail_columns)
    structs = ", ".join(
        f"{{'code': {code}, '{family.detail_name}': {detail}}}"
        for code, detail in pairs
    )
    return f"[{structs}] AS {family.name}"


def _clean_table_sql(table: str, *other_columns: str) -> str:
    text = (
        f"COLUMNS(* EXCLUDE ({', '.join(other_columns)}))"
        if other_columns
        else "COLUMNS(*)"
    )
    columns = ", ".join(
        [
            *other_columns,
            f"list_filter([{text}], lambda cell: cell NOT IN ({MISSING_MARKERS_SQL}))[1]",
        ]
    )
    return f"SELECT {columns} FROM {table}"


def _legacy_columns() -> str:
    places = dict(LEGACY_HEADER_POSITIONS)
    for slot in range(31):
        places[DIAGNOSES.code_columns[slot]], places[DIAGNOSES.detail_columns[slot]] = (
            336 + 2 * slot,
            337 + 2 * slot,
        )
        (
            places[PROCEDURES.code_columns[slot]],
            places[PROCEDURES.detail_columns[slot]],
        ) = (411 + 3 * slot, 412 + 3 * slot)
    return ", ".join(
        (
            f"fields[{places[name] + 1}] AS {name}"
            if name in places
            else f"NULL::VARCHAR AS {name}"
        )
        for name in FLAT_COLUMNS
    )


MISSING_MARKERS_SQL = quote_literals(MISSING_MARKERS)
HEADER_COLUMNS_SQL = ", ".join(HEADER_COLUMNS)
FLAT_COLUMNS_SQL = ", ".join(FLAT_COLUMNS)
NESTED_COLUMNS_SQL = ", ".join([HEADER_COLUMNS_SQL, *map(_struct_array_sql, FAMILIES)])
NEWEST_FIRST = "ORDER BY batch_no DESC, line_id DESC"

_CP1252_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")

# Named subqueries that any statement may use. Each refers only to those above it.
VIEWS = {
    "extracts": _clean_table_sql(
        "encounter_extracts", "line_id", "batch_no", "received_at"
    ),
    "clean_deliveries": _clean_table_sql(
        "monthly_deliveries", "line_id", "batch_no", "received_at"
    ),
    "clean_discharges": _clean_table_sql("split_discharges"),
    "clean_diagnoses": _clean_table_sql("split_diagnoses"),
    "clean_procedures": _clean_table_sql("split_procedures"),
    "clean_physicians": _clean_table_sql("physicians"),
    "clean_lookups": _clean_table_sql("code_lookups"),
    "clean_hospitals": _clean_table_sql("hospitals"),
    "clean_facility_metrics": _clean_table_sql("facility_metrics"),
    "clean_quarterly_metrics": _clean_table_sql("quarterly_metrics"),
    "clean_infections": _clean_table_sql("infection_counts"),
    "clean_benchmarks": f"""
        SELECT sheet_name, metric_code, benchmark_class, if(isnan(winners), NULL, winners) AS winners,
               if(isnan(non_winners), NULL, non_winners) AS non_winners,
               if(isnan(expected_sir), NULL, expected_sir) AS expected_sir
        FROM ({_clean_table_sql("peer_benchmarks", "winners", "non_winners", "expected_sir")})""",
    "distinct_records": "SELECT DISTINCT * EXCLUDE (line_id, batch_no, received_at) FROM extracts",
    "current_encounters": f"""
        SELECT *, {date("admdate")} AS admitted, {date("disdate")} AS discharged, {date("dob")} AS born,
               {number("totalclm")} AS charge,
               CASE WHEN discharged = admitted THEN 1 ELSE discharged - admitted END::INTEGER AS stay
        FROM extracts WHERE provnum IS NOT NULL AND pcn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY provnum, pcn {NEWEST_FIRST}) = 1""",
    "legacy_text": rf"""
        SELECT line_id, raw_line, array_to_string(list_transform(
            string_split(raw_line::VARCHAR, '\x'),
            lambda piece, place: CASE
                WHEN place = 1 THEN piece
                WHEN piece[1] IN ('8', '9')
                    THEN '{_CP1252_CHARACTERS}'[('0x' || piece[:2])::INTEGER - 127] || piece[3:]
                ELSE chr(('0x' || piece[:2])::INTEGER) || piece[3:] END), '') AS line
        FROM legacy_records""",
    "legacy_fields": rf"""
        SELECT line_id, raw_line, line, list_transform(
            list_transform(
                regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1),
                lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END),
            lambda f: CASE WHEN f NOT IN ({MISSING_MARKERS_SQL}) THEN f END) AS fields
        FROM legacy_text""",
    "legacy_submitted": f"SELECT line_id, {_legacy_columns()} FROM legacy_fields WHERE line <> ''",
    "legacy_converted": """
        SELECT * REPLACE (
            replace(provnum, '999000417', '000417') AS provnum,
            replace(replace(replace(sex, 'Female', 'F'), 'Male', 'M'), 'Unknown', 'U') AS sex,
            left(zip, 5) AS zip,
            CASE WHEN race IS NULL OR race = '6' THEN '9' ELSE race END AS race,
            '1' AS spttype)
        FROM legacy_submitted""",
    "child_rows": f"""
        SELECT *, {parse_integer_sql("sequence_text")} AS seq FROM (
            SELECT 'dx' AS family, 41 AS last_seq, provnum, pcn, dxsqn AS sequence_text, dx AS code, dxpoa AS detail
            FROM clean_diagnoses
            UNION ALL SELECT 'px', 31, provnum, pcn, prcsqn, prccode, prcdate FROM clean_procedures)""",
}


def build_statement(body: str, views: Mapping[str, str] | None = None) -> str:
    """``body`` as a complete statement, preceded by the shared and the given ``views`` that it uses."""
    used: list[str] = []
    for name, definition in reversed({**VIEWS, **(views or {})}.items()):
        if re.search(rf"\b{name}\b", " ".join([body, *used])):
            used.insert(0, f"{name} AS ({definition})")
    return f"WITH {', '.join(used)} SELECT * FROM ({body})" if used else body
