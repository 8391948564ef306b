"""DuckDB SQL queries that reproduce the results of the jobs and their steps."""

from wardline.layout import DIAGNOSES, PROCEDURES, SlotFamily
from wardline.plans.analytics.sql import SUBMITTED_ROWS
from wardline.plans.reporting.catalog import HEADLINE_LABELS, INFECTION_CODES
from wardline.plans.reporting.sql import FACILITY_COLUMNS_SQL, report_statement
from wardline.plans.review.sql import discharge_table
from wardline.plans.sql import (
    FLAT_COLUMNS_SQL,
    NESTED_COLUMNS_SQL,
    NEWEST_FIRST,
    coded,
    count_if,
    date,
    number,
    same,
    slots,
    build_statement,
)
from wardline.sources.tables import METRIC_LABELS

_LOOKUP_COLUMNS = ("admsrc", "admtype", "paycode1", "status", "race")
_HEADLINE_METRIC_FILTER = (
    "metric_code IN ('M', 'C', 'A', '$', 'R', '30D M', '30D R', 'H', 'OM', 'O', 'MSPB')"
)
_ZERO_FILLED_COLUMNS = (
    "observed_src",
    "expected_src",
    "oe_ratio_src",
    "observed",
    "expected",
    "oe_ratio",
)

APPEND_EXTRACTS_JOB = build_statement(f"""
    SELECT {NESTED_COLUMNS_SQL} FROM extracts QUALIFY row_number() OVER (PARTITION BY pcn {NEWEST_FIRST}) = 1
""")

SINGLE_FILE_HANDOVER_JOB = build_statement(rf"""
    SELECT 0::BIGINT AS record_no, upper(replace('{FLAT_COLUMNS_SQL}', ', ', '|')) AS record_text
    UNION ALL
    SELECT row_number() OVER (ORDER BY disdate NULLS LAST, pcn NULLS LAST), array_to_string(list_transform(
        [{FLAT_COLUMNS_SQL}],
        lambda f: if(regexp_matches(f, '[|"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))), '|')
    FROM (FROM extracts QUALIFY row_number() OVER (PARTITION BY pcn {NEWEST_FIRST}) = 1)
""")

CONVERT_LEGACY_JOB = build_statement(
    f"SELECT {NESTED_COLUMNS_SQL} FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM legacy_converted)"
)


def _slot_array_sql(family: SlotFamily) -> str:
    child = f"list_filter(kids, lambda kid: kid.family = '{family.label}' AND kid.seq = place + 1)[1]"
    slot = f"{{'code': {child}.code, '{family.detail_name}': {child}.detail}}"
    return (
        f"list_transform(range({family.size}), lambda place: {slot}) AS {family.name}"
    )


_HEADERS = """
    SELECT DISTINCT * REPLACE (
        coalesce(admsrc, '9') AS admsrc, coalesce(admtype, '9') AS admtype, coalesce(paycode1, '90') AS paycode1)
    FROM clean_discharges"""

ASSEMBLE_SPLIT_JOB = build_statement(f"""
    WITH stays AS ({_HEADERS}),
    agreed AS (
        FROM (SELECT DISTINCT provnum, pcn, family, seq, code, detail FROM child_rows)
        QUALIFY count(*) OVER (PARTITION BY provnum, pcn, family, seq) = 1),
    gathered AS (SELECT provnum, pcn, list(agreed) AS kids FROM agreed GROUP BY ALL)
    SELECT s.*, {_slot_array_sql(DIAGNOSES)}, {_slot_array_sql(PROCEDURES)},
           repeat([{{'code': NULL::VARCHAR, 'amount': NULL::VARCHAR}}], 50) AS charges
    FROM stays s LEFT JOIN gathered g ON {same("s", "g", "provnum", "pcn")}
""")

SPLIT_SUBMISSION_CHECK_JOB = build_statement(f"""
    WITH keys AS (SELECT provnum, pcn, count(*) AS n FROM ({_HEADERS}) GROUP BY ALL),
    kids AS (SELECT DISTINCT * FROM child_rows),
    counts AS (SELECT provnum, family, seq, count(*) AS n FROM kids GROUP BY ALL),
    rises AS (
        SELECT c.provnum, {count_if("c.family = 'dx'")} AS dx, {count_if("c.family = 'px'")} AS px
        FROM counts c LEFT JOIN counts b ON {same("c", "b", "provnum", "family")} AND b.seq = c.seq - 1
        WHERE c.seq > 1 AND c.n > coalesce(b.n, 0) GROUP BY ALL)
    SELECT p.provnum, coalesce(sum(n), 0)::BIGINT AS records, {count_if("n > 1")} AS repeated_keys,
           records - count(n) AS surplus_records, {count_if("family = 'dx'")} AS diagnoses,
           {count_if("family = 'px'")} AS procedures, max(seq) FILTER (family = 'dx') AS max_dx_seq,
           max(seq) FILTER (family = 'px') AS max_px_seq, coalesce(min(dx), 0) AS dx_rises,
           coalesce(min(px), 0) AS px_rises,
           {count_if("family = 'dx' AND detail IN ('Y', '1')")} / nullif(diagnoses, 0) AS poa_fill_rate,
           surplus_records = 0 AND (poa_fill_rate >= 0.9) IS TRUE AS passed
    FROM (FROM keys UNION ALL BY NAME FROM kids) p LEFT JOIN rises r ON {same("p", "r", "provnum")}
    GROUP BY p.provnum
""")

SPLIT_REJECTED_ROWS = build_statement(f"""
    SELECT family, provnum, pcn, sequence_text, code, detail, reason, count(*) AS copies
    FROM (SELECT *, CASE
              WHEN seq IS NULL THEN 'bad_sequence' WHEN seq < 1 THEN 'below_one'
              WHEN seq > last_seq THEN 'over_limit'
              WHEN count(DISTINCT [code, detail]) OVER (PARTITION BY family, provnum, pcn, seq) > 1 THEN 'conflict'
              WHEN NOT EXISTS (FROM clean_discharges d WHERE {same("c", "d", "provnum", "pcn")}) THEN 'orphan'
              END AS reason
          FROM child_rows c)
    WHERE reason IS NOT NULL GROUP BY ALL
""")

QUALITY_REVIEW_JOB = build_statement(f"""
    WITH stays AS (
        SELECT provnum, count(*) AS discharges, {count_if("status = '20'")} AS deaths,
               sum({number("totalclm")}) AS total_charges,
               sum(CASE WHEN discharged = admitted THEN 1 ELSE discharged - admitted END)::BIGINT AS total_stay,
               sum(round((admitted - {date("dob")})::DOUBLE / 365.25))::BIGINT AS total_age
        FROM (SELECT *, {date("admdate")} AS admitted, {date("disdate")} AS discharged FROM distinct_records)
        GROUP BY provnum),
    dx AS (
        SELECT provnum, count(code) AS diagnoses, count(code) FILTER (detail IN ('E', '1')) AS exempt_diagnoses
        FROM {slots("distinct_records", DIAGNOSES, "provnum")} GROUP BY provnum),
    px AS (
        SELECT provnum, count(code) AS procedures, count(code) FILTER (detail IS NULL) AS undated_procedures
        FROM {slots("distinct_records", PROCEDURES, "provnum")} GROUP BY provnum)
    SELECT stays.*, diagnoses, exempt_diagnoses, procedures, undated_procedures
    FROM stays JOIN dx ON {same("stays", "dx", "provnum")} JOIN px ON {same("stays", "px", "provnum")}
""")

SYSTEM_QUALITY_REVIEW_JOB = discharge_table(
    keep="provnum IS DISTINCT FROM '000000'", missing_charge="0", age="years"
)

_STANDARD_POA = ", ".join(
    f"if({name} = 'E', '1', {name}) AS {name}" for name in DIAGNOSES.detail_columns
)
_DESCRIPTIONS = ", ".join(
    f"{name}_list.description AS {name}_description" for name in _LOOKUP_COLUMNS
)
_CODE_LIST_JOINS = " ".join(
    f"""LEFT JOIN (FROM clean_lookups WHERE list_name = '{name}') AS {name}_list
        ON {name}_list.code IS NOT DISTINCT FROM {name}""" for name in _LOOKUP_COLUMNS
)

PREPARED_ENCOUNTERS = build_statement(f"""
    SELECT {NESTED_COLUMNS_SQL}, 'Example Health' AS facility_name, {_DESCRIPTIONS},
           CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'U' THEN 'Unknown' END AS sex_description
    FROM (SELECT * REPLACE ({_STANDARD_POA}) FROM distinct_records) {_CODE_LIST_JOINS}
""")

MONTHLY_REFRESH_JOB = build_statement(f"""
    SELECT pcn, provnum, origin, count(DISTINCT origin) OVER (PARTITION BY pcn) = 2 AS replaced, sex, race,
           {date("disdate")} AS disdate, {number("totalclm")} AS totalclm,
           {coded(DIAGNOSES)} AS diagnoses, {coded(PROCEDURES)} AS procedures
    FROM (SELECT 'extract' AS origin, * FROM extracts
          UNION ALL BY NAME SELECT 'legacy' AS origin, * FROM legacy_converted)
    QUALIFY row_number() OVER (PARTITION BY pcn ORDER BY origin = 'legacy' DESC, batch_no DESC, line_id DESC) = 1
""")

ENCOUNTER_STORE_UPSERT = build_statement(f"""
    SELECT {NESTED_COLUMNS_SQL}, batch_no, line_id, first_batch_no
    FROM current_encounters
    JOIN (SELECT provnum, pcn, min(batch_no) AS first_batch_no FROM extracts GROUP BY ALL) USING (provnum, pcn)
""")

ENCOUNTER_VERSION_HISTORY = build_statement(f"""
    WITH versions AS (
        SELECT provnum, pcn, version_no, first(line_id ORDER BY batch_no, line_id) AS first_line_id,
               min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no, count(*) AS copies,
               disdate, totalclm, status, paycode1
        FROM (SELECT *, {count_if("content IS DISTINCT FROM previous")}
                        OVER (PARTITION BY provnum, pcn ORDER BY batch_no, line_id)::INTEGER AS version_no
              FROM {SUBMITTED_ROWS})
        GROUP BY ALL)
    SELECT provnum, pcn, version_no, first_line_id, first_batch_no, last_batch_no, copies,
           lead(first_batch_no) OVER (PARTITION BY provnum, pcn ORDER BY version_no) AS superseded_batch_no,
           superseded_batch_no IS NULL AS is_current, disdate, totalclm, status, paycode1
    FROM versions
""")

REVIEW_MONTH_REFRESH = build_statement(f"""
    WITH resent AS (
        SELECT DISTINCT provnum, pcn, true AS again FROM extracts
        WHERE batch_no = (SELECT max(batch_no) FROM extracts)),
    states AS (
        SELECT false AS is_after, provnum, pcn, {date("disdate")} AS discharged, NULL AS charge FROM extracts
        WHERE provnum IS NOT NULL AND pcn IS NOT NULL AND batch_no < (SELECT max(batch_no) FROM extracts)
        QUALIFY row_number() OVER (PARTITION BY provnum, pcn {NEWEST_FIRST}) = 1
        UNION ALL SELECT true, provnum, pcn, discharged, charge FROM current_encounters)
    SELECT date_trunc('month', discharged)::DATE AS month_start, {count_if("NOT is_after")} AS rows_before,
           {count_if("is_after")} AS rows_after, sum(charge) AS charges_after, count(again) > 0 AS touched
    FROM states LEFT JOIN resent USING (provnum, pcn) GROUP BY month_start
""")

EXTRACT_FILE_INGEST = build_statement(f"""
    SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY line_id) AS record_no, {NESTED_COLUMNS_SQL} FROM extracts
""")

PREPARED_FACILITY_METRICS = report_statement("FROM four_quarters")

PREPARED_QUARTERLY_METRICS = report_statement("FROM facts")

TREND_SCAFFOLD = report_statement("FROM scaffold")

_TREND = f"""
    SELECT s.metric_code || s.year_quarter AS lu_key, {", ".join(f"s.{name}" for name in METRIC_LABELS)},
           s.year_quarter, qualified, {", ".join(f"if(f.bench IS NULL, 0, {name}) AS {name}" for name in _ZERO_FILLED_COLUMNS)},
           1 AS bench, average_observed, average_expected
    FROM scaffold s LEFT JOIN facts f ON {same("s", "f", *METRIC_LABELS, "year_quarter")}
"""
TREND_TABLE = report_statement(_TREND)

_CURRENT_QUARTER = f"""
    SELECT f.metric_code AS lu_key, {FACILITY_COLUMNS_SQL}, f.benchmark_class, year_quarter, benchmark_name, f.metric_code,
           metric_description, qualified, observed_src, expected_src, oe_ratio_src, average_observed,
           winners, non_winners
    FROM facts f LEFT JOIN (FROM clean_benchmarks WHERE sheet_name = 'class') b
      ON {same("f", "b", "metric_code", "benchmark_class")}
    WHERE f.metric_code IN ('M', 'C', 'A', '$', 'R', '30D R', 'H', 'OM') AND year_quarter = '2023 Q2'
       OR f.metric_code IN ('30D M', '30D RS') AND year_quarter = '2022 Q2'
       OR f.metric_code = 'MSPB' AND year_quarter = '2020'
"""
CURRENT_QUARTER_BENCHMARKS = report_statement(_CURRENT_QUARTER)

_INFECTION_REPORT = f"""
    SELECT {FACILITY_COLUMNS_SQL}, metric_code, description AS metric_description, rolling_year, sir, expected_sir,
           observed_c, expected_c, sir_note, counts_note
    FROM (FROM yearly UNION ALL BY NAME
          SELECT medicare_id, rolling_year, 'I' AS metric_code, avg(sir) AS sir, 'N/A' AS counts_note
          FROM yearly WHERE sir IS NOT NULL GROUP BY medicare_id, rolling_year)
    LEFT JOIN clean_hospitals USING (medicare_id)
    LEFT JOIN (FROM clean_benchmarks WHERE sheet_name = 'infection') USING (metric_code)
    LEFT JOIN titles ON code = metric_code
"""
HAI_REPORT = report_statement(_INFECTION_REPORT)

FACILITY_REPORT_JOB = report_statement(f"""
    WITH held AS (
        SELECT facility_name, 'facility_quarters' AS table_name FROM facts WHERE metric_code = 'A'
        UNION ALL SELECT facility_name, 'performance_matrix' FROM four_quarters WHERE {_HEADLINE_METRIC_FILTER}
        UNION ALL SELECT facility_name, 'current_four_quarters' FROM four_quarters
            WHERE metric_code IS DISTINCT FROM 'O'
        UNION ALL SELECT facility_name, 'trend_table' FROM ({_TREND})
        UNION ALL SELECT facility_name, 'current_quarter_benchmarks' FROM ({_CURRENT_QUARTER})
        UNION ALL SELECT facility_name, 'facility_details' FROM clean_hospitals
        UNION ALL SELECT facility_name, unnest(['hai_report', 'hai_' || metric_code]) FROM ({_INFECTION_REPORT})),
    due AS (
        SELECT DISTINCT facility_name, unnest([
            'facility_quarters', 'performance_matrix', 'current_four_quarters', 'trend_table',
            'current_quarter_benchmarks', 'facility_details', 'hai_report', 'hai_I', 'hai_I-CAUTI',
            'hai_I-CDIFF', 'hai_I-CLABSI', 'hai_I-MRSA', 'hai_I-SSI-CS', 'hai_I-SSI-HY']) AS table_name
        FROM clean_hospitals WHERE facility_name IS NOT NULL)
    SELECT facility_name, facility_name || '_2023q2' AS bundle_name, table_name, count(held.table_name) AS row_count
    FROM due LEFT JOIN held USING (facility_name, table_name) GROUP BY ALL
""")

_LABELS = ", ".join(METRIC_LABELS)
_RATIOS = "sir, expected_sir, observed_c, expected_c"

# Maps each exported table to its source query and column list.
_EXPORTED_TABLES = {
    "facility_quarters": (
        "FROM facts WHERE metric_code = 'A'",
        "facility_abbreviation, year_quarter",
    ),
    "performance_matrix": (
        f"SELECT *, MAP {HEADLINE_LABELS}[metric_code] AS metric_abbrv FROM four_quarters WHERE {_HEADLINE_METRIC_FILTER}",
        f"lu_key, {FACILITY_COLUMNS_SQL}, benchmark_name, metric_code, recent, improvement, metric_abbrv",
    ),
    "current_four_quarters": (
        "FROM four_quarters WHERE metric_code IS DISTINCT FROM 'O'",
        f"lu_key, {_LABELS}, qualified, observed_src, expected_src, recent_src, average_observed, average_expected",
    ),
    "trend_table": (
        _TREND,
        f"lu_key, {_LABELS}, year_quarter, qualified, {', '.join(_ZERO_FILLED_COLUMNS)}, bench, average_observed, "
        "average_expected",
    ),
    "current_quarter_benchmarks": (
        _CURRENT_QUARTER,
        f"lu_key, {FACILITY_COLUMNS_SQL}, benchmark_class, year_quarter, benchmark_name, metric_code, metric_description, "
        "qualified, observed_src, expected_src, oe_ratio_src, average_observed, winners, non_winners",
    ),
    "facility_details": (
        "FROM clean_hospitals",
        f"{FACILITY_COLUMNS_SQL}, benchmark_class, quarters_available",
    ),
    "hai_report": (
        "FROM report",
        f"{FACILITY_COLUMNS_SQL}, metric_code, metric_description, rolling_year, {_RATIOS}",
    ),
    **{
        f"hai_{code}": (
            f"FROM report WHERE metric_code = '{code}'",
            f"metric_code, rolling_year, {_RATIOS}",
        )
        for code in INFECTION_CODES
    },
}


def _exported_cells_sql(table: str, query: str, columns: str) -> str:
    note_columns = {
        "sir": "sir_note",
        "observed_c": "counts_note",
        "expected_c": "counts_note",
    }
    cells = ", ".join(
        f"""{{'column_name': '{name}', 'column_no': {position}, 'kind': typeof(t.{name}), 'cell': t.{name}::VARCHAR,
              'note': {note_columns.get(name, "NULL")}::VARCHAR}}"""
        for position, name in enumerate(columns.split(", "), start=1)
    )
    return f"""
        SELECT n.facility_name, '{table}' AS table_name, t.facility_name AS held, unnest([{cells}], recursive := true)
        FROM names n LEFT JOIN ({query}) t ON n.facility_name = t.facility_name"""


FACILITY_EXPORT_JOB = report_statement(f"""
    WITH names AS (SELECT DISTINCT facility_name FROM clean_hospitals WHERE facility_name IS NOT NULL),
    report AS ({_INFECTION_REPORT})
    SELECT facility_name, table_name, column_name, column_no, count(held) AS row_count,
           count(coalesce(note, cell)) AS filled_cells, count(note) AS note_cells,
           coalesce(sum(abs(try_cast(cell AS DOUBLE))) FILTER (kind = 'DOUBLE' AND note IS NULL), 0) AS number_total,
           coalesce(sum(length(cell)) FILTER (kind = 'VARCHAR'), 0)::BIGINT AS text_length
    FROM ({" UNION ALL ".join(_exported_cells_sql(table, *spec) for table, spec in _EXPORTED_TABLES.items())})
    GROUP BY ALL
""")
