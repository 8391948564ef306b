"""DuckDB SQL that defines the expected results of the intake audits."""

from wardline.layout import FLAT_COLUMNS
from wardline.plans.sql import (
    FLAT_COLUMNS_SQL,
    HEADER_COLUMNS_SQL,
    MISSING_MARKERS_SQL,
    NEWEST_FIRST,
    count_if,
    date,
    quote_literals,
    same,
    build_statement,
)
from wardline.sources.tables import SCHEMAS

APPEND_RECONCILIATION = build_statement("""
    WITH batches AS (
        SELECT batch_no, count(*) AS new_rows,
               (SELECT count(DISTINCT [pcn]) FROM extracts e WHERE e.batch_no <= b.batch_no) AS final_rows
        FROM extracts b GROUP BY batch_no),
    appends AS (
        SELECT *, final_rows - lag(final_rows) OVER turn AS new_keys,
               CASE WHEN row_number() OVER turn = 2 THEN lag(new_rows) OVER turn
                    ELSE lag(final_rows) OVER turn END AS previous_rows
        FROM batches WINDOW turn AS (ORDER BY batch_no))
    SELECT batch_no, previous_rows, new_rows, previous_rows + new_rows - final_rows AS duplicates,
           new_keys, final_rows, true AS passed
    FROM appends WHERE previous_rows IS NOT NULL
""")

DISCHARGE_DATE_PROFILE = build_statement(f"""
    WITH files AS (
        SELECT batch_no, disdate FROM extracts
        UNION ALL
        SELECT NULL, disdate FROM extracts QUALIFY row_number() OVER (PARTITION BY pcn {NEWEST_FIRST}) = 1)
    SELECT batch_no, count(*) AS total_rows, count(d) AS date_count, min(d) AS first_date, max(d) AS last_date,
           avg(n) AS mean_day, quantile_cont(n, 0.25) AS q1_day, quantile_cont(n, 0.5) AS median_day,
           quantile_cont(n, 0.75) AS q3_day
    FROM (SELECT batch_no, {date("disdate")} AS d, (d - DATE '1970-01-01')::DOUBLE AS n FROM files)
    GROUP BY batch_no
""")

PCN_COLLISIONS = build_statement(f"""
    WITH newest AS (
        SELECT pcn, provnum, batch_no, line_id, count(*) OVER (PARTITION BY pcn, provnum) AS row_count
        FROM extracts WHERE pcn IS NOT NULL AND provnum IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pcn, provnum {NEWEST_FIRST}) = 1)
    SELECT pcn, provnum, count(*) OVER (PARTITION BY pcn) AS providers, row_count, batch_no, line_id,
           row_number() OVER (PARTITION BY pcn {NEWEST_FIRST}) = 1 AS survives
    FROM newest QUALIFY providers > 1
""")

DISCHARGE_SORT_POSITIONS = build_statement("""
    SELECT provnum, pcn, disdate,
           row_number() OVER (ORDER BY disdate NULLS LAST, provnum, pcn) AS text_position,
           row_number() OVER (ORDER BY discharged NULLS LAST, provnum, pcn) AS date_position
    FROM current_encounters
""")

DELIVERY_PREVIEW = build_statement(f"""
    SELECT batch_no, row_number() OVER (PARTITION BY batch_no, provnum ORDER BY line_id)::INTEGER AS row_no,
           count(*) OVER (PARTITION BY batch_no, provnum) AS delivery_rows, line_id, {HEADER_COLUMNS_SQL}
    FROM extracts QUALIFY row_no <= 5
""")

LEGACY_LINE_AUDIT = build_statement(f"""
    WITH firsts AS (
        SELECT line_id, min(line_id) OVER (PARTITION BY [{FLAT_COLUMNS_SQL}]) AS first_line_id FROM legacy_submitted)
    SELECT line_id, CASE WHEN line = '' THEN 0 ELSE len(fields) END::INTEGER AS field_count,
           CASE WHEN field_count = 0 THEN 'empty' WHEN field_count < 521 THEN 'short'
                WHEN field_count = 521 THEN 'standard' ELSE 'long' END AS shape,
           first_line_id,
           CASE WHEN line = '' THEN NULL WHEN line_id = first_line_id THEN 'first'
                WHEN line_id > min(line_id) OVER (PARTITION BY raw_line) THEN 'resent'
                ELSE 'continuation' END AS line_kind
    FROM legacy_fields LEFT JOIN firsts USING (line_id)
""")

LEGACY_RECODE_AUDIT = build_statement("""
    SELECT field_name, value_before, value_after, count(*) AS line_count, count(pcn) AS lines_with_pcn,
           value_before IS DISTINCT FROM value_after AS changed
    FROM (SELECT s.pcn, unnest(['provnum', 'sex', 'zip', 'race']) AS field_name,
                 unnest([s.provnum, s.sex, s.zip, s.race]) AS value_before,
                 unnest([c.provnum, c.sex, c.zip, c.race]) AS value_after
          FROM legacy_submitted s JOIN legacy_converted c USING (line_id))
    GROUP BY field_name, value_before, value_after
""")

LEGACY_CAMPUS_MONTH_COUNTS = build_statement("""
    SELECT breakdown, group_value, count(counted) AS record_count
    FROM (SELECT unnest(['campus', 'month', 'provider']) AS breakdown,
                 unnest([left(pcn, 2), left(disdate, 2), provnum]) AS group_value,
                 unnest([provnum, pcn, pcn]) AS counted
          FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM legacy_converted))
    WHERE group_value IS NOT NULL GROUP BY ALL
""")

CHILD_COVERAGE = build_statement(f"""
    WITH kids AS (SELECT DISTINCT family, provnum, pcn FROM child_rows WHERE seq BETWEEN 1 AND last_seq),
    stays AS (SELECT unnest(['dx', 'px']) AS family, provnum, pcn FROM (SELECT DISTINCT * FROM clean_discharges)),
    parents AS (
        SELECT s.provnum, s.family, count(*) AS discharges, count(k.family) AS matched
        FROM stays s LEFT JOIN kids k ON {same("s", "k", "family", "provnum", "pcn")} GROUP BY ALL),
    families AS (
        SELECT provnum, family, count(*) AS encounters,
               {count_if(f"NOT EXISTS (FROM stays s WHERE {same('s', 'k', 'provnum', 'pcn')})")} AS orphans
        FROM kids k GROUP BY provnum, family)
    SELECT p.provnum, p.family, discharges, coalesce(encounters, 0) AS child_encounters,
           100.0 * child_encounters / discharges AS coverage_percent, matched, discharges - matched AS unmatched,
           coalesce(orphans, 0) AS orphan_encounters,
           100 * child_encounters >= discharges * CASE p.family WHEN 'dx' THEN 99 ELSE 60 END AS passed
    FROM parents p LEFT JOIN families f ON {same("p", "f", "provnum", "family")}
""")

SEQUENCE_PROFILE = build_statement("""
    WITH counts AS (
        SELECT family, last_seq, seq, count(*) AS row_count FROM (SELECT DISTINCT * FROM child_rows) GROUP BY ALL)
    SELECT family, seq, row_count, row_count / sum(row_count) OVER (PARTITION BY family) AS fraction,
           max(seq) OVER (PARTITION BY family) AS max_seq, coalesce(seq > last_seq, false) AS over_limit,
           row_count <= (SELECT arg_max(p.row_count, p.seq) FROM counts p
                         WHERE p.family = c.family AND p.seq > 0 AND p.seq < c.seq) AS falling
    FROM counts c
""")

POA_FILL_RATE = build_statement(f"""
    SELECT provnum, count(*) AS diagnoses, {count_if("dxpoa IN ('Y', '1')")} AS poa_filled,
           {count_if("dxpoa = 'E'")} AS poa_e, {count_if("dxpoa IS NULL")} AS poa_missing,
           poa_filled / diagnoses AS fill_rate, 10 * poa_filled >= 9 * diagnoses AS passed
    FROM (SELECT DISTINCT * FROM clean_diagnoses) GROUP BY provnum
""")


def _duplicate_counts_sql(
    check_name: str, table: str, key_columns: str, value_columns: str
) -> str:
    return f"""
        SELECT '{check_name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
               coalesce(sum(variants), 0)::BIGINT AS distinct_rows, total_rows - distinct_rows AS full_duplicates,
               total_rows - count(*) AS key_duplicates, {count_if("variants > 1")} AS conflicting_keys,
               key_duplicates = 0 AS passed
        FROM (SELECT count(*) AS n, count(DISTINCT [{value_columns}]) AS variants FROM {table} GROUP BY {key_columns})"""


DUPLICATE_COUNTS = build_statement(f"""
    {_duplicate_counts_sql("extracts_by_pcn", "extracts", "pcn", FLAT_COLUMNS_SQL)}
    UNION ALL {_duplicate_counts_sql("encounter_extracts", "extracts", "provnum, pcn", FLAT_COLUMNS_SQL)}
    UNION ALL {_duplicate_counts_sql("split_discharges", "clean_discharges", "provnum, pcn", HEADER_COLUMNS_SQL)}
    UNION ALL {_duplicate_counts_sql("split_diagnoses", "clean_diagnoses", "provnum, pcn, dxsqn", "dx, dxpoa")}
    UNION ALL {_duplicate_counts_sql("split_procedures", "clean_procedures", "provnum, pcn, prcsqn", "prccode, prcdate")}
""")


def _column_profile_sql(table: str) -> str:
    columns = FLAT_COLUMNS if table == "encounter_extracts" else SCHEMAS[table].names
    return f"""
        SELECT '{table}' AS table_name, column_name, column_no, count(*) AS total_rows,
               {count_if(f"cell NOT IN ({MISSING_MARKERS_SQL})")} AS non_null_count, total_rows - non_null_count AS null_count,
               {count_if(f"cell IN ({MISSING_MARKERS_SQL})")} AS marker_count,
               max(length(cell)) FILTER (cell NOT IN ({MISSING_MARKERS_SQL}))::INTEGER AS max_length
        FROM (SELECT unnest([{quote_literals(columns)}]) AS column_name, unnest([{", ".join(columns)}]) AS cell,
                     unnest(range(1, {len(columns) + 1}))::INTEGER AS column_no
              FROM {table})
        GROUP BY column_name, column_no"""


COLUMN_PROFILE = build_statement(f"""
    {_column_profile_sql("encounter_extracts")} UNION ALL {_column_profile_sql("split_discharges")}
    UNION ALL {_column_profile_sql("split_diagnoses")} UNION ALL {_column_profile_sql("split_procedures")}
""")

SOURCE_OVERLAP = build_statement(f"""
    SELECT provnum, in_extracts, in_legacy, in_split, count(*) AS encounters, {count_if("dates > 1")} AS date_conflicts
    FROM (SELECT provnum, bool_or(kind = 1) AS in_extracts, bool_or(kind = 2) AS in_legacy,
                 bool_or(kind = 3) AS in_split, count(DISTINCT {date("disdate")}) AS dates
          FROM (SELECT 1 AS kind, provnum, pcn, disdate FROM extracts
                UNION ALL SELECT 2, provnum, pcn, disdate FROM legacy_converted
                UNION ALL SELECT 3, provnum, pcn, disdate FROM clean_discharges)
          WHERE provnum IS NOT NULL AND pcn IS NOT NULL GROUP BY provnum, pcn)
    GROUP BY ALL
""")

SOURCE_DISAGREEMENTS = build_statement(f"""
    WITH latest AS (
        SELECT 1 AS kind, {HEADER_COLUMNS_SQL} FROM current_encounters
        UNION ALL SELECT 2, {HEADER_COLUMNS_SQL} FROM legacy_converted
            QUALIFY line_id = max(line_id) OVER (PARTITION BY provnum, pcn)
        UNION ALL SELECT 3, {HEADER_COLUMNS_SQL} FROM clean_discharges),
    coarse AS (
        SELECT * REPLACE (
            left(zip, 5) AS zip, if(race IN ('6', '9'), NULL, race) AS race, if(kind = 2, NULL, spttype) AS spttype)
        FROM latest WHERE provnum IS NOT NULL AND pcn IS NOT NULL),
    stated AS (
        SELECT provnum, pcn, field_name, min(cell) AS cell
        FROM (UNPIVOT coarse ON COLUMNS(* EXCLUDE (kind, provnum, pcn)) INTO NAME field_name VALUE cell)
        GROUP BY kind, provnum, pcn, field_name HAVING count(DISTINCT cell) = 1)
    SELECT provnum, field_name, count(*) AS compared, {count_if("variants > 1")} AS disagreements
    FROM (SELECT provnum, field_name, count(DISTINCT cell) AS variants FROM stated
          GROUP BY provnum, pcn, field_name HAVING count(*) > 1)
    GROUP BY ALL
""")

PADDED_KEYS = build_statement(f"""
    SELECT provnum, pcn, trim(provnum, ' ') AS trimmed_provnum, trim(pcn, ' ') AS trimmed_pcn,
           count(*) OVER alike AS spellings, batch_no, line_id,
           row_number() OVER (alike {NEWEST_FIRST}) = 1 AS is_newest
    FROM current_encounters WINDOW alike AS (PARTITION BY trimmed_provnum, trimmed_pcn)
    QUALIFY bool_or(provnum <> trimmed_provnum OR pcn <> trimmed_pcn) OVER alike
""")
