"""DuckDB reference queries for the review tables and audits."""

from wardline.layout import CHARGES, DIAGNOSES, PROCEDURES
from wardline.plans.reporting.sql import REPORT_CODE
from wardline.plans.sql import (
    count_if,
    date,
    number,
    quote_literals,
    slots,
    build_statement,
)

_ATTRIBUTE_VALUES = """(
    SELECT provnum, unnest(['admsrc', 'admtype', 'paycode1', 'status', 'race', 'sex']) AS field_name,
           unnest(['Admit Source', 'Admit Type', 'Payer', 'Discharge Status', 'Race', 'Sex']) AS attribute_name,
           unnest([admsrc, admtype, paycode1, status, race, sex]) AS field_value
    FROM distinct_records)"""


def discharge_table(keep: str, missing_charge: str, age: str) -> str:
    """Build the discharge table SQL, filtered by the ``keep`` predicate. ``age`` is an expression over ``years``."""
    return build_statement(f"""
        SELECT coalesce(provnum, '') AS provnum, coalesce(pcn, '') AS pcn, coalesce(mrn, '') AS mrn,
               admitted AS admdate, discharged AS disdate,
               CASE WHEN totalclm IS NULL THEN {missing_charge} ELSE {number("totalclm")} END AS totalclm,
               coalesce(prdiag, '') AS pdx, coalesce(prproc, '') AS ppx, coalesce(sex, '') AS sex,
               coalesce(race, '') AS race, coalesce(admtype, '') AS admtype, coalesce(admsrc, '') AS admsrc,
               coalesce(status, '') AS status, coalesce(paycode1, '') AS payer, born AS dob,
               coalesce(attmd, '') AS attmd, coalesce(opermd, '') AS opermd,
               year(discharged)::INTEGER AS disch_year, quarter(discharged)::INTEGER AS disch_qtr,
               month(discharged)::INTEGER AS disch_month, 1 AS discharges,
               (prdiag IS NOT NULL)::INTEGER AS cases_w_pdx, (prproc IS NOT NULL)::INTEGER AS cases_w_ppx,
               CASE WHEN discharged = admitted THEN 1 ELSE discharged - admitted END::INTEGER AS los,
               (admitted - born)::INTEGER AS age_in_days, {age} AS age_in_years,
               (born > admitted IS TRUE)::INTEGER AS dob_gt_admdt,
               (admitted > discharged IS TRUE)::INTEGER AS admdt_gt_dischdt,
               (born IS NULL)::INTEGER AS dob_null, (admitted IS NULL)::INTEGER AS admit_date_null,
               (discharged IS NULL)::INTEGER AS disch_date_null, (status = '20' IS TRUE)::INTEGER AS died
        FROM (SELECT *, {date("admdate")} AS admitted, {date("disdate")} AS discharged, {date("dob")} AS born,
                     (admitted - born)::DOUBLE / 365.25 AS years
              FROM distinct_records WHERE {keep})
    """)


DISCHARGE_FACTS = discharge_table(
    keep="true", missing_charge="NULL", age="round(years) + 0.0"
)

DIAGNOSIS_LONG = build_statement(f"""
    SELECT provnum, pcn, {date("disdate")} AS disdate, seq, code AS dx,
           CASE WHEN detail = 'E' THEN '1' ELSE coalesce(detail, '') END AS poa,
           CASE WHEN detail IS NULL THEN 'left_only' ELSE 'both' END AS match_status
    FROM {slots("distinct_records", DIAGNOSES, "provnum, pcn, disdate")} WHERE code IS NOT NULL
""")

PROCEDURE_LONG = build_statement(f"""
    SELECT provnum, pcn, {date("disdate")} AS disch_date, {date("admdate")} AS admit_date, seq, code AS px,
           {date("coalesce(detail, admdate)")} AS px_date,
           CASE WHEN detail IS NULL THEN 'left_only' ELSE 'both' END AS match_status
    FROM {slots("distinct_records", PROCEDURES, "provnum, pcn, admdate, disdate")} WHERE code IS NOT NULL
""")

PHYSICIAN_TABLE = build_statement("""
    SELECT coalesce(phy_id, '') AS phy_id, coalesce(phy_name, '') AS phy_name, coalesce(specialty, '') AS specialty
    FROM clean_physicians
""")

ATTRIBUTE_SUMMARY = build_statement(f"""
    WITH described AS (
        SELECT list_name, code, description FROM clean_lookups WHERE list_name <> 'sex' AND description IS NOT NULL
        UNION VALUES ('sex', 'M', 'Male'), ('sex', 'F', 'Female'), ('sex', 'U', 'Unknown'))
    SELECT 'Example Health' AS facility, code, description AS code_description, count(*) AS cases,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY attribute_name) AS percent_of_cases, attribute_name
    FROM {_ATTRIBUTE_VALUES} JOIN described ON list_name = field_name AND code = field_value
    GROUP BY attribute_name, code, description
""")

ATTRIBUTE_DISTRIBUTION = build_statement(f"""
    SELECT field_name, field_value, count(*) AS record_count,
           count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS fraction,
           row_number() OVER (
               PARTITION BY field_name ORDER BY count(*) DESC, field_value NULLS LAST)::INTEGER AS value_rank
    FROM {_ATTRIBUTE_VALUES} GROUP BY field_name, field_value
""")

LOOKUP_MATCH_AUDIT = build_statement(f"""
    WITH classified AS (
        SELECT *, count(*) OVER (PARTITION BY provnum, field_name, field_value) AS uses,
               EXISTS (FROM clean_lookups WHERE list_name = field_name AND code IS NOT DISTINCT FROM field_value) AS hit
        FROM {_ATTRIBUTE_VALUES} WHERE field_name <> 'sex')
    SELECT provnum, field_name, {count_if("hit")} AS matched, {count_if("NOT hit")} AS unmatched,
           count(DISTINCT field_value) FILTER (NOT hit) AS unmatched_codes,
           first(field_value ORDER BY uses DESC, field_value)
               FILTER (NOT hit AND field_value IS NOT NULL) AS top_unmatched_code,
           unmatched = 0 AS passed
    FROM classified GROUP BY provnum, field_name
""")

REQUIRED_FIELDS_CHECK = build_statement(f"""
    SELECT batch_no, provnum, field_name, count(*) AS total_rows, {count_if("cell IS NULL")} AS missing_rows,
           min(line_id) FILTER (cell IS NULL) AS first_line_id, missing_rows = 0 AS passed
    FROM (SELECT batch_no, provnum, line_id,
                 unnest(['provnum', 'pcn', 'mrn', 'admdate', 'disdate', 'totalclm', 'dob']) AS field_name,
                 unnest([provnum, pcn, mrn, admdate, disdate, totalclm, dob]) AS cell
          FROM extracts)
    GROUP BY batch_no, provnum, field_name
""")


def _malformed_values_sql(columns: tuple[str, ...], kind: str, parse_expr: str) -> str:
    return f"""
        SELECT line_id, batch_no, provnum, pcn, column_name, '{kind}' AS expected_kind, raw_value
        FROM (SELECT line_id, batch_no, provnum, pcn, unnest([{quote_literals(columns)}]) AS column_name,
                     unnest([{", ".join(columns)}]) AS raw_value
              FROM extracts)
        WHERE raw_value IS NOT NULL AND {parse_expr} IS NULL"""


MALFORMED_VALUE_REPORT = build_statement(f"""
    {_malformed_values_sql(("admdate", "disdate", "dob", *PROCEDURES.detail_columns), "date", date("raw_value"))}
    UNION ALL {_malformed_values_sql(("totalclm", *CHARGES.detail_columns), "number", number("raw_value"))}
""")

PROVIDER_RECORD_COUNTS = build_statement("""
    WITH ids AS (SELECT provnum FROM distinct_records UNION SELECT medicare_id FROM clean_hospitals)
    SELECT ids.provnum, count(r.provnum) AS record_count, count(pcn) AS records_with_pcn,
           count(DISTINCT pcn) AS distinct_pcns,
           100.0 * count(r.provnum) / (SELECT nullif(count(provnum), 0) FROM distinct_records) AS percent_of_records,
           EXISTS (FROM clean_hospitals WHERE medicare_id = ids.provnum) AS rostered,
           (SELECT count(DISTINCT provnum) FROM distinct_records) AS providers
    FROM ids LEFT JOIN distinct_records r ON ids.provnum = r.provnum
    WHERE ids.provnum IS NOT NULL GROUP BY ids.provnum
""")

SLOT_COUNT_RECONCILIATION = build_statement(f"""
    SELECT family, seq, count(*) AS record_count,
           {count_if("code IS NOT NULL AND detail IS NOT NULL")} AS code_and_detail,
           {count_if("code IS NOT NULL AND detail IS NULL")} AS code_only,
           {count_if("code IS NULL AND detail IS NOT NULL")} AS detail_only,
           {count_if("code IS NULL AND detail IS NULL")} AS neither, count(code) AS long_rows,
           count(code) <= lag(count(code)) OVER (PARTITION BY family ORDER BY seq) AS falling
    FROM ({slots("distinct_records", DIAGNOSES, "'dx' AS family")}
          UNION ALL {slots("distinct_records", PROCEDURES, "'px'")})
    GROUP BY family, seq
""")

PROCEDURE_DATE_EXCEPTIONS = build_statement(f"""
    SELECT provnum, pcn, seq, code AS px, detail AS date_text,
           CASE WHEN detail IS NULL THEN 'missing' WHEN performed IS NULL THEN 'malformed'
                WHEN performed < admitted THEN 'before_admission'
                WHEN performed > discharged THEN 'after_discharge' END AS problem,
           CASE problem WHEN 'before_admission' THEN admitted - performed
                WHEN 'after_discharge' THEN performed - discharged END::INTEGER AS days_outside,
           CASE problem WHEN 'missing' THEN admitted END AS imputed_date
    FROM (SELECT *, {date("detail")} AS performed
          FROM {slots("current_encounters", PROCEDURES, "provnum, pcn, admitted, discharged")})
    WHERE code IS NOT NULL AND problem IS NOT NULL
""")

CHARGE_RECONCILIATION = build_statement(f"""
    SELECT *, CASE WHEN abs(totalclm - line_total) < 0.001 THEN 0 ELSE totalclm - line_total END AS difference,
           CASE WHEN totalclm IS NULL THEN 'no_total' WHEN difference = 0 THEN 'balanced'
                ELSE 'unbalanced' END AS outcome
    FROM (SELECT provnum, pcn, count(*)::INTEGER AS charge_lines, count(DISTINCT code)::INTEGER AS revenue_codes,
                 CASE WHEN abs(sum(amount)) < 0.001 THEN 0 ELSE sum(amount) END AS line_total, charge AS totalclm
          FROM (SELECT *, {number("detail")} AS amount
                FROM {slots("current_encounters", CHARGES, "provnum, pcn, charge")})
          WHERE amount IS NOT NULL GROUP BY provnum, pcn, charge)
""")

CODE_LIST_AUDIT = build_statement(f"""
    WITH uses AS (
        SELECT unnest(['admsrc', 'admtype', 'paycode1', 'status', 'race']) AS field_name,
               unnest([admsrc, admtype, paycode1, status, race]) AS field_value
        FROM extracts
        UNION ALL SELECT 'metric', {REPORT_CODE} FROM clean_facility_metrics
        UNION ALL SELECT 'metric', {REPORT_CODE} FROM clean_quarterly_metrics),
    entries AS (
        SELECT list_name, code, count(*) AS listings, count(DISTINCT description) AS descriptions,
               (SELECT count(*) FROM uses
                WHERE field_name = list_name AND field_value IS NOT DISTINCT FROM code) AS row_count
        FROM clean_lookups GROUP BY list_name, code)
    SELECT list_name, code,
           CASE WHEN listings > 1 THEN 'listed_twice' WHEN code IS NULL THEN 'no_code'
                WHEN descriptions = 0 THEN 'no_description' WHEN row_count = 0 THEN 'unused' END AS problem,
           listings, descriptions, row_count
    FROM entries WHERE problem IS NOT NULL
""")
