"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from wardline.jobs.sql import CONVERT_LEGACY_JOB
from wardline.layout import DIAGNOSES
from wardline.plans.reporting.sql import report_statement
from wardline.plans.sql import (
    NESTED_COLUMNS_SQL,
    count_if,
    date,
    slots,
    build_statement,
)

STREAM_LATEST_ENCOUNTERS = build_statement(f"""
    SELECT {NESTED_COLUMNS_SQL}, batch_no, line_id, times_sent
    FROM current_encounters
    JOIN (SELECT provnum, pcn, count(*) AS times_sent FROM extracts GROUP BY ALL) USING (provnum, pcn)
""")

STREAM_LEGACY_CONVERSION = CONVERT_LEGACY_JOB

STREAM_DIAGNOSIS_LOAD = build_statement(f"""
    SELECT line_id, seq, batch_no, provnum, pcn, discharged AS disdate, code AS dx,
           CASE WHEN detail = 'E' THEN '1' ELSE coalesce(detail, '') END AS poa
    FROM {slots("extracts", DIAGNOSES, f"line_id, batch_no, provnum, pcn, {date('disdate')} AS discharged")}
    WHERE provnum IS NOT NULL AND pcn IS NOT NULL AND discharged IS NOT NULL AND code IS NOT NULL
""")

STREAM_MONTHLY_DISCHARGES = build_statement(f"""
    SELECT provnum, date_trunc('month', discharged)::DATE AS month_start, count(*) AS discharges,
           {count_if("status = '20'")} AS deaths,
           CASE WHEN abs(sum(charge)) >= 0.001 THEN sum(charge) ELSE 0 END AS total_charges
    FROM current_encounters GROUP BY ALL
""")

STREAM_DELIVERY_MONITOR = build_statement(f"""
    SELECT provnum, date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
           {count_if("incomplete")} AS missing_required, {count_if("malformed")} AS malformed_dates,
           {count_if("incomplete OR malformed")} AS bad_rows, 20 * bad_rows > row_count AS alert
    FROM (SELECT provnum, received_at,
                 list_count([provnum, pcn, mrn, admdate, disdate, totalclm, dob]) < 7 AS incomplete,
                 list_count([{date("admdate")}, {date("disdate")}, {date("dob")}])
                     < list_count([admdate, disdate, dob]) AS malformed
          FROM extracts)
    GROUP BY provnum, week_start
""")

STREAM_SPLIT_PROCEDURE_MATCH = build_statement(f"""
    SELECT DISTINCT provnum, pcn, seq - 1 AS seq, code AS px, {date("admdate")} AS admit_date,
           {date("disdate")} AS disch_date, {date("coalesce(detail, admdate)")} AS px_date
    FROM child_rows JOIN clean_discharges USING (provnum, pcn)
    WHERE family = 'px' AND code IS NOT NULL AND seq BETWEEN 1 AND 31
""")

STREAM_HAI_SIR = report_statement("""
    SELECT medicare_id, measure_name, rolling_year, observed_c, expected_c, sir,
           count(DISTINCT label)::INTEGER AS quarters_reported, count(*) AS row_count
    FROM yearly JOIN infection_rows USING (medicare_id, measure_name, rolling_year) GROUP BY ALL
""")
