"""DuckDB SQL definitions of the expected results of the analytics queries."""

from wardline.layout import DIAGNOSES, FLAT_COLUMNS, PROCEDURES
from wardline.plans.sql import (
    FLAT_COLUMNS_SQL,
    NEWEST_FIRST,
    coded,
    count_if,
    date,
    quote_literals,
    slots,
    build_statement,
)

_OCCURRENCE_COUNTS = f"""{count_if("seq = 0")} AS principal_count, {count_if("seq > 0")} AS secondary_count,
    count(DISTINCT [provnum, pcn]) AS encounters"""

SUBMITTED_ROWS = f"""(
    SELECT *, lag(content) OVER (PARTITION BY provnum, pcn ORDER BY batch_no, line_id) AS previous
    FROM (SELECT provnum, pcn, batch_no, line_id, disdate, totalclm, status, paycode1, [{FLAT_COLUMNS_SQL}] AS content
          FROM extracts WHERE provnum IS NOT NULL AND pcn IS NOT NULL))"""

DIAGNOSIS_CODE_SUMMARY = build_statement(f"""
    SELECT code AS dx, {_OCCURRENCE_COUNTS}, count(DISTINCT provnum) AS providers, {count_if("detail = 'Y'")} AS poa_yes,
           {count_if("detail = 'N'")} AS poa_no, {count_if("detail IN ('1', 'E')")} AS poa_exempt,
           {count_if("detail IS NULL")} AS poa_missing,
           count(*) - poa_yes - poa_no - poa_exempt - poa_missing AS poa_other
    FROM {slots("current_encounters", DIAGNOSES, "provnum, pcn")} WHERE code IS NOT NULL GROUP BY code
""")

MISSPELT_DIAGNOSES = build_statement(f"""
    WITH coded AS (FROM {slots("current_encounters", DIAGNOSES, "provnum")} WHERE code IS NOT NULL)
    SELECT *, (SELECT count(*) FROM coded WHERE code = standard_dx) AS standard_uses
    FROM (SELECT provnum, code AS dx, count(*) AS uses, upper(regexp_replace(code, '[. ]', '', 'g')) AS standard_dx
          FROM coded GROUP BY provnum, code)
    WHERE dx <> standard_dx
""")

PROCEDURE_CODE_SUMMARY = build_statement(f"""
    SELECT code AS px, {_OCCURRENCE_COUNTS}, count(DISTINCT opermd) AS operators, {count_if("detail IS NULL")} AS undated,
           avg({date("detail")} - admitted) AS mean_days_from_admission
    FROM {slots("current_encounters", PROCEDURES, "provnum, pcn, opermd, admitted")}
    WHERE code IS NOT NULL GROUP BY code
""")

POA_BY_QUARTER = build_statement(f"""
    SELECT *, 100.0 * diagnoses / sum(diagnoses) OVER (PARTITION BY provnum, disch_year, disch_qtr)
              AS percent_of_diagnoses
    FROM (SELECT provnum, year(discharged)::INTEGER AS disch_year, quarter(discharged)::INTEGER AS disch_qtr,
                 CASE WHEN detail = 'E' THEN '1' ELSE coalesce(detail, '') END AS poa, count(*) AS diagnoses
          FROM {slots("current_encounters", DIAGNOSES, "provnum, discharged")} WHERE code IS NOT NULL GROUP BY ALL)
""")

TOP_PRINCIPAL_DIAGNOSES = build_statement("""
    SELECT provnum, row_number() OVER (PARTITION BY provnum ORDER BY count(*) DESC, prdiag)::INTEGER AS dx_rank,
           prdiag AS dx, count(*) AS encounters,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY provnum) AS provider_percent,
           100.0 * sum(count(*)) OVER (PARTITION BY prdiag) / sum(count(*)) OVER () AS system_percent
    FROM current_encounters WHERE prdiag IS NOT NULL GROUP BY provnum, prdiag QUALIFY dx_rank <= 10
""")

DIAGNOSIS_PAIRS = build_statement("""
    WITH codes AS (
        SELECT *, count(*) OVER (PARTITION BY dx) AS uses
        FROM (SELECT DISTINCT provnum, pcn, dx FROM clean_diagnoses) WHERE COLUMNS(*) IS NOT NULL)
    SELECT a.dx AS dx_a, b.dx AS dx_b, count(*) AS together, a.uses AS encounters_a, b.uses AS encounters_b,
           count(*) * (SELECT count(DISTINCT [provnum, pcn]) FROM codes) / (a.uses * b.uses) AS lift
    FROM codes a JOIN codes b USING (provnum, pcn)
    WHERE a.dx < b.dx GROUP BY a.dx, b.dx, a.uses, b.uses HAVING count(*) >= 10
""")

PROVIDER_QUARTER_SCORECARD = build_statement(f"""
    SELECT provnum, year(discharged)::INTEGER AS disch_year, quarter(discharged)::INTEGER AS disch_qtr,
           count(*) AS discharges, min(discharged) AS first_discharge, max(discharged) AS last_discharge,
           count(prdiag) AS with_pdx, count(prproc) AS with_ppx, {count_if("status = '20'")} AS deaths,
           {count_if("born IS NULL OR stay IS NULL OR born > admitted OR admitted > discharged")} AS date_errors,
           avg({coded(DIAGNOSES)}) AS mean_diagnoses, avg({coded(PROCEDURES)}) AS mean_procedures,
           avg(stay) AS mean_stay, sum(charge) AS total_charges
    FROM current_encounters GROUP BY ALL
""")

PHYSICIAN_SUMMARY = build_statement("""
    WITH cases AS (
        SELECT provnum, phy_id, count(DISTINCT pcn) FILTER (part = 'attending') AS attending,
               count(DISTINCT pcn) FILTER (part = 'operating') AS operating,
               count(DISTINCT pcn) FILTER (part IS NULL) AS consulting, count(DISTINCT pcn) AS encounters
        FROM (SELECT provnum, pcn, unnest([attmd, opermd, conmd1, conmd2, conmd3]) AS phy_id,
                     unnest(['attending', 'operating']) AS part
              FROM current_encounters)
        WHERE phy_id IS NOT NULL GROUP BY ALL),
    listings AS (
        FROM clean_physicians
        QUALIFY row_number() OVER (PARTITION BY phy_id ORDER BY phy_name NULLS LAST, specialty NULLS LAST) = 1)
    SELECT c.*, l.phy_id IS NOT NULL AS listed, coalesce(phy_name, '') AS phy_name, coalesce(specialty, '') AS specialty
    FROM cases c LEFT JOIN listings l ON c.phy_id = l.phy_id
""")

PAYER_MIX_ROLLUP = build_statement("""
    WITH stays AS (
        SELECT provnum, year(discharged)::INTEGER AS disch_year, coalesce(paycode1, '90') AS payer, charge
        FROM current_encounters)
    SELECT 'payer' AS total_level, provnum, disch_year, payer, count(*) AS discharges, sum(charge) AS total_charges,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY provnum, disch_year) AS percent_of_parent
    FROM stays GROUP BY provnum, disch_year, payer
    UNION ALL
    SELECT 'year', provnum, disch_year, NULL, count(*), sum(charge),
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY provnum)
    FROM stays GROUP BY provnum, disch_year
    UNION ALL
    SELECT 'provider', provnum, NULL, NULL, count(*), sum(charge), 100.0 * count(*) / sum(count(*)) OVER ()
    FROM stays GROUP BY provnum
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, count(*), sum(charge), 100 FROM stays
""")

MONTHLY_VOLUME_GAPS = build_statement("""
    WITH stays AS (SELECT provnum, pcn, date_trunc('month', discharged)::DATE AS month_start FROM current_encounters),
    months AS (
        SELECT provnum, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
        FROM stays GROUP BY provnum)
    SELECT provnum, month_start, count(pcn) AS discharges,
           avg(count(pcn)) OVER (
               PARTITION BY provnum ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_mean,
           CASE WHEN discharges = 0 THEN 'gap' WHEN discharges < prior_mean / 2 THEN 'drop' ELSE 'ok' END AS volume_flag
    FROM months LEFT JOIN stays USING (provnum, month_start) GROUP BY provnum, month_start
""")

DAILY_CENSUS = build_statement(f"""
    WITH stays AS (SELECT provnum, admitted, discharged FROM current_encounters WHERE admitted <= discharged),
    days AS (
        SELECT provnum, unnest(generate_series(min(admitted), max(discharged), INTERVAL 1 DAY))::DATE AS census_date
        FROM stays GROUP BY provnum)
    SELECT d.provnum, census_date, {count_if("admitted = census_date")} AS admissions,
           {count_if("discharged = census_date")} AS discharges,
           {count_if("discharged > census_date")} AS midnight_census
    FROM days d LEFT JOIN stays s ON d.provnum = s.provnum AND census_date BETWEEN admitted AND discharged
    GROUP BY d.provnum, census_date
""")

OBSERVED_EXPECTED_OUTCOMES = build_statement(f"""
    SELECT provnum, year(discharged) || ' Q' || quarter(discharged) AS year_quarter, count(*) AS qualified,
           {count_if("status = '20'")} AS observed_deaths, sum(death_rate) AS expected_deaths,
           observed_deaths / nullif(expected_deaths, 0) AS death_ratio, sum(stay)::BIGINT AS observed_days,
           sum(mean_stay) AS expected_days, observed_days / expected_days AS stay_ratio
    FROM (SELECT provnum, discharged, status, stay,
                 avg((status = '20')::INTEGER) OVER stratum AS death_rate, avg(stay) OVER stratum AS mean_stay
          FROM current_encounters WHERE prdiag IS NOT NULL AND status IS NOT NULL AND stay > 0
          WINDOW stratum AS (PARTITION BY left(prdiag, 3), admtype))
    GROUP BY provnum, year_quarter
""")

FIELD_CORRECTIONS = build_statement(f"""
    SELECT batch_no, column_name, {count_if("was IS NULL")} AS filled, {count_if("now IS NULL")} AS cleared,
           {count_if("was <> now")} AS altered, count(DISTINCT provnum) AS providers
    FROM (SELECT batch_no, provnum, unnest([{quote_literals(FLAT_COLUMNS)}]) AS column_name,
                 unnest(previous) AS was, unnest(content) AS now
          FROM {SUBMITTED_ROWS} WHERE previous IS NOT NULL)
    WHERE was IS DISTINCT FROM now GROUP BY ALL
""")

LATE_SUBMISSIONS = build_statement(f"""
    SELECT provnum, count(*) AS encounters, {count_if("days > 60")} AS late_encounters, avg(days) AS mean_lag_days,
           median(days::DOUBLE) AS median_lag_days, max(days)::INTEGER AS max_lag_days
    FROM (SELECT provnum, received_at::DATE - {date("disdate")} AS days
          FROM extracts WHERE provnum IS NOT NULL AND pcn IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY provnum, pcn ORDER BY received_at, line_id) = 1
              AND min(batch_no) OVER (PARTITION BY provnum, pcn) > (SELECT min(batch_no) FROM extracts))
    WHERE days IS NOT NULL GROUP BY provnum
""")

READMISSIONS_30_DAY = build_statement("""
    WITH stays AS (
        SELECT provnum, pcn, mrn, status, admitted, discharged FROM current_encounters
        WHERE mrn <> '000000000' AND admitted <= discharged)
    SELECT s.provnum, s.pcn, s.mrn, s.discharged AS disdate, r.pcn IS NOT NULL AS readmitted, r.pcn AS readmit_pcn,
           (r.admitted - s.discharged)::INTEGER AS days_to_readmit
    FROM stays s LEFT JOIN stays r
      ON s.provnum = r.provnum AND s.mrn = r.mrn AND r.admitted - s.discharged BETWEEN 1 AND 30
    WHERE s.status IS NULL OR s.status NOT IN ('20', '02')
    QUALIFY row_number() OVER (PARTITION BY s.provnum, s.pcn ORDER BY r.admitted, r.pcn) = 1
""")

OVERLAPPING_STAYS = build_statement(f"""
    WITH latest AS (
        SELECT provnum, pcn, mrn, {date("admdate")} AS admdate, {date("disdate")} AS disdate FROM clean_deliveries
        WHERE provnum IS NOT NULL AND pcn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY provnum, pcn {NEWEST_FIRST}) = 1),
    stays AS (FROM latest WHERE mrn <> '000000000' AND admdate <= disdate)
    SELECT s.*, e.pcn IS NOT NULL AS overlapping, e.pcn AS earlier_pcn,
           if(overlapping, least(s.disdate, e.disdate) - s.admdate, NULL)::INTEGER AS overlap_days
    FROM stays s LEFT JOIN stays e
      ON s.provnum = e.provnum AND s.mrn = e.mrn AND e.disdate > s.admdate
     AND (e.admdate, e.disdate, e.pcn) < (s.admdate, s.disdate, s.pcn)
    QUALIFY row_number() OVER (PARTITION BY s.provnum, s.pcn ORDER BY e.disdate DESC, e.admdate, e.pcn) = 1
""")

_CONNECTED_COMPONENTS_CTE = """
    reach AS (
        SELECT one AS line_id, one AS reached FROM links
        UNION SELECT line_id, other FROM reach JOIN links ON reached = one),
    lowest AS (SELECT line_id, min(reached) AS first_line FROM reach GROUP BY line_id)"""

PATIENT_LINKAGE = build_statement(f"""
    WITH RECURSIVE stays AS (
        SELECT provnum, pcn, line_id, nullif(mrn, '000000000') AS mrn, born, sex, left(zip, 5) AS zip
        FROM current_encounters),
    links AS (
        SELECT a.line_id AS one, b.line_id AS other FROM stays a JOIN stays b USING (provnum, mrn)
        UNION SELECT a.line_id, b.line_id FROM stays a JOIN stays b USING (born, sex, zip)
        UNION SELECT line_id, line_id FROM stays),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT provnum, pcn, first_line AS patient_id, count(*) OVER (PARTITION BY first_line) AS patient_encounters,
           count(DISTINCT provnum) OVER (PARTITION BY first_line) AS patient_providers
    FROM stays JOIN lowest USING (line_id)
""")

TRANSFER_EPISODES = build_statement(f"""
    WITH RECURSIVE stays AS (
        SELECT provnum, line_id, status, admitted, discharged, born, sex, left(zip, 5) AS zip
        FROM current_encounters WHERE admitted <= discharged),
    transfers AS (
        SELECT a.line_id AS one, b.line_id AS other FROM stays a JOIN stays b USING (born, sex, zip)
        WHERE a.status = '02' AND a.provnum <> b.provnum AND b.admitted - a.discharged IN (0, 1)),
    links AS (SELECT one, other FROM transfers UNION SELECT other, one FROM transfers),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT first_line AS episode_id, count(*) AS encounters, count(DISTINCT provnum) AS providers,
           min(admitted) AS first_admission, max(discharged) AS last_discharge, {count_if("status = '20'")} > 0 AS died
    FROM stays JOIN lowest USING (line_id) GROUP BY first_line
""")
