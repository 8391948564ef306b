"""DuckDB SQL equivalents of the report queries and checks."""

from wardline.plans.sql import (
    count_if,
    number,
    same,
    build_statement,
    parse_integer_sql,
)
from wardline.sources.tables import (
    FACILITY_COLUMNS,
    FACILITY_MEASURES,
    QUARTERLY_MEASURES,
)

FACILITY_COLUMNS_SQL = ", ".join(FACILITY_COLUMNS)

_NOT_INFECTION = """(metric_code IS NULL
    OR metric_code NOT IN ('I', 'I-CAUTI', 'I-CDIFF', 'I-CLABSI', 'I-MRSA', 'I-SSI-CS', 'I-SSI-HY'))"""
_IS_MAJOR_METRIC = "metric_code IN ('M', 'C', 'A', '$', 'R', 'H', 'OM', 'O', 'MSPB', '30D M', '30D R', '30D RS')"
REPORT_CODE = """CASE metric_code WHEN 'M30' THEN '30D M' WHEN 'R30' THEN '30D R' WHEN 'RS30' THEN '30D RS'
    WHEN 'L' THEN 'A' WHEN 'S' THEN 'H' ELSE metric_code END"""
_REPORT_TITLE = """CASE
    WHEN regexp_full_match(metric_description, '30 Day Mortality - (Heart Attack|Heart Failure|Pneumonia)')
      OR regexp_full_match(metric_description, '30 Day Readmit - (Heart Attack|Heart Failure|Pneumonia|Total Joint)')
      OR regexp_full_match(metric_description, 'SAF 30 Day Readmit - (Heart Failure|Pneumonia|Total Joint)')
    THEN replace(replace(replace(replace(metric_description,
        'Heart Attack', 'AMI'), 'Heart Failure', 'HF'), 'Pneumonia', 'PN'), 'Total Joint', 'Joint')
    ELSE metric_description END"""
_POOLED_AGGREGATES = """coalesce(sum(observed), 0) AS observed_c, coalesce(sum(expected), 0) AS expected_c,
    CASE WHEN round(expected_c, 6) >= 1 THEN observed_c / expected_c END AS sir"""


def _prepared_metrics_sql(
    table: str, measures: tuple[str, ...], select_template: str
) -> str:
    typed_columns = ", ".join(f"{number(name)} AS {name}" for name in measures)
    averages = """observed_src / nullif(qualified, 0) AS average_observed,
                  expected_src / nullif(qualified, 0) AS average_expected"""
    return f"""
        SELECT {select_template.format(f"*, {averages}")}
        FROM (SELECT * REPLACE ({REPORT_CODE} AS metric_code, {_REPORT_TITLE} AS metric_description, {typed_columns})
              FROM {table} WHERE benchmark_name = 'Top Decile' AND {_NOT_INFECTION})"""


_VIEWS = {
    "four_quarters": _prepared_metrics_sql(
        "clean_facility_metrics", FACILITY_MEASURES, "metric_code AS lu_key, {}"
    ),
    "facts": _prepared_metrics_sql(
        "clean_quarterly_metrics", QUARTERLY_MEASURES, "{}, 1 AS bench"
    ),
    "both_sheets": f"""
        SELECT 'facility_metrics' AS table_name, * FROM clean_facility_metrics WHERE {_NOT_INFECTION}
        UNION ALL BY NAME
        SELECT 'quarterly_metrics' AS table_name, * FROM clean_quarterly_metrics WHERE {_NOT_INFECTION}""",
    "titles": "SELECT code, description FROM clean_lookups WHERE list_name = 'metric'",
    "cohorts": """
        SELECT '30D R' AS parent, 'R30-' || unnest(['CA', 'CO', 'HA', 'HF', 'PN', 'ST', 'TJ']) AS cohort
        UNION ALL SELECT '30D M', 'M30-' || unnest(['CA', 'CO', 'HA', 'HF', 'PN', 'ST'])
        UNION ALL SELECT '30D RS', 'RS30-' || unnest(['CA', 'CO', 'HA', 'HF', 'PN', 'TJ'])""",
    "scaffold": f"""
        SELECT s.*, description AS metric_description
        FROM (SELECT {FACILITY_COLUMNS_SQL}, year_quarter, metric_code, benchmark_name FROM facts WHERE {_IS_MAJOR_METRIC}
              UNION ALL
              SELECT {FACILITY_COLUMNS_SQL}, year_quarter, cohort, benchmark_name FROM facts JOIN cohorts ON parent = metric_code) s
        LEFT JOIN titles ON code = metric_code""",
    "quarter_points": f"""
        SELECT medicare_id, {REPORT_CODE} AS metric_code, year_quarter,
               4 * try_cast(year_quarter[:4] AS INTEGER) + try_cast(year_quarter[7] AS INTEGER) AS place,
               {number("observed_src")} AS observed_src, {number("expected_src")} AS expected_src,
               {number("oe_ratio_src")} AS oe_ratio_src
        FROM clean_quarterly_metrics
        WHERE benchmark_name = 'Top Decile' AND medicare_id IS NOT NULL AND metric_code IS NOT NULL
          AND regexp_full_match(year_quarter, '[0-9]{{4}} Q[1-4]')""",
    "rolling_quarters": """
        SELECT (2019 + (n + 2) // 4) || ' Q' || ((n + 2) % 4 + 1) AS label, 'Year ' || (n // 4 + 1) AS rolling_year
        FROM range(16) AS quarters(n)""",
    "infection_rows": f"""
        SELECT facility_id AS medicare_id, measure_name, rolling_year, label,
               'I-' || CASE measure_name WHEN 'CDIF' THEN 'CDIFF' WHEN 'SSI Colon' THEN 'SSI-CS'
                       WHEN 'SSI Hyst' THEN 'SSI-HY' ELSE measure_name END AS metric_code,
               {number("observed_c")} AS observed, {number("expected_c")} AS expected
        FROM clean_infections JOIN rolling_quarters ON label = report_year || ' Q' || quarter_number
        WHERE facility_id IS NOT NULL AND measure_name IS NOT NULL""",
    "yearly": f"""
        SELECT medicare_id, measure_name, metric_code, rolling_year, {_POOLED_AGGREGATES},
               CASE WHEN sir IS NULL THEN 'Expected < 1' END AS sir_note
        FROM infection_rows GROUP BY medicare_id, measure_name, metric_code, rolling_year""",
}


def report_statement(body: str) -> str:
    """Build a full SQL statement whose body can also reference the prepared sheets, scaffold and yearly SIRs."""
    return build_statement(body, _VIEWS)


PERFORMANCE_MATRIX = report_statement(f"""
    SELECT lu_key, {FACILITY_COLUMNS_SQL}, benchmark_name, metric_code, recent, improvement, metric_abbrv
    FROM four_quarters JOIN (VALUES
        ('M', 'RAMI'), ('C', 'ECRI'), ('A', 'LOS'), ('$', 'Costs'), ('R', 'HW Read'), ('30D M', '30D Mort'),
        ('30D R', '30D Read'), ('H', 'HCAHPS'), ('OM', 'Op Marg'), ('O', 'Overall'), ('MSPB', 'MSPB')
    ) AS headline(metric_code, metric_abbrv) USING (metric_code)
""")

CURRENT_FOUR_QUARTERS = report_statement(f"""
    SELECT lu_key, {FACILITY_COLUMNS_SQL}, benchmark_name, metric_code, metric_description, qualified, observed_src,
           expected_src, recent_src, average_observed, average_expected
    FROM four_quarters WHERE metric_code IS DISTINCT FROM 'O'
""")

FACILITY_QUARTERS = report_statement("""
    SELECT facility_name, facility_abbreviation, year_quarter FROM clean_quarterly_metrics
    WHERE benchmark_name = 'Top Decile' AND metric_code IN ('L', 'A')
""")

BENCHMARK_BALANCE = report_statement(f"""
    SELECT *, max(row_count - allowance) OVER (PARTITION BY table_name, medicare_id) AS expected_rows,
           row_count - allowance = expected_rows AS passed
    FROM (SELECT table_name, medicare_id, benchmark_name, count(*) AS row_count,
                 {count_if("metric_code = 'MSPB' AND benchmark_name = 'Top Decile'")} AS allowance
          FROM both_sheets WHERE medicare_id IS NOT NULL AND benchmark_name IS NOT NULL GROUP BY ALL)
""")

METRIC_RECODE_AUDIT = report_statement(f"""
    SELECT table_name, metric_code AS code_before, metric_description AS title_before,
           {REPORT_CODE} AS code_after, {_REPORT_TITLE} AS title_after,
           count(*) AS row_count, count(medicare_id) AS rows_with_id,
           code_before IS DISTINCT FROM code_after OR title_before IS DISTINCT FROM title_after AS changed
    FROM both_sheets WHERE benchmark_name = 'Top Decile' GROUP BY table_name, metric_code, metric_description
""")

TREND_LOST_FACTS = report_statement(f"""
    SELECT medicare_id, metric_code, reason, count(*) AS lost_rows, count(DISTINCT year_quarter) AS periods
    FROM (SELECT f.*, CASE
              WHEN ({_IS_MAJOR_METRIC}) IS NOT TRUE AND parent IS NULL THEN 'not_trended'
              WHEN parent IS NOT NULL AND NOT EXISTS (
                  FROM facts p WHERE p.metric_code = parent AND {same("p", "f", *FACILITY_COLUMNS, "year_quarter")})
                  THEN 'no_parent'
              WHEN NOT EXISTS (FROM titles WHERE code = f.metric_code) AND metric_description IS NULL THEN NULL
              WHEN NOT EXISTS (
                  FROM titles WHERE code = f.metric_code AND description IS NOT DISTINCT FROM f.metric_description)
                  THEN 'title_mismatch' END AS reason
          FROM facts f LEFT JOIN cohorts ON cohort = metric_code)
    WHERE reason IS NOT NULL GROUP BY ALL
""")

ROLLING_FOUR_QUARTER_RATIO = report_statement("""
    WITH points AS (FROM quarter_points WHERE observed_src IS NOT NULL AND expected_src IS NOT NULL)
    SELECT medicare_id, metric_code, q.year_quarter, sum(observed_src) AS observed_sum,
           sum(expected_src) AS expected_sum, count(DISTINCT p.place)::INTEGER AS quarters_present,
           CASE WHEN expected_sum > 0 THEN observed_sum / expected_sum END AS oe_ratio
    FROM (SELECT DISTINCT medicare_id, metric_code, year_quarter, place FROM points) q
    JOIN points p USING (medicare_id, metric_code)
    WHERE p.place BETWEEN q.place - 3 AND q.place GROUP BY medicare_id, metric_code, q.year_quarter
""")

METRIC_TREND_SLOPES = report_statement("""
    SELECT * EXCLUDE (mean, slope), CASE WHEN abs(mean) < 1e-9 THEN 0 ELSE mean END AS mean_ratio,
           CASE WHEN first_quarter = last_quarter THEN NULL
                WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_per_quarter
    FROM (SELECT medicare_id, metric_code, count(*) AS points, min(year_quarter) AS first_quarter,
                 max(year_quarter) AS last_quarter, avg(oe_ratio_src) AS mean, regr_slope(oe_ratio_src, place) AS slope
          FROM quarter_points WHERE oe_ratio_src IS NOT NULL GROUP BY ALL)
""")

PEER_RANKINGS = report_statement(f"""
    SELECT *, rank() OVER (peer_group ORDER BY oe_ratio)::INTEGER AS ratio_rank,
           count(*) OVER peer_group AS peers, median(oe_ratio) OVER peer_group AS peer_median
    FROM (SELECT benchmark_class, metric_code, year_quarter, medicare_id, min(oe_ratio_src) AS oe_ratio
          FROM facts WHERE {_IS_MAJOR_METRIC} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW peer_group AS (PARTITION BY benchmark_class, metric_code, year_quarter)
""")

HAI_YEARLY_SIR = report_statement("FROM yearly")

HAI_COMPOSITE = report_statement(f"""
    SELECT medicare_id, 'I' AS metric_code, rolling_year, avg(sir) AS sir, count(sir) AS valid_measures,
           {count_if("sir IS NULL")} AS suppressed_measures
    FROM yearly GROUP BY medicare_id, rolling_year HAVING valid_measures > 0
""")

HAI_COMPLETENESS = report_statement("""
    SELECT facility_name, medicare_id, rolling_year, count(*) AS metric_rows, bool_or(composite) AS has_composite
    FROM (SELECT medicare_id, rolling_year, false AS composite FROM yearly
          UNION ALL SELECT DISTINCT medicare_id, rolling_year, true FROM yearly WHERE sir IS NOT NULL)
    JOIN clean_hospitals USING (medicare_id)
    WHERE facility_name IS NOT NULL GROUP BY ALL HAVING metric_rows < 7
""")

HAI_SYSTEM_ROLLUP = report_statement(f"""
    SELECT rolling_year, benchmark_class, metric_code, count(DISTINCT medicare_id) AS facilities, {_POOLED_AGGREGATES}
    FROM (SELECT *, coalesce(
              (SELECT min(benchmark_class) FROM clean_hospitals h WHERE h.medicare_id = i.medicare_id),
              'Unclassified') AS benchmark_class
          FROM infection_rows i)
    GROUP BY rolling_year, CUBE (benchmark_class, metric_code)
""")

HAI_SIR_INTERVALS = report_statement("""
    SELECT * EXCLUDE (sir_note, n, m),
           CASE WHEN n = 0 THEN 0
                ELSE greatest(n * pow(1 - 1 / (9 * n) - 1.96 / (3 * sqrt(n)), 3) / expected_c, 0) END AS sir_low,
           m * pow(1 - 1 / (9 * m) + 1.96 / (3 * sqrt(m)), 3) / expected_c AS sir_high,
           CASE WHEN sir_low > 1 THEN 'worse' WHEN sir_high < 1 THEN 'better' ELSE 'as_expected' END AS finding
    FROM (SELECT *, observed_c AS n, observed_c + 1 AS m FROM yearly WHERE sir >= 0)
""")

ROSTER_NAME_MISMATCHES = report_statement("""
    WITH listings AS (SELECT DISTINCT medicare_id AS id, facility_name AS name FROM clean_hospitals),
    results AS (
        SELECT medicare_id, facility_name, (SELECT min(name) FROM listings WHERE id = medicare_id) AS rostered_name,
               (SELECT list(id) FROM listings WHERE name = facility_name AND id IS NOT NULL) AS owners,
               EXISTS (FROM listings WHERE id = medicare_id) AS rostered,
               EXISTS (FROM listings WHERE name = facility_name) AS has_bundle, count(*) AS row_count
        FROM both_sheets WHERE benchmark_name = 'Top Decile' GROUP BY medicare_id, facility_name)
    SELECT medicare_id, facility_name, rostered_name,
           CASE WHEN len(owners) > 1 THEN 'shared_name' WHEN medicare_id IS NULL THEN if(has_bundle, NULL, 'no_id')
                WHEN owners IS NOT NULL THEN if(owners = [medicare_id], NULL, 'name_of_another')
                WHEN NOT rostered THEN 'not_rostered' WHEN rostered_name IS NULL THEN 'rostered_without_name'
                ELSE 'name_differs' END AS problem, row_count
    FROM results WHERE problem IS NOT NULL
""")

QUARTERS_AVAILABLE_AUDIT = report_statement(f"""
    SELECT *, quarters_stated IS NOT DISTINCT FROM quarters_found AS passed
    FROM (SELECT DISTINCT medicare_id, {parse_integer_sql("quarters_available")} AS quarters_stated,
                 (SELECT count(DISTINCT year_quarter) FROM facts f
                  WHERE f.medicare_id = h.medicare_id AND metric_code = 'A') AS quarters_found
          FROM clean_hospitals h WHERE medicare_id IS NOT NULL)
""")
