"""Tests comparing sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparing import connect, rows
from wardline.jobs import modelling
from wardline.layout import FLAT_COLUMNS
from wardline.plans.analytics import estimates, queries
from wardline.plans.sql import FLAT_COLUMNS_SQL, date, build_statement
from wardline.sources.encounters import load_extracts


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(build_statement(sql)).fetchall()


def test_column_cardinalities(spark, data_dir):
    actual = {
        row.column_name: row
        for row in queries.approx_column_cardinality(spark, data_dir).collect()
    }
    assert len(actual) == len(FLAT_COLUMNS)
    for name, values in zip(
        FLAT_COLUMNS,
        zip(*fetch_exact_rows(data_dir, f"SELECT {FLAT_COLUMNS_SQL} FROM extracts")),
    ):
        non_null_values = [value for value in values if value is not None]
        assert actual[name].non_null_count == len(non_null_values)
        assert actual[name].approx_distinct == pytest.approx(
            len(set(non_null_values)), rel=0.08, abs=3
        )
        assert (actual[name].approx_distinct == 0) == (not non_null_values)


def test_patient_sketches_are_mergeable(spark, data_dir, tmp_path):
    extracts_df = load_extracts(spark, data_dir)
    for batch_filter in ("batch_no <= 2", "batch_no > 2"):
        release = modelling.add_patient_sketches(
            extracts_df.filter(batch_filter), str(tmp_path)
        )
    sketches_df = estimates.merge_patient_sketches(release.read("sketches"))
    actual = {
        (row.provnum, row.disch_year): row
        for row in estimates.estimate_distinct_patients(sketches_df).collect()
    }
    exact_rows = fetch_exact_rows(
        data_dir,
        f"""SELECT provnum, y, count(*), count(DISTINCT [provnum, mrn])
            FROM (SELECT provnum, mrn, year({date("disdate")}) AS y FROM extracts)
            WHERE provnum IS NOT NULL AND y IS NOT NULL AND mrn <> '000000000' GROUP BY CUBE (provnum, y)""",
    )
    assert len(actual) == len(exact_rows)
    for provider, year, row_count, patient_count in exact_rows:
        assert actual[provider, year].row_count == row_count
        assert actual[provider, year].approx_patients == pytest.approx(
            patient_count, rel=0.05
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact_rows = fetch_exact_rows(
        data_dir,
        """SELECT provnum, name, list(v ORDER BY v) FROM (
               SELECT provnum, unnest(['los', 'totalclm']) AS name, unnest([stay, charge]) AS v FROM current_encounters)
           WHERE v IS NOT NULL GROUP BY ALL""",
    )
    series = {(provider, name): values for provider, name, values in exact_rows}
    actual = rows(queries.approx_stay_charge_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(series)
    for provider, name, percentile, count, value in actual:
        values = series[provider, name]
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert count == len(values)
        assert (
            min(abs(rank - percentile / 100 * count) for rank in ranks)
            <= 0.01 * count + 1
        )


def test_frequent_diagnoses(spark, data_dir):
    counts = dict(
        fetch_exact_rows(
            data_dir,
            "SELECT dx, count(*) FROM clean_diagnoses WHERE dx IS NOT NULL GROUP BY dx",
        )
    )
    total = sum(counts.values())
    actual = rows(queries.approx_frequent_diagnoses(spark, data_dir))
    assert {dx for dx, _, _ in actual} >= {
        dx for dx, count in counts.items() if count >= 0.005 * total
    }
    for dx, estimate, total_rows in actual:
        assert total_rows == total and counts[dx] >= 0.004 * total
        assert estimate == pytest.approx(counts[dx], abs=math.ceil(0.001 * total))


def test_finds_frequent_diagnoses_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 251 = 0 THEN 'seldom' ELSE string(id) END"
    codes_df = spark.range(200_000).selectExpr(f"{code_expr} AS dx")
    assert rows(estimates.frequent_diagnoses(codes_df)) == [
        ("often", pytest.approx(1_000, abs=200), 200_000)
    ]


def test_review_sample_is_correctly_sized_uniform_and_deterministic(spark, data_dir):
    extracts_df = load_extracts(spark, data_dir)
    sample_df = queries.review_sample(spark, data_dir)
    assert rows(sample_df) == rows(
        estimates.review_sample(extracts_df.repartition(5, "sex"))
    )
    exact_rows = fetch_exact_rows(
        data_dir,
        """SELECT line_id, provnum, (row_number() OVER (own ORDER BY line_id) - 0.5) / count(*) OVER own
           FROM current_encounters WINDOW own AS (PARTITION BY provnum)""",
    )
    sizes = Counter(provider for _, provider, _ in exact_rows)
    relative_ranks = {line_id: rank for line_id, _, rank in exact_rows}
    sampled = sample_df.collect()
    assert Counter(row.provnum for row in sampled) == {
        provider: min(size, 20) for provider, size in sizes.items()
    }
    assert sum(row.sample_weight for row in sampled) == pytest.approx(len(exact_rows))
    assert sum(relative_ranks[row.line_id] for row in sampled) / len(
        sampled
    ) == pytest.approx(0.5, abs=1.2 / len(sampled) ** 0.5)
