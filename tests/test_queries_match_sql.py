"""Compare each query with its DuckDB reference SQL, where available, on sample and dirty tables."""

from __future__ import annotations

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from wardline.operators import joins
from wardline.queries import discover_queries

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str | None:
    module = QUERIES[query_name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(importlib.import_module(module), query_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    futures = {}
    for tables, data_dir, hot_key_rows in (
        ("sample", sample_dir, joins.HOT_KEY_ROWS),
        ("odd", odd_dir, 3),
    ):
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
            patch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
            for name in (
                case["name"] for case in selected_cases if case["tables"] == tables
            ):
                futures[name, tables] = pool.submit(compare, name, data_dir)
    return futures


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_estimates_and_models_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "anomalous_deliveries",
        "anomalous_monthly_deliveries",
        "approx_column_cardinality",
        "approx_distinct_patients",
        "approx_frequent_diagnoses",
        "approx_stay_charge_quantiles",
        "expected_stay_model",
        "facility_peer_clusters",
        "mortality_risk_model",
        "provider_stay_effects",
        "review_sample",
    }


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(QUERIES)
