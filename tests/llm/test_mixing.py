import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.classifier import train_classifier
from wardline.llm.mixing import MixingTargets, fit_rates, mixing_rates, resample

DOMAINS = ["a", "b", "c"]


def fitted(spark, n_tokens, posteriors, targets):
    df = spark.createDataFrame(
        zip(range(len(n_tokens)), n_tokens.tolist(), posteriors.tolist()),
        ["id", "n_tokens", "p"],
    )
    df = (
        df.coalesce(2)
        .withColumn("posterior", F.map_from_arrays(F.lit(DOMAINS), "p"))
        .cache()
    )
    mix = fit_rates(df, DOMAINS, targets)
    return (
        np.array([rate for _, rate in sorted(df.select("id", mix.rate).collect())]),
        mix.totals,
    )


def bounded_least_squares(contributions, wanted, max_rate):
    """Fit sampling rates in ``[0, max_rate]`` by coordinate descent and return the token totals per domain."""
    available = contributions.sum(axis=0)
    rates = np.ones(len(contributions))
    totals = available.copy()
    for _ in range(300):
        for i, row in enumerate(contributions):
            rate = np.clip(
                rates[i]
                + (row / available) @ (wanted - totals) / ((row / available) @ row),
                0,
                max_rate,
            )
            totals += (rate - rates[i]) * row
            rates[i] = rate
    return totals


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(20, n, alphabet), alphabet)
        for alphabet in ("abc", "xyz")
        for n in range(60)
    ]
    return train_classifier(spark.createDataFrame(rows, ["text", "domain"]), "domain")


def test_expected_totals_match_targets_with_soft_membership(spark):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([1.2, 0.4, 0.3], 400)
    rates, _ = fitted(
        spark,
        n_tokens,
        posteriors,
        MixingTargets({"a": 0.3, "b": 0.3, "c": 0.4}, total_tokens=60_000),
    )
    assert (rates * n_tokens) @ posteriors == pytest.approx(
        [18_000, 18_000, 24_000], abs=120
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_redistributes_shortfall_from_low_resource_domain(spark):
    targets = MixingTargets(
        {"a": 0.1, "b": 0.9, "c": 0.0}, max_rate=2, total_tokens=350
    )
    rates, totals = fitted(spark, np.full(3, 100), np.eye(3), targets)
    assert rates == pytest.approx([1.5, 2, 0], abs=0.01)
    assert [total.target for total in totals] == pytest.approx([150, 200, 0])


def test_fit_matches_reference_solver_and_reports_gaps_for_infeasible_targets(spark):
    rng = np.random.default_rng(1)
    n_tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([3, 3, 3], 200)
    rates, totals = fitted(
        spark,
        n_tokens,
        posteriors,
        MixingTargets({"a": 0.8, "b": 0.2, "c": 0.0}, size=0.6),
    )
    _, _, target_tokens, achieved_tokens, gaps = map(np.array, zip(*totals))
    reference_tokens = bounded_least_squares(
        n_tokens[:, None] * posteriors, target_tokens, max_rate=4
    )
    assert (rates * n_tokens) @ posteriors == pytest.approx(achieved_tokens)
    assert achieved_tokens == pytest.approx(
        reference_tokens, abs=0.005 * target_tokens.sum()
    )
    assert (
        gaps == pytest.approx(target_tokens - achieved_tokens)
        and gaps[2] < -0.1 * target_tokens.sum()
    )


@pytest.mark.parametrize("junk", [100, 10, 1, 0])
def test_retained_good_tokens_are_independent_of_low_quality_volume(spark, junk):
    domain_ids = np.repeat([0, 1, 2], [700, 200, junk])
    n_tokens = np.full(len(domain_ids), 100)
    posteriors = np.eye(3)[domain_ids] * 0.97 + 0.01
    rates, totals = fitted(
        spark,
        n_tokens,
        posteriors,
        MixingTargets(ceilings={"c": 0.05}, size=0.8, max_rate=1),
    )
    assert (rates * n_tokens)[domain_ids < 2].sum() == pytest.approx(
        0.8 * 90_000, rel=0.01
    )
    assert totals[2].reached <= 0.051 * (rates * n_tokens).sum()
    assert junk == 100 or (
        totals[2].gap == 0 and rates[domain_ids == 2].min(initial=1) > 0.99
    )


def test_posterior_ties_resolve_to_first_domain(spark):
    _, totals = fitted(
        spark, np.array([100]), np.array([[0.0, 0.5, 0.5]]), MixingTargets()
    )
    assert [total.target for total in totals] == [0, 100, 0]


def test_domain_classifier_handles_null_and_conflicting_labels(spark):
    languages = ["kept", "disputed", "unjudged", None, "no id"]
    rows = zip(
        [1, 2, 3, 4, None], [random_text(20, seed) for seed in range(5)], languages
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(
        [(1, 1), (1, None), (2, 1), (2, 0), (3, None), (4, 1), (None, 1)]
    )
    assert queries.train_domain_classifier(
        docs, labels.toDF("doc_id", "quality")
    ).classes == ["kept", queries.LOW_QUALITY]


def test_mixing_and_resampling_handle_edge_case_rows(spark, model):
    rows = [(n, random_text(20, -n, "abc" if n % 10 else "xyz")) for n in range(1_000)]
    edge_case_rows = [
        (None, random_text(20, 1, "xyz")),
        rows[0],
        (-1, None),
        (-2, ""),
        (-3, "cab" * 200_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows), "rate")
    rates_df = mixing_rates(
        docs, model, MixingTargets({"abc": 0.5, "xyz": 0.5, "unknown": 0.5}, size=0.7)
    )
    assert rates_df.count() == len(rows + edge_case_rows)
    empty_text_row = (0, {"abc": 0.5, "xyz": 0.5})
    assert collect_sorted_rows(
        rates_df.filter("doc_id IN (-1, -2)"), "n_tokens", "posterior"
    ) == [empty_text_row, empty_text_row]
    resampled_df = resample(rates_df)
    assert (
        preserves_conflicting_columns(resampled_df)
        and "rate" not in resampled_df.columns
    )
    assert rates_df.filter("abs(copies - rate) >= 1").isEmpty()
    sampled_count, expected_count = rates_df.selectExpr(
        "sum(copies)", "sum(rate)"
    ).first()
    assert (
        resampled_df.count() == sampled_count == pytest.approx(expected_count, abs=50)
    )
    xyz_share = rates_df.selectExpr(
        "sum(rate * n_tokens * posterior.xyz) / sum(rate * n_tokens)"
    ).first()[0]
    assert xyz_share == pytest.approx(0.5, abs=0.01)


def test_handles_empty_input_and_training_data(spark, model):
    assert resample(mixing_rates(documents(spark, []), model)).collect() == []
    empty_model = train_classifier(documents(spark, []), "doc_id")
    assert collect_sorted_rows(
        resample(mixing_rates(documents(spark, [(1, "word")]), empty_model))
    ) == [(1, "word")]


def test_query_caps_low_quality_tokens_at_five_percent(spark, sample_dir):
    rates_df = queries.domain_mixing_rates(spark, sample_dir).select(
        "*", F.inline("posterior")
    )
    totals = dict(
        rates_df.groupBy("domain")
        .agg(F.expr("sum(rate * n_tokens * probability)"))
        .collect()
    )
    assert totals[queries.LOW_QUALITY] / sum(totals.values()) == pytest.approx(
        0.05, abs=0.002
    )
