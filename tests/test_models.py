"""Test fitted models against holdout data, brute-force reference fits and injected anomalies."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import connect, create_df, rows
from wardline.defaults import FIRST_SCORED_DAY
from wardline.errors import CheckFailed, InputError
from wardline.jobs import modelling, queries
from wardline.plans.models import anomalies, peers, risk, stay_effects
from wardline.plans.models.queries import anomalous_monthly_deliveries
from wardline.plans.reporting.queries import load_four_quarters
from wardline.plans.sql import build_statement
from wardline.sources.encounters import load_extracts


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_mortality_model_auc_and_calibration_on_holdout(spark, large_dir, tmp_path):
    release = modelling.train_mortality(
        load_extracts(spark, large_dir), str(tmp_path), FIRST_SCORED_DAY
    )
    scores = release.read("scores").toPandas()
    deaths = scores.died.sum()
    survivors = (1 - scores.died).sum()
    auc = (scores.risk.rank()[scores.died == 1].sum() - deaths * (deaths + 1) / 2) / (
        deaths * survivors
    )
    assert auc >= 0.78
    assert scores.risk.sum() == pytest.approx(deaths, rel=0.15)
    assert release.figures["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_los_model_beats_mean_baseline_on_holdout(spark, large_dir, tmp_path):
    release = modelling.train_stay(
        load_extracts(spark, large_dir), str(tmp_path), FIRST_SCORED_DAY
    )
    scores = release.read("scores").toPandas()
    mean_sql = build_statement(
        "SELECT avg(stay) FROM current_encounters WHERE stay > 0 AND year(discharged) < 2023"
    )
    baseline_mae = (
        (scores.los - connect(large_dir).sql(mean_sql).fetchall()[0][0]).abs().mean()
    )
    assert (scores.los - scores.expected_los).abs().mean() <= 0.85 * baseline_mae
    assert scores.expected_los.sum() == pytest.approx(scores.los.sum(), rel=0.05)
    assert release.figures["constant_prediction_error"] == pytest.approx(baseline_mae)


def test_mortality_model_scores_dirty_data_without_label_leakage(
    spark, odd_dir, tmp_path
):
    extracts_df = load_extracts(spark, odd_dir)
    is_holdout = F.col("disdate").endswith("2023") & F.isnotnull("status")
    relabelled_df = extracts_df.withColumn(
        "status", F.when(is_holdout, "20").otherwise(F.col("status"))
    )
    original_scores, relabelled_scores = (
        rows(
            modelling.train_mortality(df, str(tmp_path), FIRST_SCORED_DAY).read(
                "scores"
            )
        )
        for df in (extracts_df, relabelled_df)
    )
    assert original_scores and all(0 <= value <= 1 for *_, value in original_scores)
    assert [value for *_, value in relabelled_scores] == pytest.approx(
        [value for *_, value in original_scores]
    )


def test_expected_los_is_positive_on_dirty_data(spark, odd_dir):
    scores_df = queries.expected_stay_model(spark, odd_dir)
    holdout_sql = build_statement(
        "SELECT provnum, pcn, stay FROM current_encounters WHERE stay > 0 AND year(discharged) >= 2023"
    )
    assert rows(scores_df, "provnum", "pcn", "los") == sorted(
        connect(odd_dir).sql(holdout_sql).fetchall()
    )
    assert all(0 < value < math.inf for (value,) in rows(scores_df, "expected_los"))


def test_los_model_is_robust_to_mistyped_century_outlier(make_extracts):
    def make_encounter(index: int) -> dict:
        dates = {
            "admdate": "01011722" if index == 5 else "01012022",
            "disdate": f"010{1 + index % 9}2022",
        }
        patient = {
            "sex": "FM"[index % 2],
            "prdiag": "ABB"[index % 3],
            "dob": f"0101{1930 + index % 60}",
        }
        return {"provnum": "1", "pcn": str(index), **dates, **patient}

    cases_df = risk.length_of_stay_cases(
        make_extracts(*map(make_encounter, range(150)))
    ).checkpoint()
    expected_los = (
        risk.score_stay(risk.fit_stay(cases_df), cases_df.where("los < 10"))
        .toPandas()
        .expected_los
    )
    assert expected_los.between(1, 20).all()


def test_rare_procedure_affects_expected_los_despite_high_cardinality(make_extracts):
    def make_encounter(index: int) -> dict:
        procedure, day = (
            ("RARE", 31) if index < 3 else (f"P{index % 1_500}", 3 + index % 3)
        )
        dates = {"admdate": "01012022", "disdate": f"01{day:02}2022"}
        return {"provnum": "1", "pcn": str(index), "prproc": procedure, **dates}

    cases_df = risk.length_of_stay_cases(
        make_extracts(*map(make_encounter, range(3_000)))
    ).checkpoint()
    expected_los = dict(
        rows(risk.score_stay(risk.fit_stay(cases_df), cases_df), "pcn", "expected_los")
    )
    assert expected_los["0"] > 1.5 * expected_los["7"]


def test_fit_stay_rejects_empty_training_data(make_extracts):
    with pytest.raises(InputError):
        risk.fit_stay(risk.length_of_stay_cases(make_extracts()))


def brute_force_factors(cells: list[tuple]) -> dict[str, float]:
    """Run iterative proportional fitting on (provider, category, cases, days) cells, scaled per connected component."""
    providers, categories = (
        sorted({cell[index] for cell in cells}) for index in (0, 1)
    )
    cases, days = np.zeros((2, len(providers), len(categories)))
    for provider, category, *counts in cells:
        index = providers.index(provider), categories.index(category)
        cases[index], days[index] = counts
    factors = np.ones(len(providers))
    for _ in range(20_000):
        expected_days = cases @ (days.sum(0) / (factors @ cases))
        factors = days.sum(1) / expected_days
    connected = np.linalg.matrix_power(cases @ cases.T > 0, len(providers))
    return dict(
        zip(
            providers, factors * (connected @ expected_days) / (connected @ days.sum(1))
        )
    )


def test_stay_effects_match_brute_force_on_dirty_data(spark, odd_dir):
    cells_sql = build_statement(
        """SELECT provnum, left(prdiag, 3), count(*), sum(stay) FROM current_encounters
           WHERE stay > 0 AND prdiag IS NOT NULL GROUP BY ALL"""
    )
    fitted = queries.provider_stay_effects(spark, odd_dir).collect()
    expected = brute_force_factors(connect(odd_dir).sql(cells_sql).fetchall())
    assert {row.provnum: row.stay_factor for row in fitted} == pytest.approx(
        expected, rel=1e-8
    )
    assert all(
        row.stay_factor * row.expected_days == pytest.approx(row.observed_days)
        for row in fitted
    )


def test_stay_effects_converge_on_sparse_chain_and_disconnected_providers(spark):
    rng = random.Random(0)
    chain = [
        (f"p{n}", f"c{n + step}", rng.randint(1, 5), rng.randint(5, 40))
        for n in range(6)
        for step in (0, 1)
    ]
    cells = [*chain, ("alone", "x", 2, 9), ("q1", "y", 1, 2), ("q2", "y", 1, 6)]
    df = create_df(
        spark,
        **dict(zip(("provnum", "category", "cases", "days"), map(list, zip(*cells)))),
    )
    effects = stay_effects.fit_stay_effects(df)
    factors = dict(rows(effects.providers, "provnum", "stay_factor"))
    assert factors == pytest.approx(brute_force_factors(cells), rel=1e-7)
    assert effects.iterations < 40
    with pytest.raises(CheckFailed):
        stay_effects.fit_stay_effects(df, max_iterations=1)


def test_peer_clusters_are_compact_and_assign_facilities_to_nearest_centroid(
    spark, large_dir
):
    profiles = dict(
        rows(
            peers.facility_profiles(load_four_quarters(spark, large_dir)),
            "medicare_id",
            "profile",
        )
    )
    assignments = queries.facility_peer_clusters(spark, large_dir).toPandas()
    points = np.array([profiles[facility] for facility in assignments.medicare_id])
    centroids = np.array(
        [points[assignments.cluster_id == cluster].mean(0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(assignments.distance) == pytest.approx(distances.min(1))
    assert (assignments.distance**2).sum() <= 0.6 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_clustering_handles_fewer_profiles_than_clusters(spark, make_tables):
    results = [
        ("a", "L", "0.5"),
        ("a", "A", "1.5"),
        ("b", "M", "1"),
        ("b", "C", "1"),
        ("c", "M", "2"),
        ("d", "M", "?"),
    ]
    metric_rows = [
        {
            "benchmark_name": "Top Decile",
            "medicare_id": facility,
            "metric_code": code,
            "recent_src": ratio,
        }
        for facility, code, ratio in results
    ]
    a, b, c = rows(
        queries.facility_peer_clusters(spark, make_tables(facility_metrics=metric_rows))
    )
    assert [
        (facility, metric_count, distance)
        for facility, metric_count, _, distance in (a, b, c)
    ] == [
        ("a", 1, 0),
        ("b", 2, 0),
        ("c", 1, 0),
    ]
    assert a[2] == b[2] != c[2]


def test_flags_injected_anomalies_with_few_false_positives(spark, large_dir):
    def is_delivery(batch_no: int):
        return F.col("provnum").eqNullSafe("000417") & (F.col("batch_no") == batch_no)

    extracts_df = load_extracts(spark, large_dir)
    corrupted_df = extracts_df.where(~is_delivery(3)).withColumns(
        {
            "dob": F.when(~is_delivery(4), F.col("dob")),
            "sex": F.when(is_delivery(5), "U").otherwise(F.col("sex")),
        }
    )
    scores = (
        anomalies.score_deliveries(corrupted_df)
        .toPandas()
        .set_index(["provnum", "batch_no"])
    )
    injected = scores.loc["000417"]
    assert injected.reasons.dropna().to_dict() == {3: "volume", 4: "fill", 5: "mix"}
    assert (injected.row_count[3], injected.fill_trait[4], injected.mix_trait[5]) == (
        0,
        "dob missing",
        "sex U",
    )
    assert scores.anomalous.mean() < 0.02


def test_flags_batch_wide_volume_drop_but_not_historical_load(spark, large_dir):
    downsampled_df = load_extracts(spark, large_dir).where(
        "batch_no != 5 OR line_id % 10 = 0"
    )
    scores = anomalies.score_deliveries(downsampled_df).toPandas()
    large_deliveries = scores[(scores.batch_no == 5) & (scores.expected_rows >= 40)]
    assert len(large_deliveries) > 3 and (large_deliveries.volume_score < -4).all()
    history_scores = (
        scores[scores.batch_no == 1].set_index("provnum").volume_score.abs()
    )
    assert history_scores["000417"] < 2 and (history_scores > 4).mean() < 0.02


def test_flags_low_volume_delivery_with_single_provider(make_extracts):
    months_by_batch = {1: range(1, 7), 2: [7], 3: [8], 4: [9], 5: [10]}
    records = [
        {"provnum": "1", "batch_no": batch_no, "disdate": f"{month:02d}152022"}
        for batch_no in months_by_batch
        for month in months_by_batch[batch_no]
        for _ in range(45 if batch_no == 4 else 400)
    ]
    scores_df = anomalies.score_deliveries(make_extracts(*records))
    assert rows(
        scores_df.where("anomalous"), "batch_no", "row_count", "expected_rows"
    ) == [(4, 45, 400)]


def test_flags_missing_slot_values_and_diagnosis_category_shift(make_extracts):
    slots = {
        "prdiagpoa": "Y",
        "secdx1": "E119",
        "secdx40poa": "N",
        "prproc": "0SR9",
        "secprc30": "5A19",
    }
    slots |= {"secdat1": "01142022", "revcod1": "0120", "charge50": "10"}
    base = {"provnum": "1", "disdate": "01152022", "prdiag": "I509", **slots}
    faults = [*({name: None} for name in slots), {"secdx1": "N/A"}]
    changes = [*faults, {"prdiag": "I214"}, {}, {}]
    records = [
        {**base, **change, "batch_no": batch_no}
        for batch_no, change in enumerate(changes)
        for _ in range(40)
    ]
    *missing, shifted, clean1, clean2 = (
        anomalies.score_deliveries(make_extracts(*records))
        .orderBy("batch_no")
        .collect()
    )
    assert [(row.reasons, row.fill_trait) for row in missing] == [
        ("fill", f"{name} missing") for (name,) in faults
    ]
    assert all(row.fill_score > 4 for row in missing)
    assert shifted.reasons == "mix" and shifted.mix_trait in (
        "prdiag category I21",
        "prdiag category I50",
    )
    assert not (clean1.anomalous or clean2.anomalous)


def test_scores_every_delivery_on_dirty_data(spark, odd_dir):
    df = load_extracts(spark, odd_dir)
    scores_df = anomalies.score_deliveries(df).where(
        "row_count > 0 AND NOT isnan(volume_score + 0)"
    )
    assert rows(scores_df, "provnum", "batch_no", "row_count") == rows(
        df.groupBy("provnum", "batch_no").count()
    )


def test_flags_monthly_batch_with_low_volume_across_providers(spark, large_dir):
    scores = (
        anomalous_monthly_deliveries(spark, large_dir)
        .where("expected_rows > 50")
        .toPandas()
    )
    assert (scores.volume_score < -4).groupby(scores.batch_no).mean().max() > 0.5
    assert 0.05 < scores.anomalous.mean() < 0.3
