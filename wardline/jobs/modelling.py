"""Jobs that fit, store and apply the models and patient sketches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.plans.analytics import estimates
from wardline.plans.models import peers, risk, stay_effects
from wardline.sources.releases import Draft, Release, open_release
from wardline.workspace import checkpoint


def load_model(release: Release) -> PipelineModel:
    """Load the model saved by a training job."""
    return PipelineModel.load(release.path("model"))


def _train_and_score(
    draft: Draft,
    cases: DataFrame,
    cutoff_date: date,
    fit: Callable[[DataFrame], PipelineModel],
    score: Callable[[PipelineModel, DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Train on cases before ``cutoff_date`` and score the rest with the saved model; return scores and training set."""
    cases = checkpoint(cases)
    is_training = F.col("disdate") < cutoff_date
    fit(cases.filter(is_training)).save(draft.new_path("model"))
    return draft.store(
        "scores", score(load_model(draft), cases.filter(~is_training))
    ), cases.filter(is_training)


def train_mortality(extracts: DataFrame, output: str, cutoff_date: date) -> Release:
    """Publish a mortality ``model`` trained on discharges before ``cutoff_date``, and ``scores`` for the rest."""
    draft = open_release(extracts.sparkSession, output).draft()
    cases = risk.mortality_cases(extracts)
    scores, _ = _train_and_score(
        draft, cases, cutoff_date, risk.fit_mortality, risk.score_mortality
    )
    draft.report(**risk.evaluate_mortality_model(scores))
    return draft.publish()


def train_stay(extracts: DataFrame, output: str, cutoff_date: date) -> Release:
    """Publish a length-of-stay ``model`` trained on discharges before ``cutoff_date``, and ``scores`` for the rest."""
    draft = open_release(extracts.sparkSession, output).draft()
    scores, training_cases = _train_and_score(
        draft,
        risk.length_of_stay_cases(extracts),
        cutoff_date,
        risk.fit_stay,
        risk.score_stay,
    )
    draft.report(**risk.evaluate_length_of_stay_model(scores, training_cases))
    return draft.publish()


def stay_effects_step(draft: Draft, extracts: DataFrame) -> DataFrame:
    """Estimate each provider's length-of-stay factor, reporting the iteration count and remaining error."""
    effects = stay_effects.fit_stay_effects(stay_effects.aggregate_stays(extracts))
    draft.report(iterations=effects.iterations, remaining_error=effects.error)
    return effects.providers


def peer_clusters_step(draft: Draft, prepared_metrics: DataFrame) -> DataFrame:
    """Assign each facility to a peer cluster, storing cluster sizes and mean profiles as ``clusters``."""
    assignments = peers.assign_clusters(peers.facility_profiles(prepared_metrics))
    draft.report(profile_metrics=peers.PROFILE_METRICS)
    return peers.cluster_distances(
        assignments, draft.store("clusters", peers.cluster_profiles(assignments))
    )


def add_patient_sketches(extracts: DataFrame, store_path: str) -> Release:
    """Incrementally update the stored patient ``sketches`` without rereading earlier extracts."""
    draft = open_release(extracts.sparkSession, store_path).draft()
    draft.append(
        "sketches",
        estimates.patient_sketches(extracts),
        compact=estimates.merge_patient_sketches,
    )
    return draft.publish()
