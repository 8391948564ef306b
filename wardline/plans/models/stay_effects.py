"""Estimate each provider's effect on length of stay, adjusted for its diagnosis mix.

Length of stay is modelled as a provider factor times a category factor, estimated by iterative
proportional fitting. The factors remain in Spark throughout. Each iteration collects only a few
inner products to the driver, which determine how to weight earlier iterates (Anderson acceleration;
Walker and Ni, 2011). This reduces hundreds of iterations on sparse data to a few dozen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.errors import CheckFailed
from wardline.functions.measures import array_sum
from wardline.functions.stays import diagnosis_category, length_of_stay
from wardline.functions.values import parse_date
from wardline.operators.columns import union_by_name
from wardline.operators.components import connected_components
from wardline.operators.joins import lookup_join
from wardline.plans.encounters import current_encounters
from wardline.workspace import checkpoint

HISTORY_SIZE = 30
MAX_EXTRAPOLATION = 1.0
RIDGE = 1e-8


@dataclass(frozen=True)
class StayEffects:
    """Fitted provider effects, the iteration count, and the largest relative residual across categories."""

    providers: DataFrame
    iterations: int
    error: float


def aggregate_stays(extracts: DataFrame) -> DataFrame:
    """Aggregate ``cases`` and ``days`` by provider and principal diagnosis category."""
    los = length_of_stay(parse_date("admdate"), parse_date("disdate")).alias("los")
    encounters = current_encounters(
        extracts, los, diagnosis_category("prdiag").alias("category")
    )
    valid_encounters = encounters.filter("los > 0 AND category IS NOT NULL")
    return valid_encounters.groupBy("provnum", "category").agg(
        F.count("*").alias("cases"), F.sum("los").alias("days")
    )


def _with_expected_days(stay_totals: DataFrame, categories: DataFrame) -> DataFrame:
    joined = lookup_join(stay_totals, categories.select("category", "log_factor"))
    return joined.withColumn("expected", F.expr("cases * exp(log_factor)"))


def _refit(
    stay_totals: DataFrame, categories: DataFrame, history_length: int
) -> DataFrame:
    """Fit the provider factors given the category factors, then compute each category's residual.

    Prepend the residual, log(observed / fitted days), to ``misfits`` and the corrected log factor to ``steps``.
    """
    provider_window = Window.partitionBy("provnum")
    fitted_days = (
        F.col("expected")
        * F.sum("days").over(provider_window)
        / F.sum("expected").over(provider_window)
    )
    fitted_totals = _with_expected_days(stay_totals, categories).select(
        "category", "days", fitted_days.alias("fitted")
    )
    residual = F.log(F.sum("days") / F.sum("fitted"))
    history_updates = {"misfits": residual, "steps": F.max("log_factor") + residual}
    return (
        union_by_name([fitted_totals, categories.drop("days")])
        .groupBy("category")
        .agg(
            F.sum("days").alias("days"),
            *[
                F.array_prepend(F.slice(F.max(name), 1, history_length), value).alias(
                    name
                )
                for name, value in history_updates.items()
            ],
        )
    )


def _update_gram_matrix(
    gram_matrix: np.ndarray, inner_products: list[float]
) -> np.ndarray:
    """Update the Gram matrix of the residual history, newest first. After an overshoot, keep only the newest."""
    gram_matrix = np.pad(gram_matrix, (1, 0))
    gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
    history_length = (
        1 if gram_matrix[0, 0] > 100 * np.diag(gram_matrix).min() else HISTORY_SIZE
    )
    return gram_matrix[:history_length, :history_length]


def _apply_anderson_mixing(categories: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Combine stored iterates to minimize the combined residual, clipping the shift from the latest iterate."""
    norms = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(norms, norms) + RIDGE * np.eye(len(norms))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    latest = F.col("steps")[0]
    max_shift = F.lit(MAX_EXTRAPOLATION)
    shift = array_sum(
        F.zip_with(
            "steps",
            F.lit(weights / weights.sum()),
            lambda step, weight: weight * (step - latest),
        )
    )
    return categories.withColumn(
        "log_factor", latest + F.greatest(F.least(shift, max_shift), -max_shift)
    )


def _normalize_provider_factors(
    stay_totals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Scale provider factors so that expected and observed days match within each connected component."""
    providers = (
        _with_expected_days(stay_totals, categories)
        .groupBy("provnum")
        .agg(
            F.sum("cases").alias("encounters"),
            F.sum("days").alias("observed_days"),
            F.sum("expected").alias("expected"),
            F.min("category").alias("node"),
        )
    )
    edges = stay_totals.withColumn(
        "first_category", F.min("category").over(Window.partitionBy("provnum"))
    )
    providers = lookup_join(
        providers, connected_components(edges, "category", "first_category")
    )
    providers = providers.withColumn("component", F.coalesce("component", "node"))
    scales = providers.groupBy("component").agg(
        (F.sum("observed_days") / F.sum("expected")).alias("scale")
    )
    return lookup_join(providers, scales).selectExpr(
        "provnum",
        "encounters",
        "observed_days",
        "expected * scale AS expected_days",
        "observed_days / (expected * scale) AS stay_factor",
    )


def fit_stay_effects(
    stay_totals: DataFrame, tolerance: float = 1e-10, max_iterations: int = 300
) -> StayEffects:
    """Fit the output of ``aggregate_stays`` until fitted days match observed days for every provider and category."""
    stay_totals = checkpoint(stay_totals)
    empty_history = F.array().cast("array<double>")
    categories = stay_totals.groupBy("category").agg(
        F.log(F.sum("days") / F.sum("cases")).alias("log_factor"),
        empty_history.alias("misfits"),
        empty_history.alias("steps"),
    )
    gram_matrix = np.empty((0, 0))
    for iteration in range(1, max_iterations + 1):
        history_length = len(gram_matrix)
        categories = checkpoint(_refit(stay_totals, categories, history_length))
        error, *inner_products = categories.selectExpr(
            "coalesce(max(abs(misfits[0])), 0D)",
            *[
                f"sum(days * misfits[0] * misfits[{lag}])"
                for lag in range(history_length + 1)
            ],
        ).first()
        if error <= tolerance:
            fitted = categories.withColumn("log_factor", F.col("steps")[0])
            return StayEffects(
                _normalize_provider_factors(stay_totals, fitted), iteration, error
            )
        gram_matrix = _update_gram_matrix(gram_matrix, inner_products)
        categories = _apply_anderson_mixing(categories, gram_matrix)
    raise CheckFailed(
        f"the stay factors did not converge in {max_iterations} iterations"
    )
