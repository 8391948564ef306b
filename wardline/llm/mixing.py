"""Resample a corpus to target token shares per domain, given probabilistic domain labels.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes ``r * t * p[domain]``
expected tokens to each domain. Rates are fitted by accelerated projected gradient descent to minimise
the squared residuals between those totals and the targets, each divided by the domain's supply (its
expected tokens in the input). With rates measured per token, the objective's curvature is at most 1, so
a unit step size is safe. Each step updates a rate by the dot product of the posterior and a per-domain
vector. These vectors determine all rates, so a step needs one aggregation over the posteriors and no
per-document state. A domain that starts below its ceiling is penalised only for exceeding it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import to_matrix
from wardline.llm.classifier import TextClassifier
from wardline.llm.rows import identity_columns, text, unique_column_name
from wardline.llm.scratch import keep

MIX_COLUMNS = ("n_tokens", "posterior", "rate", "copies", "domain_totals")

_DOMAIN_TOTALS = "array<struct<domain: string, supply: double, target: double, reached: double, gap: double>>"


def _allocate_with_caps(
    total: float, shares: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``shares``, redistributing any overflow while spare capacity remains."""
    allocations = np.zeros(len(shares))
    has_capacity = shares > 0
    while has_capacity.any():
        allocations[has_capacity] = (
            (total - allocations[~has_capacity].sum())
            * shares[has_capacity]
            / shares[has_capacity].sum()
        )
        over_capacity = has_capacity & (allocations > capacities)
        if not over_capacity.any():
            break
        allocations[over_capacity], has_capacity[over_capacity] = (
            capacities[over_capacity],
            False,
        )
    return allocations


@dataclass(frozen=True)
class MixingTargets:
    """The token budget of the mix and its allocation across domains.

    Domains listed in ``ceilings`` are capped: they are downsampled to that share of the mix, but never
    upsampled to reach it. The uncapped domains share a budget of ``size`` times their input tokens, or the
    part of ``total_tokens`` left after the ceilings. Those listed in ``weights`` get that share of the
    budget, and the others split the remainder in proportion to their supply raised to the power ``flattening``.

    An uncapped domain gets at most ``max_rate`` times its expected tokens in its primary documents, plus the
    contribution from other documents; any shortfall is redistributed to the other domains. Its primary
    documents are those for which it is the most likely domain, with ties going to the first name. Weights are
    ignored for domains that have no primary documents or are unknown to the classifier.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    ceilings: Mapping[str, float] = field(default_factory=dict)
    flattening: float = 0.5
    max_rate: float = 4.0
    size: float = 1.0
    total_tokens: float | None = None
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if (
            min([*self.weights.values(), *self.ceilings.values()], default=0) < 0
            or sum(self.ceilings.values()) >= 1
        ):
            raise ValueError(
                "weights and ceilings must not be negative, and the ceilings must add up to less than 1"
            )
        if min(self.max_rate, self.size, self.tolerance) <= 0:
            raise ValueError(
                "the highest rate, the size and the tolerance must be positive"
            )

    def tolerated(self, domains: Sequence[str]) -> np.ndarray:
        return np.array([domain in self.ceilings for domain in domains], dtype=bool)

    def tokens(
        self, domains: Sequence[str], supply: np.ndarray, primary_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the token target for each uncapped domain and the token ceiling for each capped domain."""
        is_capped = self.tolerated(domains)
        ceilings = np.array([self.ceilings.get(domain, 0.0) for domain in domains])
        is_eligible = ~is_capped & (primary_tokens > 0)
        shares = (
            np.array([self.weights.get(domain, 0.0) for domain in domains])
            * is_eligible
        )
        default_weights = (
            np.array([domain not in self.weights for domain in domains])
            * is_eligible
            * supply**self.flattening
        )
        if default_weights.any():
            shares = (
                shares
                + max(1 - shares.sum(), 0) * default_weights / default_weights.sum()
            )
        if self.total_tokens is None:
            budget = self.size * supply[~is_capped].sum()
        else:
            budget = self.total_tokens * (1 - ceilings.sum())
        base_rate = min(budget / (supply[~is_capped].sum() or 1), self.max_rate)
        allocations = _allocate_with_caps(
            budget,
            shares,
            self.max_rate * primary_tokens + base_rate * (supply - primary_tokens),
        )
        return allocations + ceilings * allocations.sum() / (1 - ceilings.sum())


class DomainTotal(NamedTuple):
    """Expected token counts for a domain. ``gap`` is ``target - reached``, or 0 for a domain below its ceiling."""

    domain: str
    supply: float
    target: float
    reached: float
    gap: float


class MixingResult(NamedTuple):
    """The per-row sampling ``rate`` and the resulting per-domain ``totals``."""

    rate: Column
    totals: list[DomainTotal]


def word_count() -> Column:
    return F.regexp_count(text(), F.lit(r"\S+"))


def _rate(steps: Sequence[np.ndarray], max_rate: float) -> Column:
    """Compute each document's sampling rate by replaying the gradient steps from ``min(1, max_rate)``."""
    steps, initial_rate = list(steps), min(1.0, max_rate)

    @F.arrow_udf("double")
    def replay_steps(posteriors: pa.Array) -> pa.Array:
        probs = to_matrix(posteriors)
        rates = prev_rates = np.full(len(probs), initial_rate)
        for iteration, step in enumerate(steps):
            rates, prev_rates = (
                np.clip(
                    _nesterov_lookahead(rates, prev_rates, iteration) + probs @ step,
                    0,
                    max_rate,
                ),
                rates,
            )
        return pa.array(rates)

    return replay_steps(F.map_values("posterior")) if steps else F.lit(initial_rate)


def _nesterov_lookahead(
    current: np.ndarray, previous: np.ndarray, iteration: int
) -> np.ndarray:
    """Compute the Nesterov look-ahead point. It is linear, so it applies to both the rates and their totals."""
    return current + iteration / (iteration + 3) * (current - previous)


def _domain_totals(docs: DataFrame, domains: Sequence[str], rate: Column) -> np.ndarray:
    weighted = docs.select(
        (rate * F.col("n_tokens")).alias("tokens"),
        F.map_values("posterior").alias("odds"),
    )
    totals = weighted.agg(
        *(F.sum(F.col("tokens") * F.col("odds")[i]) for i in range(len(domains)))
    )
    return np.array([total or 0.0 for total in totals.first()])


def _primary_domain_tokens(docs: DataFrame, domains: Sequence[str]) -> np.ndarray:
    """Sum each domain's expected tokens over the documents for which it is the most likely domain."""
    probs = F.map_values("posterior")
    by_primary_domain = docs.groupBy(F.array_position(probs, F.array_max(probs)) - 1)
    primary_tokens = dict(
        by_primary_domain.agg(F.sum(F.col("n_tokens") * F.array_max(probs))).collect()
    )
    return np.array([primary_tokens.get(i, 0.0) for i in range(len(domains))])


def fit_rates(
    docs: DataFrame, domains: Sequence[str], targets: MixingTargets
) -> MixingResult:
    """Fit sampling rates to rows with ``n_tokens`` and a ``posterior`` map keyed by ``domains``, in the same order.

    Gradient descent stops when every total is within the tolerance (a fraction of all target tokens) of
    its target, or when the totals converge. Infeasible targets are therefore approximated as closely as
    possible, and the result reports the remaining gaps.
    """
    steps: list[np.ndarray] = []
    if not domains:
        return MixingResult(_rate(steps, targets.max_rate), [])
    supply = _domain_totals(docs, domains, F.lit(1.0))
    target_tokens = targets.tokens(
        domains, supply, _primary_domain_tokens(docs, domains)
    )
    abs_tolerance = targets.tolerance * (target_tokens.sum() or supply.sum())
    totals = prev_totals = supply * min(1.0, targets.max_rate)
    allow_shortfall = targets.tolerated(domains) & (totals <= target_tokens)

    def compute_residuals(
        actual: np.ndarray, one_sided: np.ndarray = allow_shortfall
    ) -> np.ndarray:
        return np.where(
            one_sided, np.minimum(target_tokens - actual, 0), target_tokens - actual
        )

    while np.abs(compute_residuals(totals)).max() > abs_tolerance:
        lookahead_residuals = compute_residuals(
            _nesterov_lookahead(totals, prev_totals, len(steps))
        )
        steps.append(
            np.divide(
                lookahead_residuals,
                supply,
                out=np.zeros_like(lookahead_residuals),
                where=supply > 0,
            )
        )
        totals, prev_totals, prev_prev_totals = (
            _domain_totals(docs, domains, _rate(steps, targets.max_rate)),
            totals,
            prev_totals,
        )
        if (
            np.abs([totals - prev_totals, prev_totals - prev_prev_totals]).max()
            <= abs_tolerance / 10
        ):
            break
    stats = np.column_stack(
        [
            supply,
            target_tokens,
            totals,
            compute_residuals(totals, targets.tolerated(domains)),
        ]
    ).tolist()
    return MixingResult(
        _rate(steps, targets.max_rate),
        [DomainTotal(domain, *row) for domain, row in zip(domains, stats)],
    )


def mixing_rates(
    docs: DataFrame,
    model: TextClassifier,
    targets: MixingTargets = MixingTargets(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, the per-domain ``posterior``, the fitted ``rate`` and ``copies``, its stochastic rounding.

    ``domain_totals`` is identical in every row and lists a ``DomainTotal`` for each domain. ``tokens`` is
    the expression for a row's token count and defaults to its word count. Rounding uses a hash of the id,
    the text and ``seed``, so it is deterministic across task retries and duplicate rows.

    Every input row is returned and counted regardless of its id, and empty input gives empty output. Texts are
    classified without truncation, and rows with the same posterior get the same rate. A null or empty text has
    no tokens and a uniform posterior. If the model has no domains, the rates keep their initial value.
    """
    posterior = F.map_from_arrays(
        F.lit(model.classes).cast("array<string>"), model.posteriors(text())
    )
    tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    # Materialising the rows with their posteriors is cheaper than joining the rates back, and the fit reads only two columns.
    scored_docs = keep(
        docs.withColumns({"n_tokens": tokens, "posterior": posterior}),
        "domain-posteriors",
    )
    mix = fit_rates(scored_docs, model.classes, targets)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity_columns()), 24) / 2**40
    )
    totals = F.from_json(
        F.lit(json.dumps([total._asdict() for total in mix.totals])), _DOMAIN_TOTALS
    )
    docs_with_rates = scored_docs.withColumn("rate", mix.rate)
    return docs_with_rates.withColumns(
        {
            "copies": F.floor(F.col("rate") + uniform_draw).cast("int"),
            "domain_totals": totals,
        }
    )


def resample(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the columns added by ``mixing_rates``."""
    copy_col = unique_column_name(docs_with_rates, "copy")
    return docs_with_rates.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col, *MIX_COLUMNS)
