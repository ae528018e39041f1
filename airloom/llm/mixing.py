"""Corpus resampling to target mixture weights under soft domain membership.

A document with t tokens, sampled at rate r, contributes an expected r * t * p tokens to a domain
where its posterior is p. Sampling rates are fitted by least squares between these totals and the
targets, using accelerated projected gradient descent (Beck and Teboulle, 2009). Each step runs one
aggregation over the rates table and collects only per-domain totals to the driver. The
implementation uses only the DataFrame API.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    zeroifnull,
)

from airloom.llm.domains import DomainClassifier, predict_domain_posteriors
from airloom.llm.expressions import deterministic_uniform
from airloom.llm.tables import DOCUMENT_KEY, join_document_results
from airloom.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# The default budget is this fraction of the maximum that the most constrained domain allows.
_HEADROOM = 0.95

# For infeasible targets, stop once the loss is provably within this fraction of the optimum.
_LOSS_SLACK = 0.001

_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with available, target and expected token counts per domain.

    ``plan`` has one row per ``DOCUMENT_KEY``: the columns of :func:`predict_domain_posteriors`, the
    fitted ``rate``, and ``copies``, which is the rate after seeded stochastic rounding.
    """

    plan: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat each document used in the fit ``copies`` times, preserving all columns."""
        copy_overrides = self.plan.filter("copies != 1").select(*DOCUMENT_KEY, "copies")
        repeats = array_repeat(lit(0), coalesce("copies", lit(1)))
        joined = join_document_results(documents, copy_overrides)
        return joined.select("row", explode(repeats)).select("row.*")


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    *,
    exponent: float = 0.7,
    budget: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 500,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that split ``budget`` tokens (words) by ``weights``.

    Weights need not sum to 1, and omitted domains get 0. By default, each weight is the domain's
    token count raised to ``exponent``, which upweights small domains, and the budget is just below
    the maximum that ``max_rate`` allows. Infeasible targets are approximated as closely as
    possible. ``tolerance`` is relative to the budget. Raises ``RuntimeError`` if the fit does not
    converge within ``max_steps``.

    A null or empty text has no tokens and is sampled using the domain priors. Duplicate rows (same
    id and text) are all counted and share one rate and random draw. Null ids get no special
    treatment, empty input produces an empty plan, and other columns are ignored.
    """
    domains = classifier.domains
    if weights is not None and (
        weights.keys() - set(domains) or min(weights.values()) < 0
    ):
        raise ValueError(
            f"weights must not be negative, and must be for some of {domains}"
        )
    token_count = col("rows") * col("n_tokens")
    domain_tokens = [token_count * col("posteriors")[i] for i in range(len(domains))]
    memberships, metrics = materialize_with_metrics(
        predict_domain_posteriors(documents, classifier),
        **{f"supply_{i}": F.sum(tokens) for i, tokens in enumerate(domain_tokens)},
    )
    available = [metrics[f"supply_{i}"] or 0.0 for i in range(len(domains))]

    raw_weights = [
        tokens ** exponent if weights is None else weights.get(domain, 0.0)
        for domain, tokens in zip(domains, available)
    ]
    fractions = [weight / (sum(raw_weights) or 1) for weight in raw_weights]
    if budget is None:
        limits = (
            tokens / fraction
            for tokens, fraction in zip(available, fractions)
            if fraction
        )
        budget = _HEADROOM * max_rate * min(limits, default=0.0)
    targets = [budget * fraction for fraction in fractions]

    # Zero the targets of empty domains: no rate can reduce their error, which would mask the rest.
    effective_targets = [
        target if tokens >= 1 else 0.0 for target, tokens in zip(targets, available)
    ]
    rates, expected = _fit_rates(
        memberships, available, effective_targets, max_rate, tolerance, max_steps
    )
    copies = floor(col("rate") + deterministic_uniform(lit(seed), *DOCUMENT_KEY)).cast(
        "int"
    )
    plan = rates.select(*memberships.columns, "rate", copies.alias("copies"))
    return Mixture(
        plan, *(dict(zip(domains, totals)) for totals in (available, targets, expected))
    )


def _fit_rates(
    memberships: DataFrame,
    available: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Minimize sum((expected - target)^2 / available) over domains, starting from a uniform rate.

    With this weighting and a token-weighted norm on the rates, the gradient has Lipschitz constant
    1, so a unit step size is safe. Each step's residuals also give a lower bound on the optimal
    loss (the Lagrange dual), which is used to detect infeasible targets.
    """
    corpus_tokens = sum(available)
    budget = sum(targets)
    initial_rate = lit(
        float(min(budget / corpus_tokens if corpus_tokens else 1, max_rate))
    )
    state = memberships.withColumns({"rate": initial_rate, "earlier": initial_rate})
    posteriors = [col("posteriors")[i] for i in range(len(targets))]

    def sum_over_tokens(per_token: Column) -> Column:
        return zeroifnull(F.sum(col("rows") * col("n_tokens") * per_token))

    def loss(totals: list[float]) -> float:
        return sum(
            (e - t) ** 2 / (a or 1) for e, t, a in zip(totals, targets, available)
        )

    previous, momentum_steps, residuals, gradient = None, 0, [], lit(0.0)
    for step in range(max_steps):
        negative_gradient_sum, *expected = state.agg(
            sum_over_tokens(least(gradient, lit(0.0))),
            *(sum_over_tokens(col("rate") * p) for p in posteriors),
        ).first()
        dual_bound = 2 * max_rate * negative_gradient_sum
        dual_bound -= sum(
            r * (r * (a or 1) + 2 * t) for r, t, a in zip(residuals, targets, available)
        )
        log.info(
            "mixing step %d: loss %.6g, at best %.6g", step, loss(expected), dual_bound
        )
        targets_met = all(
            abs(e - t) <= tolerance * budget for e, t in zip(expected, targets)
        )
        if targets_met or loss(expected) <= (1 + _LOSS_SLACK) * dual_bound:
            return state, expected
        # Adaptive restart: reset the momentum whenever the loss fails to decrease.
        momentum_steps = (
            momentum_steps + 1 if previous and loss(expected) < loss(previous) else 0
        )
        momentum = momentum_steps / (momentum_steps + 3)
        lookahead = [
            e + momentum * (e - prev) for e, prev in zip(expected, previous or expected)
        ]
        residuals = [
            (e - t) / (a or 1) for e, t, a in zip(lookahead, targets, available)
        ]
        gradient = sum(
            posterior * residual for posterior, residual in zip(posteriors, residuals)
        )
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("earlier")) - gradient
        )
        projected = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        state, previous = (
            state.withColumns({"rate": projected, "earlier": col("rate")}),
            expected,
        )
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
    raise RuntimeError(f"the rates did not settle in {max_steps} steps")
