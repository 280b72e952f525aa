"""Linear and logistic regression with Gaussian priors on the weights, using maximum a posteriori (MAP) estimation.

The same model works for any sample size: with few examples the weights stay near the prior, and with many the data
dominates.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 25

# Newton's method converges quadratically, so after a step this small the next would be negligible.
_CONVERGENCE_TOLERANCE = 1e-4


class Term(NamedTuple):
    """A feature, with the mean and standard deviation of the Gaussian prior on its weight."""

    feature: Column
    mean: float
    spread: float


def fit_linear(
    examples: DataFrame, terms: Sequence[Term], label: Column, noise: float
) -> Column:
    """Fit a linear regression and return its prediction column. ``noise`` is the residual standard deviation."""
    weights = np.array([term.mean for term in terms])
    error = _weighted_sum(terms, weights) - label
    return _weighted_sum(
        terms,
        weights
        - _newton_step(examples, terms, weights, error / noise**2, F.lit(noise**-2)),
    )


def fit_logistic(examples: DataFrame, terms: Sequence[Term], label: Column) -> Column:
    """Fit a logistic regression and return the positive-class probability. Each iteration is one aggregation pass."""
    weights = np.array([term.mean for term in terms])
    for _ in range(_MAX_ITERATIONS):
        probability = _sigmoid(_weighted_sum(terms, weights))
        step = _newton_step(
            examples,
            terms,
            weights,
            probability - label.cast("double"),
            probability * (1 - probability),
        )
        weights = weights - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return _sigmoid(_weighted_sum(terms, weights))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _weighted_sum(terms: Sequence[Term], weights: np.ndarray) -> Column:
    return sum(float(weight) * term.feature for term, weight in zip(terms, weights))


def _newton_step(
    examples: DataFrame,
    terms: Sequence[Term],
    weights: np.ndarray,
    first_derivative: Column,
    second_derivative: Column,
) -> np.ndarray:
    """Compute the Newton step to subtract from the weights.

    The derivatives are those of the per-example loss with respect to the linear predictor.
    """
    feature_names = [f"x{i}" for i in range(len(terms))]
    inputs = examples.select(
        first_derivative, second_derivative, *(term.feature for term in terms)
    ).toDF("slope", "curvature", *feature_names)
    factors = ["slope", *(f"curvature * {name}" for name in feature_names)]
    sums = inputs.selectExpr(
        [
            f"coalesce(sum({factor} * {name}), 0)"
            for factor in factors
            for name in feature_names
        ]
    ).first()
    gradient, *hessian = np.reshape(sums, (len(factors), -1))
    prior_means, prior_precisions = np.array(
        [(term.mean, term.spread**-2) for term in terms]
    ).T
    return np.linalg.solve(
        hessian + np.diag(prior_precisions),
        gradient + prior_precisions * (weights - prior_means),
    )
