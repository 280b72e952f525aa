"""The market factor: the first principal component of all symbols' normalized one-minute returns.

Given the symbol-by-minute matrix X, the loadings are the leading eigenvector of the Gram matrix G = X X^T. G has an
entry for every pair of symbols and is never materialized. Restarted block Lanczos iteration needs only products of G
with a few vectors, and each product takes one pass over the returns. The vectors stay in a DataFrame with one row per
symbol; only their inner products, a matrix of at most 32 by 32, are collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.literals import matrix_literal
from tickloom.operators.returns import sum_of_squares
from tickloom.operators.skew import hot_keys, salted_join
from tickloom.sources.workspace import cached, materialize

_NEW_VECTOR_COUNT = 6
_RESTART_VECTOR_COUNT = 9
_MAX_PASSES = 100

# Maximum relative error in the explained variance ratio.
_TOLERANCE = 1e-4

# Basis directions whose squared norm is below this fraction of the largest are treated as linearly dependent.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10


class _RitzEstimate(NamedTuple):
    """Ritz pairs in descending eigenvalue order. Each vector is a row of coefficients in the current basis."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    leading_sum: float

    @property
    def converged(self) -> bool:
        """Whether either error bound, the residual norm or its square divided by the eigengap, is within tolerance."""
        max_error = _TOLERANCE * self.values[0]
        eigengap = (
            self.values[0] - self.values[1] - self.residuals[1]
            if len(self.values) > 1
            else 0
        )
        return (
            self.residuals[0] <= max_error
            or self.residuals[0] ** 2 <= max_error * eigengap
        )


def compute_factor_loadings(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute each symbol's ``loading`` and the factor's explained variance ratio.

    Symbols with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """
    with cached(
        returns.repartition("window_start").sortWithinPartitions("window_start")
    ) as returns_by_minute:
        symbol_stats = returns_by_minute.groupBy("symbol").agg(
            F.count("*").alias("return_count"),
            F.sqrt(sum_of_squares("log_return")).alias("length"),
        )
        empty_array = F.array().cast("array<double>")
        state = materialize(
            symbol_stats.filter(
                (F.col("return_count") >= min_returns) & (F.col("length") > 0)
            ).withColumns(
                {"basis": empty_array, "images": empty_array, "new": _initial_vectors()}
            )
        )
        if state.isEmpty():
            return _select_loadings(state, F.lit(0.0), 0.0)
        num_new_vectors, hot_symbols = _NEW_VECTOR_COUNT, hot_keys(
            returns_by_minute, ["symbol"]
        )
        for _ in range(_MAX_PASSES):
            state = materialize(
                _extend_basis(state, returns_by_minute, hot_symbols, num_new_vectors)
            )
            num_symbols, estimate = _estimate_eigenpairs(state)
            if estimate.converged:
                leading_vector = estimate.vectors[:1] * (
                    1 if estimate.leading_sum >= 0 else -1
                )
                return _select_loadings(
                    state,
                    _linear_combinations(F.col("basis"), leading_vector)[0],
                    estimate.values[0] / num_symbols,
                )
            num_new_vectors = min(_NEW_VECTOR_COUNT, len(estimate.values))
            state = _restart_basis(state, estimate)
    raise RuntimeError(f"the market factor hasn't converged after {_MAX_PASSES} passes")


def _select_loadings(
    state: DataFrame, loading: Column, explained_variance_ratio: float
) -> DataFrame:
    explained_share = F.lit(float(explained_variance_ratio)).alias("explained_share")
    return state.select(
        "symbol", "return_count", loading.alias("loading"), explained_share
    )


def _initial_vectors() -> Column:
    """Build deterministic pseudorandom starting vectors. The first is all positive, as market loadings tend to be."""
    noise = [
        F.xxhash64(F.lit(seed), "symbol") / 2.0**63 for seed in range(_NEW_VECTOR_COUNT)
    ]
    return F.array(1 + noise[0] / 10, *noise[1:])


def _extend_basis(
    state: DataFrame,
    returns_by_minute: DataFrame,
    hot_symbols: dict[int, int],
    num_new_vectors: int,
) -> DataFrame:
    """Append the new vectors to ``basis`` and their products with G to ``images``."""
    joined = salted_join(
        returns_by_minute,
        state.select("symbol", "length", "new"),
        ["symbol"],
        hot=hot_symbols,
    )
    normalized_return = F.col("log_return") / F.col("length")
    minute_window = Window.partitionBy("window_start")
    terms = joined.select(
        "symbol",
        *[
            (
                normalized_return
                * F.sum(normalized_return * F.col("new")[i]).over(minute_window)
            ).alias(f"term_{i}")
            for i in range(num_new_vectors)
        ],
    )
    products = terms.groupBy("symbol").agg(
        F.array([F.sum(f"term_{i}") for i in range(num_new_vectors)]).alias("products")
    )
    extended_columns = {
        "basis": F.concat("basis", "new"),
        "images": F.concat("images", "products"),
    }
    return (
        state.join(products, "symbol")
        .withColumns(extended_columns)
        .drop("new", "products")
    )


def _estimate_eigenpairs(state: DataFrame) -> tuple[float, _RitzEstimate]:
    """Return the symbol count and Rayleigh-Ritz estimate from inner products of the basis, images and a ones vector."""
    vectors = F.concat("basis", "images", F.array(F.lit(1.0)))
    products = F.flatten(
        F.transform("vectors", lambda a: F.transform("vectors", lambda b: a * b))
    )
    entries = (
        state.select(vectors.alias("vectors"))
        .select(F.posexplode(products))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    dim = round(len(entries) ** 0.5)
    inner_products = np.array([total for _, total in sorted(entries)]).reshape(dim, dim)
    basis = slice(0, dim // 2)
    images = slice(dim // 2, -1)

    squared_norms, directions = np.linalg.eigh(inner_products[basis, basis])
    is_independent = squared_norms > _LINEAR_DEPENDENCE_TOLERANCE * squared_norms[-1]
    orthonormal = directions[:, is_independent] / np.sqrt(squared_norms[is_independent])
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal.T @ inner_products[basis, images] @ orthonormal
    )
    eigenvalues = eigenvalues[::-1]
    weights = (orthonormal @ eigenvectors).T[::-1]
    squared_image_norms = np.einsum(
        "ij,jk,ik->i", weights, inner_products[images, images], weights
    )
    residual_norms = np.sqrt(
        np.maximum(
            squared_image_norms - eigenvalues**2,
            _LINEAR_DEPENDENCE_TOLERANCE * eigenvalues[0] ** 2,
        )
    )
    return inner_products[-1, -1], _RitzEstimate(
        eigenvalues, weights, residual_norms, weights[0] @ inner_products[basis, -1]
    )


def _restart_basis(state: DataFrame, estimate: _RitzEstimate) -> DataFrame:
    """Restart from the leading Ritz vectors, using their residuals as the next search directions.

    Their images are linear combinations of the existing ones, so no extra product with G is needed.
    """
    restart_vectors = estimate.vectors[:_RESTART_VECTOR_COUNT]
    residuals = (
        np.hstack([-estimate.values[:, None] * estimate.vectors, estimate.vectors])
        / estimate.residuals[:, None]
    )
    previous_state = state.withColumnsRenamed(
        {"basis": "old_basis", "images": "old_images"}
    )
    return previous_state.select(
        "symbol",
        "return_count",
        "length",
        _linear_combinations(F.col("old_basis"), restart_vectors).alias("basis"),
        _linear_combinations(F.col("old_images"), restart_vectors).alias("images"),
        _linear_combinations(
            F.concat("old_basis", "old_images"), residuals[:_NEW_VECTOR_COUNT]
        ).alias("new"),
    )


def _linear_combinations(vectors: Column, weights: np.ndarray) -> Column:
    """Return an array with one weighted sum of ``vectors`` for each row of ``weights``."""

    def weighted_sum(row: Column) -> Column:
        return F.aggregate(
            F.zip_with(row, vectors, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.transform(matrix_literal(weights.tolist()), weighted_sum)
