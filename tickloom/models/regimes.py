"""K-means clustering of each symbol's 15-minute buckets into four market regimes by volatility and trend.

Standard k-means scans all rows on every iteration. With only two features, a single pass can aggregate any number of
rows into a fine grid of weighted cells, and the iterations run on that grid instead.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import QUARTER_HOUR, period_start
from tickloom.operators.returns import sum_of_squares
from tickloom.sources.workspace import materialize

_FEATURES = ("log_volatility", "trend")
_MIN_RETURNS = 5
_MAX_ITERATIONS = 100

# The grid has 128 by 128 cells, each 1/16 of a standard deviation wide. The outermost cells are unbounded.
_CELLS_PER_DEVIATION = 16
_CELLS_PER_SIDE = 64


def cluster_regimes(returns: DataFrame) -> DataFrame:
    """Return each symbol's 15-minute buckets with both features and a ``regime`` from 0 (lowest volatility) to 3."""
    features = materialize(_compute_quarter_hour_features(returns))
    scaled_columns = _standardize_features(features)
    centroids = _fit_centroids(features, scaled_columns)
    distances = F.array(
        [
            sum(
                (column - float(coord)) ** 2
                for column, coord in zip(scaled_columns, centroid)
            )
            for centroid in centroids
        ]
    )
    return features.withColumn(
        "regime", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _compute_quarter_hour_features(returns: DataFrame) -> DataFrame:
    buckets = returns.groupBy(
        "symbol", period_start("window_start", QUARTER_HOUR).alias("bucket_start")
    ).agg(
        F.count("*").alias("returns"),
        sum_of_squares("log_return").alias("squares"),
        F.avg(F.signum("log_return")).alias("trend"),
    )
    log_volatility = F.log(F.sqrt(F.col("squares") / F.col("returns")))
    valid_buckets = buckets.filter(
        (F.col("returns") >= _MIN_RETURNS) & (F.col("squares") > 0)
    )
    return valid_buckets.select(
        "symbol", "bucket_start", log_volatility.alias("log_volatility"), "trend"
    )


def _standardize_features(features: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    moments = features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, moments)
    ]


def _fit_centroids(features: DataFrame, scaled_columns: list[Column]) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from the four quadrants. The cost never exceeds that of the initial split."""
    bin_indices = [F.ceil(column * _CELLS_PER_DEVIATION) for column in scaled_columns]
    cell = F.array(
        [
            F.greatest(
                F.least(index, F.lit(_CELLS_PER_SIDE)), F.lit(1 - _CELLS_PER_SIDE)
            )
            for index in bin_indices
        ]
    )
    grid = (
        features.groupBy(cell)
        .agg(F.count("*"), F.array([F.avg(column) for column in scaled_columns]))
        .collect()
    )
    if not grid:
        return np.zeros((1, len(scaled_columns)))
    cells, weights, means = map(np.array, zip(*sorted(grid)))
    labels = (cells > 0) @ [2, 1]
    for _ in range(_MAX_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(means[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        new_labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    return centroids[np.lexsort(centroids.T[::-1])]
