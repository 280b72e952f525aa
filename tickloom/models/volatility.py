"""Five-minute volatility forecasts from lagged volatility over several horizons.

Uses the heterogeneous autoregressive (HAR) model (Corsi, 2009) on log volatility, pooled across all symbols.
The short horizons track the current regime, and the long horizon captures the symbol's baseline level.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    to_micros,
    period_start,
    shift_timestamp,
)
from tickloom.models.linear import Term, fit_linear
from tickloom.operators.returns import sum_of_squares
from tickloom.operators.series import Series
from tickloom.sources.workspace import materialize

_BLOCK_MINUTES = 5
_BLOCK_DURATION = _BLOCK_MINUTES * MINUTE
_HORIZONS = {
    "last_block": _BLOCK_DURATION,
    "last_quarter_hour": 3 * _BLOCK_DURATION,
    "last_hours": 6 * HOUR,
}

# Added before taking logarithms to avoid log(0) for blocks with no price movement.
_VOLATILITY_EPSILON = 0.0001

# Standard deviations of the horizon weight prior (centred on equal weights), the intercept prior (centred on 0),
# and a block's log volatility around its forecast.
_WEIGHT_PRIOR_STDDEV = 0.3
_INTERCEPT_PRIOR_STDDEV = 2.0
_NOISE_STDDEV = 0.5


def forecast_volatility(returns: DataFrame, forecast_from: datetime) -> DataFrame:
    """Train on the blocks before ``forecast_from``, then forecast each later block that directly follows another."""
    examples = materialize(_add_lagged_features(_aggregate_complete_blocks(returns)))
    train_examples = examples.filter(
        F.col("block_start") <= timestamp_literal(forecast_from - _BLOCK_DURATION)
    )
    horizon_terms = [
        Term(F.col(name), 1 / len(_HORIZONS), _WEIGHT_PRIOR_STDDEV)
        for name in _HORIZONS
    ]
    log_forecast = fit_linear(
        train_examples,
        [Term(F.lit(1.0), 0.0, _INTERCEPT_PRIOR_STDDEV), *horizon_terms],
        F.col("level"),
        _NOISE_STDDEV,
    )
    forecast = F.greatest(F.exp(log_forecast) - _VOLATILITY_EPSILON, F.lit(0.0))
    test_examples = examples.filter(
        F.col("block_start") >= timestamp_literal(forecast_from)
    )
    return test_examples.select(
        "symbol",
        "block_start",
        "previous_volatility",
        "volatility",
        forecast.alias("forecast"),
    )


def _aggregate_complete_blocks(returns: DataFrame) -> DataFrame:
    blocks = returns.groupBy(
        "symbol", period_start("window_start", _BLOCK_DURATION).alias("block_start")
    ).agg(
        F.count("*").alias("returns"),
        F.sqrt(sum_of_squares("log_return")).alias("volatility"),
    )
    complete_blocks = blocks.filter(F.col("returns") == _BLOCK_MINUTES).drop("returns")
    return complete_blocks.withColumn(
        "level", F.log(F.col("volatility") + _VOLATILITY_EPSILON)
    )


def _add_lagged_features(blocks: DataFrame) -> DataFrame:
    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        time_window = window.orderBy(F.unix_micros("block_start"))
        is_consecutive = F.lag("block_start").over(time_window) == shift_timestamp(
            "block_start", -_BLOCK_DURATION
        )
        rolling_means = {
            name: F.avg("level").over(time_window.rangeBetween(-to_micros(horizon), -1))
            for name, horizon in _HORIZONS.items()
        }
        return {
            "previous_volatility": F.when(
                is_consecutive, F.lag("volatility").over(time_window)
            ),
            **rolling_means,
        }

    features = Series(("symbol",), ("block_start",), 7 * DAY).nearby(
        blocks, build_lag_columns, before=max(_HORIZONS.values())
    )
    return features.filter(F.col("previous_volatility").isNotNull())
