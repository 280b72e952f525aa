"""Jobs that fit models to historical data. Predictive models are trained before a cutoff and evaluated after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    anomalies,
    autoregression,
    change_points,
    direction,
    factor,
    regimes,
    volatility,
)
from tickloom.operators.returns import get_valid_closes, compute_minute_returns
from tickloom.sources.datasets import CANDLE_LOG, STORED_TICKS, Inputs


def fit_return_autoregression(
    spark: SparkSession,
    inputs: Inputs,
    *,
    training_end: datetime,
    min_examples: int = 20
) -> DataFrame:
    """Fit an AR(1) model to each symbol's one-minute returns and evaluate it on the test period."""
    return autoregression.fit_autoregression(
        get_valid_closes(CANDLE_LOG.read(spark, inputs)), training_end, min_examples
    )


def predict_next_direction(
    spark: SparkSession, inputs: Inputs, *, training_end: datetime
) -> DataFrame:
    """Return the predicted probability of a higher next close and the actual outcome for each test-period minute."""
    return direction.predict_direction(
        get_valid_closes(CANDLE_LOG.read(spark, inputs)), training_end
    )


def forecast_volatility(
    spark: SparkSession, inputs: Inputs, *, training_end: datetime
) -> DataFrame:
    """Return forecast and realized volatility for each five-minute window in the test period."""
    return volatility.forecast_volatility(
        compute_minute_returns(CANDLE_LOG.read(spark, inputs)), training_end
    )


def cluster_market_regimes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster every symbol's 15-minute windows into four regimes by volatility and trend."""
    return regimes.cluster_regimes(
        compute_minute_returns(CANDLE_LOG.read(spark, inputs))
    )


def market_factor_loadings(
    spark: SparkSession, inputs: Inputs, *, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's loading on the common factor that explains the most variance in returns."""
    return factor.compute_factor_loadings(
        compute_minute_returns(CANDLE_LOG.read(spark, inputs)), min_returns
    )


def score_tick_anomalies(
    spark: SparkSession, inputs: Inputs, *, threshold: float = 6.0
) -> DataFrame:
    """Estimate each feed's baseline price changes and timing, and score every tick by its deviation from them."""
    return anomalies.score_ticks(STORED_TICKS.read(spark, inputs), threshold)


def detect_regime_changes(
    spark: SparkSession, inputs: Inputs, *, span: int = 20, threshold: float = 16.0
) -> DataFrame:
    """Segment each symbol's candle history at change points in drift or volatility."""
    return change_points.detect_regimes(
        get_valid_closes(CANDLE_LOG.read(spark, inputs)), span, threshold
    )
