"""Recurring reports and dashboard time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import QUARTER_HOUR
from tickloom.operators import candles, reports
from tickloom.operators.deadband import apply_deadband
from tickloom.operators.points import to_price_points
from tickloom.sources.datasets import CANDLE_LOG, STORED_TICKS, Inputs


def minute_averages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the average price per symbol and minute over the full tick history."""
    return reports.compute_minute_averages(STORED_TICKS.read(spark, inputs))


def newest_minute_averages(
    spark: SparkSession, inputs: Inputs, *, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` minute averages across all symbols."""
    return reports.get_latest_minute_averages(STORED_TICKS.read(spark, inputs), count)


def newest_candle_rows(
    spark: SparkSession, inputs: Inputs, *, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` rows of the candle table as stored, without deduplicating revisions."""
    return reports.get_latest_candle_rows(CANDLE_LOG.read(spark, inputs), count)


def newest_candles_per_symbol(
    spark: SparkSession, inputs: Inputs, *, count: int = 100
) -> DataFrame:
    """Return the current revision of each symbol's latest ``count`` candles for the initial chart view."""
    return reports.get_latest_candles_per_symbol(CANDLE_LOG.read(spark, inputs), count)


def price_series(
    spark: SparkSession,
    inputs: Inputs,
    *,
    symbol: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return ticks with row numbers for the price dashboard, optionally filtered by symbol and UTC time range."""
    return reports.add_tick_row_numbers(
        reports.filter_by_symbol(STORED_TICKS.read(spark, inputs, start, end), symbol)
    )


def get_candle_series(
    spark: SparkSession,
    inputs: Inputs,
    *,
    symbol: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return current candles' close, high and low for the dashboard, optionally filtered by symbol and time range."""
    log = reports.filter_by_symbol(CANDLE_LOG.read(spark, inputs, start, end), symbol)
    return candles.get_current_candles(log).select(
        "symbol", "window_start", "close_price", "high_price", "low_price"
    )


def fill_candle_gaps(
    spark: SparkSession, inputs: Inputs, *, longest_gap: int = 60
) -> DataFrame:
    """Forward-fill the last close across gaps of up to ``longest_gap`` minutes to give charts a regular series."""
    return candles.fill_gaps(
        candles.get_current_candles(CANDLE_LOG.read(spark, inputs)), longest_gap
    )


def downsample_price_series(
    spark: SparkSession, inputs: Inputs, *, width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Downsample each symbol's prices for zoomed-out charts, keeping each bucket's first, last, min and max points."""
    return reports.downsample(to_price_points(STORED_TICKS.read(spark, inputs)), width)


def apply_deadband_filter(
    spark: SparkSession, inputs: Inputs, *, tolerance: float = 0.005
) -> DataFrame:
    """Filter each symbol's prices to those that moved more than ``tolerance`` from the last retained price."""
    return apply_deadband(to_price_points(STORED_TICKS.read(spark, inputs)), tolerance)
