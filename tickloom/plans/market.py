"""Market statistics, technical indicators, and cross-symbol correlation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY, MINUTE
from tickloom.operators import indicators, price_stats, returns
from tickloom.operators.backtest import simulate_crossover_trades
from tickloom.operators.candles import get_current_candles
from tickloom.operators.correlation import (
    build_correlation_forests,
    find_correlated_pairs,
)
from tickloom.operators.currencies import convert_prices
from tickloom.operators.groups import group_connected_symbols
from tickloom.operators.points import to_price_points
from tickloom.sources.datasets import CANDLE_LOG, STORED_TICKS, Inputs
from tickloom.sources.workspace import materialize


def ticker_24h(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each symbol's last price, price range and change over the latest 24 hours of data."""
    return price_stats.compute_ticker_stats(STORED_TICKS.read(spark, inputs), DAY)


def daily_top_movers(
    spark: SparkSession, inputs: Inputs, *, count: int = 10
) -> DataFrame:
    """Rank each day's biggest gainers and losers."""
    return price_stats.rank_top_movers(STORED_TICKS.read(spark, inputs), count)


def time_weighted_prices(
    spark: SparkSession, inputs: Inputs, *, longest_hold: timedelta = MINUTE
) -> DataFrame:
    """Compute hourly time-weighted average prices (TWAP), avoiding bias from uneven polling and duplicate ticks."""
    return price_stats.compute_time_weighted_prices(
        to_price_points(STORED_TICKS.read(spark, inputs)), longest_hold
    )


def trailing_tick_stats(
    spark: SparkSession, inputs: Inputs, *, span: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the average, high and low over a trailing window for each price point."""
    return price_stats.compute_trailing_stats(
        to_price_points(STORED_TICKS.read(spark, inputs)), span
    )


def max_drawdown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each symbol's largest peak-to-trough decline."""
    return price_stats.max_drawdown(to_price_points(STORED_TICKS.read(spark, inputs)))


def approx_price_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each symbol's daily price quantiles, giving a price range that is robust to outliers."""
    return price_stats.daily_quantiles(STORED_TICKS.read(spark, inputs))


def realized_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each symbol's hourly realized volatility from its one-minute returns."""
    return returns.realized_volatility(
        returns.compute_minute_returns(CANDLE_LOG.read(spark, inputs))
    )


def moving_average_bands(
    spark: SparkSession, inputs: Inputs, *, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands of each symbol's close prices."""
    return indicators.moving_average_bands(
        returns.get_valid_closes(CANDLE_LOG.read(spark, inputs)), length, deviations
    )


def exponential_trend_lines(
    spark: SparkSession,
    inputs: Inputs,
    *,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of each symbol's close prices, their difference (MACD) and its signal line."""
    return indicators.trend_lines(
        returns.get_valid_closes(CANDLE_LOG.read(spark, inputs)), fast, slow, signal
    )


def relative_strength_index(
    spark: SparkSession, inputs: Inputs, *, length: int = 14
) -> DataFrame:
    """Compute each symbol's relative strength index (RSI)."""
    return indicators.relative_strength(
        returns.get_valid_closes(CANDLE_LOG.read(spark, inputs)), length
    )


def average_true_range(
    spark: SparkSession, inputs: Inputs, *, length: int = 14
) -> DataFrame:
    """Compute each symbol's average true range (ATR) from its high, low and close prices."""
    return indicators.average_true_range(
        get_current_candles(CANDLE_LOG.read(spark, inputs)), length
    )


def backtest_average_crossover(
    spark: SparkSession,
    inputs: Inputs,
    *,
    fast: int = 5,
    slow: int = 20,
    fee: float = 0.001
) -> DataFrame:
    """Backtest a moving-average crossover strategy and return its trades, with compounded equity net of fees."""
    return simulate_crossover_trades(
        returns.get_valid_closes(CANDLE_LOG.read(spark, inputs)), fast, slow, fee
    )


def convert_to_common_currency(
    spark: SparkSession,
    inputs: Inputs,
    *,
    currency: str,
    oldest_rate: timedelta = 5 * MINUTE
) -> DataFrame:
    """Convert each tick's price to ``currency`` using the exchange rate as of its event time."""
    return convert_prices(STORED_TICKS.read(spark, inputs), currency, oldest_rate)


def beta_to_lead_symbol(
    spark: SparkSession, inputs: Inputs, *, lead_symbol: str, min_minutes: int = 10
) -> DataFrame:
    """Compute each symbol's daily beta against the benchmark ``lead_symbol``."""
    return returns.daily_beta(
        returns.compute_minute_returns(CANDLE_LOG.read(spark, inputs)),
        lead_symbol,
        min_minutes,
    )


def correlated_symbol_pairs(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_minutes: int = 20,
    min_strength: float = 0.5
) -> DataFrame:
    """Find all pairs of symbols whose one-minute returns are positively or negatively correlated."""
    return find_correlated_pairs(
        returns.compute_minute_returns(CANDLE_LOG.read(spark, inputs)),
        min_minutes,
        min_strength,
    )


def correlated_symbol_groups(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_minutes: int = 20,
    min_correlation: float = 0.6
) -> DataFrame:
    """Group symbols into connected components, linking pairs with return correlation of at least ``min_correlation``."""
    minute_returns = materialize(
        returns.compute_minute_returns(CANDLE_LOG.read(spark, inputs))
    )
    return group_connected_symbols(
        minute_returns.select("symbol").distinct(),
        build_correlation_forests(minute_returns, min_minutes, min_correlation),
    )
