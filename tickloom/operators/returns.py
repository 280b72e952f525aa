"""Closing prices, one-minute returns, and statistics derived from them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_offset,
    period_start,
    utc_date,
)
from tickloom.operators.series import Series

# Candles can only be whole minutes apart if they have the same offset within the minute.
_MINUTE_SERIES = Series(("symbol", "phase"), ("window_start",), DAY)


def get_valid_closes(candle_log: DataFrame) -> DataFrame:
    """Return the close of each current candle, keeping only finite positive prices."""
    close = F.max(F.struct("trade_count", "close_price"))["close_price"]
    current_closes = candle_log.groupBy("window_start", "symbol").agg(
        close.alias("close_price")
    )
    return current_closes.filter(is_usable("close_price")).select(
        "symbol", "window_start", "close_price"
    )


def with_returns(closes: DataFrame, **minute_offsets: int) -> DataFrame:
    """Add a column for each ``name=offset`` with the one-minute log return that many minutes ahead.

    Offset 0 is the row's own minute and -1 the previous one. A return is null unless the symbol has a close for
    every minute between the row and the closes it uses, so no return spans a gap.
    """

    def compute_log_return(window: WindowSpec, offset: int) -> Column:
        first, last = min(offset - 1, 0), max(offset, 0)
        elapsed = micros_between(
            F.lead("window_start", first).over(window),
            F.lead("window_start", last).over(window),
        )
        ratio = F.lead("close_price", offset).over(window) / F.lead(
            "close_price", offset - 1
        ).over(window)
        return F.when(elapsed == (last - first) * to_micros(MINUTE), F.log(ratio))

    return _MINUTE_SERIES.nearby(
        closes.withColumn("phase", period_offset("window_start", MINUTE)),
        lambda window: {
            name: compute_log_return(window, offset)
            for name, offset in minute_offsets.items()
        },
        before=max(1 - min(minute_offsets.values()), 0) * MINUTE,
        after=max(*minute_offsets.values(), 0) * MINUTE,
    ).drop("phase")


def compute_minute_returns(candle_log: DataFrame) -> DataFrame:
    """Compute ``log_return`` for every close that has another close exactly one minute earlier."""
    returns = with_returns(get_valid_closes(candle_log), log_return=0)
    return returns.filter(F.col("log_return").isNotNull()).drop("close_price")


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared returns per symbol and hour, not annualized."""
    return returns.groupBy(
        "symbol", period_start("window_start", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("return_count"),
        F.sqrt(sum_of_squares("log_return")).alias("volatility"),
        F.min("log_return").alias("worst_return"),
        F.max("log_return").alias("best_return"),
    )


def sum_of_squares(column: str) -> Column:
    return F.sum(F.col(column) * F.col(column))


def regression_slope(y: str, x: str) -> Column:
    """Return the least-squares slope, or null if ``x`` is constant, even if rounding gives it a nonzero variance."""
    return F.when(F.min(x) < F.max(x), F.regr_slope(y, x))


def daily_beta(returns: DataFrame, lead_symbol: str, min_minutes: int) -> DataFrame:
    """Compute each symbol's daily beta by regressing its returns on the lead symbol's for the same minutes."""
    benchmark = returns.filter(F.col("symbol") == lead_symbol).select(
        "window_start", F.col("log_return").alias("lead")
    )
    by_day = returns.join(benchmark, "window_start").groupBy(
        "symbol", utc_date("window_start").alias("candle_date")
    )
    betas = by_day.agg(
        F.count("*").alias("shared_minutes"),
        regression_slope("log_return", "lead").alias("beta"),
    )
    return betas.filter(F.col("shared_minutes") >= min_minutes)
