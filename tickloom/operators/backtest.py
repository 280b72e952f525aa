"""A backtest of a moving-average crossover strategy that produces a trade ledger."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.candles import CANDLE_KEY, CANDLE_SERIES
from tickloom.sources.workspace import materialize

# The fast average must exceed the slow one by more than rounding error, or a constant price could trigger trades.
_MIN_CROSSOVER_RATIO = 1.000000001


def simulate_crossover_trades(
    closes: DataFrame, fast_period: int, slow_period: int, fee: float
) -> DataFrame:
    """Return one row per trade, with its ``growth`` factor after fees and the cumulative compounded ``equity``.

    The signal is on while the mean of the last ``fast_period`` closes exceeds that of the last ``slow_period``. Signal
    changes are executed at the next close, and ``fee`` is charged on both entry and exit. A position that is still open
    has a null ``exit_at`` and is marked to market at the symbol's last close.
    """
    if not 0 < fast_period < slow_period:
        raise ValueError("the fast average must be shorter than the slow one")

    def compute_signal(window: WindowSpec) -> dict[str, Column]:
        fast_window, slow_window = (
            window.rowsBetween(1 - period, 0) for period in (fast_period, slow_period)
        )
        fast_above_slow = F.avg("close_price").over(
            fast_window
        ) > _MIN_CROSSOVER_RATIO * F.avg("close_price").over(slow_window)
        return {"is_on": (F.row_number().over(window) >= slow_period) & fast_above_slow}

    def compute_position(window: WindowSpec) -> dict[str, Column]:
        return {
            "holds": F.lag("is_on", 1, False).over(window),
            "held": F.lag("is_on", 2, False).over(window),
        }

    closes = materialize(closes.select(*CANDLE_KEY, "close_price"))
    position_changes = CANDLE_SERIES.rolling(
        closes, compute_signal, compute_position, before=slow_period + 1
    ).filter("holds != held")
    last_closes = closes.groupBy("symbol").agg(
        F.max("window_start"), F.max_by("close_price", "window_start")
    )
    events = position_changes.select(
        *closes.columns, "holds", F.lit(False).alias("is_end")
    ).union(last_closes.select("*", F.lit(False), F.lit(True)))
    event_series = replace(CANDLE_SERIES, order=("window_start", "is_end"))
    exits = event_series.previous(
        materialize(events), "window_start", "close_price", "holds"
    ).filter("previous_holds")
    trades = exits.select(
        "symbol",
        F.col("previous_window_start").alias("entry_at"),
        F.when(~F.col("is_end"), F.col("window_start")).alias("exit_at"),
        F.col("previous_close_price").alias("entry_price"),
        F.col("close_price").alias("exit_price"),
        (
            F.col("close_price") / F.col("previous_close_price") * (1 - fee) * (1 - fee)
        ).alias("growth"),
    )
    log_growth = F.log("exit_price") - F.log("entry_price") + 2 * math.log(1 - fee)
    with_prior_growth = replace(CANDLE_SERIES, order=("entry_at",)).running(
        materialize(trades), earlier=(F.sum, log_growth)
    )
    equity = F.exp(F.coalesce("earlier", F.lit(0.0))) * F.col("growth")
    return with_prior_growth.select(*trades.columns, equity.alias("equity"))
