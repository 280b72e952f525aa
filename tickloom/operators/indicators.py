"""Compute technical indicators over each symbol's full candle history, without resetting at gaps or day boundaries."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.operators.candles import CANDLE_KEY, CANDLE_SERIES
from tickloom.sources.workspace import materialize


def moving_average_bands(
    closes: DataFrame, length: int, num_stddevs: float
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``length`` closes +/- ``num_stddevs`` population standard deviations."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "position": F.row_number().over(window),
            "moving_avg": F.avg("close_price").over(frame),
            "margin": num_stddevs * F.stddev_pop("close_price").over(frame),
        }

    full_windows = CANDLE_SERIES.rolling(
        closes, build_rolling_stats, before=length - 1
    ).filter(F.col("position") >= length)
    return full_windows.select(
        *CANDLE_KEY,
        "close_price",
        "moving_avg",
        (F.col("moving_avg") + F.col("margin")).alias("upper_band"),
        (F.col("moving_avg") - F.col("margin")).alias("lower_band"),
    )


def _add_previous_close_and_position(candles: DataFrame, warm_up: int) -> DataFrame:
    """Add ``previous_close`` and the 1-based row number ``position``.

    After the warm-up period, ``position`` is only guaranteed to be greater than ``warm_up``.
    """
    return CANDLE_SERIES.rolling(
        CANDLE_SERIES.sliced(candles),
        lambda window: {
            "position": F.row_number().over(window),
            "previous_close": F.lag("close_price").over(window),
        },
        before=warm_up,
    )


def _add_exponential_averages(
    rows: DataFrame, warm_up: int, **ema_specs: tuple[Column, float]
) -> DataFrame:
    """Add an exponential moving average (EMA) per ``name=(value, decay)``, seeded with the mean of the warm-up values.

    Each warm-up value is scaled up to offset its decay by the end of the warm-up, so a single
    recurrence covers both phases. The averages are not valid before the last warm-up row.
    """
    position = F.col("position")

    def compute_weight(decay: float) -> Column:
        return F.when(
            position <= warm_up, F.pow(decay, position - warm_up) / warm_up
        ).otherwise(1 - decay)

    weighted = rows.withColumns(
        {
            name: value * compute_weight(decay)
            for name, (value, decay) in ema_specs.items()
        }
    )
    return CANDLE_SERIES.decayed_sums(
        weighted, {name: decay for name, (_, decay) in ema_specs.items()}
    )


def trend_lines(closes: DataFrame, fast: int, slow: int, signal: int) -> DataFrame:
    """Compute the fast and slow EMAs of the closes, their difference (MACD) and its EMA (the signal line).

    An EMA of an EMA is a fixed linear combination of the two single EMAs with those spans, unless the spans
    are equal. The signal line can then be derived from a third EMA of the closes, so one pass computes everything.
    """
    if min(fast, slow, signal) < 2:
        raise ValueError("a span must be at least 2")
    spans = {"fast": fast, "slow": slow, "base": signal}
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    with_emas = _add_exponential_averages(
        _add_previous_close_and_position(closes, 1),
        1,
        **{name: (F.col("close_price"), decays[name]) for name in spans},
    )
    macd = F.col("fast") - F.col("slow")

    def compute_signal_term(name: str) -> Column:
        return (F.col(name) - F.col("base")) * (
            (spans[name] - 1) / (spans[name] - signal)
        )

    if signal in (fast, slow):
        with_signal = _add_exponential_averages(
            materialize(with_emas), 1, signal_line=(macd, decays["base"])
        )
    else:
        with_signal = with_emas.withColumn(
            "signal_line", compute_signal_term("fast") - compute_signal_term("slow")
        )
    ema_columns = [F.col(name).alias(f"ema_{spans[name]}") for name in ("fast", "slow")]
    return with_signal.select(
        *CANDLE_KEY, *ema_columns, macd.alias("macd"), "signal_line"
    )


def relative_strength(closes: DataFrame, length: int) -> DataFrame:
    """Compute Wilder's relative strength index (RSI): smoothed gains as a percentage of smoothed gains plus losses."""
    change = F.col("close_price") - F.col("previous_close")
    changes = (
        _add_previous_close_and_position(closes, length + 1)
        .filter("position > 1")
        .withColumn("position", F.col("position") - 1)
    )
    gain = F.greatest(change, F.lit(0.0))
    loss = F.greatest(-change, F.lit(0.0))
    smoothed = _add_exponential_averages(
        changes, length, gain=(gain, 1 - 1 / length), loss=(loss, 1 - 1 / length)
    )
    avg_abs_change = F.col("gain") + F.col("loss")
    rsi = F.when(avg_abs_change > 0, 100 * (F.col("gain") / avg_abs_change)).otherwise(
        50.0
    )
    return smoothed.filter(F.col("position") >= length).select(
        *CANDLE_KEY, "close_price", rsi.alias("rsi")
    )


def average_true_range(candles: DataFrame, length: int) -> DataFrame:
    """Compute Wilder's true range (the high-low range extended to the previous close) and its smoothed average (ATR)."""
    has_usable_prices = (
        is_usable("high_price") & is_usable("low_price") & is_usable("close_price")
    )
    valid_candles = candles.filter(
        has_usable_prices & (F.col("high_price") >= F.col("low_price"))
    )
    true_range = F.greatest("high_price", "previous_close") - F.least(
        "low_price", "previous_close"
    )
    ranges = _add_previous_close_and_position(valid_candles, length).withColumn(
        "true_range", true_range
    )
    smoothed = _add_exponential_averages(
        ranges, length, average=(F.col("true_range"), 1 - 1 / length)
    )
    atr = F.when(F.col("position") >= length, F.col("average"))
    return smoothed.select(*CANDLE_KEY, "true_range", atr.alias("avg_true_range"))
