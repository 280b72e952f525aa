"""Change point detection for each symbol's drift and volatility.

Uses the moving-sum (MOSUM) method (Eichinger and Kirch, 2018): at each candle, the preceding returns are tested against
those starting at that candle, and a change point is flagged where the statistic is significant and a local maximum.
Unlike recursive segmentation, it needs only a fixed window around each candle, so long histories can be partitioned.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.candles import CANDLE_KEY, CANDLE_SERIES
from tickloom.operators.returns import with_returns
from tickloom.sources.workspace import materialize

# An absolute return above this multiple of the local geometric mean (about five sigma) indicates a bad price.
_OUTLIER_THRESHOLD = 10

# One-minute returns tend to be positively autocorrelated, which can double the variance of their mean.
_PERSISTENCE = 2

# Keeps the test statistics finite when the price is constant.
_MIN_VARIANCE = 1e-14


def detect_regimes(closes: DataFrame, span: int, threshold: float) -> DataFrame:
    """Split each symbol's closes at change points and return one row per regime. The regimes cover all closes.

    The test compares ``span`` candles on either side, and change points are at least ``span`` candles apart. Under the
    null hypothesis of no change, ``change_score`` is bounded by a chi-squared distribution with two degrees of freedom.
    ``change_score`` and ``change_kind`` describe the change that starts a regime, and are null for a symbol's first.
    """
    flagged = materialize(_mark_change_points(closes, span, threshold))
    change_indicator = F.col("change_score").isNotNull().cast("long")
    with_change_counts = CANDLE_SERIES.running(
        flagged, earlier_changes=(F.sum, change_indicator)
    )
    regime_no = F.coalesce("earlier_changes", F.lit(0)) + change_indicator + 1
    mostly_drift = F.max("mostly_drift")
    return with_change_counts.groupBy("symbol", regime_no.alias("regime_no")).agg(
        F.min("window_start").alias("first_minute"),
        F.max("window_start").alias("last_minute"),
        F.count("*").alias("candle_count"),
        F.min_by("close_price", "window_start").alias("first_close"),
        F.max_by("close_price", "window_start").alias("last_close"),
        F.avg("sound_return").alias("drift"),
        F.stddev_pop("sound_return").alias("volatility"),
        F.max("change_score").alias("change_score"),
        F.when(mostly_drift, "drift")
        .when(~mostly_drift, "volatility")
        .alias("change_kind"),
    )


def _mark_change_points(closes: DataFrame, span: int, threshold: float) -> DataFrame:
    steps = [
        partial(step, span=span)
        for step in (_mask_outlier_returns, _rolling_moments, _adjacent_window_moments)
    ]
    steps += [lambda _: _change_statistics(), partial(_flag_peaks, span=span)]
    scored = CANDLE_SERIES.rolling(
        with_returns(closes, log_return=0), *steps, before=3 * span, after=3 * span
    )
    is_change = F.col("is_peak") & (F.col("score") >= threshold)
    return scored.select(
        *CANDLE_KEY,
        "close_price",
        "sound_return",
        F.when(is_change, F.col("score")).alias("change_score"),
        F.when(is_change, F.col("drift_score") > F.col("volatility_score")).alias(
            "mostly_drift"
        ),
    )


def _mask_outlier_returns(window: WindowSpec, span: int) -> dict[str, Column]:
    """Replace outlier returns with null so that a single bad price isn't detected as a regime."""
    abs_return = F.abs("log_return")
    geometric_mean = F.exp(
        F.avg(F.log(abs_return)).over(window.rowsBetween(-span, span))
    )
    return {
        "sound_return": F.when(
            abs_return > _OUTLIER_THRESHOLD * geometric_mean, None
        ).otherwise(F.col("log_return"))
    }


def _rolling_moments(window: WindowSpec, span: int) -> dict[str, Column]:
    """Compute the count, mean and variance over the trailing ``span`` rows, or null if most returns are missing."""
    frame = window.rowsBetween(1 - span, 0)
    count, mean, variance = (
        agg_func("sound_return").over(frame)
        for agg_func in (F.count, F.avg, F.var_samp)
    )
    moments = F.struct(
        count.alias("count"),
        mean.alias("mean"),
        (variance + _MIN_VARIANCE).alias("variance"),
    )
    return {"moments": F.when(count >= max(span // 2, 2), moments)}


def _adjacent_window_moments(window: WindowSpec, span: int) -> dict[str, Column]:
    return {
        "before": F.lag("moments").over(window),
        "after": F.lead("moments", span - 1).over(window),
    }


def _change_statistics() -> dict[str, Column]:
    """Compute Welch's statistic for the means and Bartlett's for the variances, both as squared z-scores."""
    samples = F.col("before"), F.col("after")
    degrees_of_freedom = sum(sample["count"] - 1 for sample in samples)
    mean_diff_variance = _PERSISTENCE * sum(
        sample["variance"] / sample["count"] for sample in samples
    )
    squared_t = (F.col("after.mean") - F.col("before.mean")) ** 2 / mean_diff_variance
    pooled_variance = (
        sum((sample["count"] - 1) * sample["variance"] for sample in samples)
        / degrees_of_freedom
    )
    return {
        "drift_score": (degrees_of_freedom - 0.5)
        * F.log1p(squared_t / degrees_of_freedom),
        "volatility_score": sum(
            (sample["count"] - 1) * F.log(pooled_variance / sample["variance"])
            for sample in samples
        ),
    }


def _flag_peaks(window: WindowSpec, span: int) -> dict[str, Column]:
    score = F.coalesce(F.col("drift_score") + F.col("volatility_score"), F.lit(0.0))
    preceding_max, following_max = (
        F.max(score).over(window.rowsBetween(*frame))
        for frame in ((1 - span, -1), (0, span - 1))
    )
    return {
        "score": score,
        "is_peak": (score > preceding_max) & (score >= following_max),
    }
