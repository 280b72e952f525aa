"""Price and timing anomaly scores for each tick, relative to its own feed.

Each symbol's baseline is estimated from quantiles of its ticks, so it is robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import SECOND, to_micros, micros_between
from tickloom.operators.points import POINT_KEY, POINT_SERIES
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize

# Each price is compared with the closest of this many preceding prices, so reverting from a spike is not flagged.
_RECENT_PRICE_COUNT = 3

# In a normal distribution, 90% of values lie within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645

# Lower bounds on the scale estimates, so constant prices or perfectly regular ticks don't turn noise into anomalies.
_MIN_STEP_SPREAD = 1e-4
_MIN_LOG_GAP_SPREAD = 0.4

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def score_ticks(ticks: DataFrame, threshold: float) -> DataFrame:
    """Compute anomaly scores for every tick, including duplicates.

    ``price_score`` and ``timing_score`` are absolute robust z-scores, and are null when there is no history to compare
    with. ``anomaly_score`` maps the larger of the two to [0, 1], reaching 0.5 at ``threshold``; a price that isn't
    finite and positive scores 1. For scores of 0.5 or more, ``anomaly_kind`` gives the cause.
    """
    history = materialize(_add_recent_history(ticks))
    profiles = materialize(_compute_feed_profiles(history))
    baselines = salted_join(history.drop("price"), profiles, ["symbol"])
    enriched_ticks = salted_join(
        ticks.select(*POINT_KEY, "price"), baselines, POINT_KEY
    )

    excess_log_gap = F.log("gap_seconds") - F.col("usual_log_gap")
    # Price changes scale with the square root of time, so allow a larger step after a longer gap.
    expected_step = F.col("step_spread") * F.exp(
        F.greatest(excess_log_gap, F.lit(0.0)) / 2
    )
    scored_ticks = enriched_ticks.select(
        *POINT_KEY,
        "price",
        "gap_seconds",
        (_min_abs_log_change() / expected_step).alias("price_score"),
        (F.abs(excess_log_gap) / F.col("log_gap_spread")).alias("timing_score"),
    )
    max_score = F.greatest("price_score", "timing_score", F.lit(0.0))
    anomaly_kind = (
        F.when(~is_usable("price"), "unusable_price")
        .when(F.col("price_score") >= threshold, "price_step")
        .when(F.col("timing_score") >= threshold, "timing")
    )
    anomaly_score = F.when(
        is_usable("price"), max_score / (max_score + threshold)
    ).otherwise(1.0)
    return scored_ticks.withColumns(
        {"anomaly_score": anomaly_score, "anomaly_kind": anomaly_kind}
    )


def _min_abs_log_change() -> Column:
    """Return the smallest absolute log change from any of the recent prices."""
    log_changes = [
        F.abs(F.log("price") - F.log(f"recent_{lag}"))
        for lag in range(1, _RECENT_PRICE_COUNT + 1)
    ]
    return F.when(is_usable("price"), F.least(*log_changes))


def _add_recent_history(ticks: DataFrame) -> DataFrame:
    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        gap_seconds = micros_between(
            F.lag("event_timestamp").over(window), "event_timestamp"
        ) / to_micros(SECOND)
        recent_prices = {
            f"recent_{lag}": F.lag("price", lag).over(window)
            for lag in range(1, _RECENT_PRICE_COUNT + 1)
        }
        return {"gap_seconds": gap_seconds, **recent_prices}

    deduplicated = ticks.groupBy(POINT_KEY).agg(
        F.max(F.when(is_usable("price"), F.col("price"))).alias("price")
    )
    return POINT_SERIES.rolling(
        deduplicated, build_lag_columns, before=_RECENT_PRICE_COUNT
    )


def _compute_feed_profiles(history: DataFrame) -> DataFrame:
    step_p90 = F.percentile_approx(
        F.abs(F.log("price") - F.log("recent_1")), 0.9, _QUANTILE_ACCURACY
    )
    log_gap_quantiles = F.percentile_approx(
        F.log("gap_seconds"), [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
    )
    return history.groupBy("symbol").agg(
        F.greatest(step_p90 / _Z_SCORE_90, F.lit(_MIN_STEP_SPREAD)).alias(
            "step_spread"
        ),
        log_gap_quantiles[1].alias("usual_log_gap"),
        F.greatest(
            (log_gap_quantiles[2] - log_gap_quantiles[0]) / (2 * _Z_SCORE_90),
            F.lit(_MIN_LOG_GAP_SPREAD),
        ).alias("log_gap_spread"),
    )
