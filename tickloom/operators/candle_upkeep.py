"""Validate stored candles and reconcile them with the source ticks."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.prices import is_finite, is_usable
from tickloom.functions.times import (
    MINUTE,
    period_offset,
    period_start,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.candles import (
    CANDLE_KEY,
    PRICE_COLUMNS,
    TOPIC_ORDER,
    make_candles,
)
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize


def find_rule_violations(candle_log: DataFrame) -> DataFrame:
    """Validate one-minute candles, returning one row per input row and violated rule."""
    within_range = [
        F.col(p).between(F.col("low_price"), F.col("high_price"))
        for p in ("open_price", "close_price")
    ]
    violation_conditions = {
        "unaligned": period_offset("window_start", MINUTE) != 0,
        "wrong_width": F.col("window_start") != shift_timestamp("window_end", -MINUTE),
        "bad_count": F.col("trade_count") < 1,
        "bad_price": ~reduce(operator.and_, map(is_usable, PRICE_COLUMNS)),
        "bad_range": reduce(operator.and_, map(is_finite, PRICE_COLUMNS))
        & ~reduce(operator.and_, within_range),
    }
    violated_rules = F.array_compact(
        F.array(
            *[
                F.when(condition, rule)
                for rule, condition in violation_conditions.items()
            ]
        )
    )
    invalid_candles = candle_log.filter(
        reduce(operator.or_, violation_conditions.values())
    )
    return invalid_candles.select(
        *schemas.CANDLES.names, F.explode(violated_rules).alias("broken_rule")
    )


def _join_stored_and_fresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Full outer join on the candle key, with each side in a ``stored`` or ``fresh`` struct (null if unmatched)."""
    values = F.struct("window_end", *schemas.CANDLE_VALUES.names)
    return stored.select(*CANDLE_KEY, values.alias("stored")).join(
        fresh.select(*CANDLE_KEY, values.alias("fresh")), CANDLE_KEY, "full"
    )


def upsert_candles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert recomputed candles into the current ones, recording the action taken in ``outcome``.

    A recomputed candle with fewer ticks than the stored one comes from an incomplete source and is ignored.
    """
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("fresh.trade_count") >= F.col("stored.trade_count"), "replaced")
        .otherwise("kept")
    )
    selected_values = F.when(outcome == "kept", F.col("stored")).otherwise(
        F.col("fresh")
    )
    merged = _join_stored_and_fresh(stored, fresh).select(
        *CANDLE_KEY, selected_values.alias("winner"), outcome.alias("outcome")
    )
    return merged.select("*", "winner.*").select(*schemas.CANDLES.names, "outcome")


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Count matches and discrepancies between current and recomputed candles per symbol and day."""
    same_count = F.col("stored.trade_count") == F.col("fresh.trade_count")
    same_prices = reduce(
        operator.and_,
        [
            F.col(f"stored.{price}") == F.col(f"fresh.{price}")
            for price in PRICE_COLUMNS
        ],
    )
    daily = _join_stored_and_fresh(stored, fresh).groupBy(
        "symbol", utc_date("window_start").alias("candle_date")
    )
    return daily.agg(
        F.count_if(F.col("stored").isNull()).alias("missing_candles"),
        F.count_if(F.col("fresh").isNull()).alias("orphan_candles"),
        F.count_if(~same_count).alias("count_mismatches"),
        F.count_if(same_count & ~same_prices).alias("price_mismatches"),
        F.count_if(same_count & same_prices).alias("matching_candles"),
    )


def recompute_incomplete_candles(
    archive: DataFrame, stored: DataFrame, width: timedelta = MINUTE
) -> DataFrame:
    """Recompute candles with fewer ticks than the clean archive, reporting the difference as ``late_ticks``.

    Incomplete candles are identified from counts alone. They are materialized first so that Spark has accurate
    size statistics and, when there are few, can select their ticks without shuffling the archive.
    """
    ticks = archive.withColumn("window_start", period_start("event_timestamp", width))
    signed_counts = ticks.select(*CANDLE_KEY, F.lit(1).alias("ticks")).unionByName(
        stored.select(*CANDLE_KEY, (-F.col("trade_count")).alias("ticks"))
    )
    late_counts = materialize(
        signed_counts.groupBy(CANDLE_KEY)
        .agg(F.sum("ticks").alias("late_ticks"))
        .filter("late_ticks > 0")
    )
    candles = make_candles(
        salted_join(ticks, late_counts, CANDLE_KEY, "left_semi"), width, TOPIC_ORDER
    )
    return candles.join(late_counts, CANDLE_KEY).select(
        *schemas.CANDLES.names, "late_ticks"
    )
