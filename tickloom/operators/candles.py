"""Aggregate ticks into OHLC candles, and deduplicate, resample and gap-fill stored candles."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_offset,
    period_start,
    shift_timestamp,
)
from tickloom.operators.series import Series

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_KEY = ["symbol", "window_start"]
CANDLE_SERIES = Series(("symbol",), ("window_start",), DAY)

# Tie-breaker columns for ticks read from a topic that share the same millisecond.
TOPIC_ORDER = ("msg_offset", "msg_partition")

# Later revisions have a higher trade count. The other columns only break ties deterministically.
_REVISION_ORDER = (
    "trade_count",
    "close_price",
    "high_price",
    "low_price",
    "open_price",
    "window_end",
)


def candle_aggregates(tie_break: Sequence[str] = ()) -> list[Column]:
    """Return the OHLC and trade count aggregate expressions for a group of ticks.

    Open and close are chosen by event time, then ``tie_break``, then price. They don't depend on row order,
    so they support partial aggregation and are deterministic under any partitioning. NaN sorts above every number.
    """
    sort_key = F.struct(
        F.unix_micros("event_timestamp").alias("time"), *tie_break, "price"
    )
    return [
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
        F.count("*").alias("trade_count"),
    ]


def make_candles(
    ticks: DataFrame, width: timedelta = MINUTE, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ticks into one candle per symbol and non-empty, epoch-aligned window."""
    grouped = ticks.groupBy(
        period_start("event_timestamp", width).alias("window_start"), "symbol"
    )
    candles = grouped.agg(*candle_aggregates(tie_break))
    return candles.withColumn(
        "window_end", shift_timestamp("window_start", width)
    ).select(schemas.CANDLES.names)


def count_revisions(candle_log: DataFrame) -> DataFrame:
    """Return each candle's latest revision, its logged row count and the ticks overcounted by its other rows."""
    grouped = candle_log.groupBy("window_start", "symbol").agg(
        F.max(F.struct(*_REVISION_ORDER)).alias("current"),
        F.count("*").alias("logged_rows"),
        F.sum("trade_count").alias("logged_ticks"),
    )
    overcount = F.col("logged_ticks") - F.col("trade_count")
    return grouped.select("*", "current.*").select(
        *schemas.CANDLES.names, "logged_rows", overcount.alias("overcount")
    )


def get_current_candles(candle_log: DataFrame) -> DataFrame:
    """Deduplicate a candle log, keeping the latest revision of each candle."""
    return count_revisions(candle_log).select(schemas.CANDLES.names)


def _rollup_aggregates(order_column: str, candle_count: Column) -> list[Column]:
    return [
        F.min_by("open_price", order_column).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_column).alias("close_price"),
        F.sum("trade_count").alias("trade_count"),
        candle_count.alias("candle_count"),
    ]


def resample_candles(
    candles: DataFrame, width: timedelta, start_column: str
) -> DataFrame:
    """Resample current candles into wider epoch-aligned windows, each with its ``candle_count``."""
    grouped = candles.groupBy(
        "symbol", period_start("window_start", width).alias(start_column)
    )
    return grouped.agg(*_rollup_aggregates("window_start", F.count("*")))


def roll_up(candles: DataFrame, widths_in_minutes: Sequence[int]) -> DataFrame:
    """Roll up current candles to several window widths at once.

    Candles are pre-aggregated to the greatest common divisor of the widths, so only those rows are exploded.
    """
    base_candles = resample_candles(
        candles, math.gcd(*widths_in_minutes) * MINUTE, "part_start"
    )
    exploded = base_candles.withColumn(
        "width_minutes", F.explode(F.lit(sorted(set(widths_in_minutes))))
    )
    start_micros = F.unix_micros("part_start")
    width_micros = F.col("width_minutes").cast("long") * to_micros(MINUTE)
    bucket_start = F.timestamp_micros(
        start_micros - F.pmod(start_micros, width_micros)
    ).alias("bucket_start")
    grouped = exploded.groupBy("width_minutes", "symbol", bucket_start)
    return grouped.agg(*_rollup_aggregates("part_start", F.sum("candle_count")))


def fill_gaps(candles: DataFrame, longest_gap: int) -> DataFrame:
    """Forward-fill gaps of up to ``longest_gap`` minutes in current candles using the previous close.

    Candles that are not aligned to a minute boundary are dropped.
    """
    aligned = candles.filter(period_offset("window_start", MINUTE) == 0)
    with_next_start = CANDLE_SERIES.nearby(
        aligned,
        lambda window: {"next_start": F.lead("window_start").over(window)},
        after=(longest_gap + 1) * MINUTE,
    )
    gap_minutes = (
        micros_between("window_start", "next_start") / to_micros(MINUTE)
    ).cast("long") - 1
    minute_offsets = F.sequence(
        F.lit(0), F.when(gap_minutes <= longest_gap, gap_minutes).otherwise(0)
    )
    is_filled = F.col("minute") > 0
    return with_next_start.withColumn("minute", F.explode(minute_offsets)).select(
        "symbol",
        F.timestamp_micros(
            F.unix_micros("window_start") + F.col("minute") * to_micros(MINUTE)
        ).alias("window_start"),
        *[
            F.when(is_filled, F.col("close_price")).otherwise(F.col(price)).alias(price)
            for price in PRICE_COLUMNS
        ],
        F.when(is_filled, 0).otherwise(F.col("trade_count")).alias("trade_count"),
        is_filled.alias("is_filled"),
    )
