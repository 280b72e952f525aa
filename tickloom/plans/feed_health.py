"""Audit jobs for the topic and its upstream price feeds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND
from tickloom.operators import activity, tick_quality, topic_audits
from tickloom.operators.drift import profile_json_fields
from tickloom.operators.freshness import compute_serving_lag
from tickloom.operators.lateness import (
    find_fast_clocks,
    find_late_ticks,
    count_dropped_ticks_by_limit,
)
from tickloom.operators.points import to_price_points
from tickloom.operators.ticks import extract_message_ticks
from tickloom.sources import parquet
from tickloom.sources.datasets import CANDLE_LOG, STORED_TICKS, TICK_MESSAGES, Inputs
from tickloom.sources.workspace import resolve_output_dir
from tickloom.streaming.event_time import WATERMARK_DELAY

CANDIDATE_LATENESS_LIMITS = (
    0 * SECOND,
    30 * SECOND,
    WATERMARK_DELAY,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    DAY,
)


def late_tick_audit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cadence: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """List the ticks that a live candle stream would drop with the given trigger interval and watermark delay."""
    return find_late_ticks(
        extract_message_ticks(TICK_MESSAGES.read(spark, inputs)), cadence, lateness
    )


def lateness_limit_losses(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cadence: timedelta = MINUTE,
    limits: Sequence[timedelta] = CANDIDATE_LATENESS_LIMITS,
) -> DataFrame:
    """Count the ticks that a live candle stream would drop for each candidate watermark delay."""
    return count_dropped_ticks_by_limit(
        extract_message_ticks(TICK_MESSAGES.read(spark, inputs)), cadence, limits
    )


def fast_clock_audit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cadence: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Find symbols whose producer clocks run ahead, and count the on-time ticks dropped due to that clock skew."""
    return find_fast_clocks(
        extract_message_ticks(TICK_MESSAGES.read(spark, inputs)), cadence, lateness
    )


def offset_gap_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the missing offset ranges in each partition to detect message loss."""
    return topic_audits.find_offset_gaps(TICK_MESSAGES.read(spark, inputs))


def partition_stall_audit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    silence: timedelta = MINUTE,
    min_share: float = 0.25,
) -> DataFrame:
    """List partition stalls, which cause ticks to arrive late for their candle windows."""
    return topic_audits.find_partition_stalls(
        TICK_MESSAGES.read(spark, inputs), silence, min_share
    )


def payload_schema_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile payload fields and types by day to detect schema drift that the tick parser ignores or rejects."""
    return profile_json_fields(TICK_MESSAGES.read(spark, inputs))


def symbol_spelling_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List spelling variants that split a symbol's ticks across series, each with the most frequent spelling."""
    return tick_quality.find_symbol_variants(STORED_TICKS.read(spark, inputs))


def symbol_ordering_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report per symbol whether a consumer can rely on arrival order for open and close prices."""
    return topic_audits.audit_symbol_ordering(TICK_MESSAGES.read(spark, inputs))


def arrival_order_candle_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the candles whose open or close would be wrong if computed in arrival order."""
    return topic_audits.find_arrival_order_differences(
        TICK_MESSAGES.read(spark, inputs)
    )


def serving_table_freshness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report per symbol how far the tick and candle tables lag behind the topic."""
    ticks = extract_message_ticks(TICK_MESSAGES.read(spark, inputs))
    return compute_serving_lag(
        ticks, STORED_TICKS.read(spark, inputs), CANDLE_LOG.read(spark, inputs)
    )


def approx_ingest_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate hourly percentiles of the lag from event time to broker time, to help choose a watermark delay."""
    return topic_audits.compute_ingest_lag(TICK_MESSAGES.read(spark, inputs))


def approx_busiest_keys(
    spark: SparkSession, inputs: Inputs, *, share: float = 0.05
) -> DataFrame:
    """Find the hot keys in each partition to help reduce partition skew."""
    return topic_audits.find_frequent_keys(TICK_MESSAGES.read(spark, inputs), share)


def approx_distinct_ticks(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Write compact hourly summaries and use them to estimate active symbol and distinct tick counts."""
    summaries = activity.build_hourly_summaries(STORED_TICKS.read(spark, inputs))
    return activity.estimate_activity(
        parquet.write_and_read_back(
            summaries, f"{resolve_output_dir(spark, output_dir)}/hourly_summaries"
        )
    )


def feed_outages(
    spark: SparkSession, inputs: Inputs, *, silence: timedelta = 3 * MINUTE
) -> DataFrame:
    """List each symbol's feed outages and whether other feeds were active during them."""
    return tick_quality.find_outages(STORED_TICKS.read(spark, inputs), silence)


def frozen_price_runs(
    spark: SparkSession, inputs: Inputs, *, min_points: int = 10
) -> DataFrame:
    """Find runs of unchanged prices, which indicate a stale feed."""
    return tick_quality.find_stale_price_runs(
        to_price_points(STORED_TICKS.read(spark, inputs)), min_points
    )


def price_spikes(
    spark: SparkSession, inputs: Inputs, *, neighbours: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Flag isolated price outliers, relative to the rolling median, that would distort a candle's high or low."""
    return tick_quality.find_price_spikes(
        to_price_points(STORED_TICKS.read(spark, inputs)), neighbours, tolerance
    )
