"""Sessionization: grouping each symbol's ticks into sessions separated by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, to_micros, micros_between, period_number

SESSION_COLUMNS = ["symbol", "first_at", "last_at", "tick_count"]


def build_session_fragments(ticks: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return one span per symbol and time bucket of width ``max_gap``. Ticks in a bucket always share a session."""
    buckets = ticks.groupBy("symbol", period_number("event_timestamp", max_gap))
    spans = buckets.agg(
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.count("*").alias("tick_count"),
    )
    return spans.select(SESSION_COLUMNS)


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a symbol's spans wherever they overlap or are at most ``max_gap`` apart.

    Merging within each day first reduces the input of the per-symbol window to one row per session and day.
    """
    daily_spans = _merge_spans_within_group(
        spans.withColumn("day", period_number("first_at", DAY)),
        ["day", "symbol"],
        max_gap,
    )
    return _merge_spans_within_group(daily_spans, ["symbol"], max_gap)


def _merge_spans_within_group(
    spans: DataFrame, group_columns: list[str], max_gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(group_columns).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            micros_between(max_previous_end, "first_at") > to_micros(max_gap),
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(*group_columns, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("tick_count").alias("tick_count"),
        )
        .select(SESSION_COLUMNS)
    )
