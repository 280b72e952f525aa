"""Batch analysis of the late ticks that the candle stream's watermark drops from a topic.

The stream is modeled as one micro-batch per ``cadence`` of broker time. A batch's watermark is the maximum event
time across all earlier batches and all symbols, minus the lateness limit. A tick is dropped if its candle window
ends at or before that watermark.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from tickloom.operators.series import Series
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize

_BATCH_SERIES = Series((), ("batch",), DAY)


def find_late_ticks(
    ticks: DataFrame, cadence: timedelta, lateness: timedelta
) -> DataFrame:
    """Return the ticks that the stream drops, each with its candle's window end and its batch's watermark."""
    output_columns = [
        "msg_partition",
        "msg_offset",
        "symbol",
        "event_timestamp",
        "window_end",
    ]
    batched = materialize(
        _assign_batch_and_window(ticks, cadence).select(*output_columns, "batch")
    )
    watermark = shift_timestamp("leader", -lateness)
    with_leader = _add_watermark_leader(batched, F.col("event_timestamp"))
    return with_leader.filter(F.col("window_end") <= watermark).select(
        *output_columns, watermark.alias("watermark_at")
    )


def count_dropped_ticks_by_limit(
    ticks: DataFrame, cadence: timedelta, limits: Sequence[timedelta]
) -> DataFrame:
    """Return the count and fraction of dropped ticks for each lateness limit. Both are 0 for empty input."""
    limit = F.explode(
        F.array(
            [
                F.lit(to_micros(lateness)).cast("long")
                for lateness in sorted(set(limits))
            ]
        )
    )
    is_dropped = micros_between("window_end", "leader.event_timestamp") >= F.col(
        "limit"
    )
    zero_row = ticks.sparkSession.range(1).toDF("ticks")
    scenarios = (
        _count_arrivals(ticks, cadence)
        .unionByName(zero_row, allowMissingColumns=True)
        .withColumn("limit", limit)
    )
    drop_counts = scenarios.groupBy(
        (F.col("limit") / to_micros(SECOND)).alias("lateness_seconds")
    ).agg(
        F.sum("ticks").alias("tick_count"),
        _sum_ticks_where(is_dropped).alias("dropped_ticks"),
    )
    return drop_counts.withColumn(
        "dropped_share", F.col("dropped_ticks") / F.greatest("tick_count", F.lit(1))
    )


def find_fast_clocks(
    ticks: DataFrame, cadence: timedelta, lateness: timedelta
) -> DataFrame:
    """Return the symbols whose ticks pushed the watermark past a batch's start in broker time, and the data loss.

    ``max_lead_ms`` is the most that such a tick's event time exceeded its broker time. ``lost_ticks`` counts the
    dropped ticks in those batches, across all symbols, that a watermark based on broker time would have kept.
    """
    watermark = shift_timestamp("leader.event_timestamp", -lateness)
    is_lost = (F.col("window_end") <= watermark) & (
        F.col("window_end") > shift_timestamp("batch", -lateness)
    )
    affected_arrivals = _count_arrivals(ticks, cadence).filter(
        watermark > F.col("batch")
    )
    return affected_arrivals.groupBy(F.col("leader.symbol").alias("symbol")).agg(
        F.count_distinct("batch").alias("batches_ahead"),
        F.max("leader.lead_ms").alias("max_lead_ms"),
        _sum_ticks_where(is_lost).alias("lost_ticks"),
    )


def _assign_batch_and_window(ticks: DataFrame, cadence: timedelta) -> DataFrame:
    window_end = shift_timestamp(period_start("event_timestamp", MINUTE), MINUTE)
    return ticks.withColumns(
        {"batch": period_start("broker_time", cadence), "window_end": window_end}
    )


def _sum_ticks_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("ticks")).otherwise(0))


def _count_arrivals(ticks: DataFrame, cadence: timedelta) -> DataFrame:
    """Count ticks per batch and window end, and add the batch's ``leader``. Each group is kept or dropped whole."""
    grouped = _assign_batch_and_window(ticks, cadence).groupBy("batch", "window_end")
    lead_ms = (F.col("event_time") - F.unix_millis("broker_time")).alias("lead_ms")
    latest_tick = F.max(F.struct("event_timestamp", "symbol", lead_ms))
    counts = materialize(
        grouped.agg(F.count("*").alias("ticks"), latest_tick.alias("newest"))
    )
    return _add_watermark_leader(counts, F.col("newest"))


def _add_watermark_leader(df: DataFrame, candidate: Column) -> DataFrame:
    """Add ``leader``, the maximum of ``candidate`` over all earlier batches, or null in the first batch."""
    batch_maxima = df.groupBy("batch").agg(F.max(candidate).alias("newest"))
    leaders = _BATCH_SERIES.running(batch_maxima, leader=(F.max, F.col("newest")))
    return salted_join(df, materialize(leaders.select("batch", "leader")), ["batch"])
