"""Audit a topic's messages for offset gaps, out-of-order delivery, ingest lag and partition skew."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import decode_utf8
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_start,
)
from tickloom.operators.candles import CANDLE_KEY, TOPIC_ORDER, candle_aggregates
from tickloom.operators.series import Series
from tickloom.operators.ticks import (
    ARRIVAL_ORDER,
    extract_message_ticks,
    parse_messages,
)
from tickloom.sources.workspace import materialize

# Offsets are unique within a partition, so this is also the maximum number of rows per slice.
_OFFSETS_PER_SLICE = 20_000

# The quantile sketch's relative rank error is at most 1 / accuracy.
_LAG_QUANTILE_ACCURACY = 5_000


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offset_series = Series(("msg_partition",), ("msg_offset",), _OFFSETS_PER_SLICE)
    offsets = messages.select("msg_partition", "msg_offset", "broker_time")
    with_previous = offset_series.previous(offsets, "msg_offset", "broker_time")
    missing_count = F.col("msg_offset") - F.col("previous_msg_offset") - 1
    return with_previous.filter(missing_count > 0).select(
        "msg_partition",
        (F.col("previous_msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        F.col("previous_broker_time").alias("before_time"),
        F.col("broker_time").alias("after_time"),
    )


def find_partition_stalls(
    messages: DataFrame, gap_threshold: timedelta, min_share: float
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` after which a partition delivered a backlog of delayed ticks.

    ``held_ticks`` counts ticks with an event time inside the gap and an ingest lag above ``gap_threshold``, however
    long after the gap they arrived. ``expected_ticks`` estimates that count from the message rate in the last
    ``gap_threshold``-wide period before the gap. An idle partition may still deliver an isolated late tick, so a stall
    requires more than one delayed tick and at least ``min_share`` of the expected count.
    """
    group_keys = ["msg_partition", "period"]
    is_delayed = F.col("reject_reason").isNull() & (
        micros_between("event_timestamp", "broker_time") > to_micros(gap_threshold)
    )
    with_period = parse_messages(messages).withColumn(
        "period", period_start("broker_time", gap_threshold)
    )
    arrivals = materialize(
        with_period.groupBy(
            *group_keys,
            F.when(is_delayed, F.col("event_timestamp")).alias("waiting_since"),
        ).agg(
            F.min("broker_time").alias("first_at"),
            F.max("broker_time").alias("last_at"),
            F.count("*").alias("sent"),
        )
    )
    periods = arrivals.groupBy(group_keys).agg(
        F.min("first_at").alias("resumed_at"),
        F.max("last_at").alias("last_at"),
        F.sum("sent").alias("rate"),
    )
    with_previous = Series(("msg_partition",), ("period",), DAY).previous(
        periods, "last_at", "rate"
    )
    gap_micros = micros_between("previous_last_at", "resumed_at")
    gap = F.struct(
        F.col("previous_last_at").alias("stalled_from"),
        "resumed_at",
        (gap_micros / to_micros(SECOND)).alias("stalled_seconds"),
        (F.col("previous_rate") * (gap_micros / to_micros(gap_threshold) - 1)).alias(
            "expected_ticks"
        ),
    )
    gaps = with_previous.filter(gap_micros > to_micros(gap_threshold)).select(
        "msg_partition", gap.alias("pause")
    )
    gaps_with_counts = _count_delayed_ticks(gaps, arrivals).select(
        "msg_partition", "pause.*", "held_ticks"
    )
    return gaps_with_counts.filter(
        (F.col("held_ticks") > 1)
        & (F.col("held_ticks") >= min_share * F.col("expected_ticks"))
    )


def _count_delayed_ticks(gaps: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count the delayed ticks whose event time falls strictly inside each gap.

    Gaps within a partition don't overlap, so a tick can only match the last gap that starts before its event time.
    """
    delayed = arrivals.filter(F.col("waiting_since").isNotNull())
    delayed_counts = delayed.groupBy(
        "msg_partition", F.col("waiting_since").alias("since")
    ).agg(F.sum("sent").alias("sent"))
    gap_starts = gaps.withColumns(
        {"since": F.col("pause.stalled_from"), "is_pause": F.lit(True)}
    )
    timeline = delayed_counts.withColumn("is_pause", F.lit(False)).unionByName(
        gap_starts, allowMissingColumns=True
    )
    ticks_first_series = Series(("msg_partition",), ("since", "is_pause"), QUARTER_HOUR)
    matched = ticks_first_series.running(
        timeline, pause=(F.max, F.col("pause"))
    ).filter("since < pause.resumed_at")
    return matched.groupBy("msg_partition", "pause").agg(
        F.sum("sent").alias("held_ticks")
    )


def audit_symbol_ordering(messages: DataFrame) -> DataFrame:
    """Count ticks, partitions, mismatched message keys and out-of-order ticks per symbol."""
    key_mismatch = (~F.col("msg_key").eqNullSafe(F.col("symbol").cast("binary"))).alias(
        "wrong"
    )
    ticks = materialize(
        extract_message_ticks(messages).select(
            "symbol", "msg_partition", "msg_offset", "event_time", key_mismatch
        )
    )
    offset_series = Series(
        ("symbol", "msg_partition"), ("msg_offset",), _OFFSETS_PER_SLICE
    )
    with_running_max = offset_series.running(
        ticks, newest_before=(F.max, F.col("event_time"))
    )
    per_partition = with_running_max.groupBy("symbol", "msg_partition").agg(
        F.count("*").alias("ticks"),
        F.count_if("wrong").alias("wrong"),
        F.count_if(F.col("event_time") < F.col("newest_before")).alias("overtaken"),
    )
    return per_partition.groupBy("symbol").agg(
        F.sum("ticks").alias("tick_count"),
        F.count("*").alias("partition_count"),
        F.sum("wrong").alias("wrong_keys"),
        F.sum("overtaken").alias("out_of_order"),
    )


def find_arrival_order_differences(messages: DataFrame) -> DataFrame:
    """Return one-minute candles whose open or close differs between arrival order and event-time order."""
    arrival = F.struct(*ARRIVAL_ORDER, "price")
    ticks_by_minute = extract_message_ticks(messages).groupBy(
        period_start("event_timestamp", MINUTE).alias("window_start"), "symbol"
    )
    candles = ticks_by_minute.agg(
        *candle_aggregates(TOPIC_ORDER),
        F.min(arrival)["price"].alias("arrival_open"),
        F.max(arrival)["price"].alias("arrival_close"),
    )
    mismatches = candles.filter(
        "open_price <> arrival_open OR close_price <> arrival_close"
    )
    return mismatches.select(
        *CANDLE_KEY,
        "trade_count",
        "open_price",
        "arrival_open",
        "close_price",
        "arrival_close",
    )


def compute_ingest_lag(messages: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of the lag from event to broker time in milliseconds, using mergeable sketches."""
    lag_ms = F.unix_millis("broker_time") - F.col("event_time")
    quantiles = F.percentile_approx(lag_ms, [0.5, 0.95, 0.99], _LAG_QUANTILE_ACCURACY)
    ticks_by_hour = extract_message_ticks(messages).groupBy(
        period_start("broker_time", HOUR).alias("hour_start")
    )
    return ticks_by_hour.agg(
        F.count("*").alias("tick_count"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p95_ms"),
        quantiles[2].alias("p99_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def find_frequent_keys(messages: DataFrame, min_share: float) -> DataFrame:
    """Find hot keys with at least ``min_share`` of a partition's keyed messages; keys just below may also appear.

    A frequent-items sketch uses constant memory regardless of key cardinality. It is sized to keep the error
    below 10% of ``min_share``, and the threshold is lowered by the same margin.
    """
    threshold = 0.9 * min_share
    sketch = F.call_function(
        "approx_top_k",
        F.hex("msg_key"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(100 / min_share)),
    )
    keyed = messages.filter(F.col("msg_key").isNotNull())
    per_partition = keyed.groupBy("msg_partition").agg(
        sketch.alias("keys"), F.count("*").alias("keyed_messages")
    )
    return (
        per_partition.select("msg_partition", "keyed_messages", F.inline("keys"))
        .filter(F.col("count") >= threshold * F.col("keyed_messages"))
        .select(
            "msg_partition",
            F.col("item").alias("key_hex"),
            decode_utf8(F.unhex("item")).alias("symbol"),
            F.col("count").alias("estimated_messages"),
            "keyed_messages",
        )
    )


def compute_message_traffic(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and rejects per partition and minute of broker time."""
    return merge_traffic_counts(
        parse_messages(messages).select(
            "msg_partition",
            period_start("broker_time", MINUTE).alias("minute_start"),
            F.lit(1).alias("message_count"),
            F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("payload_bytes"),
            F.col("reject_reason").isNotNull().cast("int").alias("rejected_count"),
        )
    )


def merge_traffic_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial traffic counts into one row per partition and minute."""
    sums = [
        F.sum(name).alias(name)
        for name in ("message_count", "payload_bytes", "rejected_count")
    ]
    totals = partial_counts.groupBy("msg_partition", "minute_start").agg(*sums)
    return totals.withColumn(
        "reject_rate", F.col("rejected_count") / F.col("message_count")
    )
