"""Streaming jobs that maintain tables incrementally.

Each job processes all available input, then reads back and returns its table. Rerunning with the same
``output_dir`` resumes from the checkpoint and processes only new files. If ``every`` is set, the job keeps
running at that trigger interval until it is stopped.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import MINUTE
from tickloom.schemas import CANDLE_TABLE, CANDLES
from tickloom.sources import parquet
from tickloom.sources.datasets import (
    CANDLE_LOG,
    QUOTE_RESPONSES,
    STORED_TICKS,
    TICK_MESSAGES,
    Inputs,
)
from tickloom.sources.tables import ParquetTable
from tickloom.sources.workspace import resolve_output_dir
from tickloom.streaming import alerts, candles, monitoring, ticks
from tickloom.streaming.event_time import WATERMARK_DELAY


def stream_closed_candles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lateness: timedelta = WATERMARK_DELAY,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit each candle once, after it is finalized, for consumers that can't handle revisions."""
    folder = resolve_output_dir(spark, output_dir)
    messages = TICK_MESSAGES.stream(spark, inputs)
    candles.write_finalized_candles(
        messages, f"{folder}/closed_candles", f"{folder}/checkpoint", lateness=lateness
    ).run(every)
    return parquet.read(spark, CANDLES, f"{folder}/closed_candles").select(
        CANDLES.names
    )


def stream_hourly_candles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll up the candle log stream into hourly candles, using the latest revision of each minute candle."""
    folder = resolve_output_dir(spark, output_dir)
    minute_table = ParquetTable(spark, f"{folder}/current_candles", CANDLE_TABLE)
    hourly_table = ParquetTable(spark, f"{folder}/hourly_candles", candles.HOURLY_TABLE)
    revisions = CANDLE_LOG.stream_with_repeats(spark, inputs)
    check_append_only = partial(CANDLE_LOG.check_only_grows, spark, inputs)
    candles.write_hourly_candles(
        revisions, minute_table, hourly_table, f"{folder}/checkpoint", check_append_only
    ).run(every)
    return hourly_table.read()


def stream_dedupe_ticks(
    spark: SparkSession,
    inputs: Inputs,
    *,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of the topic's ticks."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/distinct_ticks", ticks.DISTINCT_TICK_TABLE)
    ticks.write_deduplicated_ticks(
        TICK_MESSAGES.stream(spark, inputs), table, f"{folder}/checkpoint"
    ).run(every)
    return table.read()


def stream_latest_prices(
    spark: SparkSession,
    inputs: Inputs,
    *,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of each symbol's latest price. Late ticks never overwrite a newer price."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/latest_prices", ticks.LATEST_PRICE_TABLE)
    ticks.write_latest_prices(
        TICK_MESSAGES.stream(spark, inputs), table, f"{folder}/checkpoint"
    ).run(every)
    return table.read()


def stream_sliding_stats(
    spark: SparkSession,
    inputs: Inputs,
    *,
    length: timedelta = 5 * MINUTE,
    step: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the tick files and maintain price statistics over sliding windows."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/sliding_stats", ticks.SLIDING_STATS_TABLE)
    stream = STORED_TICKS.stream(spark, inputs)
    ticks.write_sliding_stats(
        stream, table, f"{folder}/checkpoint", length, step, lateness
    ).run(every)
    return table.read()


def stream_feed_sessions(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pause: timedelta = MINUTE,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the tick files and sessionize each symbol's ticks, using ``pause`` as the inactivity gap."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/sessions", ticks.SESSION_TABLE)
    ticks.write_feed_sessions(
        STORED_TICKS.stream(spark, inputs), table, f"{folder}/checkpoint", pause
    ).run(every)
    return table.read()


def stream_price_jump_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    tolerance: float = 0.01,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert when the relative change from a symbol's previous price to its latest exceeds ``tolerance``."""
    folder = resolve_output_dir(spark, output_dir)
    alert_table = ParquetTable(spark, f"{folder}/alerts", alerts.ALERT_TABLE)
    state_table = ParquetTable(
        spark, f"{folder}/last_taken", alerts.LAST_ACCEPTED_TICK_TABLE
    )
    messages = TICK_MESSAGES.stream(spark, inputs)
    alerts.write_price_jump_alerts(
        messages, alert_table, state_table, f"{folder}/checkpoint", tolerance
    ).run(every)
    return alert_table.read()


def stream_quote_deliveries(
    spark: SparkSession,
    inputs: Inputs,
    *,
    longest_delay: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join captured quotes to the topic's messages to measure delivery latency to the broker."""
    folder = resolve_output_dir(spark, output_dir)
    streams = QUOTE_RESPONSES.stream(spark, inputs), TICK_MESSAGES.stream(spark, inputs)
    delivery_table = ParquetTable(
        spark, f"{folder}/deliveries", monitoring.DELIVERY_TABLE
    )
    state_table = ParquetTable(spark, f"{folder}/stamps", monitoring.JOIN_STATE_TABLE)
    monitoring.write_quote_deliveries(
        *streams, delivery_table, state_table, f"{folder}/checkpoint", longest_delay
    ).run(every)
    return delivery_table.read().select(
        "response_id", "msg_partition", "msg_offset", "symbol", "delay_ms"
    )


def stream_ingest_monitor(
    spark: SparkSession,
    inputs: Inputs,
    *,
    every: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track throughput and reject counts per partition and minute, so that dropped messages are visible."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/traffic", monitoring.TRAFFIC_TABLE)
    monitoring.write_ingest_metrics(
        TICK_MESSAGES.stream(spark, inputs), table, f"{folder}/checkpoint"
    ).run(every)
    return table.read()
