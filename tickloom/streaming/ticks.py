"""Streaming queries that maintain tables derived from ticks.

A watermark can't bound state when a query must handle arbitrarily late data. Those queries store their
state in the target table, and each micro-batch reads only the daily or hourly partitions it affects.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import EPOCH, to_micros, period_start, shift_timestamp
from tickloom.operators.candles import TOPIC_ORDER
from tickloom.operators.sessions import merge_spans, build_session_fragments
from tickloom.operators.ticks import extract_message_ticks
from tickloom.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TICK_TABLE,
    TICKS,
    TIMESTAMP,
    TableSpec,
    required_fields,
)
from tickloom.sources.commits import Batch
from tickloom.sources.tables import ParquetTable, Table
from tickloom.sources.workspace import cached
from tickloom.streaming.event_time import (
    WATERMARK_DELAY,
    WATERMARK_COLUMN,
    with_watermark,
)
from tickloom.streaming.queries import StreamingOutput, for_each_batch

DISTINCT_TICK_TABLE = replace(TICK_TABLE, period_column="event_hour", hourly=True)
LATEST_PRICE_TABLE = TableSpec(
    required_fields(
        symbol=STRING, event_timestamp=TIMESTAMP, price=DOUBLE, tick_count=LONG
    ),
    key=("symbol",),
)
SLIDING_STATS_TABLE = TableSpec(
    required_fields(
        symbol=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        tick_count=LONG,
        avg_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
    ),
    key=("symbol", "window_start"),
    time_column="window_start",
    period_column="window_hour",
    hourly=True,
)

# Partitioned by session end date, so all open sessions are in the most recent partitions.
SESSION_TABLE = TableSpec(
    required_fields(
        symbol=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, tick_count=LONG
    ),
    key=("symbol", "first_at"),
    time_column="last_at",
    period_column="end_date",
)


def write_deduplicated_ticks(
    messages: DataFrame, table: ParquetTable, checkpoint: str
) -> StreamingOutput:
    """Deduplicate and append ticks, regardless of how late a duplicate arrives."""
    ticks = extract_message_ticks(messages).select(TICKS.names)
    return for_each_batch(
        ticks, lambda batch_df, _: table.insert_missing(batch_df.distinct()), checkpoint
    )


def write_latest_prices(
    messages: DataFrame, table: Table, checkpoint: str
) -> StreamingOutput:
    """Upsert each symbol's latest tick by event time, along with its tick count. State is one row per symbol."""
    latest_tick = F.max(F.struct("event_timestamp", *TOPIC_ORDER, "price"))
    latest_prices = (
        extract_message_ticks(messages)
        .groupBy("symbol")
        .agg(
            latest_tick["event_timestamp"].alias("event_timestamp"),
            latest_tick["price"].alias("price"),
            F.count("*").alias("tick_count"),
        )
    )
    return for_each_batch(
        latest_prices, lambda batch_df, _: table.upsert(batch_df), checkpoint
    )


def write_sliding_stats(
    ticks: DataFrame,
    table: Table,
    checkpoint: str,
    duration: timedelta,
    slide: timedelta,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingOutput:
    """Upsert the count, mean, max and min of usable prices over windows of ``duration`` starting every ``slide``.

    A window's state is evicted once the watermark passes its end.
    """
    if duration % slide:
        raise ValueError("the length of a window must be a multiple of the step")
    latest_start = period_start("event_timestamp", slide)
    window_ends = F.array(
        [
            shift_timestamp(latest_start, duration - i * slide)
            for i in range(duration // slide)
        ]
    )
    exploded = ticks.filter(is_usable("price")).withColumn(
        "window_end", F.explode(window_ends)
    )
    # The latest window ends a full duration after the latest tick's slide interval starts, so add that to the delay.
    windows = with_watermark(exploded, lateness + duration, "window_end").groupBy(
        "window_end", "symbol", WATERMARK_COLUMN
    )
    stats = windows.agg(
        F.count("*").alias("tick_count"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    )
    stats_with_start = stats.withColumn(
        "window_start", shift_timestamp("window_end", -duration)
    )
    return for_each_batch(
        stats_with_start, lambda batch_df, _: table.upsert(batch_df), checkpoint
    )


def write_feed_sessions(
    ticks: DataFrame, table: ParquetTable, checkpoint: str, gap: timedelta
) -> StreamingOutput:
    """Maintain each symbol's sessions, including open ones, from ticks that may arrive out of order.

    Spark's built-in session windows shuffle each symbol to a single task and emit a session only after it closes.
    Instead, each micro-batch is aggregated into session fragments and merged with stored sessions within ``gap``.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(build_session_fragments(batch_df, gap)) as fragments:
            min_micros = fragments.agg(F.unix_micros(F.min("first_at"))).first()[0]
            if min_micros is None:
                return
            bounds = fragments.groupBy("symbol").agg(
                shift_timestamp(F.min("first_at"), -gap).alias("reach_from"),
                shift_timestamp(F.max("last_at"), gap).alias("reach_to"),
            )
            scan_start = (
                EPOCH + timedelta(microseconds=min_micros) - gap
                if min_micros > to_micros(gap)
                else None
            )
            overlaps = (F.col("last_at") >= F.col("reach_from")) & (
                F.col("first_at") <= F.col("reach_to")
            )
            candidates = (
                table.read(start=scan_start)
                .join(bounds, "symbol")
                .filter(overlaps)
                .select(fragments.columns)
            )
            table.exchange(
                candidates, merge_spans(fragments.unionByName(candidates), gap), batch
            )

    return for_each_batch(
        ticks.select("symbol", "event_timestamp"), merge_batch, checkpoint
    )
