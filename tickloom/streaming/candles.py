"""Streaming candle aggregation, written as upserts, as a revision log, or as finalized candles.

State is kept per symbol and window and is evicted by the watermark. Ticks are partially aggregated before the
shuffle, so a hot symbol puts no more load on the state store than a low-volume one.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    to_interval_string,
    period_start,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.candles import (
    TOPIC_ORDER,
    candle_aggregates,
    get_current_candles,
    resample_candles,
)
from tickloom.operators.ticks import extract_message_ticks
from tickloom.schemas import TableSpec, concat_schemas, required_fields
from tickloom.sources.commits import Batch
from tickloom.sources.tables import ParquetTable, Table
from tickloom.sources.workspace import cached
from tickloom.streaming.event_time import (
    WATERMARK_DELAY,
    WATERMARK_COLUMN,
    with_watermark,
)
from tickloom.streaming.queries import (
    StreamingOutput,
    for_each_batch,
    build_parquet_writer,
)

# A candle's trade count increases with every revision, so it serves as the version in the key.
REVISION_LOG = TableSpec(
    concat_schemas(required_fields(batch_day=schemas.DATE), schemas.CANDLES),
    key=("symbol", "window_start", "trade_count"),
    time_column="window_start",
    period_column="candle_date",
)
HOURLY_TABLE = TableSpec(
    concat_schemas(
        required_fields(symbol=schemas.STRING, hour_start=schemas.TIMESTAMP),
        schemas.CANDLE_VALUES,
        required_fields(candle_count=schemas.LONG),
    ),
    key=("symbol", "hour_start"),
    time_column="hour_start",
    period_column="candle_date",
)


def aggregate_live_candles(
    messages: DataFrame, width: timedelta, lateness: timedelta, **extra_aggs: Column
) -> DataFrame:
    """Aggregate messages into running candles, with any extra aggregates as the leading columns.

    A tick is dropped if its window ends ``lateness`` or more before the latest event time seen in earlier
    batches, across all symbols.
    """
    windows = with_watermark(extract_message_ticks(messages), lateness).groupBy(
        period_start("event_timestamp", width).alias("window_start"),
        "symbol",
        F.window(WATERMARK_COLUMN, to_interval_string(width)),
    )
    candles = windows.agg(
        *candle_aggregates(TOPIC_ORDER),
        *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return candles.withColumn(
        "window_end", shift_timestamp("window_start", width)
    ).select(*extra_aggs, *schemas.CANDLES.names)


def upsert_candles(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    width: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
    every: timedelta = MINUTE,
) -> StreamingOutput:
    """Maintain one current row per candle. Batches contain full candles, so the upsert is idempotent."""
    candles = aggregate_live_candles(messages, width, lateness)
    return for_each_batch(
        candles, lambda updates, _: table.upsert(updates), checkpoint, every
    )


def write_candle_revisions(
    messages: DataFrame,
    revision_log: Table,
    checkpoint: str,
    width: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
    every: timedelta = MINUTE,
) -> StreamingOutput:
    """Append every updated candle to the revision log, with the UTC date of its latest broker timestamp."""
    revisions = aggregate_live_candles(
        messages, width, lateness, batch_day=utc_date(F.max("broker_time"))
    )
    return for_each_batch(revisions, revision_log.append, checkpoint, every)


def write_finalized_candles(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    width: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingOutput:
    """Append each candle to a Parquet directory once, after the watermark passes the end of its window."""
    candles = aggregate_live_candles(messages, width, lateness).withColumn(
        "candle_date", utc_date("window_start")
    )
    return StreamingOutput(
        messages.sparkSession,
        build_parquet_writer(candles, path, ["candle_date"]),
        checkpoint,
        waits_for_watermark=True,
    )


def write_hourly_candles(
    revisions: DataFrame,
    minute_table: ParquetTable,
    hourly_table: ParquetTable,
    checkpoint: str,
    check_source: Callable[[], None],
) -> StreamingOutput:
    """Maintain hourly candles from minute-candle revisions, which may be out of order or arbitrarily late.

    If a newer revision lowers a high, the old value can't be retracted from an aggregate. The current minute
    candles are therefore stored in their own table, and each hour affected by a batch is recomputed from it.
    ``check_source`` is called before each batch and can raise to stop the stream.
    """
    hour_start = period_start("window_start", HOUR).alias("hour_start")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        check_source()
        with cached(get_current_candles(batch_df)) as updates:
            minute_table.merge(
                updates,
                lambda existing, incoming: get_current_candles(
                    existing.unionByName(incoming)
                ),
                batch,
            )
            recomputed = resample_candles(
                minute_table.read_periods_of(updates), HOUR, "hour_start"
            )
            affected_hours = updates.select("symbol", hour_start).distinct()
            hourly_table.upsert(
                recomputed.join(affected_hours, ["symbol", "hour_start"], "left_semi")
            )

    return for_each_batch(revisions, process_batch, checkpoint)
