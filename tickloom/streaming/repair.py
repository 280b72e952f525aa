"""Backfill the candle table with late-arriving ticks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import (
    EPOCH,
    MINUTE,
    as_utc,
    in_range,
    date_overlaps_range,
)
from tickloom.operators.candle_upkeep import recompute_incomplete_candles
from tickloom.sources.archives import Archive
from tickloom.sources.tables import Table
from tickloom.sources.workspace import materialize


def repair_candles(
    spark: SparkSession,
    clean_archive: Archive,
    candle_table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Recompute, upsert and return the candles whose tick count is lower than the archive's.

    Other candles are unchanged, so the repair is idempotent. If given, ``start`` and ``end`` must align with
    candle boundaries, and they limit the archive scan to the matching dates.
    """
    if any((as_utc(bound) - EPOCH) % width for bound in (start, end) if bound):
        raise ValueError("a repair must not begin or end in the middle of a candle")
    time_filter = date_overlaps_range("event_date", start, end) & in_range(
        "event_timestamp", start, end
    )
    ticks = clean_archive.read(spark).filter(time_filter)
    repaired = materialize(
        recompute_incomplete_candles(ticks, candle_table.read(start, end), width)
    )
    candle_table.upsert(repaired)
    return repaired
