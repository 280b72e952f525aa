"""Jobs that build, repair and reorganize tick tables. None of them modifies its input."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date
from tickloom.operators import tick_quality
from tickloom.operators.recovery import recover_ticks
from tickloom.operators.ticks import (
    parse_payloads,
    extract_payload_ticks,
    reject_records,
)
from tickloom.schemas import CANDLE_HISTORY, TICK_TABLE, TICKS, NotNullViolationError
from tickloom.sources import parquet
from tickloom.sources.datasets import RAW_PAYLOADS, STORED_TICKS, TICK_MESSAGES, Inputs
from tickloom.sources.retention import ColdArchive, expire_ticks, reconcile_retention
from tickloom.sources.tables import ParquetTable
from tickloom.sources.workspace import resolve_output_dir

_log = logging.getLogger(__name__)


def _get_tick_table(spark: SparkSession, output_dir: str | None) -> ParquetTable:
    return ParquetTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/ticks", TICK_TABLE
    )


def clean_ticks(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean archive from the raw archive, dropping payloads that aren't valid ticks."""
    ticks = extract_payload_ticks(RAW_PAYLOADS.read(spark, inputs)).withColumn(
        "event_date", utc_date("event_timestamp")
    )
    return parquet.write_and_read_back(
        ticks, f"{resolve_output_dir(spark, output_dir)}/clean", ["event_date"]
    ).drop("event_date")


def quarantine_rejected_messages(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages that fail validation, each with its reject reason."""
    rejects = reject_records(TICK_MESSAGES.read(spark, inputs))
    return parquet.write_and_read_back(
        rejects, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )


def recover_rejected_ticks(
    spark: SparkSession,
    inputs: Inputs,
    *,
    tolerance: timedelta = 2 * DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Recover and write rejected ticks whose event time uses a different unit, format or field name.

    The recovered event time must be within ``tolerance`` of the broker timestamp.
    """
    recovered_df = recover_ticks(TICK_MESSAGES.read(spark, inputs), tolerance)
    return parquet.write_and_read_back(
        recovered_df, f"{resolve_output_dir(spark, output_dir)}/recovered_ticks"
    )


def enforce_tick_table_contract(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Load all payloads into a tick table with NOT NULL constraints, retrying with only valid rows on a violation.

    Return one row per column, with its null count and the table's row count after each attempt.
    """
    table = _get_tick_table(spark, output_dir)
    if table.exists():
        raise FileExistsError(
            f"{table.path} exists already, and a second load would double it; choose a new folder"
        )
    parsed_df = parse_payloads(RAW_PAYLOADS.read(spark, inputs)).select(TICKS.names)
    try:
        table.append(parsed_df)
        first_attempt_df = table.read()
    except NotNullViolationError as exc:
        _log.warning("loading only the complete rows, because %s", exc)
        first_attempt_df = table.read()
        table.append(extract_payload_ticks(RAW_PAYLOADS.read(spark, inputs)))

    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in TICKS.names]
    counts_df = parsed_df.agg(F.count("*").alias("offered_rows"), *null_counts)
    return counts_df.unpivot(
        "offered_rows", TICKS.names, "column_name", "null_rows"
    ).select(
        "column_name",
        "null_rows",
        "offered_rows",
        first_attempt_df.agg(F.count("*")).scalar().alias("rows_after_first"),
        table.read().agg(F.count("*")).scalar().alias("final_rows"),
    )


def cluster_tick_table(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster the ticks by date, symbol and time to enable data skipping on range scans, and summarize the result."""
    table = _get_tick_table(spark, output_dir)
    table.replace(STORED_TICKS.read(spark, inputs))
    by_date_and_symbol = table.read().groupBy(
        utc_date("event_timestamp").alias("event_date"), "symbol"
    )
    return by_date_and_symbol.agg(
        F.count("*").alias("row_count"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def repair_epoch_times(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the ticks with epoch times corrected to match their timestamps, and return the mismatches."""
    ticks = STORED_TICKS.read(spark, inputs)
    parquet.write(
        tick_quality.repair_epochs(ticks),
        f"{resolve_output_dir(spark, output_dir)}/repaired_ticks",
    )
    return tick_quality.find_epoch_mismatches(ticks)


def merge_archive_into_ticks(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the tick table with the archived ticks it is missing, and return the inserted rows."""
    table = _get_tick_table(spark, output_dir)
    if not table.exists():
        table.append(STORED_TICKS.read(spark, inputs))
    return table.insert_missing(
        extract_payload_ticks(RAW_PAYLOADS.read(spark, inputs)).distinct()
    )


def expire_old_ticks(
    spark: SparkSession,
    inputs: Inputs,
    *,
    first_kept: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Move expired ticks from a copy of the tick table to a cold archive, and aggregate them into candles.

    Return a reconciliation of the tick table, the archive and the candles.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = _get_tick_table(spark, base_dir)
    archive = ColdArchive(spark, f"{base_dir}/cold_ticks")
    candle_table = ParquetTable(spark, f"{base_dir}/candles", CANDLE_HISTORY)
    if not table.exists():
        table.append(STORED_TICKS.read(spark, inputs))
    expire_ticks(table, archive, candle_table, first_kept)
    return reconcile_retention(table.read(), archive.read(), candle_table.read())


def dedupe_stored_ticks(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated ticks, flagging timestamps at which a symbol has conflicting prices."""
    deduplicated_df = tick_quality.dedupe(STORED_TICKS.read(spark, inputs))
    return parquet.write_and_read_back(
        deduplicated_df, f"{resolve_output_dir(spark, output_dir)}/distinct_ticks"
    )
