"""Data quality checks and repairs for stored ticks."""

import unicodedata
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.prices import exceeds_tolerance
from tickloom.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    nearest_epoch_second,
    period_number,
    period_start,
)
from tickloom.operators.points import POINT_KEY, POINT_SERIES
from tickloom.operators.series import Series
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize


def repair_epochs(ticks: DataFrame) -> DataFrame:
    """Recompute ``event_time`` from ``event_timestamp`` as epoch milliseconds for every tick."""
    return ticks.withColumn("event_time", F.unix_millis("event_timestamp"))


def find_epoch_mismatches(ticks: DataFrame) -> DataFrame:
    """Return ticks whose ``event_time`` doesn't match their timestamp, flagging values given in epoch seconds."""
    epoch_millis = F.unix_millis("event_timestamp")
    epoch_seconds = nearest_epoch_second("event_timestamp")
    return ticks.where(F.col("event_time") != epoch_millis).select(
        *schemas.TICKS.names,
        epoch_millis.alias("repaired_time"),
        epoch_seconds.alias("epoch_seconds"),
        F.when(F.col("event_time") == epoch_seconds, "seconds")
        .otherwise("other")
        .alias("fault"),
    )


def dedupe(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, counting ``copies`` and flagging conflicting prices for the same symbol and timestamp."""
    has_multiple_prices = (F.min("price") != F.max("price")).alias("conflicting")
    conflicts = materialize(
        ticks.groupBy(POINT_KEY).agg(has_multiple_prices).where("conflicting")
    )
    flagged = salted_join(
        ticks.select(*POINT_KEY, "price"), conflicts, POINT_KEY, "left"
    )
    conflicting = F.bool_or(F.col("conflicting").isNotNull()).alias("conflicting")
    return flagged.groupBy(*POINT_KEY, "price").agg(
        F.count("*").alias("copies"), conflicting
    )


def find_symbol_variants(ticks: DataFrame) -> DataFrame:
    """Return symbols that differ from a more frequent one only in case, surrounding spaces or Unicode form.

    Symbols are compared after NFKC normalization, case folding and trimming spaces. Spark has no equivalent
    function and its collations match too broadly, so a pandas UDF normalizes each distinct symbol once.
    """

    @F.pandas_udf("string")
    def normalize_symbols(symbols: pd.Series) -> pd.Series:
        casefolded = (
            unicodedata.normalize("NFKC", symbol).casefold() for symbol in symbols
        )
        return pd.Series(
            [unicodedata.normalize("NFKC", symbol).strip(" ") for symbol in casefolded]
        )

    symbol_counts = ticks.groupBy("symbol").agg(F.count("*").alias("tick_count"))
    variant_window = Window.partitionBy(normalize_symbols("symbol")).orderBy(
        F.desc("tick_count"), "symbol"
    )
    canonical_columns = {
        "usual_symbol": F.first("symbol").over(variant_window),
        "usual_tick_count": F.first("tick_count").over(variant_window),
    }
    return symbol_counts.withColumns(canonical_columns).where(
        F.col("symbol") != F.col("usual_symbol")
    )


def find_outages(ticks: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` per symbol, counting the full minutes in which other feeds were active.

    Such a gap can't fit inside a time bucket of that width, so only each bucket's first and last tick are needed.
    Minutes containing any tick are indexed once; the count within a gap follows from subtracting two indexes.
    """
    periods = ticks.groupBy(
        "symbol", period_number("event_timestamp", gap_threshold).alias("period")
    ).agg(
        F.min("event_timestamp").alias("resumed_at"),
        F.max("event_timestamp").alias("last_at"),
    )
    with_previous = Series(("symbol",), ("resumed_at",), DAY).previous(
        periods, "last_at"
    )
    gaps = with_previous.withColumnRenamed("previous_last_at", "silent_from")
    gap_micros = micros_between("silent_from", "resumed_at")

    active_minutes = ticks.select(
        period_start("event_timestamp", MINUTE).alias("minute")
    ).distinct()
    indexed_minutes = (
        Series((), ("minute",), DAY)
        .running(active_minutes, number=(F.sum, F.lit(1).cast("long")))
        .fillna(0)
    )
    return (
        gaps.where(gap_micros > to_micros(gap_threshold))
        .join(
            indexed_minutes.alias("fell"),
            period_start("silent_from", MINUTE) == F.col("fell.minute"),
        )
        .join(
            indexed_minutes.alias("rose"),
            period_start("resumed_at", MINUTE) == F.col("rose.minute"),
        )
        .select(
            "symbol",
            "silent_from",
            "resumed_at",
            (gap_micros / to_micros(SECOND)).alias("silent_seconds"),
            F.greatest(F.col("rose.number") - F.col("fell.number") - 1, F.lit(0)).alias(
                "live_minutes"
            ),
        )
    )


def find_stale_price_runs(points: DataFrame, min_points: int) -> DataFrame:
    """Return runs of at least ``min_points`` consecutive points with exactly the same price.

    Runs are detected within each time slice. Only a slice's first and last run can cross its boundaries, so only
    those are considered for merging with runs from the symbol's other slices.
    """
    slice_window = Window.partitionBy("slice", "symbol").orderBy("event_timestamp")
    previous_price = F.lag("price").over(slice_window)
    next_price = F.lead("price").over(slice_window)
    flagged = points.withColumn(
        "slice", period_number("event_timestamp", POINT_SERIES.slice_width)
    ).withColumns(
        {
            "opens": previous_price.isNull(),
            "closes": next_price.isNull(),
            "changed": F.col("price") != previous_price,
        }
    )
    slice_runs = (
        flagged.withColumn("piece", F.count_if("changed").over(slice_window))
        .groupBy("slice", "symbol", "piece", "price")
        .agg(
            F.min("event_timestamp").alias("run_start"),
            F.max("event_timestamp").alias("run_end"),
            F.count("*").alias("point_count"),
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
        )
    )
    at_boundary = F.col("opens") | F.col("closes")
    meets_min_points = F.col("point_count") >= min_points
    candidates = slice_runs.where(at_boundary | meets_min_points).withColumn(
        "enclosed_in", F.when(~at_boundary, F.col("slice"))
    )
    merge_window = Window.partitionBy("symbol", "enclosed_in").orderBy("run_start")
    continues_run = F.col("opens") & F.col("price").eqNullSafe(
        F.lag("price").over(merge_window)
    )
    runs = (
        candidates.withColumn("begins", ~continues_run)
        .withColumn("run", F.count_if("begins").over(merge_window))
        .groupBy("symbol", "enclosed_in", "run", "price")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("point_count").alias("point_count"),
        )
    )
    return runs.where(meets_min_points).select(
        "symbol", "run_start", "run_end", "price", "point_count"
    )


def find_price_spikes(
    points: DataFrame, neighbours: int, tolerance: float
) -> DataFrame:
    """Return outliers relative to a centred rolling median of each point and ``neighbours`` points on either side.

    Each point is evaluated on the last row of its window, so slices only need to overlap with preceding rows.
    """
    lookback_rows = 2 * neighbours

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        prices = F.array(
            *[
                F.lag("price", offset).over(window)
                for offset in range(lookback_rows + 1)
            ]
        )
        return {
            "around": prices,
            "centre_at": F.lag("event_timestamp", neighbours).over(window),
        }

    window_prices = F.col("around")
    full_windows = POINT_SERIES.rolling(
        points, build_window_columns, before=lookback_rows
    ).where(window_prices[lookback_rows].isNotNull())
    with_median = full_windows.select(
        "symbol",
        F.col("centre_at").alias("event_timestamp"),
        window_prices[neighbours].alias("price"),
        F.sort_array(window_prices)[neighbours].alias("local_median"),
    )
    ratio = F.col("price") / F.col("local_median")
    return with_median.withColumn("price_ratio", ratio).where(
        exceeds_tolerance(ratio, tolerance)
    )
