"""Recurring reports and time series for dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import MINUTE, period_start
from tickloom.operators.candles import get_current_candles
from tickloom.operators.skew import numbered


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Return the rows that exactly match ``symbol``, or all rows if it is None."""
    return df if symbol is None else df.filter(F.col("symbol") == symbol)


def compute_minute_averages(ticks: DataFrame) -> DataFrame:
    """Compute the unweighted mean price and tick count per symbol and minute."""
    by_minute = ticks.groupBy(
        "symbol", period_start("event_timestamp", MINUTE).alias("minute_bucket")
    )
    return by_minute.agg(
        F.avg("price").alias("avg_price"), F.count("*").alias("tick_count")
    )


def get_latest_minute_averages(ticks: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` minute averages across all symbols.

    They must fall in the latest ``limit`` minutes that have any ticks. Finding those minutes reads one column,
    shuffles almost nothing, and avoids aggregating the full history.
    """
    minutes = ticks.select(
        period_start("event_timestamp", MINUTE).alias("minute")
    ).distinct()
    cutoff = (
        minutes.orderBy(F.desc("minute")).limit(limit).agg(F.min("minute")).scalar()
    )
    averages = compute_minute_averages(
        ticks.filter(F.col("event_timestamp") >= cutoff)
    ).drop("tick_count")
    return averages.orderBy(F.desc("minute_bucket"), "symbol").limit(limit)


def get_latest_candle_rows(candle_log: DataFrame, limit: int) -> DataFrame:
    """Return the latest rows of a candle table as stored, including superseded revisions."""
    tiebreakers = map(
        F.desc,
        (
            "trade_count",
            "close_price",
            "high_price",
            "low_price",
            "open_price",
            "window_end",
        ),
    )
    projected = candle_log.select(
        "symbol", "window_start", "window_end", *schemas.CANDLE_VALUES.names
    )
    return projected.orderBy(F.desc("window_start"), "symbol", *tiebreakers).limit(
        limit
    )


def get_latest_candles_per_symbol(candle_log: DataFrame, limit: int) -> DataFrame:
    """Return each symbol's latest current candles, ranked by ``recency``. Spark applies the limit before shuffling."""
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("window_start"))
    ranked = get_current_candles(candle_log).withColumn(
        "recency", F.row_number().over(recency_window)
    )
    return ranked.filter(F.col("recency") <= limit)


def add_tick_row_numbers(ticks: DataFrame) -> DataFrame:
    """Number all ticks from 1, ordered by timestamp and then price."""
    projected = ticks.select("symbol", "event_timestamp", "price")
    return numbered(projected, ("event_timestamp", "price", "symbol"), "point_no")


def downsample(points: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Keep the first, last, lowest and highest point of each symbol and bucket.

    A line through these four draws the same pixels as one through all points (Jugel et al., "M4", 2014).
    """
    micros = F.unix_micros("event_timestamp")
    price = F.col("price")
    point = F.struct("event_timestamp", "price")
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(price, micros)),
        F.min_by(point, F.struct(-price, micros)),
    )
    buckets = points.groupBy(
        period_start("event_timestamp", bucket_width).alias("bucket_start"), "symbol"
    )
    return buckets.agg(m4_points.alias("roles")).select(
        "symbol", "bucket_start", F.inline(F.array_distinct("roles"))
    )
