"""Market statistics computed directly from ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    to_micros,
    period_number,
    period_offset,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.points import POINT_KEY, POINT_SERIES, to_price_points

# The quantile sketch's relative rank error is at most 1 / accuracy.
_PRICE_QUANTILE_ACCURACY = 1_000

# Longer slices would shuffle fewer points twice, but increase task skew for high-volume symbols.
_BLOCKS_PER_SLICE = 2


def compute_ticker_stats(ticks: DataFrame, period: timedelta) -> DataFrame:
    """Return each symbol's last price, range and change over the period ending at the latest usable tick overall."""
    cutoff = (
        ticks.filter(is_usable("price"))
        .agg(shift_timestamp(F.max("event_timestamp"), -period))
        .scalar()
    )
    first_price = F.min_by("price", "event_timestamp")
    last_price = F.max_by("price", "event_timestamp")
    recent_points = to_price_points(ticks.filter(F.col("event_timestamp") > cutoff))
    return recent_points.groupBy("symbol").agg(
        F.max("event_timestamp").alias("last_at"),
        last_price.alias("last_price"),
        first_price.alias("first_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        (last_price / first_price).alias("change_ratio"),
        F.count("*").alias("point_count"),
    )


def rank_top_movers(ticks: DataFrame, top_n: int) -> DataFrame:
    """Rank each day's top gainers and losers by open-to-close price change.

    Open and close both break timestamp ties by highest price, which avoids a shuffle to deduplicate the ticks.
    """
    event_micros = F.unix_micros("event_timestamp")
    daily_prices = (
        ticks.filter(is_usable("price"))
        .groupBy("symbol", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.max(F.struct(-event_micros, "price"))["price"].alias("open_price"),
            F.max(F.struct(event_micros, "price"))["price"].alias("close_price"),
        )
    )
    ratio = F.col("close_price") / F.col("open_price")
    side = F.when(ratio > 1, "gainer").otherwise("loser")
    rank_window = Window.partitionBy("event_date", "side").orderBy("rank_by", "symbol")
    return (
        daily_prices.filter(ratio != 1)
        .withColumns(
            {
                "change_ratio": ratio,
                "side": side,
                "rank_by": F.when(ratio > 1, -ratio).otherwise(ratio),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "event_date",
            "side",
            "place",
            "symbol",
            "open_price",
            "close_price",
            "change_ratio",
        )
    )


def compute_time_weighted_prices(points: DataFrame, max_hold: timedelta) -> DataFrame:
    """Compute hourly time-weighted average prices. Each price holds until the next point, up to ``max_hold``."""
    with_next = POINT_SERIES.nearby(
        points,
        lambda window: {"next_at": F.lead("event_timestamp").over(window)},
        after=max_hold,
    )
    hour_us = to_micros(HOUR)
    start = F.unix_micros("event_timestamp")
    end = F.least(F.unix_micros("next_at"), start + to_micros(max_hold))
    segments = with_next.withColumn(
        "hour",
        F.explode(F.sequence(floor_div(start, hour_us), floor_div(end - 1, hour_us))),
    )
    hour_start = F.col("hour") * hour_us
    duration = F.least(end, hour_start + hour_us) - F.greatest(start, hour_start)
    return segments.groupBy(
        "symbol", F.timestamp_micros(hour_start).alias("hour_start")
    ).agg(
        (
            F.sum(F.col("price") * (duration / hour_us)) / (F.sum(duration) / hour_us)
        ).alias("weighted_price"),
        (F.sum(duration) / to_micros(SECOND)).alias("covered_seconds"),
    )


def compute_trailing_stats(points: DataFrame, span: timedelta) -> DataFrame:
    """Compute each symbol's point count and mean, high and low price over the trailing ``span`` at every point.

    Spark recomputes a sliding frame for each row, which is quadratic for a high-volume symbol. With time split
    into blocks of length ``span``, a trailing window is a prefix of one block plus a suffix of the previous
    block. Two running aggregates compute those in linear time (van Herk, 1992), without any subtraction.
    """
    replicated = _replicate_to_next_block(points, span).withColumn(
        "offset", period_offset("event_timestamp", span)
    )
    block_window = Window.partitionBy("block", "symbol", "slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # At equal offsets the previous block's row sorts last, which excludes a point exactly one span earlier.
    prefix_window = block_window.orderBy("event_timestamp")
    suffix_window = block_window.orderBy(F.desc("offset"), "age")
    is_current = F.col("age") == 0

    def build_stats(
        prefix: str, price: Column, window: WindowSpec
    ) -> dict[str, Column]:
        aggregates = {"count": F.count, "sum": F.sum, "high": F.max, "low": F.min}
        return {
            f"{prefix}_{stat}": agg_fn(price).over(window)
            for stat, agg_fn in aggregates.items()
        }

    current = replicated.withColumns(
        build_stats("older", F.when(~is_current, F.col("price")), suffix_window)
    ).filter(is_current)
    point_count = F.col("own_count") + F.col("older_count")
    price_sum = F.col("own_sum") + F.coalesce("older_sum", F.lit(0.0))
    return current.withColumns(
        build_stats("own", F.col("price"), prefix_window)
    ).select(
        *POINT_KEY,
        "price",
        point_count.alias("point_count"),
        (price_sum / point_count).alias("avg_price"),
        F.greatest("own_high", "older_high").alias("high_price"),
        F.least("own_low", "older_low").alias("low_price"),
    )


def _replicate_to_next_block(points: DataFrame, span: timedelta) -> DataFrame:
    """Emit each point in its ``block`` (``age`` 0) and the next (``age`` 1), partitioned by ``slice`` and symbol.

    Rows are replicated after the shuffle, so a point is shuffled twice only if its next block starts a new slice.
    """

    def get_slice_id(block_id: Column) -> Column:
        return floor_div(block_id, _BLOCKS_PER_SLICE)

    block = period_number("event_timestamp", span)
    slice_ids = F.explode_outer(
        F.sequence(get_slice_id(block), get_slice_id(block + 1))
    )
    # Set the partition count explicitly: AQE sizes partitions by shuffle bytes, ignoring the later replication.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = points.select(
        *POINT_KEY, "price", slice_ids.alias("slice")
    ).repartition(num_partitions, "slice", "symbol")
    replicated = partitioned.select(
        "*", F.posexplode(F.array(block, block + 1)).alias("age", "block")
    )
    return replicated.filter(get_slice_id(F.col("block")).eqNullSafe(F.col("slice")))


def max_drawdown(points: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown from its running peak. Ties resolve to the earliest peak and trough."""
    peak_candidate = F.struct(
        "price", (-F.unix_micros("event_timestamp")).alias("earliness")
    )
    peak = F.greatest(peak_candidate, F.col("earlier_peak"))
    drawdown = F.struct(
        (F.col("price") / peak["price"]).alias("ratio"),
        "event_timestamp",
        "price",
        peak.alias("peak"),
    )
    with_peaks = POINT_SERIES.running(points, earlier_peak=(F.max, peak_candidate))
    max_drawdowns = (
        with_peaks.select("symbol", drawdown.alias("fall"))
        .groupBy("symbol")
        .agg(F.min("fall").alias("fall"))
    )
    return max_drawdowns.select(
        "symbol",
        F.timestamp_micros(-F.col("fall.peak.earliness")).alias("peak_at"),
        F.col("fall.peak.price").alias("peak_price"),
        F.col("fall.event_timestamp").alias("trough_at"),
        F.col("fall.price").alias("trough_price"),
        (1 - F.col("fall.ratio")).alias("drawdown"),
    )


def daily_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of usable prices per symbol and day with mergeable sketches."""
    quantiles = F.percentile_approx(
        "price", [0.05, 0.5, 0.95], _PRICE_QUANTILE_ACCURACY
    )
    by_day = ticks.filter(is_usable("price")).groupBy(
        "symbol", utc_date("event_timestamp").alias("event_date")
    )
    return by_day.agg(
        F.count("*").alias("tick_count"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )
