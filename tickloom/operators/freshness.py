"""Measure how far each serving table lags behind the topic."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, to_micros, micros_between


def compute_serving_lag(
    topic_ticks: DataFrame, stored_ticks: DataFrame, candles: DataFrame
) -> DataFrame:
    """Return each symbol's latest timestamp in the topic and both tables, and each table's lag in seconds.

    A timestamp is null if its source lacks the symbol. Each input is pre-aggregated by symbol before the shuffle.
    """
    sources = {
        "topic_at": (topic_ticks, "event_timestamp"),
        "tick_table_at": (stored_ticks, "event_timestamp"),
        "candle_table_at": (candles, "window_end"),
    }

    def compute_lag_seconds(column: str) -> Column:
        return micros_between(column, "topic_at") / to_micros(SECOND)

    source_timestamps = [
        df.select("symbol", F.col(time_column).alias(name))
        for name, (df, time_column) in sources.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_timestamps
    )
    latest_timestamps = combined.groupBy("symbol").agg(
        *[F.max(name).alias(name) for name in sources]
    )
    lags = {
        "tick_lag_seconds": compute_lag_seconds("tick_table_at"),
        "candle_lag_seconds": compute_lag_seconds("candle_table_at"),
    }
    return latest_timestamps.withColumns(lags)
