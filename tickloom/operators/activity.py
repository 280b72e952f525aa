"""Approximate distinct counts from HyperLogLog sketches, which can be stored hourly and merged over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, period_start

# 2**14 registers take about 16 KB and give a standard error of 0.8 percent.
_LOG2_REGISTERS = 14


def build_hourly_summaries(ticks: DataFrame) -> DataFrame:
    """Compute hourly row counts and HyperLogLog sketches of the symbols and the (symbol, timestamp) pairs.

    Symbols are hashed first, because the sketch would ignore an empty string.
    """
    return ticks.groupBy(period_start("event_timestamp", HOUR).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _LOG2_REGISTERS).alias("symbol_sketch"),
        F.hll_sketch_agg(
            F.xxhash64("symbol", "event_timestamp"), _LOG2_REGISTERS
        ).alias("tick_sketch"),
    )


def estimate_activity(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries into hourly and daily row counts and approximate distinct symbol and tick counts."""
    periods = F.create_map(
        F.lit("hour"), "hour_start", F.lit("day"), period_start("hour_start", DAY)
    )
    grouped = summaries.select(
        "*", F.explode(periods).alias("grain", "period_start")
    ).groupBy("grain", "period_start")
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("symbol_sketch")).alias(
            "distinct_symbols"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("tick_sketch")).alias("distinct_ticks"),
    )
