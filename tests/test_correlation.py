"""Tests for correlations across multiple tiles and days, and for connected components with long paths."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.building import append_input_files, timestamp_at, make_candle, make_dataframe
from tests.comparing import assert_matches_sql, assert_rows
from tests.memory import MB, measure_task_peak_memory
from tickloom.operators import correlation
from tickloom.operators.groups import group_connected_symbols
from tickloom.operators.returns import compute_minute_returns
from tickloom.plans import market, market_sql
from tickloom.schemas import STRING, required_fields
from tickloom.sources.datasets import CANDLE_LOG


def test_correlated_pairs_match_sql_across_tiles_and_days(spark, tmp_path):
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(0, 0.01, (5, 80))
    candles = []
    for i in range(130):
        returns = (-1) ** i * sector_returns[i % 5] + rng.normal(
            0.02 * (i % 3), 0.008, 80
        )
        sampled_steps = np.flatnonzero(rng.random(80) < 0.8 - 0.2 * (i % 2))
        candles += [
            make_candle(
                f"S{i}",
                timestamp_at(minutes=int(step) - 40),
                np.exp(returns[: step + 1].sum()),
            )
            for step in sampled_steps
        ]
    inputs = append_input_files(tmp_path, candle_log=candles)
    pairs_df = market.correlated_symbol_pairs(spark, inputs)
    assert pairs_df.filter("correlation < 0").count() > 100
    assert_matches_sql(pairs_df, market_sql.CORRELATED_PAIRS, inputs)


def test_few_symbols_with_long_history_use_all_cores_and_yield_spanning_forest(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    log_prices = np.cumsum(
        rng.normal(0, 0.01, 160) + rng.normal(0, 0.003, (30, 160)), axis=1
    )
    candles = [
        make_candle(
            f"S{s}", timestamp_at(days=n // 4, minutes=n % 4), np.exp(log_price)
        )
        for (s, n), log_price in np.ndenumerate(log_prices)
    ]
    inputs = append_input_files(tmp_path, candle_log=candles)
    returns_df = compute_minute_returns(CANDLE_LOG.read(spark, inputs))
    partitioned_df, _, _ = correlation._partition_by_tile(returns_df)
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() >= min(
        spark.sparkContext.defaultParallelism, 30
    )
    pairs_df = market.correlated_symbol_pairs(spark, inputs)
    assert_matches_sql(pairs_df, market_sql.CORRELATED_PAIRS, inputs)
    assert (
        pairs_df.count(),
        correlation.build_correlation_forests(returns_df, 20, 0.6).count(),
    ) == (30 * 29 // 2, 29)


@pytest.mark.parametrize("cores", [1, 2], ids=["whole history", "days dealt out"])
def test_full_tile_peak_memory_stays_near_moments_size_when_all_pairs_correlate(
    spark, tmp_path, cores
):
    num_symbols = 700
    step = (F.col("id") / num_symbols).cast("long")
    returns_df = spark.range(num_symbols * 100).select(
        (F.col("id") % num_symbols).cast("string").alias("symbol"),
        F.timestamp_seconds(step % 2 * 86_400 + step * 60).alias("window_start"),
        (F.sin(step) + 0.1 * F.rand(1)).alias("log_return"),
    )

    def count_pairs_and_edges() -> tuple[int, int, int]:
        pairs_df = correlation.find_correlated_pairs(returns_df, 100, 0.5)
        distinct_df = (
            pairs_df.filter("symbol_a < symbol_b")
            .select("symbol_a", "symbol_b")
            .distinct()
        )
        return (
            pairs_df.count(),
            distinct_df.count(),
            correlation.build_correlation_forests(returns_df, 100, 0.6).count(),
        )

    with patch.object(SparkContext, "defaultParallelism", cores):
        counts, peak_bytes = measure_task_peak_memory(count_pairs_and_edges, tmp_path)
    num_pairs = num_symbols * (num_symbols - 1) // 2
    moments_bytes = 6 * 8 * num_symbols**2
    assert counts == (num_pairs, num_pairs, num_symbols - 1)
    assert peak_bytes < moments_bytes + 24 * MB


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, links_per_task
):
    chain = [f"chain {i:03}" for i in range(100)]
    star = [f"star {i:02}" for i in range(30)]
    edges = [*zip(chain, chain[1:]), *[(node, star[-1]) for node in star[:-1]]]
    actual_df = group_connected_symbols(
        make_dataframe(spark, required_fields(symbol=STRING), zip([*chain, *star, ""])),
        make_dataframe(spark, required_fields(symbol_a=STRING, symbol_b=STRING), edges),
        links_per_task,
    )
    assert_rows(
        actual_df,
        [
            (node, component[0], len(component))
            for component in (chain, star, [""])
            for node in component
        ],
    )
