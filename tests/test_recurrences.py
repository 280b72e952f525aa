"""Tests for jobs where each row depends on all earlier rows, checked against sequential per-symbol loops."""

import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import histories
from tests.building import INF, append_input_files, timestamp_at, make_candle, make_tick
from tests.comparing import assert_rows, rows
from tests.memory import MB, measure_peak_memory, measure_task_peak_memory
from tickloom.operators import deadband
from tickloom.plans import market, reports
from tickloom.session import scoped_settings


def generate_random_walk(
    seed: int, steps: int, volatility: float, drift: float = 0
) -> list[float]:
    rng = random.Random(seed)
    return [
        100 * math.exp(log_return)
        for log_return in accumulate(rng.gauss(drift, volatility) for _ in range(steps))
    ]


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write long price histories: continuous, sparse, flat, rising, and oscillating just within the deadband."""
    scenarios = {
        "unbroken": (1, generate_random_walk(1, 4000, 0.001)),
        "rare": (5000, generate_random_walk(2, 60, 0.02)),
        "stuck": (30, generate_random_walk(3, 20, 0.01) + 300 * [7.0]),
        "rising": (1, generate_random_walk(4, 1500, 0, drift=0.0004)),
        "swinging": (1, 200 * [100.0, 100.49, 99.51, 100.5]),
    }
    candles, ticks = [], []
    for symbol, (interval, prices) in scenarios.items():
        candles += [
            make_candle(
                symbol, timestamp_at(minutes=interval * step), p, p * 1.01, p * 0.995, p
            )
            for step, p in enumerate(prices)
        ]
        ticks += [
            make_tick(symbol, price, timestamp_at(3 * interval * step))
            for step, price in enumerate(prices)
        ]
    return append_input_files(
        tmp_path_factory.mktemp("long"), candle_log=candles, stored_ticks=ticks
    )


@pytest.fixture(params=["sample", "odd", "empty", "long"])
def inputs(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def exponential_moving_average(values: list[float], span: int) -> list[float]:
    return list(
        accumulate(
            values, lambda average, value: average + 2 / (span + 1) * (value - average)
        )
    )


def wilder_moving_average(values: list[float], period: int) -> list[float]:
    """Return Wilder's moving average, starting with the simple mean of the first `period` values."""
    if len(values) < period:
        return []
    initial_mean = sum(values[:period]) / period
    return list(
        accumulate(
            values[period:],
            lambda average, value: ((period - 1) * average + value) / period,
            initial=initial_mean,
        )
    )


def assert_trend_lines(
    actual: list[tuple], inputs: str, fast: int, slow: int, signal: int
) -> None:
    expected = []
    for symbol, history in histories.get_closes_by_symbol(inputs).items():
        times, closes = zip(*history)
        fast_ema, slow_ema = exponential_moving_average(
            closes, fast
        ), exponential_moving_average(closes, slow)
        macd = [
            fast_value - slow_value
            for fast_value, slow_value in zip(fast_ema, slow_ema)
        ]
        expected += [
            (symbol, *row)
            for row in zip(
                times,
                fast_ema,
                slow_ema,
                macd,
                exponential_moving_average(macd, signal),
            )
        ]
    assert_rows([row[:4] for row in actual], [row[:4] for row in expected])
    for actual_row, expected_row in zip(sorted(actual), expected):
        # MACD is only as precise as the EMAs it is derived from, so scale the tolerance by the slow EMA.
        assert actual_row[4:] == pytest.approx(
            expected_row[4:], rel=0, abs=1e-10 * expected_row[3]
        )


def test_trend_lines(spark, inputs):
    assert_trend_lines(
        rows(market.exponential_trend_lines(spark, inputs)), inputs, 12, 26, 9
    )


@pytest.mark.parametrize(
    "spans",
    [{"fast": 5, "slow": 35, "signal": 5}, {"fast": 2, "slow": 200, "signal": 50}],
)
def test_trend_lines_with_custom_spans(spark, long_dir, spans):
    assert_trend_lines(
        rows(market.exponential_trend_lines(spark, long_dir, **spans)),
        long_dir,
        **spans,
    )


def test_relative_strength_index(spark, inputs):
    expected = []
    for symbol, history in histories.get_closes_by_symbol(inputs).items():
        changes = [
            current - previous for (_, previous), (_, current) in pairwise(history)
        ]
        gains, losses = (
            wilder_moving_average([max(sign * change, 0) for change in changes], 14)
            for sign in (1, -1)
        )
        for (time, close), gain, loss in zip(history[14:], gains, losses, strict=True):
            expected.append(
                (
                    symbol,
                    time,
                    close,
                    100 * gain / (gain + loss) if gain + loss else 50.0,
                )
            )
    assert_rows(market.relative_strength_index(spark, inputs), expected)


def test_average_true_range(spark, inputs):
    expected = []
    for symbol, history in histories.get_price_ranges_by_symbol(inputs).items():
        valid_candles = [
            (time, high, low, close)
            for time, high, low, close in history
            if 0 < low <= high < INF > close > 0
        ]
        previous_closes = [low for _, _, low, _ in valid_candles[:1]] + [
            close for *_, close in valid_candles
        ]
        true_ranges = [
            max(high, close) - min(low, close)
            for (_, high, low, _), close in zip(valid_candles, previous_closes)
        ]
        averages = 13 * [None] + wilder_moving_average(true_ranges, 14)
        expected += [
            (symbol, row[0], true_range, average)
            for row, true_range, average in zip(valid_candles, true_ranges, averages)
        ]
    assert_rows(market.average_true_range(spark, inputs), expected)


def test_deadband(spark, inputs):
    expected = []
    for symbol, history in histories.points(inputs).items():
        retained = []
        for time, price in history:
            if not retained or not 0.995 <= price / retained[-1][2] <= 1.005:
                retained.append([symbol, time, price, 0])
            retained[-1][3] += 1
        expected += map(tuple, retained)
    assert_rows(reports.apply_deadband_filter(spark, inputs), expected, tolerance=0)


@pytest.mark.parametrize(
    "prices, most_entries",
    [
        (generate_random_walk(1, 90_000, 1e-6), 1_500),
        (90_000 * [100.0], 1),
        (45_000 * [100.0, 100.1], 2),
        (np.linspace(100, 100.4, 90_000).round(2), 41),
        (np.linspace(100, 200, 90_000), 1_000),
    ],
    ids=[
        "calm walk",
        "frozen",
        "swinging",
        "ramp within the band",
        "ramp through many bands",
    ],
)
def test_deadband_slice_summary_size_is_bounded(prices, most_entries):
    slice_pdf = pd.DataFrame(
        [
            {
                "symbol": "A",
                "slice": 0,
                "times": np.arange(90_000),
                "prices": np.array(prices),
            }
        ]
    )
    assert len(deadband._summarize_slices(slice_pdf, 0.005)["lows"][0]) <= most_entries


def test_deadband_bounds_task_memory_and_preserves_session_arrow_batch_size(
    spark, tmp_path
):
    step = (F.col("id") / 100).cast("long")
    points_df = spark.range(2_000_000).select(
        (F.col("id") % 100).cast("string").alias("symbol"),
        F.timestamp_seconds(step).alias("event_timestamp"),
        (100.0 + F.floor(step / 1000)).alias("price"),
    )

    def compute_totals() -> tuple:
        return tuple(
            deadband.apply_deadband(points_df, 0.005)
            .agg(F.count("*"), F.sum("points_covered"))
            .first()
        )

    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64000000b"}
    ):
        totals, peak_bytes = measure_task_peak_memory(compute_totals, tmp_path)
        assert (
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64000000b"
        )
    assert totals == (100 * 20, 2_000_000)
    assert peak_bytes < 16 * MB


def test_large_slice_memory_is_linear_in_point_count():
    num_points = 300_000
    prices = np.array(generate_random_walk(1, num_points, 1e-5))
    slice_pdf = pd.DataFrame(
        [{"symbol": "A", "slice": 0, "times": np.arange(num_points), "prices": prices}]
    )
    assert (
        measure_peak_memory(lambda: deadband._summarize_slices(slice_pdf, 0.005))
        < 200 * num_points
    )


@pytest.mark.parametrize("spread", [0, 1e-4, 1e-3, 1e-2])
def test_finds_last_retained_index_in_slice_from_every_start_point(spread):
    slice_sizes = np.array([1, 2, 3, 255, 256, 257, 1, 1024, 700])
    prices = generate_random_walk(5, slice_sizes.sum(), spread)
    slice_ends = np.repeat(slice_sizes.cumsum(), slice_sizes)
    expected = []
    for retained_idx, end in enumerate(slice_ends):
        for candidate_idx in range(retained_idx + 1, end):
            if not 0.995 <= prices[candidate_idx] / prices[retained_idx] <= 1.005:
                retained_idx = candidate_idx
        expected.append(retained_idx)
    assert (
        deadband._find_last_retained_indices(
            np.array(prices), slice_ends, 0.005
        ).tolist()
        == expected
    )
