"""Tests for backtesting and currency conversion, using price histories small enough to verify by hand."""

from tests.building import NAN, append_input_files, timestamp_at, make_candle, make_tick
from tests.comparing import assert_rows, rows
from tickloom.plans import market


def test_signal_executes_at_next_close_regardless_of_gaps(spark, tmp_path):
    closes = {
        "A": [10, 11, 12, 11, 15, 20],
        "AT THE END": [10, 11, 12],
        "FROZEN": 6 * [0.1],
    }
    candles = [
        make_candle(symbol, timestamp_at(days=3 * n), close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    trades = market.backtest_average_crossover(
        spark, append_input_files(tmp_path, candle_log=candles), fast=1, slow=2, fee=0.5
    )
    expected = [
        ("A", timestamp_at(days=6), timestamp_at(days=12), 12.0, 15.0, 0.3125, 0.3125),
        ("A", timestamp_at(days=15), None, 20.0, 20.0, 0.25, 0.3125 * 0.25),
        ("AT THE END", timestamp_at(days=6), None, 12.0, 12.0, 0.25, 0.25),
    ]
    assert_rows(trades, expected)


def test_conversion_uses_highest_valid_rate_within_five_minute_lookback(
    spark, tmp_path
):
    rates = [
        make_tick("AAAEUR", price, timestamp_at(second))
        for price, second in [(2, -100), (3, -100), (NAN, -50), (-1, -40)]
    ]
    expected_prices = {-101: None, -100: 30.0, 0: 30.0, 200: 30.0, 200.000001: None}
    ticks = [make_tick("XAAA", 10, timestamp_at(second)) for second in expected_prices]
    unmatched_ticks = [
        make_tick(symbol, 10, timestamp_at(0)) for symbol in ("AA", "Xaaa", "XAAA ")
    ]
    inputs = append_input_files(
        tmp_path, stored_ticks=rates + 2 * ticks + unmatched_ticks
    )
    converted = market.convert_to_common_currency(spark, inputs, currency="EUR")
    actual = rows(
        converted.filter("symbol = 'XAAA'"), "event_timestamp", "converted_price"
    )
    assert_rows(
        actual,
        2
        * [(timestamp_at(second), price) for second, price in expected_prices.items()],
    )
    assert_rows(
        rows(converted.filter("symbol != 'XAAA'"), "rate"), 4 * [(1.0,)] + 3 * [(None,)]
    )
