"""Candle tests: tick aggregation, deduplication, gap filling, rollups, validation and upserts."""

from datetime import timedelta

import pytest

from tests.building import (
    INF,
    NAN,
    timestamp_at,
    make_candle,
    make_dataframe,
    make_tick,
    make_tick_message,
)
from tests.comparing import assert_rows, rows
from tickloom.operators.candle_upkeep import find_rule_violations, upsert_candles
from tickloom.operators.candles import (
    TOPIC_ORDER,
    get_current_candles,
    fill_gaps,
    make_candles,
    roll_up,
)
from tickloom.operators.ticks import extract_message_ticks
from tickloom.schemas import CANDLES, MESSAGES, TICKS


@pytest.mark.parametrize("partitions", [1, 5])
def test_open_and_close_are_ordered_by_event_time_then_offset(spark, partitions):
    price_events = [
        (14, 30),
        (10, 0),
        (8, 0),
        (12, 59.999),
        (11, 59.999),
        (20, 60),
        (30, 180),
    ]
    messages = [
        make_tick_message(offset, "A", price, timestamp_at(second))
        for offset, (price, second) in enumerate(price_events)
    ]
    ticks = extract_message_ticks(
        make_dataframe(spark, MESSAGES, reversed(messages)).repartition(partitions)
    )
    expected = [
        make_candle("A", timestamp_at(0), 10, 14, 8, 11, count=5),
        make_candle("A", timestamp_at(60), 20),
        make_candle("A", timestamp_at(180), 30),
    ]
    assert_rows(make_candles(ticks, tie_break=TOPIC_ORDER), expected)


def test_ties_without_offsets_are_ordered_by_price_with_nan_last(spark):
    ticks = make_dataframe(
        spark,
        TICKS,
        [make_tick("A", price, timestamp_at(1)) for price in (NAN, INF, 2, -1)],
    )
    assert_rows(
        make_candles(ticks),
        [make_candle("A", timestamp_at(0), -1, NAN, -1, NAN, count=4)],
    )


def test_window_width_is_configurable(spark):
    ticks = make_dataframe(
        spark,
        TICKS,
        [make_tick("A", 1, timestamp_at(second)) for second in (-1, 0, 3599, 3600)],
    )
    actual = rows(
        make_candles(ticks, timedelta(hours=1)),
        "window_start",
        "window_end",
        "trade_count",
    )
    assert_rows(
        actual,
        [
            (timestamp_at(-3600), timestamp_at(0), 1),
            (timestamp_at(0), timestamp_at(3600), 2),
            (timestamp_at(3600), timestamp_at(7200), 1),
        ],
    )


def test_current_candle_does_not_mix_values_across_revisions(spark):
    current = make_candle("A", timestamp_at(0), 1, 3, 1, 3, count=4)
    log = [
        make_candle("A", timestamp_at(0), 1, 9, 0, 9, count=3),
        make_candle("A", timestamp_at(0), 2, 8, 2, 2, count=4),
        current,
        current,
    ]
    assert_rows(get_current_candles(make_dataframe(spark, CANDLES, log)), [current])


def test_fills_short_gaps_across_midnight_and_skips_long_gaps(spark):
    candles = make_dataframe(
        spark,
        CANDLES,
        [
            make_candle("A", timestamp_at(minutes=minute), 10 + minute)
            for minute in (-2, 1, 5)
        ],
    )
    actual = rows(
        fill_gaps(candles, longest_gap=2).filter("is_filled"),
        "window_start",
        "open_price",
        "trade_count",
    )
    assert_rows(actual, [(timestamp_at(minutes=-1), 8.0, 0), (timestamp_at(0), 8.0, 0)])


def test_rollup_widths_need_not_be_multiples_of_each_other(spark):
    candles = make_dataframe(
        spark,
        CANDLES,
        [make_candle("A", timestamp_at(minutes=minute), minute) for minute in range(6)],
    )
    actual = rows(
        roll_up(candles, [2, 3]), "width_minutes", "open_price", "close_price"
    )
    assert_rows(
        actual,
        [(2, 0.0, 1.0), (2, 2.0, 3.0), (2, 4.0, 5.0), (3, 0.0, 2.0), (3, 3.0, 5.0)],
    )


def test_reports_one_row_per_rule_violation(spark):
    log = [
        make_candle("sound", timestamp_at(0), 1, 2, 1, 2),
        (timestamp_at(1), timestamp_at(2), "bad", 3.0, 2.0, -1.0, 1.0, 0),
        make_candle("nan", timestamp_at(0), NAN),
    ]
    rules = ("unaligned", "wrong_width", "bad_count", "bad_price", "bad_range")
    actual = rows(
        find_rule_violations(make_dataframe(spark, CANDLES, log)),
        "symbol",
        "broken_rule",
    )
    assert_rows(actual, [("nan", "bad_price"), *[("bad", rule) for rule in rules]])


def test_upsert_keeps_stored_candle_when_recomputed_has_fewer_ticks(spark):
    stored = [
        make_candle(symbol, timestamp_at(0), 1, count=2)
        for symbol in ("fewer", "as many", "old")
    ]
    recomputed = [
        make_candle("fewer", timestamp_at(0), 5),
        make_candle("as many", timestamp_at(0), 5, count=2),
        make_candle("new", timestamp_at(0), 5),
    ]
    merged = upsert_candles(
        make_dataframe(spark, CANDLES, stored),
        make_dataframe(spark, CANDLES, recomputed),
    )
    expected = [
        ("fewer", 1.0, "kept"),
        ("as many", 5.0, "replaced"),
        ("old", 1.0, "kept"),
        ("new", 5.0, "inserted"),
    ]
    assert_rows(rows(merged, "symbol", "close_price", "outcome"), expected)
