"""Tests that trailing statistics are independent of block and time slice boundaries. All ticks are synthetic."""

import random
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.building import NAN, timestamp_at, make_dataframe
from tests.comparing import assert_rows
from tickloom.operators.points import to_price_points
from tickloom.operators.price_stats import compute_trailing_stats
from tickloom.schemas import DOUBLE, STRING, TIMESTAMP, nullable_fields

PRICE_POINT_SCHEMA = nullable_fields(
    symbol=STRING, event_timestamp=TIMESTAMP, price=DOUBLE
)


@pytest.mark.parametrize("seconds", [1, 7, 300])
def test_trailing_windows_span_block_slice_and_epoch_boundaries(spark, seconds):
    rng = random.Random(1)
    lookback = timedelta(seconds=seconds)
    offsets = {
        "dense": range(-60, 60),
        "sparse": rng.sample(range(-2000, 2000, 50), 30),
        "": [5],
    }
    epoch = datetime(1970, 1, 1)
    points = [
        (name, epoch + timedelta(seconds=offset), rng.uniform(1, 2))
        for name in offsets
        for offset in offsets[name]
    ]
    expected = []
    for symbol, timestamp, price in points:
        prices = [
            value
            for name, time, value in points
            if name == symbol and timestamp - lookback < time <= timestamp
        ]
        expected.append(
            (
                symbol,
                timestamp,
                price,
                len(prices),
                fmean(prices),
                max(prices),
                min(prices),
            )
        )
    assert_rows(
        compute_trailing_stats(
            make_dataframe(spark, PRICE_POINT_SCHEMA, points), lookback
        ),
        expected,
    )


def test_trailing_stats_handle_duplicates_nulls_and_invalid_prices(spark):
    lookback = timedelta(minutes=5)
    duplicates = [
        ("A", timestamp_at(0), 1.0),
        ("A", timestamp_at(0), 2.0),
        ("A", timestamp_at(0), 2.0),
    ]
    invalid_prices = [("A", timestamp_at(1), price) for price in (None, NAN, 0.0)]
    null_keys = [
        ("A", None, 3.0),
        ("A", None, 4.0),
        (None, timestamp_at(-1), 5.0),
        (None, timestamp_at(0), 7.0),
        (None, None, 8.0),
    ]
    single_point_windows = [
        ("A", timestamp_at(0), 2.0),
        ("A", None, 4.0),
        (None, timestamp_at(-1), 5.0),
        (None, None, 8.0),
    ]
    expected = [
        (symbol, timestamp, price, 1, price, price, price)
        for symbol, timestamp, price in single_point_windows
    ]
    actual_df = compute_trailing_stats(
        to_price_points(
            make_dataframe(
                spark, PRICE_POINT_SCHEMA, duplicates + invalid_prices + null_keys
            )
        ),
        lookback,
    )
    assert_rows(actual_df, [*expected, (None, timestamp_at(0), 7.0, 2, 6.0, 7.0, 5.0)])
    assert_rows(
        compute_trailing_stats(make_dataframe(spark, PRICE_POINT_SCHEMA, []), lookback),
        [],
    )
