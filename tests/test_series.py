"""Tests that time-sliced windows match a window over the full series, regardless of slice width."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from tests.building import timestamp_at, make_dataframe
from tests.comparing import assert_rows, rows
from tickloom.operators.series import Series
from tickloom.schemas import DOUBLE, STRING, TIMESTAMP, required_fields


def full_series_window() -> WindowSpec:
    return Window.partitionBy("name").orderBy("time")


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    offsets_by_name = {
        "dense": range(-150, 450),
        "sparse": rng.sample(range(-9000, 9000), 40),
        "": [5],
    }
    records = [
        (name, timestamp_at(offset), rng.uniform(1, 2))
        for name, offsets in offsets_by_name.items()
        for offset in offsets
    ]
    return make_dataframe(
        spark, required_fields(name=STRING, time=TIMESTAMP, value=DOUBLE), records
    ).repartition(3)


@pytest.fixture(params=[2, 100, 10**6], ids=lambda width: f"{width}s")
def series(request):
    return Series(("name",), ("time",), timedelta(seconds=request.param))


def test_running_and_remaining_aggregates(series, readings):
    actual_df = series.remaining(
        series.running(readings, before=(F.sum, F.col("value"))),
        after=(F.max, F.col("value")),
    )
    preceding_sum = F.sum("value").over(
        full_series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    following_max = F.max("value").over(
        full_series_window().rowsBetween(1, Window.unboundedFollowing)
    )
    assert_rows(
        actual_df,
        rows(readings.withColumns({"before": preceding_sum, "after": following_max})),
    )


def test_running_sum_over_gathered_rows(series, readings):
    actual_df = series.running(
        series.gathered(readings), before=(F.sum, F.col("value"))
    )
    preceding_sum = F.sum("value").over(
        full_series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows(actual_df, rows(readings.withColumn("before", preceding_sum)))


def test_previous_matches_lag(series, readings):
    assert_rows(
        series.previous(readings, "value"),
        rows(
            readings.withColumn("previous", F.lag("value").over(full_series_window()))
        ),
    )


def test_rolling_frames_span_empty_slices(series, readings):
    def build_window_columns(window):
        return {"total": F.sum("value").over(window.rowsBetween(-7, 3))}

    assert_rows(
        series.rolling(readings, build_window_columns, before=7, after=3),
        rows(readings.withColumns(build_window_columns(full_series_window()))),
    )


def test_nearby_matches_range_frame(series, readings):
    def build_window_columns(window):
        return {
            "total": F.sum("value").over(
                window.orderBy(F.unix_seconds("time")).rangeBetween(-9, 4)
            )
        }

    actual_df = series.nearby(
        readings,
        build_window_columns,
        before=timedelta(seconds=9),
        after=timedelta(seconds=4),
    )
    assert_rows(
        actual_df,
        rows(readings.withColumns(build_window_columns(full_series_window()))),
    )


def test_decayed_sums_match_recurrence(series, readings):
    sums = defaultdict(lambda: (0.0, 0.0))
    expected = []
    for name, time, value in sorted(rows(readings)):
        sums[name] = (0.2 * sums[name][0] + value, 0.999 * sums[name][1] + value)
        expected.append((name, time, *sums[name]))
    actual_df = series.decayed_sums(
        readings.withColumn("slow", F.col("value")), {"value": 0.2, "slow": 0.999}
    )
    assert_rows(actual_df, expected)
