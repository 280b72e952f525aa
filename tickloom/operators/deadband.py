"""Deadband compression: retain a point only if its price is outside a band around the last retained price.

Whether a point is retained depends on all earlier points, so a naive implementation needs one task per symbol.
However, the only state a time slice inherits is the last retained price (its anchor), and that no longer
matters once the slice retains a point. The algorithm therefore runs in three steps:

1. Summarize each slice independently, computing its last retained point (its exit) for any anchor.
2. Scan the summaries in time order to resolve each slice's actual anchor.
3. Compress each slice independently from that anchor.

A task holds one small batch of complete slices at a time, so memory doesn't grow with history length or symbol count.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import period_number
from tickloom.operators.points import POINT_SERIES
from tickloom.sources.workspace import materialize, materialize_in_small_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_KEY = ["symbol", "slice"]
_SUMMARY_SCHEMA = (
    "symbol string, slice long, lows array<double>, highs array<double>,"
    " exit_times array<long>, exit_prices array<double>"
)
_ANCHOR_SCHEMA = "symbol string, slice long, anchor_time long, anchor_price double"
_RETAINED_POINT_SCHEMA = "symbol string, time long, price double, covered long"


def apply_deadband(points: DataFrame, tolerance: float) -> DataFrame:
    """Return each symbol's retained points, with the number of input points that each represents."""
    series = F.sort_array(
        F.collect_list(
            F.struct(F.unix_micros("event_timestamp").alias("time"), "price")
        )
    )
    grouped = points.groupBy(
        period_number("event_timestamp", POINT_SERIES.slice_width).alias("slice"),
        "symbol",
    )
    slices = materialize(
        grouped.agg(series["time"].alias("times"), series["price"].alias("prices"))
    )
    summaries = slices.mapInPandas(
        lambda batches: (_summarize_slices(batch, tolerance) for batch in batches),
        _SUMMARY_SCHEMA,
    )
    sorted_summaries = summaries.repartition("symbol").sortWithinPartitions(_SLICE_KEY)
    anchors = sorted_summaries.mapInPandas(
        lambda batches: _propagate_anchors(batches, tolerance), _ANCHOR_SCHEMA
    )
    with_anchors = slices.join(anchors, _SLICE_KEY)
    retained_points = with_anchors.mapInPandas(
        lambda batches: (_compress_slices(batch, tolerance) for batch in batches),
        _RETAINED_POINT_SCHEMA,
    )
    by_point = retained_points.groupBy(
        "symbol", F.timestamp_micros("time").alias("event_timestamp"), "price"
    )
    return materialize_in_small_batches(
        by_point.agg(F.sum("covered").alias("points_covered"))
    )


def _is_within_band(low, high, anchor, tolerance: float):
    return (low / anchor >= 1 - tolerance) & (high / anchor <= 1 + tolerance)


def _find_last_retained_indices(
    prices: np.ndarray, slice_ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """For each point, return the index of its slice's last retained point, assuming this point is retained.

    The next point outside each point's band is found by skipping segments of a min/max segment tree, first with
    doubling and then with halving lengths. Each segment starts at a multiple of its length, so there are at most 2n.
    Pointer jumping then finds the end of every chain, for O(n log n) time overall.
    """
    indices = np.arange(len(prices))
    max_slice_size = (slice_ends - indices).max()
    levels = [(1, prices, prices)]
    while 2 * levels[-1][0] <= max_slice_size:
        length, low, high = levels[-1]
        levels.append(
            (
                2 * length,
                np.minimum(low[:-1:2], low[1::2]),
                np.maximum(high[:-1:2], high[1::2]),
            )
        )
    next_indices = indices + 1

    def skip_in_band_segments(
        is_aligned: np.ndarray, length: int, low: np.ndarray, high: np.ndarray
    ) -> None:
        candidates = np.flatnonzero(is_aligned & (next_indices + length <= slice_ends))
        segments = next_indices[candidates] // length
        next_indices[
            candidates[
                _is_within_band(
                    low[segments], high[segments], prices[candidates], tolerance
                )
            ]
        ] += length

    for length, low, high in levels:
        skip_in_band_segments(
            (next_indices & (2 * length - 1)) == length, length, low, high
        )
    for length, low, high in reversed(levels):
        skip_in_band_segments((next_indices & (length - 1)) == 0, length, low, high)
    last_indices = np.where(next_indices < slice_ends, next_indices, indices)
    for _ in levels:
        last_indices = last_indices[last_indices]
    return last_indices


def _summarize_slices(slices: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Summarize each slice as widening price ranges, each with the exit to use if it is the first to breach the band.

    Only a new low or high can be the first point outside a band, and a random walk of n points has about sqrt(n)
    of those. Adjacent ranges with the same exit share an entry, and the list ends at the first range too wide for
    any band. The worst case is a monotonic trend within one band, which needs an entry for each distinct price.
    """
    sizes = slices["prices"].map(len).to_numpy()
    prices = np.concatenate(slices["prices"].to_numpy())
    times = np.concatenate(slices["times"].to_numpy())
    slice_ids = np.repeat(np.arange(len(slices)), sizes)
    by_slice = pd.Series(prices).groupby(slice_ids)
    lows = by_slice.cummin().to_numpy()
    highs = by_slice.cummax().to_numpy()
    exit_indices = _find_last_retained_indices(
        prices, sizes.cumsum()[slice_ids], tolerance
    )

    extrema_indices = np.flatnonzero(
        np.diff([slice_ids, lows, highs], prepend=-1).any(axis=0)
    )
    entries = extrema_indices[np.diff(exit_indices[extrema_indices], append=-1) != 0]
    may_fit_band = highs[entries] * (1 - 1.01 * tolerance) <= lows[entries] * (
        1 + 1.01 * tolerance
    )
    entries = entries[
        (np.diff(slice_ids[entries], prepend=-1) > 0) | np.roll(may_fit_band, 1)
    ]
    split_indices = np.flatnonzero(np.diff(slice_ids[entries])) + 1
    columns = {
        "lows": lows,
        "highs": highs,
        "exit_times": times[exit_indices],
        "exit_prices": prices[exit_indices],
    }
    return slices[_SLICE_KEY].assign(
        **{
            name: np.split(values[entries], split_indices)
            for name, values in columns.items()
        }
    )


def _propagate_anchors(
    batches: Iterator[pd.DataFrame], tolerance: float
) -> Iterator[pd.DataFrame]:
    """Set each slice's anchor to the last point retained before it.

    A symbol's first slice gets an infinite sentinel price, so its first point falls outside the band.
    """
    symbol, anchor = None, None
    for summaries in batches:
        anchors = []
        for summary in summaries.itertuples():
            if summary.symbol != symbol:
                symbol, anchor = summary.symbol, (0, np.inf)
            anchors.append((symbol, summary.slice, *anchor))
            in_band_count = np.count_nonzero(
                _is_within_band(summary.lows, summary.highs, anchor[1], tolerance)
            )
            if in_band_count < len(summary.lows):
                anchor = (
                    summary.exit_times[in_band_count],
                    summary.exit_prices[in_band_count],
                )
        yield pd.DataFrame(
            anchors, columns=[*_SLICE_KEY, "anchor_time", "anchor_price"]
        )


def _compress_slices(slices: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Compress each slice, counting the points represented by each retained point or by the inherited anchor."""
    retained_points = []
    min_ratio = 1 - tolerance
    max_ratio = 1 + tolerance
    for row in slices.itertuples():
        anchor_time = row.anchor_time
        anchor_price = row.anchor_price
        covered_count = 0
        for time, price in zip(row.times.tolist(), row.prices.tolist()):
            if not min_ratio <= price / anchor_price <= max_ratio:
                if covered_count:
                    retained_points.append(
                        (row.symbol, anchor_time, anchor_price, covered_count)
                    )
                anchor_time = time
                anchor_price = price
                covered_count = 0
            covered_count += 1
        retained_points.append((row.symbol, anchor_time, anchor_price, covered_count))
    return pd.DataFrame(retained_points, columns=["symbol", "time", "price", "covered"])
