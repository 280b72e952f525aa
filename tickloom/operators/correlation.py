"""Compute exact pairwise correlations of symbol returns without a self-join.

A self-join on the minute would produce a row for every symbol pair in every minute. Instead, symbols
are hashed into blocks of bounded size, and each pair of blocks forms a tile of the correlation matrix. A
task reads its tile's returns one day at a time, accumulates the tile's moments by matrix multiplication,
and emits only the pairs that meet the thresholds. Task memory is independent of history length and symbol count:
it holds the moments and one day's returns, and otherwise processes the tile in narrow strips of rows.
If there are too few tiles to use every core, each tile is also sharded by day and the partial moments are merged.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, period_number, period_offset
from tickloom.operators.groups import local_connected_components
from tickloom.sources.workspace import materialize, materialize_in_small_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, shared_minutes long, correlation double"
)
_PARTIAL_TILE_SCHEMA = (
    "tile int, rows array<string>, columns array<string>, start int, moments binary"
)
_MIN_BLOCK_SIZE = 32
_MAX_BLOCK_SIZE = 768
_TIMESTAMPS_PER_MATMUL = 2048
_ROWS_PER_STRIP = 64

# A variance this small relative to its sum of squares is rounding error, so the series is treated as constant.
_ROUNDING_TOLERANCE = 1e-13


def find_correlated_pairs(
    returns: DataFrame, min_minutes: int, min_abs_correlation: float
) -> DataFrame:
    """Return symbol pairs with at least ``min_minutes`` overlapping returns that meet ``min_abs_correlation``."""
    return _map_tiles(
        returns, lambda tile: tile.pairs(min_minutes, min_abs_correlation), _PAIR_SCHEMA
    )


def build_correlation_forests(
    returns: DataFrame, min_minutes: int, min_correlation: float
) -> DataFrame:
    """Return the edges of a spanning forest for each tile, at most one per symbol and tile.

    The edges have the same connected components as the positively correlated pairs from `find_correlated_pairs`.
    """

    def build_spanning_forest(tile: _Tile) -> Iterator[pd.DataFrame]:
        symbols = roots = np.array([], dtype=object)
        for pairs in tile.pairs(min_minutes, min_correlation):
            edges = pairs[pairs["correlation"] > 0]
            symbols, roots = local_connected_components(
                np.append(roots, edges["symbol_a"]),
                np.append(symbols, edges["symbol_b"]),
            )
        yield pd.DataFrame({"symbol_a": roots, "symbol_b": symbols})[roots != symbols]

    return _map_tiles(
        returns, build_spanning_forest, "symbol_a string, symbol_b string"
    )


def _map_tiles(
    returns: DataFrame,
    finalize: Callable[["_Tile"], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """The rows that ``finish`` makes of each tile's moments over the whole history."""

    def finalize_tiles(tiles: Iterator[_Tile]) -> Iterator[pd.DataFrame]:
        return (batch for tile in tiles for batch in finalize(tile))

    def serialize_tiles(tiles: Iterator[_Tile]) -> Iterator[pd.DataFrame]:
        return (row for tile in tiles for row in tile.as_rows())

    partitioned, tile_count, shard_count = _partition_by_tile(returns)
    if shard_count == 1:
        return materialize_in_small_batches(
            partitioned.mapInPandas(
                lambda batches: finalize_tiles(_accumulate_tiles(batches)), schema
            )
        )
    partial_tiles = partitioned.mapInPandas(
        lambda batches: serialize_tiles(_accumulate_tiles(batches)),
        _PARTIAL_TILE_SCHEMA,
    )
    by_tile = partial_tiles.repartitionById(tile_count, "tile").sortWithinPartitions(
        "tile"
    )
    return materialize_in_small_batches(
        by_tile.mapInPandas(
            lambda batches: finalize_tiles(_merge_partial_tiles(batches)), schema
        )
    )


def _partition_by_tile(returns: DataFrame) -> tuple[DataFrame, int, int]:
    """Partition each symbol's daily return series by tile and day shard.

    Returns the partitioned DataFrame, the tile count and the number of shards per tile.
    """
    point = F.struct(period_offset("window_start", DAY).alias("instant"), "log_return")
    series = F.sort_array(F.collect_list(point))
    grouped = returns.groupBy(period_number("window_start", DAY).alias("day"), "symbol")
    daily_series = materialize(
        grouped.agg(
            series["instant"].alias("instants"), series["log_return"].alias("returns")
        )
    )

    symbol_count, day_count = daily_series.agg(
        F.approx_count_distinct("symbol"), F.approx_count_distinct("day")
    ).first()
    parallelism = returns.sparkSession.sparkContext.defaultParallelism
    block_count = _choose_block_count(
        symbol_count, math.ceil(parallelism / max(day_count, 1))
    )
    tile_count = block_count * (block_count + 1) // 2
    shard_count = max(min(math.ceil(parallelism / tile_count), day_count), 1)
    block = F.pmod(F.xxhash64("symbol"), F.lit(block_count))
    other_block = F.col("partner")
    low = F.least(block, other_block)
    high = F.greatest(block, other_block)
    tiles = daily_series.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    ).select(
        *daily_series.columns,
        (high * (high + 1) / 2 + low).cast("int").alias("tile"),
        (block <= other_block).alias("is_row"),
        (block >= other_block).alias("is_column"),
    )
    partition_id = (
        F.col("tile") * shard_count + F.pmod("day", F.lit(shard_count))
    ).cast("int")
    return (
        tiles.repartitionById(
            tile_count * shard_count, partition_id
        ).sortWithinPartitions("tile", "day"),
        tile_count,
        shard_count,
    )


def _choose_block_count(symbol_count: int, parallelism: int) -> int:
    """Choose enough blocks to bound tile size and use every core. Each extra block shuffles another copy of the data."""
    blocks_for_parallelism = min(
        math.isqrt(2 * parallelism), symbol_count // _MIN_BLOCK_SIZE
    )
    return max(math.ceil(symbol_count / _MAX_BLOCK_SIZE), blocks_for_parallelism, 1)


def _group_by_tile(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator]]:
    return groupby(
        (row for batch in batches for row in batch.itertuples()), attrgetter("tile")
    )


def _accumulate_tiles(batches: Iterator[pd.DataFrame]) -> Iterator["_Tile"]:
    for key, tile_records in _group_by_tile(batches):
        tile = _Tile(key)
        for _, day_records in groupby(tile_records, attrgetter("day")):
            tile.add_day(list(day_records))
        yield tile


def _merge_partial_tiles(batches: Iterator[pd.DataFrame]) -> Iterator["_Tile"]:
    for key, partials in _group_by_tile(batches):
        tile = _Tile(key)
        for partial in partials:
            tile.add_share(partial)
        yield tile


def _assign_symbol_indices(
    symbols: Iterable[str], index_by_symbol: dict[str, int]
) -> list[int]:
    return [
        index_by_symbol.setdefault(symbol, len(index_by_symbol)) for symbol in symbols
    ]


def _chunk_slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


class _ReturnMatrices:
    """Symbol-by-timestamp matrices within one day: a presence mask, the returns and their squares.

    Each symbol's returns are centered on their median to avoid catastrophic cancellation in the sums of squares.
    """

    def __init__(self, records: list, timestamps: np.ndarray):
        self.centres = np.array(
            [np.sort(record.returns)[len(record.returns) // 2] for record in records]
        )
        self.present, self.values = np.zeros((2, len(records), len(timestamps)))
        for row, record in enumerate(records):
            columns = np.searchsorted(timestamps[:-1], record.instants)
            matched = timestamps[columns] == record.instants
            self.present[row, columns[matched]] = 1
            self.values[row, columns[matched]] = (
                record.returns[matched] - self.centres[row]
            )
        self.squares = self.values * self.values


class _Tile:
    """Running moments for one tile of the correlation matrix.

    Each pair of row and column symbols has a count, two means, two sums of squared deviations and a co-moment.
    """

    def __init__(self, key: int):
        self.key = key
        self.rows: dict[str, int] = {}
        self.columns: dict[str, int] = {}
        self.moments = np.zeros((6, 0, 0))

    def add_day(self, records: list) -> None:
        row_records = [r for r in records if r.is_row]
        column_records = [r for r in records if r.is_column]
        if not row_records or not column_records:
            return
        rows, columns = self._slots(
            [r.symbol for r in row_records], [r.symbol for r in column_records]
        )
        shared_timestamps = np.intersect1d(
            _collect_timestamps(row_records), _collect_timestamps(column_records)
        )
        for chunk in _chunk_slices(len(shared_timestamps), _TIMESTAMPS_PER_MATMUL):
            right = _ReturnMatrices(column_records, shared_timestamps[chunk])
            for strip in _chunk_slices(len(rows), _ROWS_PER_STRIP):
                self._add(
                    rows[strip],
                    columns,
                    _compute_pairwise_moments(
                        _ReturnMatrices(row_records[strip], shared_timestamps[chunk]),
                        right,
                    ),
                )

    def as_rows(self) -> Iterator[pd.DataFrame]:
        """Serialize the tile as one row per strip.

        Every row lists all symbols, so index assignment doesn't depend on which row arrives first.
        """
        fields = {
            "tile": self.key,
            "rows": list(self.rows),
            "columns": list(self.columns),
        }
        for strip in _chunk_slices(len(self.rows), _ROWS_PER_STRIP):
            yield pd.DataFrame(
                [
                    {
                        **fields,
                        "start": strip.start,
                        "moments": self.moments[:, strip].tobytes(),
                    }
                ]
            )

    def add_share(self, partial) -> None:
        """Merge partial moments from another day shard, given one row serialized by `as_rows`."""
        rows, columns = self._slots(partial.rows, partial.columns)
        moments = np.frombuffer(partial.moments).reshape(6, -1, len(columns))
        self._add(
            rows[partial.start : partial.start + _ROWS_PER_STRIP], columns, moments
        )

    def _slots(
        self, row_symbols: Iterable[str], column_symbols: Iterable[str]
    ) -> tuple[list[int], list[int]]:
        """Return the indices of the row and column symbols, growing the moments array for new symbols."""
        indices = _assign_symbol_indices(
            row_symbols, self.rows
        ), _assign_symbol_indices(column_symbols, self.columns)
        _, height, width = self.moments.shape
        if (height, width) != (len(self.rows), len(self.columns)):
            self.moments = np.pad(
                self.moments,
                ((0, 0), (0, len(self.rows) - height), (0, len(self.columns) - width)),
            )
        return indices

    def _add(
        self, rows: list[int], columns: list[int], moments: tuple[np.ndarray, ...]
    ) -> None:
        cells = slice(None), *np.ix_(rows, columns)
        self.moments[cells] = _merge_moments(self.moments[cells], moments)

    def pairs(
        self, min_minutes: int, min_abs_correlation: float
    ) -> Iterator[pd.DataFrame]:
        row_symbols, column_symbols = (
            np.array(list(axis), dtype=object) for axis in (self.rows, self.columns)
        )
        for strip in _chunk_slices(len(row_symbols), _ROWS_PER_STRIP):
            count, mean_x, mean_y, m2_x, m2_y, comoment = self.moments[:, strip]
            has_variance = (m2_x > count * (_ROUNDING_TOLERANCE * mean_x) ** 2) & (
                m2_y > count * (_ROUNDING_TOLERANCE * mean_y) ** 2
            )
            scale = np.sqrt(m2_x) * np.sqrt(m2_y)
            meets_thresholds = (
                has_variance
                & (count >= min_minutes)
                & (np.abs(comoment) >= min_abs_correlation * scale)
            )
            indices = np.nonzero(
                np.triu(meets_thresholds, strip.start + 1)
                if self.rows == self.columns
                else meets_thresholds
            )
            left_symbols = row_symbols[strip][indices[0]]
            right_symbols = column_symbols[indices[1]]
            yield pd.DataFrame(
                {
                    "symbol_a": np.minimum(left_symbols, right_symbols),
                    "symbol_b": np.maximum(left_symbols, right_symbols),
                    "shared_minutes": count[indices].astype(np.int64),
                    "correlation": np.clip(comoment[indices] / scale[indices], -1, 1),
                }
            )


def _collect_timestamps(records: list) -> np.ndarray:
    """Return the timestamps at which any symbol has a return, deduplicated within each strip only."""
    strips = (records[strip] for strip in _chunk_slices(len(records), _ROWS_PER_STRIP))
    return np.concatenate(
        [
            pd.unique(np.concatenate([record.instants for record in strip]))
            for strip in strips
        ]
    )


def _compute_pairwise_moments(
    left: _ReturnMatrices, right: _ReturnMatrices
) -> tuple[np.ndarray, ...]:
    """Compute each symbol pair's moments over the timestamps at which both have a return."""
    has_x = left.present
    x = left.values
    has_y = right.present
    y = right.values
    count = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    mean_x = sum_x / np.maximum(count, 1)
    mean_y = sum_y / np.maximum(count, 1)

    def sum_squared_deviations(
        sum_squares: np.ndarray, correction: np.ndarray
    ) -> np.ndarray:
        return np.where(
            sum_squares - correction > _ROUNDING_TOLERANCE * sum_squares,
            sum_squares - correction,
            0,
        )

    return (
        count,
        mean_x + left.centres[:, None],
        mean_y + right.centres[None, :],
        sum_squared_deviations(left.squares @ has_y.T, sum_x * mean_x),
        sum_squared_deviations(has_x @ right.squares.T, sum_y * mean_y),
        x @ y.T - sum_x * mean_y,
    )


def _merge_moments(
    old: np.ndarray, new: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Combine the moments of two samples (Chan, Golub and LeVeque, 1979)."""
    count = old[0] + new[0]
    new_fraction = new[0] / np.maximum(count, 1)
    delta_x = new[1] - old[1]
    delta_y = new[2] - old[2]
    weight = old[0] * new_fraction
    return (
        count,
        old[1] + delta_x * new_fraction,
        old[2] + delta_y * new_fraction,
        old[3] + new[3] + delta_x * delta_x * weight,
        old[4] + new[4] + delta_y * delta_y * weight,
        old[5] + new[5] + delta_x * delta_y * weight,
    )
