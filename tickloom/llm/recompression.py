"""Recompression of word sequences and anchor selection for sliding windows of words.

Each level replaces every run of identical symbols with a new symbol, then partitions the symbols into left and right
sets and replaces every left-right pair (Jeż, "Recompression", 2016). A new symbol's ID is a hash of the symbols it
replaces, and one bit of that ID determines its side, so all tasks assign the same IDs without a shared dictionary.

Whether a symbol is formed depends only on a few surrounding words, called its context. A symbol whose context lies
inside a window is interior to it and is formed wherever that window occurs. Identical windows therefore have the same
interior symbols and select the same one as their anchor.
"""

import math
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    PRIMARY_HASH_BASE,
    SECONDARY_HASH_BASE,
    mix64,
    run_start_mask,
    span_hashes,
)

_OUT_OF_BOUNDS = 1 << 40
_LOW_32_BITS_MASK = 0xFFFFFFFF


class Symbols(NamedTuple):
    """A sequence of symbol IDs (``names``) with context word ranges ``[first, end)``. Both bounds are non-decreasing."""

    names: np.ndarray
    first: np.ndarray
    end: np.ndarray


def useful_levels(width: int) -> range:
    """Return the levels whose contexts span at most half a window, so that adjacent windows share symbols.

    Each level shortens the sequence by a quarter. After ``n`` levels a context is about ``11 * ((4/3)^n - 1)`` words.
    """
    return range(1, 1 + max(int(math.log(1 + width / 22, 4 / 3)), 1))


def group_windows_by_anchor(
    hashes: np.ndarray, window_starts: np.ndarray, width: int, max_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows that share an anchor. Windows are identified by the index of their first word.

    A window's anchor is the interior pair with the smallest ID at the highest available level, falling back to the
    word with the smallest hash. Returns each group's first window index, its window count, and a hash of the anchor
    and its context.
    """
    levels = _build_levels(hashes, max_level)
    anchors = np.empty(len(window_starts), np.int64)
    pending = np.arange(len(window_starts))
    level_offset = 0
    for level in levels:
        low = np.searchsorted(level.first, window_starts[pending])
        high = np.searchsorted(level.end, window_starts[pending] + width, side="right")
        found = low < high
        anchors[pending[found]] = level_offset + _range_argmin(
            level.names, low[found], high[found]
        )
        pending = pending[~found]
        level_offset = level_offset + len(level.names)

    group_starts = np.flatnonzero(run_start_mask(anchors))
    symbol_ids, first, end = (
        np.concatenate(field)[anchors[group_starts]] for field in zip(*levels)
    )
    return (
        group_starts,
        np.diff(group_starts, append=len(window_starts)),
        symbol_ids ^ span_hashes(hashes, first, end),
    )


def _build_levels(hashes: np.ndarray, max_level: int) -> list[Symbols]:
    """Return the pair symbols created at each level, highest level first, followed by the original words."""
    positions = np.arange(len(hashes))
    symbols = Symbols(hashes, positions, positions + 1)
    levels = [symbols]
    for _ in range(max_level):
        symbols, is_pair = _compress_pairs(_compress_runs(symbols))
        levels.insert(0, Symbols(*(field[is_pair] for field in symbols)))
    return levels


def _compress_runs(symbols: Symbols) -> Symbols:
    """Replace each run of identical symbols with one new symbol.

    Runs of length one are also rehashed, so that their side is reassigned. A run's context includes both neighbours,
    which are needed to establish that the run is maximal.
    """
    starts = np.flatnonzero(run_start_mask(symbols.names))
    lengths = np.diff(starts, append=len(symbols.names))
    symbol_ids = mix64(
        symbols.names[starts] + lengths.astype(np.uint64) * SECONDARY_HASH_BASE
    )
    return _with_context(symbol_ids, symbols, starts - 1, starts + lengths)


def _compress_pairs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, and return the new sequence with a mask of the merged symbols.

    A left symbol's context includes the next symbol, whether or not they merge. An unpaired right symbol's context
    includes the previous symbol.
    """
    is_left = symbols.names & 1 == 0
    merges_with_prev = np.zeros(len(is_left) + 1, bool)
    merges_with_prev[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~merges_with_prev[:-1])
    symbol_ids = symbols.names[starts]
    is_pair = merges_with_prev[starts + 1]
    symbol_ids[is_pair] = mix64(
        symbol_ids[is_pair] * PRIMARY_HASH_BASE + symbols.names[merges_with_prev[:-1]]
    )
    last = starts + is_left[starts]
    return _with_context(symbol_ids, symbols, last - 1, last), is_pair


def _with_context(
    symbol_ids: np.ndarray, source: Symbols, first: np.ndarray, last: np.ndarray
) -> Symbols:
    """Build symbols whose contexts cover the ``source`` symbols from ``first`` to ``last``, inclusive."""
    return Symbols(
        symbol_ids,
        np.append(source.first, -_OUT_OF_BOUNDS)[first],
        np.append(source.end, _OUT_OF_BOUNDS)[last],
    )


def _range_argmin(
    symbol_ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the argmin of each range ``[low, high)``, comparing the upper 32 bits. Ties go to the lowest index."""
    packed_keys = np.append(
        symbol_ids >> 32 << 32 | np.arange(len(symbol_ids), dtype=np.uint64),
        np.uint64(0),
    )
    is_new_range = run_start_mask(low) | run_start_mask(high)
    min_keys = np.minimum.reduceat(
        packed_keys, np.column_stack([low[is_new_range], high[is_new_range]]).ravel()
    )[::2]
    return (min_keys & _LOW_32_BITS_MASK).astype(np.int64)[np.cumsum(is_new_range) - 1]
