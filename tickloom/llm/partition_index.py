"""The pigeonhole filter for Jaccard similarity (Deng, Li, Wen and Feng, "partition based set similarity joins", 2015).

Sets are sorted arrays of 64-bit hashes, and similar sets differ in at most ``h`` elements. The hash space is split into
segments shared by all sets in a size band. A query set allocates a probe budget of ``h + 1`` units across its segments:
one unit finds sets that match the segment exactly, and two units find those that differ in it by at most one element.
A set missed by every probe differs in at least ``h + 1`` elements, so any allocation finds all similar sets. The
allocation with the shortest posting lists is used.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sorted_distinct,
    segment_sums,
)

_EPSILON = 1e-9


class Partitioning:
    """Size bands and segments for a similarity threshold. Band ``b`` holds the set sizes with bit length ``b``.

    Two sets are compared in the smaller set's band, with the larger set as the query.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._above, self._below = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self._segments: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @property
    def most_oddness(self) -> float:
        """The maximum ratio of symmetric difference size to intersection size for two similar sets."""
        return self._below / self._above - 1 + _EPSILON

    def are_similar(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return overlaps * self._below >= (size + other_sizes - overlaps) * self._above

    def smallest_partner(self, size: int) -> int:
        return -(-size * self._above // self._below)

    def bands(self, size: int) -> range:
        """Return the bands that can hold similar sets of equal or smaller size, ending with the set's own band."""
        return range(self.smallest_partner(size).bit_length(), size.bit_length() + 1)

    def units_to_probe(self, size: int, band: int) -> int:
        """Return the probe budget needed to find all similar sets of equal or smaller size in a band."""
        return self._most_differences(size, min(size, (1 << band) - 1)) + 1

    def units_to_clear(self, size: int) -> int:
        """Return the number of differing segments that rules out similarity to a set of any size."""
        return self._most_differences(size, size * self._below // self._above) + 1

    def segment_count(self, band: int) -> int:
        """Return the segment count for the band's largest set, with headroom to skip empty and frequent segments."""
        return self.units_to_clear((1 << band) - 1) * 9 // 8 + 4

    def signatures(
        self, elements: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and size of the set's subset in each segment.

        A signature is the segment's seed plus the sum of the subset, so deleting an element is a subtraction.
        """
        if band not in self._segments:
            segment_ids = np.arange(self.segment_count(band), dtype=np.uint64)
            self._segments[band] = segment_ids * ((1 << 64) // len(segment_ids)), mix64(
                segment_ids + (band << 32)
            )
        lower_bounds, seeds = self._segments[band]
        offsets = np.concatenate([elements.searchsorted(lower_bounds), [len(elements)]])
        prefix_sums = np.cumulative_sum(elements, include_initial=True)[offsets]
        return seeds + prefix_sums[1:] - prefix_sums[:-1], offsets[1:] - offsets[:-1]

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._below - self._above)
            // (self._below + self._above)
        )


class _InvertedIndex:
    """Maps each signature to a posting list of set indices."""

    def __init__(self, signatures: Sequence[np.ndarray]):
        keys = np.concatenate(signatures)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._sets = np.repeat(
            np.arange(len(signatures)), [len(s) for s in signatures]
        )[order]

    def find(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each signature's posting list."""
        starts = self._keys.searchsorted(signatures)
        return starts, self._keys.searchsorted(signatures, side="right") - starts

    def members(
        self, postings: tuple[np.ndarray, np.ndarray], mask: np.ndarray
    ) -> np.ndarray:
        return self._sets[concat_ranges(postings[0][mask], postings[1][mask])]


class BlockIndex:
    """Index of segment subsets and their one-deletion neighbourhoods for one block of non-empty sets."""

    def __init__(self, partitioning: Partitioning, sets: Sequence[np.ndarray]):
        self._partitioning = partitioning
        self.sizes = np.array([len(elements) for elements in sets])
        self._starts = lengths_to_offsets(self.sizes)
        self._universe, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marks = np.zeros(len(self._universe), bool)
        subsets, deletions = zip(
            *(
                self._neighbourhood(elements, len(elements).bit_length())[:2]
                for elements in sets
            )
        )
        self._subsets = _InvertedIndex(subsets)
        self._deletions = _InvertedIndex(deletions)

    def candidates(self, elements: np.ndarray) -> np.ndarray:
        """Return candidate set indices, including every similar set of equal or smaller size."""
        size = len(elements)
        postings = [
            hits
            for band in self._partitioning.bands(size)
            for hits in self._probe(elements, band)
        ]
        hits = sorted_distinct(np.concatenate(postings))
        return hits[
            (self.sizes[hits] <= size)
            & (self.sizes[hits] >= self._partitioning.smallest_partner(size))
        ]

    def verified(self, elements: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that meet the similarity threshold."""
        overlaps = self.overlaps(elements, candidates)
        return candidates[
            self._partitioning.are_similar(
                overlaps, len(elements), self.sizes[candidates]
            )
        ]

    def overlaps(self, elements: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the size of each candidate's intersection with the query set."""
        positions = self._universe.searchsorted(elements).clip(
            max=len(self._universe) - 1
        )
        query_codes = positions[self._universe[positions] == elements]
        sizes = self.sizes[candidates]
        self._marks[query_codes] = True
        counts = segment_sums(
            self._marks[self._codes[concat_ranges(self._starts[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[query_codes] = False
        return counts

    def _neighbourhood(
        self, elements: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a set's subset signatures, its one-deletion signatures, and each element's segment."""
        subsets, sizes = self._partitioning.signatures(elements, band)
        segments = np.repeat(np.arange(len(subsets)), sizes)
        return subsets, subsets[segments] - elements, segments

    def _probe(self, elements: np.ndarray, band: int) -> Iterator[np.ndarray]:
        subsets, deletions, segments = self._neighbourhood(elements, band)
        exact = self._subsets.find(subsets)
        larger = self._deletions.find(subsets)
        smaller = self._subsets.find(deletions)
        # A segment's second unit includes the cost of its first, so greedy selection never picks the second alone.
        second_unit_costs = (
            exact[1] + larger[1] + np.bincount(segments, smaller[1], len(subsets))
        )
        cost_order = np.argsort(
            np.concatenate([exact[1], second_unit_costs]), kind="stable"
        )
        selected = cost_order[: self._partitioning.units_to_probe(len(elements), band)]
        units = np.bincount(selected % len(subsets), minlength=len(subsets))
        yield self._subsets.members(exact, units >= 1)
        yield self._deletions.members(larger, units == 2)
        yield self._subsets.members(smaller, units[segments] == 2)
