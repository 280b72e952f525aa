"""Whitespace tokenization for batches of texts. Words are delimited by spaces and ASCII tab through carriage return."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import (
    to_list_array,
    dictionary_encode_slices,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

SPANS_SCHEMA = "array<struct<start: long, length: long>>"


class Words:
    """The words in a batch of texts, flattened into one sequence. Null texts have no words.

    ``data`` holds the concatenated bytes and ``byte_bounds`` the byte offsets of the texts. ``starts`` and ``ends`` are
    the byte offsets of the words. ``bounds`` holds each text's offset into the word sequence.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """The dictionary encoding of the words: a code per word, and the bytes for each distinct code."""
        return dictionary_encode_slices(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        codes, vocabulary = self.numbered
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes]

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram. N-grams never cross text boundaries."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end indices of each run of words selected by ``mask`` within one text."""
        boundaries = np.append(
            np.flatnonzero(
                run_start_mask(mask)
                | run_start_mask(offsets_to_segment_ids(self.bounds))
            ),
            len(self),
        )
        is_selected = mask[boundaries[:-1]]
        return boundaries[:-1][is_selected], boundaries[1:][is_selected]

    def spans(self, run_starts: np.ndarray, run_ends: np.ndarray) -> pa.Array:
        """Convert `runs` output to `SPANS_SCHEMA`: one list per text, with word positions relative to that text."""
        offsets = np.searchsorted(run_starts, self.bounds)
        relative_starts = run_starts - self.bounds[offsets_to_segment_ids(offsets)]
        return to_list_array(
            pa.StructArray.from_arrays(
                [relative_starts, run_ends - run_starts], ["start", "length"]
            ),
            offsets,
        )
