"""Deduplicate long passages across a corpus, keeping the first occurrence.

1. Recompress the corpus, using one Spark job per level. Each job hashes that level's runs and pairs, assigns each
   sliding window of words an anchor (an interior symbol shared by identical windows), and counts anchors across the
   corpus. Windows with a unique anchor are pruned, and only passages around shared anchors proceed to the next level,
   which has longer symbols. About eight consecutive windows share each anchor.
2. Verify the windows in the remaining passages by shuffling their 96-bit fingerprints to find each first occurrence.
3. Treat all other windows in those passages as duplicates, and remove their words from the documents.

All shuffles keyed on content are aggregations that emit only unique or first occurrences. Passages are never used as
join keys, so even one that appears in a third of all documents costs only a few rows per task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    SECONDARY_HASH_BASE,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    span_coverage_mask,
    flat_values,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    span_hashes,
    segment_sums,
)
from tickloom.llm.batches import (
    Columns,
    join_by_id,
    map_batches,
    deduplicate_by_id,
    unique_column_name,
    with_batch_columns,
)
from tickloom.llm.recompression import group_windows_by_anchor, useful_levels
from tickloom.llm.words import SPANS_SCHEMA, Words
from tickloom.sources.workspace import materialize, scratch_tables

_PASSAGE_SCHEMA = "doc_id long, starts array<long>, texts array<string>"
_ANCHOR_SCHEMA = "anchor long, doc_id long, stretch long"
_FINGERPRINT_SCHEMA = "print long, check int, doc_id long, start int"
_REPEAT_SCHEMA = "doc_id long, starts array<long>, lengths array<long>"
_DEDUPLICATED_TEXT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
)


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 20) -> DataFrame:
    """Remove from each ``text`` every window of ``window_words`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position in the document. Duplicates are detected on the
    original input. Each word is removed with its trailing whitespace, and the rest of the text is unchanged. Adds
    ``n_words`` (before removal), ``n_removed``, and ``removed_spans`` (each span's ``start`` and ``length`` in words).

    Null texts stay null and have zero words. Rows with a null ID are dropped, and for duplicate IDs the row with the
    maximum text is kept. Empty input gives empty output. Other columns pass through, unless an added column has the
    same name and overwrites them.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    docs = deduplicate_by_id(docs)
    text = F.make_valid_utf8("text").alias("text")
    passages = docs.select(
        F.col("doc_id").cast("long"),
        F.lit([0]).alias("starts"),
        F.array(text).alias("texts"),
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        for level in useful_levels(window_words):
            joined_df = join_by_id(
                passages,
                checkpoint(_find_unique_anchor_spans(passages, window_words, level)),
            )
            passages = checkpoint(
                map_batches(
                    joined_df,
                    _PASSAGE_SCHEMA,
                    partial(_extract_candidate_passages, window_words),
                ).filter("size(texts) > 0")
            )
        joined_df = join_by_id(
            passages, checkpoint(_find_first_occurrences(passages, window_words))
        )
        repeats = materialize(
            map_batches(
                joined_df, _REPEAT_SCHEMA, partial(_find_repeated_spans, window_words)
            )
        )

    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = join_by_id(
        docs, repeats.select("doc_id", F.struct("starts", "lengths").alias(spans_col))
    )
    return with_batch_columns(
        docs_with_spans,
        [text, F.col(spans_col)],
        _DEDUPLICATED_TEXT_SCHEMA,
        _remove_spans,
    ).drop(spans_col)


def _find_unique_anchor_spans(passages: DataFrame, width: int, level: int) -> DataFrame:
    """Return each document's spans of windows whose anchor at this level occurs only once."""
    anchor_counts = (
        map_batches(passages, _ANCHOR_SCHEMA, partial(_compute_anchors, width, level))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("stretch").alias("stretch"),
        )
    )
    return _group_spans_by_document(anchor_counts.filter("uses = 1"))


def _find_first_occurrences(passages: DataFrame, width: int) -> DataFrame:
    """Return each document's windows that have no earlier occurrence, as single-window spans."""
    grouped_windows = map_batches(
        passages, _FINGERPRINT_SCHEMA, partial(_compute_fingerprints, width)
    ).groupBy("print", "check")
    encoded_span = F.min_by("start", "doc_id").cast("long") * width
    return _group_spans_by_document(
        grouped_windows.agg(
            F.min("doc_id").alias("doc_id"), encoded_span.alias("stretch")
        )
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect window spans into a sorted array per document. Each is encoded as ``start * width + (n_windows - 1)``."""
    return spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("stretch")).alias("stretches")
    )


class _Windows:
    """Sliding windows over a batch of document passages, given the passage ``texts`` and their starting word offsets.

    For each window, ``first_words`` holds the index of its first word in ``words``, ``owners`` holds its document's
    index in the batch, and ``starts`` holds its word offset in that document.
    """

    def __init__(self, width: int, starts: pa.Array, texts: pa.Array):
        passage_starts, offsets = flat_values(starts)
        self.width = width
        self.words = Words(texts.flatten())
        self.first_words, passage_indices = self.words.windows(width)
        self.owners = offsets_to_segment_ids(offsets)[passage_indices]
        self.starts = (
            self.first_words
            + (passage_starts - self.words.bounds[:-1])[passage_indices]
        )

    def outside(
        self, excluded_spans: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of consecutive windows outside each document's ``excluded_spans``.

        Returns each run's first window index, its length in words, and the offsets that group the runs by document.
        """
        encoded_spans, offsets = flat_values(excluded_spans)
        starts, n_extra_windows = np.divmod(encoded_spans, self.width)
        window_keys = self.owners << 32 | self.starts
        excluded = concat_ranges(
            np.searchsorted(
                window_keys, offsets_to_segment_ids(offsets) << 32 | starts
            ),
            n_extra_windows + 1,
        )
        remaining = np.delete(np.arange(len(window_keys)), excluded)
        run_starts = np.flatnonzero(
            run_start_mask(window_keys[remaining] - np.arange(len(remaining)))
        )
        lengths = np.diff(run_starts, append=len(remaining)) + self.width - 1
        return (
            remaining[run_starts],
            lengths,
            np.searchsorted(
                self.owners[remaining[run_starts]], np.arange(len(offsets))
            ),
        )


def _compute_anchors(
    width: int, level: int, ids: pa.Array, starts: pa.Array, texts: pa.Array
) -> Columns:
    windows = _Windows(width, starts, texts)
    group_starts, counts, anchors = group_windows_by_anchor(
        windows.words.hashes(), windows.first_words, width, level
    )
    return [
        anchors.view(np.int64),
        ids.take(windows.owners[group_starts]),
        windows.starts[group_starts] * width + counts - 1,
    ]


def _extract_candidate_passages(
    width: int, ids: pa.Array, starts: pa.Array, texts: pa.Array, cleared: pa.Array
) -> Columns:
    """Extract the passages that may still contain duplicates after pruning the ``cleared`` windows."""
    windows = _Windows(width, starts, texts)
    words, (run_starts, lengths, offsets) = windows.words, windows.outside(cleared)
    byte_starts = words.starts[windows.first_words[run_starts]]
    byte_lengths = (
        words.ends[windows.first_words[run_starts] + lengths - 1] - byte_starts
    )
    passages = to_binary_array(
        words.data[concat_ranges(byte_starts, byte_lengths)],
        lengths_to_offsets(byte_lengths),
    )
    return [
        ids,
        to_list_array(windows.starts[run_starts], offsets),
        to_list_array(passages, offsets),
    ]


def _compute_fingerprints(
    width: int, ids: pa.Array, starts: pa.Array, texts: pa.Array
) -> Columns:
    """Fingerprint every window, and return each fingerprint's first start position per document."""
    windows = _Windows(width, starts, texts)
    hashes = windows.words.hashes()
    span = (windows.first_words, windows.first_words + width)
    primary_hashes = span_hashes(hashes, *span).view(np.int64)
    secondary_hashes = span_hashes(mix64(hashes), *span, SECONDARY_HASH_BASE).astype(
        np.int32
    )
    order = np.argsort(primary_hashes, kind="stable")
    first = np.sort(
        order[
            run_start_mask(primary_hashes[order])
            | run_start_mask(secondary_hashes[order])
            | run_start_mask(windows.owners[order])
        ]
    )
    return [
        primary_hashes[first],
        secondary_hashes[first],
        ids.take(windows.owners[first]),
        windows.starts[first],
    ]


def _find_repeated_spans(
    width: int, ids: pa.Array, starts: pa.Array, texts: pa.Array, firsts: pa.Array
) -> Columns:
    """Return the word spans covered by windows that are not first occurrences. Spans may overlap."""
    windows = _Windows(width, starts, texts)
    run_starts, lengths, offsets = windows.outside(firsts)
    return [
        ids,
        to_list_array(windows.starts[run_starts], offsets),
        to_list_array(lengths, offsets),
    ]


def _remove_spans(texts: pa.Array, repeats: pa.StructArray) -> Columns:
    words = Words(texts)
    (starts, offsets), (lengths, _) = map(flat_values, repeats.flatten())
    span_lengths = np.zeros(len(words), np.int64)
    span_lengths[words.bounds[offsets_to_segment_ids(offsets)] + starts] = lengths
    is_removed = span_coverage_mask(span_lengths)
    text_indices = offsets_to_segment_ids(words.bounds)
    run_starts, run_ends = words.runs(is_removed)

    next_word_starts = np.append(words.starts, len(words.data))[run_ends]
    n_removed_bytes = (
        np.minimum(next_word_starts, words.byte_bounds[text_indices[run_starts] + 1])
        - words.starts[run_starts]
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[run_starts], n_removed_bytes)
    )
    deduplicated = to_binary_array(
        remaining_bytes,
        words.byte_bounds
        - lengths_to_offsets(n_removed_bytes)[
            np.searchsorted(run_starts, words.bounds)
        ],
    )
    with_nulls = deduplicated.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
    return [
        with_nulls,
        words.counts,
        segment_sums(is_removed, words.bounds),
        words.spans(run_starts, run_ends),
    ]
