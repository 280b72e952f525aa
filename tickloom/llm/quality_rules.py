"""Quality filters for short and repetitive texts, using a word-level suffix array to detect repeats.

Suffixes with a common prefix are adjacent in the suffix array and form a longest common prefix (LCP) interval. The
deepest interval containing a suffix gives the longest repeat starting at that word. Each such repeat is contained in a
maximal repeat, so the union of their spans equals the union of the text's maximal repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    span_coverage_mask,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
)
from tickloom.llm.batches import Columns, sanitize_text, with_batch_columns
from tickloom.llm.words import SPANS_SCHEMA, Words

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"n_covered_words long, longest_repeat long, covered_spans {SPANS_SCHEMA}"
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHORT_REPEAT_WORDS = 3


def apply_quality_rules(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    long_repeat_words: int = 10,
    max_covered_percent: int = 40,
    max_longest_repeat: int = 200,
) -> DataFrame:
    """Add quality metrics for each row's ``text``, along with the ``base_failed`` and ``kept`` flags.

    ``word_chars`` counts the code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in
    repeats of at least three words, and ``n_covered_words`` counts those in repeats of at least ``long_repeat_words``.
    First occurrences are included, and occurrences may overlap. ``covered_spans`` is the union of the long repeats, as
    spans with a ``start`` and ``length``. Spans and ``longest_repeat`` are measured in words.

    ``base_failed`` is true if a text has fewer than ``min_words`` words or more than ``max_repeat_percent`` of its
    words are in repeats. All other texts are ``kept``, unless long repeats cover more than ``max_covered_percent`` of
    their words or a repeat is longer than ``max_longest_repeat``.

    Null and empty texts get 0 for every metric and fail. Rows are evaluated independently, so duplicate rows are
    preserved and empty input gives empty output. Other columns pass through, unless an added column has the same name
    and overwrites them.
    """
    metrics_df = with_batch_columns(
        docs,
        [sanitize_text()],
        _METRICS_SCHEMA,
        partial(_compute_metrics, long_repeat_words),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    exceeds_coverage = 100 * F.col("n_covered_words") > max_covered_percent * n_words
    repeat_too_long = F.col("longest_repeat") > max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_coverage | repeat_too_long),
        }
    )


def _compute_metrics(long_repeat_words: int, texts: pa.Array) -> Columns:
    words = Words(texts)
    repeat_lengths = _longest_repeat_lengths(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, offsets_to_segment_ids(words.bounds), repeat_lengths)

    def repeat_coverage_mask(min_length: int) -> np.ndarray:
        return span_coverage_mask(
            np.where(repeat_lengths >= min_length, repeat_lengths, 0)
        )

    is_covered = repeat_coverage_mask(long_repeat_words)
    is_code_point_start = words.data & 0xC0 != 0x80
    return [
        words.counts,
        segment_sums(words.in_word & is_code_point_start, words.byte_bounds),
        segment_sums(_IS_SYMBOL[words.data], words.byte_bounds),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        segment_sums(repeat_coverage_mask(_SHORT_REPEAT_WORDS), words.bounds),
        segment_sums(is_covered, words.bounds),
        longest_repeat,
        words.spans(*words.runs(is_covered)),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _longest_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    Each text gets a disjoint alphabet and its own end sentinel, so one suffix array covers the whole batch.
    """
    codes, distinct = words.numbered
    text_indices = offsets_to_segment_ids(words.bounds)
    alphabet_size = len(distinct) + 1
    positions = np.arange(len(words)) + text_indices
    symbols = np.repeat(np.arange(len(words.counts)) * alphabet_size, words.counts + 1)
    symbols[positions] += codes + 1
    suffixes, lcp = build_suffix_array(symbols)
    max_lcp = np.empty_like(lcp)
    max_lcp[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    return max_lcp[positions]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    The LCP lengths are then reconstructed bit by bit from the ranks saved in each pass.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tie_counts = np.zeros(size, np.int8)
    indices = np.arange(size)
    keys = symbols
    rank_history = []
    while len(indices):
        order = np.argsort(keys)
        suffixes[indices] = reordered = suffixes[indices[order]]
        is_group_start = run_start_mask(keys[order])
        rank[reordered] = np.maximum.accumulate(indices * is_group_start)
        tie_counts[indices[~is_group_start]] += 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[still_tied]
        reordered = reordered[still_tied]
        keys = rank[reordered] * size + rank[reordered + (1 << len(rank_history))]
        rank_history.append(rank.astype(np.int32))

    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(rank_history))):
        indices = np.flatnonzero(tie_counts > level)
        ranks_match = (
            rank[suffixes[indices] + lcp[indices]]
            == rank[suffixes[indices - 1] + lcp[indices]]
        )
        lcp[indices[ranks_match]] += 1 << level
    return suffixes, lcp
