"""Pure Python, in-memory reference implementations of the operators."""

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import count

Texts = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_duplicate_groups(
    texts: Texts, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Group near duplicates by computing the Jaccard similarity of every document pair that shares a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_LOWER))
        shingles = shingle_sets[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap * threshold.denominator >= threshold.numerator * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted((find_root(doc_id), find_root(other_id)))
                parent[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [(doc_id, len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts]


def count_words_in_repeats(words: Sequence[str], width: int) -> int:
    counts = Counter(windows := sliding_windows(words, width))
    return len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
    )


def longest_repeat(words: Sequence[str]) -> int:
    def all_windows_unique(width: int) -> bool:
        return len(set(windows := sliding_windows(words, width))) == len(windows)

    upper_bound = next(2**power for power in count() if all_windows_unique(2**power))
    return bisect_left(range(1, upper_bound), True, key=all_windows_unique)


def compute_base_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeats, and flag base rule failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols, num_repeated = sum(
        map((text or "").count, "#*$%&|<>")
    ), count_words_in_repeats(words, 3)
    fails_rules = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        fails_rules,
    )


def remove_repeated_windows(texts: Texts, width: int = 20) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a previously seen window."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        remaining_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return remaining_words


def top_k_inner_products(
    queries: Mapping[int, Sequence[int]], vectors: Mapping[int, Sequence[int]], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = [entry for entry in sorted(scored) if entry[1] != query_id][:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results
