"""Extract the main text of web pages by finding the highest-scoring span of tokens.

Words score positive and tags negative, so the span with the highest sum has mostly prose and little markup
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation", 2009). A word's
score is the probability that words of its kind and zone are content. A tag's score is proportional to the log of that
probability, so a kind of tag that rarely occurs within the content of the labelled pages ends the span.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import html_tokens as tokens
from tickloom.llm.batches import Columns, map_batches, sanitize_text, with_batch_columns
from tickloom.llm.html_tokens import Token, tokenize_page

Weights = Mapping[tuple[str, str], float]

_VISIBLE_KINDS = (tokens.WORDS, tokens.LINK_WORDS)
_TEXT_KINDS = (*_VISIBLE_KINDS, tokens.FURNITURE_WORDS)

# Tag penalty per unit of negative log probability, in content words. The probability is clipped to the minimum below.
_TAG_COST = 3.25
_MIN_TAG_PROBABILITY = 0.01

# Prior probability that a token is content, by kind, with one value for each of these zones.
_ZONES = (tokens.INSIDE, tokens.UNMARKED, tokens.OUTSIDE)
_PRIORS = {
    tokens.WORDS: (0.99, 0.9, 0.001),
    tokens.LINK_WORDS: (0.9, 0.2, 0.001),
    tokens.FURNITURE_WORDS: (1e-6, 1e-6, 1e-6),
    tokens.INLINE: (0.99, 0.97, 0.01),
    tokens.LINK: (0.99, 0.7, 0.01),
    tokens.PROSE: (0.99, 0.93, 0.01),
    tokens.LAYOUT: (0.99, 0.5, 0.01),
    tokens.FURNITURE: (0.99, 0.6, 0.01),
}
_PRIOR_TOKENS = 50


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive weak labels for `fit_weights` from pages that mark up their article, for use without labelled data."""

    def extract_marked_text(batch: pa.Array) -> Columns:
        article_spans = (
            [
                token
                for token in tokenize_page(html)
                if token.zone == tokens.INSIDE or token.breaks
            ]
            for html in batch.to_pylist()
        )
        return [[_span_text(span) for span in article_spans]]

    labelled_df = with_batch_columns(
        pages.select("html"),
        [sanitize_text("html")],
        "main_text string",
        extract_marked_text,
    )
    return labelled_df.filter("main_text != ''")


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit token weights by zone and kind from the ``html`` and ``main_text`` (one block per line) columns.

    Pages that mark up their article also count towards the weights for unmarked pages, with their zones ignored. Pages
    that match no line of their main text are skipped. With no usable pages, the weights fall back to the priors.
    """
    pages = labelled_df.select(sanitize_text("html"), sanitize_text("main_text"))
    counts_df = map_batches(
        pages, "zone string, kind string, seen long, content long", _count_tokens
    )
    totals = {
        (zone, kind): sums
        for zone, kind, *sums in counts_df.groupBy("zone", "kind").sum().collect()
    }
    weights = {}
    for kind, priors in _PRIORS.items():
        for zone, prior in zip(_ZONES, priors):
            total_count, content_count = totals.get((zone, kind), (0, 0))
            probability = (content_count + prior * _PRIOR_TOKENS) / (
                total_count + _PRIOR_TOKENS
            )
            tag_weight = _TAG_COST * math.log(max(probability, _MIN_TAG_PROBABILITY))
            weights[zone, kind] = probability if kind in _TEXT_KINDS else tag_weight
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the highest-scoring span of each page's full ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Boilerplate inside
    the span, such as an advert, is removed. Ties go to the earliest span.

    A null page, or one without words, gives an empty string. Rows are processed independently, so duplicates are kept
    and empty input gives empty output. Other columns pass through; an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        return [
            [
                _span_text(_find_best_span(tokenize_page(html), weights))
                for html in batch.to_pylist()
            ]
        ]

    return with_batch_columns(
        pages, [sanitize_text("html")], "text string", extract_batch
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm. The slice is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def _token_size(token: Token) -> int:
    """Return 1 for a tag, or the word count for text. Scripts without spaces count one word per 12 characters."""
    return (
        1
        if token.text is None
        else max(len(words := token.text.split()), sum(map(len, words)) // 12)
    )


def _find_best_span(page_tokens: list[Token], weights: Weights) -> list[Token]:
    """Return the highest-scoring token span, extended to block boundaries."""
    best_span = find_max_subarray(
        [weights[token.zone, token.kind] * _token_size(token) for token in page_tokens]
    )
    start, stop = best_span.start, best_span.stop
    while start > 0 and not page_tokens[start].breaks:
        start -= 1
    while 0 < stop < len(page_tokens) and not page_tokens[stop].breaks:
        stop += 1
    return page_tokens[start:stop]


def _iter_blocks(span: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token indices and text of each block that has visible text."""
    boundaries = [
        -1,
        *(idx for idx, token in enumerate(span) if token.breaks),
        len(span),
    ]
    for prev_end, end in zip(boundaries, boundaries[1:]):
        text_runs = [
            token.text
            for token in span[prev_end + 1 : end]
            if token.kind in _VISIBLE_KINDS
        ]
        if text := " ".join("".join(text_runs).split()):
            yield range(prev_end + 1, end), text


def _span_text(span: Sequence[Token]) -> str:
    return "\n".join(text for _, text in _iter_blocks(span))


def _find_content_region(page_tokens: list[Token], labelled_indices: set[int]) -> range:
    """Return the token range from the first labelled block to the last, including the enclosing tags.

    Excluding those tags would penalize every paragraph break and drop short blocks at the start or end of an article.
    """

    def is_wrapper(token: Token) -> bool:
        if token.kind in _VISIBLE_KINDS:
            return not token.text.strip()
        return token.zone == tokens.INSIDE or token.kind in (
            tokens.PROSE,
            tokens.INLINE,
        )

    start = min(labelled_indices)
    stop = max(labelled_indices) + 1
    while start > 0 and is_wrapper(page_tokens[start - 1]):
        start -= 1
    while stop < len(page_tokens) and is_wrapper(page_tokens[stop]):
        stop += 1
    return range(start, stop)


def _count_tokens(pages: pa.Array, main_texts: pa.Array) -> Columns:
    """Count total and content tokens by zone and kind. Content is words in main-text blocks and tags in their region."""
    totals, content = Counter(), Counter()
    for html, main_text in zip(pages.to_pylist(), main_texts.to_pylist()):
        page_tokens, lines = tokenize_page(html), {
            " ".join(line.split()) for line in main_text.split("\n")
        }
        if labelled_indices := {
            idx
            for indices, text in _iter_blocks(page_tokens)
            if text in lines
            for idx in indices
        }:
            region = _find_content_region(page_tokens, labelled_indices)
            for idx, token in enumerate(page_tokens):
                size = _token_size(token)
                content_indices = region if token.text is None else labelled_indices
                is_content = (
                    token.kind != tokens.FURNITURE_WORDS and idx in content_indices
                )
                for zone in {token.zone, tokens.UNMARKED}:
                    totals[zone, token.kind] += size
                    content[zone, token.kind] += size * is_content
    return [
        [zone for zone, _ in totals],
        [kind for _, kind in totals],
        list(totals.values()),
        [content[key] for key in totals],
    ]
