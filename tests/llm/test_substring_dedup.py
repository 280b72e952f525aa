"""Substring deduplication tests, checked against a reference implementation that stores every window in a set."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    apply_random_edits,
    generate_words,
    generate_text,
    make_invalid_utf8_document,
    add_conflicting_columns,
)
from tickloom.llm import queries, queries_sql
from tickloom.llm.arrays import mix64
from tickloom.llm.recompression import group_windows_by_anchor, useful_levels
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.words import Words


def test_sample_matches_sql_reference(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries_sql.REPEATED_PASSAGES,
        sample_dir,
    )


def test_report_digests_match_reference_on_edge_cases(spark, tmp_path):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [
        (key, sha256(" ".join(words).encode()).hexdigest())
        for key, words in plain.remove_repeated_windows(texts).items()
    ]
    assert_rows(
        rows(queries.repeated_passages(spark, str(tmp_path)), "doc_id", "kept_sha256"),
        digests,
    )


@pytest.mark.parametrize("width", [3, 20, 50])
def test_dedup_matches_reference_on_passages_runs_and_edge_cases(spark, width):
    rng = random.Random(width)
    passage = generate_words(1, 120)
    word_lists = [
        generate_words(seed, seed % 9)
        + passage[seed : seed + width + seed % 3 - 1]
        + generate_words(-seed, 5)
        for seed in range(60)
    ]
    word_lists += [apply_random_edits(passage, seed, 3) for seed in range(20)] + [
        2 * generate_words(2, width + 5),
        3 * generate_words(3, 120_000),
    ]
    word_lists += [rng.choices("ab", (9, 1), k=200) for _ in range(20)]
    texts = {
        1000 - index: text
        for index, text in enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS])
    }
    actual = rows(
        remove_repeated_passages(make_documents(spark, texts), window_words=width)
    )
    assert {
        doc_id: plain.split_words(text) for doc_id, text, *_ in actual
    } == plain.remove_repeated_windows(texts, width)
    for doc_id, text, n_words, n_removed, spans in actual:
        assert (
            n_words
            == len(plain.split_words(texts[doc_id]))
            == len(plain.split_words(text)) + n_removed
        )
        assert n_removed == sum(span["length"] for span in spans) and (
            n_removed or text == texts[doc_id]
        )


@pytest.mark.parametrize("level", [1, 2, 3])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 5), min_size=20, max_size=60),
    st.lists(st.integers(0, 5), max_size=30),
    st.integers(0),
)
def test_identical_windows_share_anchor_regardless_of_context(
    level, passage, filler, seed
):
    words = passage + filler + passage + filler[::-1] + passage
    hashes = mix64(np.array(words, np.uint64) + seed % 2**60)
    _, counts, anchors = group_windows_by_anchor(
        hashes, np.arange(len(words) - 19), 20, level
    )
    window_anchor_pairs = set(
        zip(plain.sliding_windows(words, 20), np.repeat(anchors, counts), strict=True)
    )
    assert (
        len(window_anchor_pairs) == len(set(plain.sliding_windows(words, 20)))
        and counts.max() <= 20
    )


@pytest.mark.parametrize("level", useful_levels(20))
def test_grouping_windows_by_anchor_reduces_shuffle_rows(level):
    words = Words(pa.array([generate_text(4, 20_000)]))
    assert (
        len(group_windows_by_anchor(words.hashes(), words.windows(20)[0], 20, level)[0])
        < len(words) / 7
    )


def test_preserves_whitespace_in_remaining_text(spark):
    actual = remove_repeated_passages(
        make_documents(spark, ["b c d", " a\tb  c\nd e\n\nf "]), window_words=3
    )
    expected = [("b c d", []), (" a\te\n\nf ", [{"start": 1, "length": 3}])]
    assert_rows(rows(actual, "text", "removed_spans"), expected)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(5, 30)
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text), (1, text), (1, text), (2, text), (2, None), (3, None)],
    )
    actual = remove_repeated_passages(add_conflicting_columns(docs, "n_removed"))
    assert_rows(
        rows(actual, "doc_id", "text", "n_removed"),
        [(1, text, 0), (2, "", 30), (3, None, 0)],
    )
    assert actual.first()["spans"] == ["clash"]


def test_handles_empty_input_and_invalid_utf8(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
    assert rows(
        remove_repeated_passages(make_invalid_utf8_document(spark)), "n_words"
    ) == [(2,)]
