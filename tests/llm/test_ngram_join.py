"""Tests for near-duplicate detection against a brute-force comparison of all documents that share a shingle."""

from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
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
    add_conflicting_columns,
)
from tickloom.llm import ngram_join, queries, queries_sql
from tickloom.llm.arrays import mix64
from tickloom.llm.ngram_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tickloom.llm.partition_index import BlockIndex, Partitioning


def make_near_duplicate_texts() -> list[str]:
    """Build variants straddling the similarity threshold and size-band boundaries, plus a chain with disjoint ends."""
    texts = []
    for length in (5, 8, 12, 20, 36, 68, 132, 260):
        original = generate_words(length, length)
        texts += [
            apply_random_edits(original, 1000 * length + i, i % (2 + length // 25))
            for i in range(40)
        ]
        texts += [
            original[: length - num_trimmed]
            for num_trimmed in range(0, length // 3, 1 + length // 30)
        ]
    chain_words = generate_words(1, 400)
    texts += [chain_words[start : start + 94] for start in range(0, 300, 10)]
    return [" ".join(words) for words in texts]


def make_templated_texts(num_pages: int, body_lengths: range) -> list[str]:
    """Build pages with a shared 100-shingle template followed by a unique body, cycling through ``body_lengths``."""
    template = [f"t{i}" for i in range(104)]
    bodies = (
        [f"p{page}w{word}" for word in range(body_lengths[page % len(body_lengths)])]
        for page in range(num_pages)
    )
    return [" ".join(template + body) for body in bodies]


@pytest.fixture
def visits():
    """Record the number of block probes in each join wave run by the test."""
    original_wave = ngram_join._BlockJoin._wave
    probe_counts = []

    def spy_wave(join, members, probes_df, **kwargs):
        probe_counts.append(probes_df.count())
        return original_wave(join, members, probes_df, **kwargs)

    with patch.object(ngram_join._BlockJoin, "_wave", spy_wave):
        yield probe_counts


def test_sample_groups_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(5, Fraction(4, 5), 250_000), (5, Fraction(4, 5), 400), (2, Fraction(2, 5), 900)],
)
def test_groups_are_independent_of_block_size(spark, width, threshold, block_shingles):
    texts = {
        (i * 7919) % 1009 - 500: text
        for i, text in enumerate(make_near_duplicate_texts() + EDGE_CASE_TEXTS)
    }
    actual = near_duplicate_groups(
        make_documents(spark, texts),
        shingle_words=width,
        threshold=float(threshold),
        block_shingles=block_shingles,
    )
    assert_rows(actual, plain.find_duplicate_groups(texts, width, threshold))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = make_near_duplicate_texts() + make_templated_texts(60, range(30))
    canonical_ids = {}
    shingle_sets = [
        frozenset(plain.sliding_windows(text.split(), min(5, len(text.split()))))
        for text in texts
    ]
    members = [
        (doc_id, canonical_ids.setdefault(shingles, doc_id))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    scored_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    pairs_df, duplicates_df = similar_pairs(
        make_documents(spark, texts), block_shingles=700
    )
    assert_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.8])
    assert_rows(
        duplicates_df,
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in members
            if doc_id != canonical_id
        ],
    )


def test_handles_very_long_texts_and_similarity_equal_to_threshold(spark):
    long_doc = generate_words(2, 400_000)
    words = [f"w{i}" for i in range(104)]
    texts = [
        long_doc,
        apply_random_edits(long_doc, 3, 500),
        words,
        words[:84],
        words[21:],
    ]
    actual = near_duplicate_groups(make_documents(spark, map(" ".join, texts)))
    assert_rows(rows(actual, "doc_id", "component_id"), enumerate([0, 0, 2, 2, 4]))


def test_large_near_duplicate_group_needs_few_probes_per_document(spark, visits):
    original = generate_words(4, 300)
    variants = [" ".join(apply_random_edits(original, seed, 1)) for seed in range(1200)]
    actual = near_duplicate_groups(
        make_documents(spark, variants + 500 * variants[:1]), block_shingles=6000
    )
    assert set(rows(actual, "component_id")) == {(0,)}
    assert sum(visits) < 8 * len(variants)


def test_pages_sharing_only_a_template_need_few_probes_per_document(spark, visits):
    pages = make_templated_texts(600, range(14, 50))
    actual = near_duplicate_groups(
        make_documents(spark, pages + [f"{page} end" for page in pages]),
        block_shingles=3000,
    )
    assert_rows(
        rows(actual, "doc_id", "component_id"),
        [(doc_id, doc_id % 600) for doc_id in range(1200)],
    )
    assert sum(visits) < 8 * 1200


def test_templated_pages_above_and_below_threshold_match_reference(spark):
    pages = dict(enumerate(make_templated_texts(150, range(3, 40))))
    actual = near_duplicate_groups(make_documents(spark, pages), block_shingles=500)
    assert_rows(actual, plain.find_duplicate_groups(pages, 5, Fraction(4, 5)))


def test_exact_duplicates_are_shuffled_as_one_set_per_task(spark):
    original_cached = ngram_join.cached
    shuffled_counts = []

    def spy_cached(sets_df):
        shuffled_counts.append(sets_df.count())
        return original_cached(sets_df)

    with patch.object(ngram_join, "cached", spy_cached):
        actual = near_duplicate_groups(
            make_documents(
                spark, 3000 * [generate_text(6, 100)] + [generate_text(6, 99)]
            )
        )
    assert rows(actual.groupBy("component_id").count()) == [(0, 3001)]
    assert shuffled_counts[0] <= int(spark.conf.get("spark.sql.shuffle.partitions")) + 1


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 70),
    st.lists(st.sets(st.integers(0, 90), max_size=12), min_size=2, max_size=8),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_block_index_has_no_false_negatives(size, changes, threshold):
    sets = [
        variant
        for variant in (set(range(size)) ^ change for change in changes)
        if variant
    ] or [{0}]
    hashed_sets = [
        np.sort(mix64(np.array(list(variant), np.uint64) + 1)) for variant in sets
    ]
    index = BlockIndex(Partitioning(threshold), hashed_sets)
    for query_set, hashes in zip(sets, hashed_sets):
        similar = [
            i
            for i, other in enumerate(sets)
            if len(query_set & other) / len(query_set | other) >= threshold
        ]
        expected = [i for i in similar if len(sets[i]) <= len(query_set)]
        assert index.verified(hashes, index.candidates(hashes)).tolist() == expected


def test_shared_passage_alone_produces_no_candidate_pairs():
    rng = np.random.default_rng(0)
    shared_hashes = rng.integers(0, 2**64, 120, np.uint64)
    unique_hashes = rng.integers(0, 2**64, (50, 80), np.uint64)
    sets = [
        np.sort(np.concatenate([shared_hashes, hashes])) for hashes in unique_hashes
    ]
    index = BlockIndex(Partitioning(0.8), sets)
    assert [index.candidates(hashes).tolist() for hashes in sets] == [
        [i] for i in range(50)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(5, 30)
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text), (3, text), (3, text), (2, text), (2, None), (1, None), (0, "")],
    )
    deduped_df = drop_near_duplicates(add_conflicting_columns(docs, "component_id"))
    assert_rows(rows(deduped_df, "doc_id", "text"), [(0, ""), (1, None), (2, text)])
    assert deduped_df.columns == add_conflicting_columns(
        docs, "component_id"
    ).columns and deduped_df.first()["component_id"] == ["clash"]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
