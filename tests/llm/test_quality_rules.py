"""Repetition rule tests, checked against a reference implementation that counts sliding windows."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_column_as_dict,
    generate_text,
    make_invalid_utf8_document,
    add_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.quality_rules import apply_quality_rules, build_suffix_array

BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def assert_metrics(actual, texts: plain.Texts) -> None:
    assert_rows(
        rows(actual, *BASE_METRIC_COLUMNS),
        [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in texts.items()],
    )
    words_by_doc = {doc_id: plain.split_words(text) for doc_id, text in texts.items()}
    repeats = [
        (key, plain.count_words_in_repeats(words, 10), plain.longest_repeat(words))
        for key, words in words_by_doc.items()
    ]
    assert_rows(rows(actual, "doc_id", "n_covered_words", "longest_repeat"), repeats)


def test_sample_metrics_match_reference_and_high_quality_documents_pass(
    spark, sample_dir
):
    actual = queries.repetition_rules(spark, sample_dir)
    quality = read_column_as_dict(sample_dir, "labels", "quality")
    assert_metrics(actual, read_column_as_dict(sample_dir, "documents", "text"))
    assert all(
        kept
        for doc_id, kept in rows(actual.filter("NOT base_failed"), "doc_id", "kept")
        if quality.get(doc_id)
    )
    assert actual.filter("base_failed AND kept").isEmpty()


def test_edge_case_metrics_match_reference(spark):
    assert_metrics(
        apply_quality_rules(make_documents(spark, EDGE_CASE_TEXTS)),
        dict(enumerate(EDGE_CASE_TEXTS)),
    )


def test_each_threshold_is_enforced_independently(spark):
    def make_text_with_repeat(repeat_length: int, total_words: int) -> str:
        words = [f"w{index}" for index in range(total_words - repeat_length)]
        return " ".join(words + words[:repeat_length])

    cases = {
        (20, 100): True,
        (21, 100): False,
        (200, 5000): True,
        (201, 5000): False,
        (150_000, 600_000): False,
    }
    actual = apply_quality_rules(
        make_documents(spark, [make_text_with_repeat(*sizes) for sizes in cases])
    )
    expected = [(*sizes, False, kept) for sizes, kept in cases.items()]
    assert_rows(
        rows(actual, "longest_repeat", "n_words", "base_failed", "kept"), expected
    )


def test_covered_spans_are_union_of_long_repeats_per_document(spark):
    expected_spans = {
        "a b c x a b c": [(0, 3), (4, 3)],
        "a a a a": [(0, 4)],
        None: [],
        "x a b c d y a b c z b c d": [(1, 4), (6, 3), (10, 3)],
        "a b x a b": [],
    }
    actual = apply_quality_rules(
        make_dataframe(spark, DOCUMENT_SCHEMA, enumerate(expected_spans)).coalesce(1),
        long_repeat_words=3,
    )
    assert {
        row["text"]: list(map(tuple, row["covered_spans"])) for row in actual.collect()
    } == expected_spans


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(letters):
    symbols = [*letters, 0]
    sorted_suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == sorted_suffixes
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(None, generate_text(1, 60)), (1, "short"), (1, "short")],
    )
    actual = apply_quality_rules(add_conflicting_columns(docs, "n_words", "KEPT"))
    expected = [(None, 60, True, ["clash"]), *2 * [(1, 1, False, ["clash"])]]
    assert_rows(rows(actual, "doc_id", "n_words", "kept", "computed"), expected)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
    assert rows(
        apply_quality_rules(make_invalid_utf8_document(spark)), "n_words", "word_chars"
    ) == [(2, 2)]
