"""Tests for language identification and the quality classifier, evaluated on held-out documents."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    read_column_as_dict,
    generate_text,
    make_invalid_utf8_document,
    add_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.language_id import fit_dictionaries, identify_languages
from tickloom.llm.quality_classifier import (
    fit_linear_svm,
    fit_quality_model,
    score_quality,
)
from tickloom.schemas import INT, LONG, STRING, nullable_fields

LABELLED_TEXT_SCHEMA = nullable_fields(text=STRING, lang=STRING)
QUALITY_LABEL_SCHEMA = nullable_fields(doc_id=LONG, quality=INT)
SYLLABLES = {"soft": "la me li no su ja", "hard": "krz tak pf\xfc gro szt ock"}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_language_text(lang: str, seed: int, num_words: int = 80) -> str:
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


def copy_with_mislabelled_fold(
    sample_dir: str,
    output_dir: Path,
    target_table: str,
    column: str,
    num_folds: int,
    target_fold: int,
    wrong_label,
) -> str:
    """Copy the sample data, replacing every label in ``target_fold`` with ``wrong_label``."""
    for table_name in ("documents", "labels"):
        table = pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
        if table_name == target_table:
            true_labels = read_column_as_dict(sample_dir, target_table, column)
            labels = [
                wrong_label if assign_fold(doc_id, num_folds) == target_fold else label
                for doc_id, label in true_labels.items()
            ]
            table = table.drop_columns(column).append_column(column, pa.array(labels))
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def test_language_id_is_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = rows(queries.languages(spark, sample_dir))
    langs = read_column_as_dict(sample_dir, "documents", "lang")
    assert sorted(row[:2] for row in actual) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(langs)
    ]
    assert (
        np.mean(
            [
                langs[doc_id] == predicted
                for doc_id, held_out, predicted, *_ in actual
                if held_out
            ]
        )
        > 0.96
    )
    assert all(0 <= score <= 1 for *_, score, _ in actual)
    mislabelled_dir = copy_with_mislabelled_fold(
        sample_dir, tmp_path, "documents", "lang", 5, 0, "x"
    )
    assert_rows(queries.languages(spark, mislabelled_dir), actual)


@pytest.fixture(scope="module")
def dictionaries(spark):
    training_rows = [
        (generate_language_text(lang, seed), lang)
        for lang, count in (("soft", 40), ("hard", 30))
        for seed in range(count)
    ]
    invalid_rows = [
        (None, "soft"),
        ("123", "digits"),
        (generate_language_text("hard", 0), None),
    ]
    return fit_dictionaries(
        add_conflicting_columns(
            make_dataframe(
                spark, LABELLED_TEXT_SCHEMA, 2 * training_rows + invalid_rows
            ),
            "excerpt",
            "place",
        )
    )


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, dictionaries
):
    assert list(dictionaries) == ["soft", "hard"]
    cases = {
        generate_language_text("hard", 99).upper(): "hard",
        f"{generate_language_text('soft', 99, 2_000)} {generate_language_text('hard', 99, 400_000)}": "hard",
        f"{generate_language_text('hard', 99, 2_000)} {generate_language_text('soft', 99, 400_000)}": "soft",
        **dict.fromkeys([None, "", "12 \xb2 + _ \U0001f600"], "und"),
    }
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, 2 * [(None, text) for text in cases]),
        "margin",
        "language",
    )
    actual = rows(identify_languages(docs, dictionaries), "best_lang", "language")
    assert actual == 2 * [(lang, lang) for lang in cases.values()]


def test_language_id_rejects_low_margin_and_breaks_ties_by_order(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(
        ["second to none", "equal"], dictionaries["soft"]
    )
    actual = identify_languages(
        make_documents(spark, [generate_language_text("soft", 99)]),
        identical_dictionaries,
    )
    assert rows(actual, "best_lang", "margin", "language") == [
        ("second to none", 0.0, "und")
    ]


def test_language_id_handles_edge_cases_with_zero_one_or_two_languages(
    spark, dictionaries
):
    docs = make_documents(spark, EDGE_CASE_TEXTS).union(
        make_invalid_utf8_document(spark)
    )
    for model in (
        dictionaries,
        {"soft": dictionaries["soft"]},
        fit_dictionaries(make_dataframe(spark, LABELLED_TEXT_SCHEMA, [])),
    ):
        actual = rows(identify_languages(docs, model), "best_lang", "margin")
        assert all(
            lang in [*model, "und"] and 0 <= margin <= 1 for lang, margin in actual
        )
    assert identify_languages(docs.limit(0), dictionaries).isEmpty()


def test_fit_dictionaries_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(
            make_dataframe(
                spark, LABELLED_TEXT_SCHEMA, [("text", lang) for lang in "abc"]
            ),
            max_languages=2,
        )


def test_quality_model_is_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = rows(queries.quality_scores(spark, sample_dir))
    quality = read_column_as_dict(sample_dir, "labels", "quality")
    ids = sorted(read_column_as_dict(sample_dir, "documents", "text"))
    assert sorted(row[:2] for row in actual) == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in actual
                    if row[1] and quality.get(row[0]) == label
                ]
            )
            >= min_recall
        )
    mislabelled_dir = copy_with_mislabelled_fold(
        sample_dir, tmp_path, "labels", "quality", 3, 1, 0
    )
    assert_rows(queries.quality_scores(spark, mislabelled_dir), actual)


def test_dictionaries_exclude_shared_boilerplate_unless_all_texts_contain_it(spark):
    def make_text(seed: int, lang: str) -> str:
        body = " ".join(generate_words(seed, 15, SYLLABLES[lang]))
        return body if lang == "soft" and seed < 10 else f"{body}\n{boilerplate}"

    boilerplate = "this made up notice stands below nearly every text"
    labelled_df = make_dataframe(
        spark,
        LABELLED_TEXT_SCHEMA,
        [(make_text(seed, lang), lang) for lang in SYLLABLES for seed in range(40)],
    )
    dictionaries = fit_dictionaries(labelled_df, excerpts_per_language=10)
    assert {
        lang: dictionary.count(boilerplate.encode())
        for lang, dictionary in dictionaries.items()
    } == {"soft": 0, "hard": 10}


def test_quality_model_handles_invalid_labels_and_edge_case_rows(spark):
    texts = [
        (
            generate_text(seed, 60)
            if seed % 2
            else generate_text(seed, 60).upper().replace(" ", "!! ")
        )
        for seed in range(62)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(texts), (1, texts[1]), *((None, text) for text in EDGE_CASE_TEXTS)],
    )
    labels_df = add_conflicting_columns(
        make_dataframe(spark, QUALITY_LABEL_SCHEMA, labels), "text"
    )
    model = fit_quality_model(
        add_conflicting_columns(docs, "quality", "bytes"), labels_df
    )
    actual = score_quality(
        add_conflicting_columns(docs.union(make_invalid_utf8_document(spark)), "score"),
        model,
    )
    assert_rows(
        rows(actual.filter("doc_id >= 60"), "doc_id", "predicted"), [(60, 0), (61, 1)]
    )
    assert actual.filter("score BETWEEN 0 AND 1").count() == docs.count() + 1
    assert (
        actual.filter("text IS NULL OR text = ''").select("score").distinct().count()
        == 1
    )
    assert score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "labels, predicted", [([], 1), ([(0, 1), (1, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_quality_model_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs = make_documents(spark, [generate_text(0, 50), None, generate_text(2, 50)])
    model = fit_quality_model(docs, make_dataframe(spark, QUALITY_LABEL_SCHEMA, labels))
    assert rows(score_quality(docs, model), "predicted") == 3 * [(predicted,)]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 12)) < 0.5
    scales = rng.normal(size=12)
    vectors = (
        feature_mask
        * scales
        / np.linalg.norm(feature_mask * scales, axis=1, keepdims=True)
    )
    signs = np.sign(vectors @ rng.normal(size=12) + rng.normal(0, 0.3, 80))

    def loss(model: np.ndarray) -> float:
        return (
            model @ model / 2
            + np.maximum(1 - signs * (vectors @ model[:-1] + model[-1]), 0).sum()
        )

    fitted = np.append(
        *fit_linear_svm(
            [np.flatnonzero(row) for row in feature_mask], scales, signs, penalty=1.0
        )
    )
    assert all(
        loss(fitted) < 1.01 * loss(fitted + rng.normal(0, step, 13))
        for step in 200 * [0.02, 0.2]
    )
