"""Corpus pipeline tests: end-to-end output, per-stage edge cases, query plans and packaging."""

import os
import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_column_as_dict,
    generate_text,
    add_conflicting_columns,
)
from tickloom.llm import queries


def test_pipeline_drops_only_content_rejected_by_its_stages(spark, sample_dir):
    texts = read_column_as_dict(sample_dir, "documents", "text")
    passed_quality = set(
        rows(
            queries.quality_scores(spark, sample_dir).filter("predicted = 1"), "doc_id"
        )
    )
    passed_rules = set(
        rows(queries.repetition_rules(spark, sample_dir).filter("kept"), "doc_id")
    )
    filtered = {doc_id: texts[doc_id] for (doc_id,) in passed_quality & passed_rules}
    deduplicated = {
        doc_id: texts[doc_id]
        for doc_id, _, canonical_id in plain.find_duplicate_groups(filtered)
        if doc_id == canonical_id
    }
    assert len(deduplicated) < len(filtered) < len(passed_quality) < len(texts)

    reference_tokenizer = Tokenizer.from_str(
        queries.load_tokenizer(queries.BYTE_TOKENIZER).source
    )
    ids_by_doc = {}
    for doc_id, _, piece in sorted(
        rows(corpus_pipeline.run(spark, sample_dir), "doc_id", "start", "token_ids")
    ):
        ids_by_doc.setdefault(doc_id, []).extend(memoryview(piece).cast("I"))
    assert {
        doc_id: plain.split_words(reference_tokenizer.decode(ids[:-1]))
        for doc_id, ids in ids_by_doc.items()
    } == plain.remove_repeated_windows(deduplicated)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input_and_preserves_schema(
    spark, sample_dir, name, stage
):
    clean_text = next(
        text
        for text in read_column_as_dict(sample_dir, "documents", "text").values()
        if len(text.split()) > 200
    )
    edge_case_df = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, generate_text(9, 70)),
            (-1, clean_text),
        ],
    )
    enriched_df = edge_case_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs = add_conflicting_columns(
        enriched_df,
        "score",
        "predicted",
        "kept",
        "n_words",
        "n_removed",
        "component_id",
        "column_0",
    )
    result = stage(spark, docs, sample_dir)
    assert stage(spark, docs.limit(0), sample_dir).isEmpty()
    if name == "packing":
        assert result.select("doc_id").distinct().count() == len(EDGE_CASE_TEXTS) + 1
    else:
        assert (
            result.dtypes == docs.dtypes
            and result.filter("n_chars != length(text)").isEmpty()
        )
        assert_rows(result.filter("doc_id = -1"), rows(docs.filter("doc_id = -1")))


def test_task_retries_do_not_change_results(spark, sample_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    texts = dict(
        enumerate(
            3 * [generate_text(1, 60), f"{generate_text(1, 30)} {generate_text(2, 60)}"]
        )
    )
    docs = make_dataframe(spark, DOCUMENT_SCHEMA, texts.items()).mapInArrow(
        fail_first_attempt, DOCUMENT_SCHEMA
    )
    assert_rows(
        rows(corpus_pipeline.keep_one_of_each_group(spark, docs, sample_dir), "doc_id"),
        [(0,), (1,)],
    )
    deduplicated = rows(corpus_pipeline.cut_repeated_passages(spark, docs, sample_dir))
    assert {
        doc_id: plain.split_words(text) for doc_id, text in deduplicated
    } == plain.remove_repeated_windows(texts)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_within_rules]
)
def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir, capsys, stage):
    stage(
        spark, spark.read.parquet(f"{sample_dir}/documents.parquet"), sample_dir
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_executors_do_not_need_package_installed(tmp_path):
    pickled_function = cloudpickle.dumps(
        queries.load_tokenizer(queries.BYTE_TOKENIZER).pre_tokens
    )
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b'])); print(*sys.modules)"
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_function,
        cwd=tmp_path,
        env=clean_env,
        capture_output=True,
    )
    assert process.returncode == 0 and b"tickloom" not in process.stdout, process.stderr


def test_stages_resolve_column_names_differing_only_by_case(spark, sample_dir):
    docs = (
        make_dataframe(spark, DOCUMENT_SCHEMA, [(1, generate_text(1, 60))])
        .toDF("DOC_ID", "text")
        .select(F.lit(7).alias("Text"), "*")
    )
    for stage in (
        corpus_pipeline.keep_within_rules,
        corpus_pipeline.cut_repeated_passages,
    ):
        result = stage(spark, docs, sample_dir)
        assert result.columns == docs.columns and result.collect() == docs.collect()
