"""Predefined queries that apply each operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``. Large values are returned as digests, which are
sufficient to compare two runs. Call the operators directly to get the full texts and token IDs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.html_extraction import extract_main_text, fit_weights, label_by_markup
from tickloom.llm.language_id import fit_dictionaries, identify_languages
from tickloom.llm.ngram_join import near_duplicate_groups
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizer_file import TokenizerFile
from tickloom.llm.vector_search import quantize, top_inner_products
from tickloom.sources.workspace import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def repetition_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute length and repetition metrics for each document, and flag whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics_df = apply_quality_rules(_read_texts(spark, corpus_dir))
    return metrics_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length ``limit``."""
    counts_df = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        load_tokenizer(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and the decoded text."""
    tokenizer = load_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(_read_texts(spark, corpus_dir), tokenizer).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(
    spark: SparkSession, corpus_dir: str, *, training_pages: int = 2000
) -> DataFrame:
    """Extract the main text of each page.

    Samples about ``training_pages`` pages and fits the weights on those whose markup identifies the main content.
    """
    pages = read_table(spark, corpus_dir, "pages")
    is_sampled = (
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < training_pages
    )
    weights = fit_weights(materialize(label_by_markup(pages.filter(is_sampled))))
    extracted_df = extract_main_text(pages, weights)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(
    spark: SparkSession, corpus_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose ID is a multiple of ``query_step``.

    Embeddings are quantized in steps of 1/64.
    """
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each chunk's position and checksum."""
    return pack_with_checksums(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 20 words, and return a digest of each document's remaining words."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return remove_repeated_passages(_read_texts(spark, corpus_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language after training on an 80% split. ``rejected`` flags low-margin predictions."""
    is_holdout = _assign_fold(5) == 0
    dictionaries = fit_dictionaries(
        read_table(spark, corpus_dir, "documents").filter(~is_holdout)
    )
    return identify_languages(_read_texts(spark, corpus_dir), dictionaries).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") != F.col("best_lang")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, and flag the third of the documents held out from training."""
    scored_df = score_quality(
        _read_texts(spark, corpus_dir), quality_model(spark, corpus_dir)
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit the quality classifier for a corpus, excluding the third of the labels that `quality_scores` holds out."""
    labels = read_table(spark, corpus_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(_read_texts(spark, corpus_dir), labels)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, and add a CRC-32 checksum of each chunk's token IDs."""
    packed_df = pack_documents(docs, load_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning by its first column if it has fewer partitions than there are cores."""
    df = spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df[0])
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> TokenizerFile:
    """Load a tokenizer from a local directory, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return TokenizerFile(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1
