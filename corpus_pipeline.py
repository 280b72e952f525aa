"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. The filters run first because they need no shuffle and reduce the data that
deduplication has to shuffle.

Null or empty texts fail the quality rules; later stages treat them as having no words. From near-duplicate removal
onward, rows with a null id are dropped and the rest are deduplicated by id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.ngram_join import drop_near_duplicates
from tickloom.llm.quality_classifier import score_quality
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.queries import pack_with_checksums, quality_model, read_table
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.sources.workspace import scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the documents and labels in ``sf_dir``."""
    return _restore_column_names(
        score_quality(
            _with_unique_column_names(docs), quality_model(spark, sf_dir)
        ).filter("predicted = 1"),
        docs,
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return _restore_column_names(
        apply_quality_rules(_with_unique_column_names(docs)).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return _restore_column_names(
        drop_near_duplicates(_with_unique_column_names(docs)), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and update ``n_chars``. A text may end up empty."""
    deduped_df = remove_repeated_passages(_with_unique_column_names(docs))
    if "n_chars" in deduped_df.columns:
        length = F.length("text").cast(deduped_df.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")),
        )
    return _restore_column_names(deduped_df, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences. Return one row per segment, with its ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so the result outlives these scratch tables.
        return last_stage(spark, docs, sf_dir)


def _unique_column_names(docs: DataFrame) -> list[str]:
    """Return column names that cannot collide with each other or with columns added by an operator.

    Each column the stages need resolves to the first exact match, falling back to the first case-insensitive match.
    """
    names = [f"column_{i}" for i in range(len(docs.columns))]
    for stage_column in ("doc_id", "text", "n_chars"):
        candidates = (
            docs.columns
            if stage_column in docs.columns
            else [name.lower() for name in docs.columns]
        )
        if stage_column in candidates:
            names[candidates.index(stage_column)] = stage_column
    return names


def _with_unique_column_names(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_unique_column_names(docs))


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_unique_column_names(docs)).toDF(*docs.columns)
