"""Tests for the shared operator helpers: deduplicating by id and adding computed columns."""

from itertools import permutations

from pyspark.sql import functions as F

from tests.building import make_dataframe
from tests.comparing import rows
from tests.llm.corpus import make_documents
from tickloom.llm.batches import deduplicate_by_id, sanitize_text, with_batch_columns
from tickloom.schemas import LONG, STRING, nullable_fields

DOCUMENT_WITH_SOURCE_SCHEMA = nullable_fields(doc_id=LONG, text=STRING, source=STRING)


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    def get_retained_source(input_rows) -> str:
        docs = (
            make_dataframe(spark, DOCUMENT_WITH_SOURCE_SCHEMA, input_rows)
            .coalesce(1)
            .withColumn("tags", F.create_map("source", "source"))
        )
        return deduplicate_by_id(docs).first()["source"]

    assert set(
        map(
            get_retained_source,
            permutations([(1, "b", "x"), (1, "b", "y"), (1, "a", "z")]),
        )
    ) in ({"x"}, {"y"})


def test_computed_column_replaces_existing_columns_case_insensitively(spark):
    docs = make_documents(spark, ["word"]).select(
        "*", F.lit(1).alias("copy"), F.lit(2).alias("COPY")
    )
    actual = with_batch_columns(
        docs, [sanitize_text()], "copy string", lambda texts: [texts]
    )
    assert rows(actual) == [(0, "word", "word")]
