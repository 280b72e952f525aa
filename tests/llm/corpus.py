"""Builders for small test corpora. All text is synthetic, including the noise and deliberately invalid bytes."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_dataframe
from tests.comparing import assert_rows
from tickloom.schemas import LONG, STRING, nullable_fields

DOCUMENT_SCHEMA = nullable_fields(doc_id=LONG, text=STRING)


def generate_words(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo wu an er"
) -> list[str]:
    rng = random.Random(seed)
    choices = syllables.split()
    return [
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(edited) + 1
        ), rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = num_inserted * [f"edit{seed}x{i}"]
    return edited


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "It's 12,345.6 o'clock; they'RE here!!  \n\n  'll \t",
    "same line\nsame line\n \n \nsame line \nsame line",
    "no\xa0break\x85next\x1cfile\x00nul \N{IDEOGRAPHIC SPACE}wide \N{EM SPACE}",
    "\xc9t\xe9 e\N{COMBINING ACUTE ACCENT} \N{GREEK CAPITAL LETTER ALPHA}\N{GREEK CAPITAL LETTER SIGMA}",
    "\U0001f600 漢字",
    "a<|endoftext|> b <|startoftext|><|endoftext|><|ENDOFTEXT|> #*$%&|<>",
    70 * "again ",
    40 * "tick tock ",
    100_000 * "x",
    generate_text(0, 60),
    generate_text(0, 60),
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns of an incompatible type, using the given names and the operators' internal column names."""
    internal_names = (
        "computed",
        "spans",
        "row",
        "copies",
        "count",
        "label",
        "block",
        "size",
        "band",
        "odd.name",
    )
    return df.withColumns(
        dict.fromkeys([*names, *internal_names], F.array(F.lit("clash")))
    )


def make_invalid_utf8_document(spark: SparkSession) -> DataFrame:
    """Build a single document whose text is ``a``, a space and an invalid UTF-8 byte."""
    return spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff").cast("string").alias("text")
    )


def read_column_as_dict(corpus_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def assert_matches_sql(actual: DataFrame, query: str, corpus_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(
                name, pq.read_table(Path(corpus_dir, f"{name}.parquet"))
            )
        expected = pa.table(connection.sql(query))
    assert actual.columns == expected.column_names
    assert_rows(actual, zip(*expected.to_pydict().values()))
