"""Helpers for passing rows to NumPy in size-limited Arrow batches.

By default Spark sends up to 64 MB per batch, using off-heap buffers that accumulate across many short tasks. Results
are evaluated lazily, after an operator returns, so a lower limit is set session-wide unless one is already configured.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[np.ndarray | pa.Array | Sequence]

# Intermediate arrays use tens of times the batch size. Only a single-row batch may exceed this limit.
_MAX_BATCH_BYTES = 2 << 20

# Spark includes the row that crosses its limit in the batch, so leave headroom for that row.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = _MAX_BATCH_BYTES * 7 // 8


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a string column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the maximum content value.

    Ties are broken by a hash of the whole row, so the result is deterministic across runs and retries. The id column
    is checked first to avoid shuffling a table that has no duplicates.
    """
    valid_df = df.where(F.col(id_column).isNotNull())
    if (
        valid_df.groupBy(id_column)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        return valid_df
    sort_key = F.struct(content_column, F.xxhash64(F.struct("*").cast("string")))
    return (
        valid_df.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to their per-document results, using a sort-merge join regardless of size.

    The results grow with the corpus and take about 20 times their on-disk size in memory. Spark estimates their size
    from the files, so the merge hint prevents it from broadcasting them.
    """
    return docs.join(results.hint("merge"), "doc_id", how)


def map_partitions(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields column lists matching the schema, with any row count."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield _to_record_batch(columns, schema)

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema_ddl)


def map_batches(
    df: DataFrame, schema_ddl: str, func: Callable[..., Columns]
) -> DataFrame:
    """Like `map_partitions`, but call ``func`` with the columns of one batch at a time."""
    return map_partitions(
        df, schema_ddl, lambda batches: (func(*batch.columns) for batch in batches)
    )


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    func: Callable[..., Columns],
) -> DataFrame:
    """Add columns computed from batches of the inputs, replacing existing columns with the same names.

    Only the inputs are sent to Python; all other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_oversized_batch(
                pa.RecordBatch.from_struct_array(batch)
            ):
                yield _to_record_batch(func(*chunk.columns), schema).to_struct_array()

    _configure_arrow_batch_size(df.sparkSession)
    # Wrap the UDF in a generator so it runs once, even if a downstream filter and projection both use its result.
    temp_column = unique_column_name(df, "computed")
    result_df = df.withColumn(
        temp_column, F.explode(F.array(process_batches(F.struct(*inputs))))
    )
    existing_names = [name.lower() for name in df.columns]
    result_df = result_df.drop(
        *(name for name in result_type.names if existing_names.count(name) > 1)
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in result_type.names}
    ).drop(temp_column)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_ARROW_BATCH_BYTES))


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > _MAX_BATCH_BYTES and (midpoint := batch.num_rows // 2):
        yield from _split_oversized_batch(batch.slice(0, midpoint))
        yield from _split_oversized_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
