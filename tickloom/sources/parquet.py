"""Helpers for plain Parquet directories, which are read with an explicit schema and never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import TIMESTAMP_PUSHDOWN_CONF, scoped_settings
from tickloom.sources.files import HadoopDirectory


def read(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the given files or directories. Return an empty DataFrame if there are no paths."""
    if not paths:
        return (
            spark.range(0)
            .select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths)


def read_recursive(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a single file, or all files under a directory recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream(spark: SparkSession, schema: StructType, path: str, **options) -> DataFrame:
    """Stream a single file, or all files under a directory recursively. Options are passed to Spark's file source."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if not HadoopDirectory(spark, path).is_file():
        return reader.parquet(path)
    # The file source rejects the path of a single file, but accepts a glob that matches only that file.
    parent, separator, name = path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_group_bytes: int | None = None,
) -> None:
    """Write to a new directory. If the path exists, raise `FileExistsError` and leave it unchanged."""
    if HadoopDirectory(rows.sparkSession, path).exists():
        raise FileExistsError(
            f"{path} exists already and is left as it is; choose a new folder"
        )
    writer = (
        rows.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else rows.write
    )
    with scoped_settings(rows.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
        writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by))


def write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write to a new directory and return a DataFrame that reads from it."""
    write(rows, path, partition_by)
    return read(rows.sparkSession, rows.schema, path)
