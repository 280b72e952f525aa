"""Scratch space on the cluster's shared storage, so that intermediate data survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local, scoped_settings
from tickloom.sources import parquet
from tickloom.sources.files import HadoopDirectory

# Once a DataFrame is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/tickloom-output-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The files are deleted when the application exits."""
    shared_dir = HadoopDirectory(rows.sparkSession, get_shared_dir(rows.sparkSession))
    name = shared_dir.new_name("tickloom-scratch")
    materialized = parquet.write_and_read_back(rows, shared_dir.uri(name))
    shared_dir.remove_at_exit(name)
    return materialized


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Run `materialize` with Arrow batches of about 512 KB, for Python UDFs that take large arrays.

    By default such rows fill 64 MB batches, and a task's working arrays use many times that. Spark reads the limit
    at execution time, so the rows must be computed here to apply it without permanently changing the session.
    """
    with scoped_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` whose tables are deleted on exit, for jobs with many large steps.

    Each step's shuffle files are deleted as soon as it is written, so a job needs disk space for its largest step
    rather than for all steps combined. Any result used after the block must be written by `materialize` itself.
    """
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    name = shared_dir.new_name("tickloom-scratch")
    try:
        with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda rows: parquet.write_and_read_back(
                rows, f"{shared_dir.uri(name)}/{uuid4().hex}"
            )
    finally:
        shared_dir.remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
