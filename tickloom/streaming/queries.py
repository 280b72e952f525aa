"""Utilities for starting streaming queries and running several as one job."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import MINUTE, to_interval_string
from tickloom.session import TIMESTAMP_PUSHDOWN_CONF, is_local, scoped_settings
from tickloom.sources.archives import Archive
from tickloom.sources.files import HadoopDirectory

_POLL_SECONDS = 0.1

# By default Spark filters late rows using the previous batch's watermark, to support chained stateful
# operators. No query here has more than one, so late ticks are filtered using the current watermark instead.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def _get_state_store_conf(spark: SparkSession, continuous: bool) -> dict[str, str]:
    """Return the state store configuration, with session settings overriding the defaults.

    RocksDB is used because a large backlog would exhaust the heap with the default provider. Changelog
    checkpointing is enabled only for continuous queries, as short runs end before a background snapshot is taken.
    In local mode, shuffle partitions match the core count, as more state stores would only add checkpoint overhead.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": str(continuous).lower(),
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}


@dataclass(frozen=True)
class StreamingOutput:
    """A streaming query that is ready to start.

    Attributes:
        every: Trigger interval used when the query runs continuously.
        waits_for_watermark: Whether the query emits rows when the watermark advances, even without new input.
            If false, the no-data micro-batch that Spark would run on each advance is skipped.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    every: timedelta = MINUTE
    waits_for_watermark: bool = False

    def start(self, continuous: bool = True) -> StreamingQuery:
        """Start or resume the query. Unless ``continuous``, it stops after processing the available input."""
        trigger = (
            {"processingTime": to_interval_string(self.every)}
            if continuous
            else {"availableNow": True}
        )
        no_data_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.waits_for_watermark
            ).lower()
        }
        state_conf = _get_state_store_conf(self.spark, continuous)
        with scoped_settings(
            self.spark,
            TIMESTAMP_PUSHDOWN_CONF | _EAGER_WATERMARK_CONF | no_data_conf | state_conf,
        ):
            return self.writer.trigger(**trigger).start(
                queryName=self.checkpoint, checkpointLocation=self.checkpoint
            )

    def run(self, trigger_interval: timedelta | None = None) -> None:
        """Process new input since the checkpoint, then stop, or keep running if ``trigger_interval`` is given."""
        run_concurrently(
            [replace(self, every=trigger_interval or self.every)],
            continuous=trigger_interval is not None,
        )


def build_parquet_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def build_archive_output(
    stream: DataFrame, archive: Archive, trigger_interval: timedelta
) -> StreamingOutput:
    """Build an output that appends a stream's records to an archive."""
    writer = build_parquet_writer(
        archive.records(stream), archive.path, archive.partition_by
    )
    return StreamingOutput(
        stream.sparkSession, writer, archive.checkpoint, trigger_interval
    )


def run_concurrently(outputs: Iterable[StreamingOutput], continuous: bool) -> None:
    """Run outputs concurrently. If one fails, stop all of them and propagate its exception.

    A continuous job also ends as soon as any output is stopped; otherwise each runs until its backlog is processed.
    Other queries in the session are neither awaited nor stopped.
    """
    with ExitStack() as stack:
        running = []
        for output in outputs:
            running.append(output.start(continuous))
            stack.callback(running[-1].stop)
        while running:
            active = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
            if continuous and len(active) < len(running):
                return
            running = active


class Job(ABC):
    """Base class for a group of streaming outputs that start and stop together."""

    @abstractmethod
    def outputs(self) -> Iterable[StreamingOutput]: ...

    @cached_property
    def _prepared(self) -> list[StreamingOutput]:
        return list(self.outputs())

    def run(self) -> None:
        """Run continuously until an output fails or is stopped, then stop the others."""
        run_concurrently(self._prepared, continuous=True)

    def catch_up(self) -> None:
        """Process the input that has arrived since the last run, then stop."""
        run_concurrently(self._prepared, continuous=False)
