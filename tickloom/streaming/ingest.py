"""The main ingestion job, which streams one topic into the archives and serving tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from tickloom.functions.times import MINUTE, SECOND
from tickloom.operators.ticks import extract_message_ticks
from tickloom.schemas import CANDLE_TABLE
from tickloom.sources.archives import Archive
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.tables import AppendOnlyTable, ParquetTable, Table
from tickloom.sources.topics import (
    PositionOptions,
    StartPosition,
    Topic,
    without_rate_limits,
)
from tickloom.streaming.candles import write_candle_revisions, upsert_candles
from tickloom.streaming.event_time import WATERMARK_DELAY
from tickloom.streaming.queries import (
    Job,
    StreamingOutput,
    build_archive_output,
    for_each_batch,
)

_START_FILE = "start.json"


@dataclass(frozen=True)
class IngestJob(Job):
    """An ingestion job, defined by its source topic, sinks and trigger intervals.

    Every output is optional and runs as a separate streaming query with its own checkpoint, so that a slow
    database doesn't block the archives. Late ticks are dropped only from the candles.

    The topic's rate limits apply to the archives and the tick table. Candle queries read a backlog in one batch,
    because between batches the watermark would advance past unread ticks in other partitions. Ticks are partially
    aggregated before the shuffle, so that batch needs space only for the backlog's candles.

    Attributes:
        checkpoints: The directory for the start position and the tables' checkpoints. An archive stores its
            checkpoint next to its own directory.
        candle_table: Receives one current row per candle.
        revision_log: Receives a new row whenever a batch updates a candle.
        start: The start position for the first run. Defaults to "latest" for a Kafka topic and "earliest" for a
            file topic. Later runs ignore it and resume from the checkpoints.
    """

    spark: SparkSession
    topic: Topic
    checkpoints: str
    raw_archive: Archive | None = None
    clean_archive: Archive | None = None
    reject_archive: Archive | None = None
    candle_table: Table | None = None
    revision_log: Table | None = None
    tick_table: AppendOnlyTable | None = None
    start: StartPosition | None = None
    archives_every: timedelta = 10 * SECOND
    tables_every: timedelta = MINUTE
    candle_width: timedelta = MINUTE
    lateness: timedelta = WATERMARK_DELAY

    @classmethod
    def in_folder(
        cls, spark: SparkSession, topic: Topic, base_dir: str, **overrides
    ) -> "IngestJob":
        """Create a job that defaults to raw and clean archives and a Parquet candle table under ``base_dir``."""
        defaults = {
            "checkpoints": f"{base_dir}/checkpoints",
            "raw_archive": Archive.raw(f"{base_dir}/raw"),
            "clean_archive": Archive.clean(f"{base_dir}/clean"),
            "candle_table": ParquetTable(spark, f"{base_dir}/candles", CANDLE_TABLE),
        }
        return cls(spark, topic, **{**defaults, **overrides})

    @classmethod
    def taking_over(
        cls,
        spark: SparkSession,
        topic: Topic,
        table: AppendOnlyTable,
        checkpoints: str,
        **overrides,
    ) -> "IngestJob":
        """Create a job that takes over writing another system's tick table, from the latest offsets by default."""
        return cls(
            spark,
            topic,
            checkpoints,
            tick_table=table,
            **{"start": "latest", **overrides},
        )

    def outputs(self) -> Iterator[StreamingOutput]:
        for table in filter(
            None, (self.candle_table, self.revision_log, self.tick_table)
        ):
            table.create()
        position = self._position()
        messages, unthrottled = (
            topic.stream(self.spark, position)
            for topic in (self.topic, without_rate_limits(self.topic))
        )
        timing = {
            "width": self.candle_width,
            "lateness": self.lateness,
            "every": self.tables_every,
        }
        if self.candle_table:
            yield upsert_candles(
                unthrottled, self.candle_table, f"{self.checkpoints}/candles", **timing
            )
        if self.revision_log:
            yield write_candle_revisions(
                unthrottled,
                self.revision_log,
                f"{self.checkpoints}/revisions",
                **timing,
            )
        if self.tick_table:
            ticks = extract_message_ticks(messages)
            yield for_each_batch(
                ticks,
                self.tick_table.append,
                f"{self.checkpoints}/ticks",
                self.tables_every,
            )
        for archive in filter(
            None, (self.clean_archive, self.raw_archive, self.reject_archive)
        ):
            yield build_archive_output(messages, archive, self.archives_every)

    def _position(self) -> PositionOptions:
        """Resolve the start position once and persist it, so "latest" is the same for every output and run."""
        checkpoint_dir = HadoopDirectory(self.spark, self.checkpoints)
        if not checkpoint_dir.exists(_START_FILE):
            start = self.topic.usual_start if self.start is None else self.start
            checkpoint_dir.create_json(
                _START_FILE, self.topic.locate(self.spark, start)
            )
        return checkpoint_dir.read_json(_START_FILE)
