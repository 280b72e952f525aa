"""Message topics, backed by Kafka or by a Parquet directory with the same schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.literals import number_map
from tickloom.functions.times import EPOCH, MILLISECOND, as_utc, in_range
from tickloom.sources import parquet
from tickloom.sources.commits import Batch
from tickloom.sources.files import HadoopDirectory

# Where a subscription starts. A datetime means "latest as of then"; a mapping gives each partition's starting offset.
StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]

# A resolved start position, as Kafka source options. It doesn't depend on when it is used.
PositionOptions = dict[str, str]

EARLIEST: PositionOptions = {"startingOffsets": "earliest"}

# Kafka's timestamp type for broker-assigned timestamps.
_LOG_APPEND_TIME = 1

# Spark source options that limit batch size. Option names are case-insensitive.
_RATE_LIMIT_OPTIONS = {
    "maxoffsetspertrigger",
    "maxfilespertrigger",
    "maxbytespertrigger",
}


def _resolve_start_position(topic: str, start: StartPosition) -> PositionOptions:
    if start == "earliest":
        return EARLIEST
    if isinstance(start, Mapping):
        return {"startingOffsets": json.dumps({topic: dict(start)})}
    raise ValueError(
        f"a start is 'earliest', 'latest', a moment or offsets by partition, not {start!r}"
    )


def get_start_offsets(
    messages: DataFrame, subscribed_at: datetime | None = None
) -> DataFrame:
    """Return each partition's starting offset for a consumer joining at ``subscribed_at``, or after all messages."""
    previous_offset = F.max(
        F.when(in_range("broker_time", None, subscribed_at), F.col("msg_offset"))
    )
    return messages.groupBy("msg_partition").agg(
        F.coalesce(previous_offset + 1, F.min("msg_offset")).alias("start_offset")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source to match the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("timestamp_type"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka-0-10`` package must be on the classpath.

    ``options`` are passed through to the connector: ``kafka.client.id``, security settings, ``maxOffsetsPerTrigger``
    to archive a backlog incrementally, or ``minPartitions`` to split a partition skewed by one symbol.
    """

    usual_start: ClassVar[StartPosition] = "latest"

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}

    def locate(self, spark: SparkSession, start: StartPosition) -> PositionOptions:
        """Resolve a start position so that all queries in a job start from the same messages."""
        if start == "latest":
            start = datetime.now(timezone.utc)
        if isinstance(start, datetime):
            epoch_ms = (as_utc(start) - EPOCH) // MILLISECOND
            return {
                "startingTimestamp": str(epoch_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return _resolve_start_position(self.name, start)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def stream(
        self, spark: SparkSession, position: PositionOptions = EARLIEST
    ) -> DataFrame:
        options = self._options(subscribe=self.name, **position)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(
        self,
        messages: DataFrame,
        sequence: str | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Send ``msg_key`` and ``msg_value`` with at-least-once delivery, ordered by ``sequence`` within each task."""
        ordered = messages.sortWithinPartitions(sequence) if sequence else messages
        records = ordered.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a capture of a Kafka topic, or a substitute when there is no broker.

    ``options`` are passed through to the file source, e.g. ``maxBytesPerTrigger`` to archive a backlog incrementally.
    """

    usual_start: ClassVar[StartPosition] = "earliest"

    path: str
    name: str = "ticks"
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def locate(self, spark: SparkSession, start: StartPosition) -> PositionOptions:
        """Resolve a start position so that all queries in a job start from the same messages."""
        if start == "latest" or isinstance(start, datetime):
            offsets = get_start_offsets(
                self.read(spark), None if start == "latest" else start
            )
            start = dict(offsets.collect())
        return _resolve_start_position(self.name, start)

    def read(self, spark: SparkSession) -> DataFrame:
        return parquet.read_recursive(spark, schemas.MESSAGES, self.path)

    def stream(
        self, spark: SparkSession, position: PositionOptions = EARLIEST
    ) -> DataFrame:
        """Stream messages from the directory. Partitions missing from ``position`` are read from the beginning."""
        messages = parquet.stream(spark, schemas.MESSAGES, self.path, **self.options)
        if position == EARLIEST:
            return messages
        offsets = json.loads(position["startingOffsets"])[self.name]
        start_offsets = number_map(
            {int(partition): offset for partition, offset in offsets.items()}
        )
        start_offset = F.try_element_at(start_offsets, "msg_partition")
        return messages.filter(
            F.col("msg_offset") >= F.coalesce(start_offset, "msg_offset")
        )

    def publish(
        self,
        messages: DataFrame,
        sequence: str | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Append ``msg_key`` and ``msg_value`` without a shuffle. Equal keys go to the same partition.

        ``sequence`` names a numeric column, unique within the topic, to use as the offset. Without it, offsets
        continue, with gaps, from the highest existing one. A micro-batch is published only once.
        """
        spark = messages.sparkSession
        topic_dir = HadoopDirectory(spark, self.path)
        # Readers ignore names that start with an underscore, so they never see a partial write.
        staging_name = topic_dir.new_name("_published")
        final_name = (
            f"published-{batch.query_id}-{batch.number}"
            if batch
            else staging_name.lstrip("_")
        )
        if topic_dir.exists(final_name):
            return
        if sequence:
            offset = F.col(sequence)
        else:
            max_offset = (
                self.read(spark).agg(F.max("msg_offset")).first()[0]
                if topic_dir.exists()
                else None
            )
            offset = F.monotonically_increasing_id() + (
                0 if max_offset is None else max_offset + 1
            )
        records = messages.withColumns(
            {
                "msg_offset": offset,
                "msg_partition": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
                "topic": F.lit(self.name),
                "broker_time": F.current_timestamp(),
                "timestamp_type": F.lit(_LOG_APPEND_TIME),
            }
        )
        parquet.write(
            schemas.enforce_schema(records, schemas.MESSAGES),
            topic_dir.uri(staging_name),
        )
        topic_dir.rename(staging_name, final_name)


Topic = KafkaTopic | FolderTopic


def without_rate_limits(topic: Topic) -> Topic:
    """Return a copy of the topic without rate limits, so each batch reads all available messages."""
    options = {
        name: value
        for name, value in topic.options.items()
        if name.lower() not in _RATE_LIMIT_OPTIONS
    }
    return replace(topic, options=options)
