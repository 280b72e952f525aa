"""Tests for topics. No broker is used, so Kafka tests cover only what is passed to and from Spark's connector."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.building import timestamp_at, make_dataframe, make_message, make_tick
from tests.comparing import assert_rows, rows
from tickloom.operators.ticks import encode_messages
from tickloom.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGES,
    STRING,
    TICKS,
    TIMESTAMP,
    nullable_fields,
)
from tickloom.sources.replay import MessageReplayer
from tickloom.sources.topics import FolderTopic, KafkaTopic
from tickloom.streaming.ingest import IngestJob

# Placeholder broker address; the tests never connect to it.
KAFKA = KafkaTopic("broker.invalid:9092", "ticks", {"minPartitions": "64"})
CONNECTION_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "minPartitions": "64",
}
KAFKA_RECORD_SCHEMA = nullable_fields(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestampType=INT,
)


def test_kafka_records_are_converted_to_messages(spark):
    records = make_dataframe(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(b"A", b"{}", "ticks", 3, 2**40, timestamp_at(0), 1)],
    )
    with patch.object(DataStreamReader, "load", return_value=records) as mock_load:
        messages = KAFKA.stream(spark, KAFKA.locate(spark, {3: 15}))
    mock_load.assert_called_once_with(
        **CONNECTION_OPTIONS,
        subscribe="ticks",
        startingOffsets=json.dumps({"ticks": {"3": 15}}),
    )
    assert messages.schema == MESSAGES.toNullable()
    assert_rows(
        messages, [make_message(2**40, "{}", timestamp_at(0), partition=3, key=b"A")]
    )


def test_messages_are_published_as_keyed_kafka_records(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        KAFKA.publish(
            encode_messages(
                make_dataframe(
                    spark, TICKS, [make_tick("A", 1.5, datetime(1970, 1, 1, 0, 0, 1))]
                )
            )
        )
    (writer,), options = mock_save.call_args
    assert options == {**CONNECTION_OPTIONS, "mode": "append", "topic": "ticks"}
    assert_rows(
        rows(writer._df, "key", "value"),
        [("A", '{"symbol":"A","price":1.5,"eventTime":1000}')],
    )


def test_ingest_job_defaults_to_latest_kafka_offsets(spark, tmp_path):
    with patch.object(
        DataStreamReader,
        "load",
        return_value=make_dataframe(spark, KAFKA_RECORD_SCHEMA, []),
    ) as mock_load:
        assert not list(IngestJob(spark, KAFKA, str(tmp_path)).outputs())
    assert mock_load.call_args.kwargs["startingOffsetsByTimestampStrategy"] == "latest"


def test_latest_resolves_to_shared_starting_timestamp(spark):
    assert (
        KAFKA.locate(spark, datetime(1970, 1, 1, 0, 0, 2))["startingTimestamp"]
        == "2000"
    )
    assert KAFKA.locate(spark, "latest").keys() == {
        "startingTimestamp",
        "startingOffsetsByTimestampStrategy",
    }
    with pytest.raises(ValueError, match="newest"):
        KAFKA.locate(spark, "newest")


def test_file_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for price in (1, 2):
        topic.publish(
            encode_messages(
                make_dataframe(
                    spark, TICKS, 20 * [make_tick("A", price, timestamp_at(0))]
                ).repartition(3)
            )
        )
    offsets, partitions, values = zip(
        *sorted(rows(topic.read(spark), "msg_offset", "msg_partition", "msg_value"))
    )
    assert len(set(offsets)) == 40 and len(set(partitions)) == 1
    assert [json.loads(value)["price"] for value in values] == 20 * [1] + 20 * [2]


def test_replay_resumes_after_interruption(spark, tmp_path):
    messages = make_dataframe(
        spark, MESSAGES, [make_message(offset, None) for offset in (10, 9, -1)]
    )
    seen_offsets = []

    def make_replayer() -> MessageReplayer:
        return MessageReplayer(messages, F.col("msg_offset"), str(tmp_path))

    def record_offsets() -> None:
        seen_offsets.append(
            sorted(
                offset
                for (offset,) in rows(make_replayer().topic.read(spark), "msg_offset")
            )
        )
        if len(seen_offsets) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        make_replayer().feed(record_offsets)
    make_replayer().feed(record_offsets)
    assert seen_offsets == [[-1], [-1, 9], [-1, 9], [-1, 9, 10]]
