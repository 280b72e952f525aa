"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_market
from tests.building import (
    append_input_files,
    timestamp_at,
    make_candle,
    make_dataframe,
    delete_latest_commits,
    make_quote_body,
    make_response,
    make_tick,
    make_tick_message,
)
from tests.comparing import assert_matches_sql, assert_rows, rows
from tickloom.functions.times import MILLISECOND, MINUTE, SECOND
from tickloom.operators import skew
from tickloom.plans import ingestion, ingestion_sql, live, live_sql, producer
from tickloom.schemas import (
    CANDLE_TABLE,
    CANDLES,
    MESSAGE_POSITION,
    TIMESTAMP,
    concat_schemas,
    nullable_fields,
)
from tickloom.sources.archives import Archive
from tickloom.sources.datasets import UnsuitableInput
from tickloom.sources.tables import ParquetTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.alerts import LAST_ACCEPTED_TICK_TABLE, filter_in_order_ticks
from tickloom.streaming.candles import REVISION_LOG
from tickloom.streaming.ingest import IngestJob
from tickloom.streaming.verification import UnbalancedOutputs, reconcile_outputs

LATE_DATA_TOLERANT_STREAMS = [
    (ingestion.stream_raw_archive, "tick_messages", ingestion_sql.RAW_ARCHIVE),
    (ingestion.stream_clean_archive, "tick_messages", ingestion_sql.CLEAN_ARCHIVE),
    (ingestion.load_tick_table, "tick_messages", ingestion_sql.LOADED_TICKS),
    (live.stream_dedupe_ticks, "tick_messages", live_sql.DISTINCT_TOPIC_TICKS),
    (live.stream_latest_prices, "tick_messages", live_sql.LATEST_PRICES),
    (live.stream_ingest_monitor, "tick_messages", live_sql.TRAFFIC),
    (live.stream_price_jump_alerts, "tick_messages", live_sql.PRICE_JUMP_ALERTS),
    (live.stream_feed_sessions, "stored_ticks", live_sql.FEED_SESSIONS),
    (live.stream_hourly_candles, "candle_log", live_sql.HOURLY_CANDLES),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input and runs a job, simulating a crash so the previous batch is replayed."""

    def run_job(job, **tables):
        delete_latest_commits(tmp_path)
        return job(
            spark,
            append_input_files(tmp_path / "in", **tables),
            output_dir=str(tmp_path / "out"),
        )

    return run_job


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(
        f"{append_input_files(tmp_path, tick_messages=[])}/tick_messages.parquet"
    )


@pytest.mark.parametrize(
    "job, source, statement",
    LATE_DATA_TOLERANT_STREAMS,
    ids=[job.__name__ for job, *_ in LATE_DATA_TOLERANT_STREAMS],
)
def test_batch_boundaries_and_replays_do_not_change_result(
    deliver, tmp_path, job, source, statement
):
    tables = odd_market.generate_tables()
    source_rows = tables.pop(source)
    random.Random(1).shuffle(source_rows)
    if job is live.stream_price_jump_alerts:
        source_rows.sort(key=lambda message: (message[5], message[1], message[0]))
    deliver(job, **tables, **{source: source_rows[:900]})
    assert_matches_sql(
        deliver(job, **{source: source_rows[900:]}), statement, str(tmp_path / "in")
    )


def test_downstream_streams_consume_ingest_job_output(spark, tmp_path, topic):
    log = ParquetTable(spark, f"{tmp_path}/log", REVISION_LOG)
    job = IngestJob.in_folder(
        spark,
        topic,
        str(tmp_path),
        raw_archive=None,
        candle_table=None,
        revision_log=log,
    )
    input_paths = {"candle_log": log.path, "stored_ticks": job.clean_archive.path}
    for seconds in ([1, 2], [3, 62]):
        append_input_files(
            tmp_path,
            tick_messages=[
                make_tick_message(second, "A", second, timestamp_at(second))
                for second in seconds
            ],
        )
        job.catch_up()
        log.compact()
        hourly_candles = live.stream_hourly_candles(
            spark, input_paths, output_dir=f"{tmp_path}/hours"
        )
        sessions = live.stream_feed_sessions(
            spark, input_paths, output_dir=f"{tmp_path}/sessions"
        )
    assert_rows(hourly_candles, [("A", timestamp_at(0), 1.0, 62.0, 1.0, 62.0, 4, 2)])
    assert_rows(sessions, [("A", timestamp_at(1), timestamp_at(62), 4)])


def test_hourly_candles_reject_overwritten_log(spark, tmp_path):
    log = ParquetTable(spark, f"{tmp_path}/log", CANDLE_TABLE)
    log.append(make_dataframe(spark, CANDLES, [make_candle("A", timestamp_at(0), 999)]))
    assert (
        live.stream_hourly_candles(
            spark, {"candle_log": log.path}, output_dir=f"{tmp_path}/hours"
        ).count()
        == 1
    )
    log.replace(make_dataframe(spark, CANDLES, [make_candle("A", timestamp_at(0), 10)]))
    with pytest.raises(UnsuitableInput, match="get replaced"):
        live.stream_hourly_candles(
            spark, {"candle_log": log.path}, output_dir=f"{tmp_path}/hours"
        )


def test_candles_include_all_ticks_when_backlog_spans_multiple_batches(
    spark, tmp_path, topic
):
    for partition in range(3):
        messages = [
            make_tick_message(minute, "A", 1, timestamp_at(minutes=minute), partition)
            for minute in range(30)
        ]
        append_input_files(tmp_path, tick_messages=messages)
    job = IngestJob.in_folder(
        spark, replace(topic, options={"maxFilesPerTrigger": "1"}), str(tmp_path)
    )
    job.catch_up()
    assert len(list(tmp_path.glob("clean_checkpoint/commits/[0-9]"))) == len(
        topic.read(spark).inputFiles()
    )
    assert job.clean_archive.read(spark).count() == 90
    assert_rows(
        job.candle_table.read(),
        [
            make_candle("A", timestamp_at(minutes=minute), 1, count=3)
            for minute in range(30)
        ],
    )


def test_candle_is_emitted_once_after_window_closes(deliver):
    first_batch = [
        make_tick_message(0, "A", 1, timestamp_at(5)),
        make_tick_message(1, "B", 2, timestamp_at(179.999)),
    ]
    second_batch = [
        make_tick_message(2, "A", 3, timestamp_at(6)),
        make_tick_message(3, "B", 2, timestamp_at(180)),
    ]
    expected = [make_candle("A", timestamp_at(0), 1, 3, 1, 3, count=2)]
    assert_rows(deliver(live.stream_closed_candles, tick_messages=first_batch), [])
    assert_rows(
        deliver(live.stream_closed_candles, tick_messages=second_batch), expected
    )
    assert_rows(
        deliver(
            live.stream_closed_candles,
            tick_messages=[make_tick_message(4, "A", 9, timestamp_at(7))],
        ),
        expected,
    )


def test_late_tick_updates_only_open_sliding_windows(deliver):
    deliver(
        live.stream_sliding_stats,
        stored_ticks=[
            make_tick("A", 1, timestamp_at(1)),
            make_tick("B", 1, timestamp_at(330)),
        ],
    )
    stats = deliver(
        live.stream_sliding_stats, stored_ticks=[make_tick("A", 3, timestamp_at(2))]
    ).filter("symbol = 'A'")
    expected = [(timestamp_at(minutes=end), 1, 1.0) for end in (1, 2, 3)] + [
        (timestamp_at(minutes=end), 2, 2.0) for end in (4, 5)
    ]
    assert_rows(rows(stats, "window_end", "tick_count", "avg_price"), expected)


def test_filter_in_order_ticks_handles_duplicates_ties_and_nulls(spark):
    schema = concat_schemas(
        LAST_ACCEPTED_TICK_TABLE.schema,
        nullable_fields(broker_time=TIMESTAMP),
        MESSAGE_POSITION,
    )
    already_seen = [
        ("A", timestamp_at(0), 1.0, None, None, None),
        ("A", timestamp_at(0), 9.0, timestamp_at(0), 0, 0),
    ]
    duplicates = [
        ("A", timestamp_at(5), price, timestamp_at(5), 0, offset)
        for price, offset in [(2.0, 1), (2.0, 1), (8.0, 1), (1.5, 2)]
    ]
    out_of_order = [
        ("A", timestamp_at(hours=2), 3.0, timestamp_at(6), 0, 3),
        ("A", timestamp_at(hours=1), 7.0, timestamp_at(7), 0, 4),
    ]
    null_symbols = [
        (None, timestamp_at(1), 4.0, timestamp_at(1), None, 0),
        (None, timestamp_at(hours=1), 5.0, timestamp_at(1), 1, None),
    ]
    accepted = filter_in_order_ticks(
        make_dataframe(
            spark, schema, already_seen + duplicates + out_of_order + null_symbols
        ).repartition(3)
    )
    expected = [
        ("A", 1.0, 2.0),
        ("A", 2.0, 3.0),
        ("A", 3.0, None),
        (None, 4.0, 5.0),
        (None, 5.0, None),
    ]
    assert_rows(rows(accepted, "symbol", "price", "next.price"), expected)
    assert_rows(filter_in_order_ticks(make_dataframe(spark, schema, [])), [])


def test_quotes_join_messages_regardless_of_arrival_order_or_delay(deliver):
    quotes = [
        make_response(i, make_quote_body("A", "1"), received=timestamp_at(days=i))
        for i in (1, 2)
    ]
    messages = [make_tick_message(10 + i, "A", 1, timestamp_at(days=i)) for i in (1, 2)]
    assert_rows(
        deliver(
            live.stream_quote_deliveries,
            quote_responses=quotes[:1],
            tick_messages=messages[1:],
        ),
        [],
    )
    deliveries = deliver(
        live.stream_quote_deliveries,
        quote_responses=quotes[1:],
        tick_messages=messages[:1],
    )
    assert_rows(deliveries, [(1, 0, 11, "A", 0), (2, 0, 12, "A", 0)])


def test_delivery_batch_without_hot_keys_is_sampled_once(spark, deliver):
    quotes = [make_response(1, make_quote_body("A", "1"))]
    messages = [make_tick_message(0, "A", 1, timestamp_at(0))]
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as mock_sample:
        deliveries = deliver(
            live.stream_quote_deliveries, quote_responses=quotes, tick_messages=messages
        )
    assert_rows(deliveries, [(1, 0, 0, "A", 0)])
    assert mock_sample.call_count == 1


def test_delivery_join_salts_hot_keys_in_new_and_stored_messages(deliver):
    duplicates = [
        make_tick_message(offset, "A", 1, timestamp_at(0)) for offset in range(5_000)
    ]
    for response_id, messages in enumerate([duplicates, []]):
        quotes = [make_response(response_id, make_quote_body("A", "1"))]
        with patch.object(skew, "number_map", wraps=skew.number_map) as mock_number_map:
            deliveries = deliver(
                live.stream_quote_deliveries,
                quote_responses=quotes,
                tick_messages=messages,
            )
        assert mock_number_map.called
        # Run an empty batch so the simulated crash before the next run doesn't replay the duplicates.
        deliver(live.stream_quote_deliveries, tick_messages=[])
    assert_rows(
        deliveries,
        [
            (response_id, 0, offset, "A", 0)
            for response_id in range(2)
            for offset in range(5_000)
        ],
    )


def test_quote_deliveries_with_duplicates_and_nulls(deliver):
    body = make_quote_body("A", "1")
    quotes = 2 * [make_response(1, body)] + [
        make_response(None, body),
        make_response(2, None),
    ]
    messages = [
        make_tick_message(offset, "A", 1, timestamp_at(0), partition)
        for offset, partition in [(0, 0), (None, 0), (1, None)]
    ]
    messages += [messages[0], (2, 0, "ticks", None, None, timestamp_at(0), 1)]
    deliveries = deliver(
        live.stream_quote_deliveries, quote_responses=quotes, tick_messages=messages
    )
    assert_rows(deliveries, 4 * [(1, 0, 0, "A", 0)])
    with pytest.raises(
        StreamingQueryException, match="event_timestamp must not be null"
    ):
        deliver(
            live.stream_quote_deliveries,
            quote_responses=[make_response(3, body, received=None)],
        )


def test_quote_is_published_exactly_once_after_crash(deliver):
    deliver(
        producer.publish_quotes,
        quote_responses=[make_response(1, make_quote_body("A", "1"))],
    )
    published = deliver(
        producer.publish_quotes,
        quote_responses=[make_response(2, make_quote_body("A", "1"))],
    )
    assert_rows(rows(published, "response_id"), [(1,), (2,)])


@pytest.mark.parametrize(
    "start, first_offset",
    [("earliest", 0), ({0: 1}, 1), (timestamp_at(1.5), 2), ("latest", 3)],
    ids=str,
)
def test_start_position_applies_only_to_first_run(
    spark, tmp_path, topic, start, first_offset
):
    for offsets, requested_start in (([0, 1, 2], start), ([3], {0: 99})):
        append_input_files(
            tmp_path,
            tick_messages=[
                make_tick_message(offset, "A", 1, timestamp_at(offset))
                for offset in offsets
            ],
        )
        job = IngestJob.in_folder(
            spark, topic, str(tmp_path), candle_table=None, start=requested_start
        )
        job.catch_up()
    for archive in (job.raw_archive, job.clean_archive):
        assert_rows(
            rows(archive.read(spark), "msg_offset"), zip(range(first_offset, 4))
        )


def test_default_trigger_intervals(spark, tmp_path, topic):
    outputs = IngestJob.in_folder(spark, topic, str(tmp_path)).outputs()
    assert {
        output.checkpoint.removeprefix(f"{tmp_path}/"): output.every
        for output in outputs
    } == {
        "raw_checkpoint": 10 * SECOND,
        "clean_checkpoint": 10 * SECOND,
        "checkpoints/candles": MINUTE,
    }


def test_running_job_consumes_new_messages_and_stops_when_any_query_stops(
    spark, tmp_path, topic
):
    trigger_intervals = {
        "archives_every": 200 * MILLISECOND,
        "tables_every": 200 * MILLISECOND,
    }
    job = IngestJob.in_folder(spark, topic, str(tmp_path), **trigger_intervals)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run)
        try:
            for offset in range(2):
                append_input_files(
                    tmp_path,
                    tick_messages=[
                        make_tick_message(offset, "A", 1, timestamp_at(minutes=offset))
                    ],
                )
                deadline = time.monotonic() + 60
                while (
                    job.candle_table.read().count() <= offset
                    or len(spark.streams.active) < 3
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result(timeout=60)
    assert not spark.streams.active

    append_input_files(
        tmp_path, tick_messages=[make_tick_message(2, "A", 2, timestamp_at(1))]
    )
    job.catch_up()
    assert_rows(
        job.candle_table.read(),
        [
            make_candle("A", timestamp_at(0), 1, 2, 1, 2, count=2),
            make_candle("A", timestamp_at(60), 1),
        ],
    )
    assert job.raw_archive.read(spark).count() == 3


def test_sink_failure_stops_all_queries(spark, tmp_path, topic, monkeypatch):
    def failing_upsert(_):
        raise OSError("table unreachable")

    append_input_files(
        tmp_path, tick_messages=[make_tick_message(0, "A", 1, timestamp_at(0))]
    )
    job = IngestJob.in_folder(spark, topic, str(tmp_path))
    monkeypatch.setattr(job.candle_table, "upsert", failing_upsert)
    with pytest.raises(StreamingQueryException, match="table unreachable"):
        job.run()
    assert not spark.streams.active


def test_reconciliation_fails_on_missing_output_or_message(spark, tmp_path, topic):
    job = IngestJob.in_folder(
        spark,
        topic,
        str(tmp_path),
        reject_archive=Archive.rejects(f"{tmp_path}/rejects"),
    )
    outputs = job.raw_archive, job.clean_archive, job.reject_archive, job.candle_table
    append_input_files(
        tmp_path, tick_messages=[make_tick_message(0, "A", 1, timestamp_at(0))]
    )
    with pytest.raises(
        UnbalancedOutputs, match="raw archive, clean archive, rejects, candle table"
    ):
        reconcile_outputs(spark, topic, *outputs)
    job.catch_up()
    append_input_files(
        tmp_path, tick_messages=[make_tick_message(1, "A", 1, timestamp_at(0))]
    )
    with pytest.raises(UnbalancedOutputs, match="messages = raw_rows"):
        reconcile_outputs(spark, topic, *outputs)
