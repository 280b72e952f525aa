"""Tests for the on-disk output and idempotency of batch jobs."""

import json
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.building import append_input_files, timestamp_at, make_payload
from tests.comparing import assert_matches_sql, assert_rows, rows, sql_rows
from tickloom.operators.tick_quality import find_epoch_mismatches
from tickloom.plans import (
    ingestion,
    ingestion_sql,
    producer,
    producer_sql,
    tick_tables,
)
from tickloom.plans.common_sql import TICK_CTES, epoch_ms
from tickloom.schemas import CANDLE_TABLE
from tickloom.session import scoped_settings
from tickloom.sources.archives import Archive
from tickloom.sources.datasets import STORED_TICKS
from tickloom.sources.tables import ParquetTable


def test_clustering_writes_sorted_ranges_for_data_skipping(spark, sample_dir, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tick_tables.cluster_tick_table(spark, sample_dir, output_dir=str(tmp_path))
    ranges = []
    for file in tmp_path.rglob("event_date=*/*.parquet"):
        keys = [
            (file.parent.name, row["symbol"], row["event_timestamp"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys) and {
            f"event_date={key[2].date()}" for key in keys
        } == {file.parent.name}
        assert pq.read_metadata(file).row_group(0).column(1).statistics.has_min_max
        ranges.append((keys[0], keys[-1]))
    assert len(ranges) > 8 and all(
        previous[1] <= current[0] for previous, current in pairwise(sorted(ranges))
    )


@pytest.mark.parametrize("job", [tick_tables.cluster_tick_table])
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = rows(job(spark, odd_dir, output_dir=str(tmp_path)).drop("outcome"))
    assert_rows(
        job(spark, odd_dir, output_dir=str(tmp_path)).drop("outcome"),
        first_run_rows,
        tolerance=0,
    )


def test_archive_merge_is_idempotent(spark, odd_dir, tmp_path):
    assert not tick_tables.merge_archive_into_ticks(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()
    assert tick_tables.merge_archive_into_ticks(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()


def test_candle_repair_counts_each_tick_once_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not ingestion.repair_late_candles(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()
    assert ingestion.repair_late_candles(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()
    repaired = ParquetTable(spark, f"{tmp_path}/candles", CANDLE_TABLE).read()
    assert_matches_sql(repaired, ingestion_sql.TOPIC_CANDLES, odd_dir)


def test_epoch_repair_preserves_row_count_and_fixes_all_mismatches(
    spark, odd_dir, tmp_path
):
    assert not tick_tables.repair_epoch_times(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()
    repaired = STORED_TICKS.read(spark, {"stored_ticks": f"{tmp_path}/repaired_ticks"})
    assert (
        repaired.count() == STORED_TICKS.read(spark, odd_dir).count()
        and find_epoch_mismatches(repaired).isEmpty()
    )


def test_load_without_nulls_succeeds_on_first_attempt(spark, tmp_path):
    inputs = append_input_files(
        tmp_path, raw_payloads=2 * [(make_payload("A", 1, timestamp_at(0)),)]
    )
    report = tick_tables.enforce_tick_table_contract(spark, inputs)
    assert_rows(report.drop("column_name"), 4 * [(0, 2, 2, 2)])


def members(payload: str, **json_options) -> tuple:
    tick = json.loads(payload, **json_options)
    assert list(tick) == ["symbol", "price", "eventTime"] and payload.count(
        " "
    ) == tick["symbol"].count(" ")
    return tuple(tick.values())


def test_every_response_is_published_or_rejected(spark, inputs, tmp_path):
    published = rows(producer.publish_quotes(spark, inputs, output_dir=str(tmp_path)))
    for _, key, payload, price, event_time in published:
        assert members(payload, parse_float=Decimal) == (key, price, event_time)
    assert_rows(
        [(*row[:2], *row[3:]) for row in published],
        sql_rows(producer_sql.DECODED_QUOTES, inputs),
    )
    rejects = Archive.failed_quotes(f"{tmp_path}/rejected_quotes").read(spark)
    assert_matches_sql(rejects, producer_sql.REJECTED_QUOTES, inputs)


def test_republished_ticks_match_stored_ticks(spark, inputs):
    expected = sql_rows(
        f"WITH {TICK_CTES} SELECT symbol, price, {epoch_ms('event_timestamp')} FROM ticks",
        inputs,
    )
    published = producer.republish_ticks(spark, inputs)
    decoded = [members(payload) for (payload,) in rows(published, "msg_value")]
    assert_rows(
        [(symbol, float(price), event_time) for symbol, price, event_time in decoded],
        expected,
        tolerance=0,
    )
    assert_rows(published.drop("msg_value"), expected, tolerance=0)
