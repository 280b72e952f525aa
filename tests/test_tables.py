"""Tests for serving tables: guarantees shared by both backends and those specific to Parquet."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import NAN, timestamp_at, make_candle, make_dataframe, make_tick
from tests.comparing import assert_rows
from tickloom.schemas import (
    CANDLE_TABLE,
    CANDLES,
    TICK_TABLE,
    TICKS,
)
from tickloom.session import scoped_settings
from tickloom.sources import parquet, tables
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.tables import ConcurrentWriteError, ParquetTable
from tickloom.streaming.ticks import DISTINCT_TICK_TABLE


@pytest.fixture
def parquet_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), CANDLE_TABLE)


@pytest.fixture(params=["parquet", "database"])
def table(request):
    return request.getfixturevalue(f"{request.param}_table")


@pytest.fixture
def candles(spark):
    return lambda *rows: make_dataframe(spark, CANDLES, rows)


@pytest.fixture
def jvm_with_daylight_saving(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Paris"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_upsert_rewrites_only_affected_partitions(parquet_table, candles):
    parquet_table.upsert(
        candles(
            make_candle("A", timestamp_at(0), 1),
            make_candle("A", timestamp_at(hours=1), 1),
        )
    )
    first_hour_files = parquet_table.read(end=timestamp_at(hours=1)).inputFiles()
    parquet_table.upsert(candles(make_candle("A", timestamp_at(hours=1), 2)))
    assert (
        len(first_hour_files) == 1
        and first_hour_files[0] in parquet_table.read().inputFiles()
    )


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_new_candles_are_appended_then_compacted_once_per_hour(
    parquet_table, candles, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_KEPT_VERSIONS", 1000)
    for minute in range(61):
        parquet_table.upsert(candles(make_candle("A", timestamp_at(minutes=minute), 1)))
    assert (
        parquet_table.read().count() == 61 and count_parquet_rows(tmp_path) == 61 + 60
    )
    assert len({Path(file).parent for file in parquet_table.read().inputFiles()}) == 2


def test_updating_open_candle_does_not_rewrite_closed_candles(
    parquet_table, candles, tmp_path
):
    rows_written = []
    for minute in range(1, 7):
        parquet_table.upsert(
            candles(
                make_candle("A", timestamp_at(minutes=minute - 1), 2),
                make_candle("A", timestamp_at(minutes=minute), 1),
            )
        )
        rows_written.append(count_parquet_rows(tmp_path) - sum(rows_written))
    assert rows_written[-1] == rows_written[2]
    assert_rows(
        parquet_table.read(),
        [
            make_candle("A", timestamp_at(minutes=minute), 1 if minute == 6 else 2)
            for minute in range(7)
        ],
    )


def test_insert_missing_prunes_directories_outside_batch_time_range(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DISTINCT_TICK_TABLE)
    inserted_batches = [
        table.insert_missing(
            make_dataframe(spark, TICKS, [make_tick("A", 1, timestamp_at(minutes=m))])
        )
        for m in (0, 60, 90)
    ]
    directories = [
        Path(batch.inputFiles()[0]).parents[1].name for batch in inserted_batches
    ]
    with patch.object(parquet, "read", wraps=parquet.read) as mock_read:
        assert table.insert_missing(
            make_dataframe(spark, TICKS, [make_tick("A", 1, timestamp_at(minutes=90))])
        ).isEmpty()
    assert [
        directory in str(mock_read.call_args_list) for directory in directories
    ] == [False, False, True]


def test_file_count_scales_with_partition_size(spark, parquet_table, candles):
    rows_per_hour = {hour: 10 for hour in range(5)} | {5: 20_000}
    df = candles(
        *[
            make_candle(str(n), timestamp_at(hours=hour), n)
            for hour, count in rows_per_hour.items()
            for n in range(count)
        ]
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        parquet_table.upsert(df.repartitionByRange(8, "window_start", "symbol"))
    assert len(parquet_table.read(end=timestamp_at(hours=5)).inputFiles()) == 5
    assert len(parquet_table.read(start=timestamp_at(hours=5)).inputFiles()) > 2


def test_failed_replace_preserves_table_and_leaves_no_orphan_files(
    parquet_table, candles, tmp_path
):
    parquet_table.replace(candles(make_candle("A", timestamp_at(0), 1)))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="source lost"):
        parquet_table.replace(
            candles(make_candle("B", timestamp_at(0), 1)).withColumn(
                "symbol", F.raise_error("source lost")
            )
        )
    assert set(tmp_path.rglob("*")) == paths_before
    assert_rows(parquet_table.read(), [make_candle("A", timestamp_at(0), 1)])


def test_reader_snapshot_is_isolated_from_replace(parquet_table, candles):
    parquet_table.replace(candles(make_candle("A", timestamp_at(0), 1)))
    snapshot = parquet_table.read()
    parquet_table.replace(candles(make_candle("B", timestamp_at(days=1), 2)))
    assert_rows(snapshot, [make_candle("A", timestamp_at(0), 1)])
    assert_rows(parquet_table.read(), [make_candle("B", timestamp_at(days=1), 2)])


def test_write_conflict_rejects_later_commit(spark, parquet_table, candles, tmp_path):
    def merge_with_concurrent_write(existing, _):
        ParquetTable(spark, str(tmp_path), CANDLE_TABLE).upsert(
            candles(make_candle("A", timestamp_at(0), 3))
        )
        return existing

    parquet_table.upsert(candles(make_candle("A", timestamp_at(0), 1)))
    with pytest.raises(ConcurrentWriteError):
        parquet_table.merge(
            candles(make_candle("A", timestamp_at(0), 2)), merge_with_concurrent_write
        )
    assert_rows(parquet_table.read(), [make_candle("A", timestamp_at(0), 3)])


def test_concurrent_writes_to_different_partitions_do_not_conflict(
    spark, parquet_table, candles, tmp_path
):
    def merge_with_concurrent_write(_, updates):
        ParquetTable(spark, str(tmp_path), CANDLE_TABLE).upsert(
            candles(make_candle("A", timestamp_at(hours=1), 3))
        )
        return updates

    parquet_table.upsert(candles(make_candle("A", timestamp_at(0), 1)))
    parquet_table.merge(
        candles(make_candle("A", timestamp_at(0), 2)), merge_with_concurrent_write
    )
    assert_rows(
        parquet_table.read(),
        [
            make_candle("A", timestamp_at(0), 2),
            make_candle("A", timestamp_at(hours=1), 3),
        ],
    )


def test_only_missing_rows_are_inserted(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), TICK_TABLE)
    existing = 2 * [make_tick("A", NAN, timestamp_at(0))]
    missing = [
        make_tick("A", 1, timestamp_at(0)),
        make_tick("A", NAN, timestamp_at(days=1)),
    ]
    table.append(make_dataframe(spark, TICKS, existing))
    incoming_df = make_dataframe(spark, TICKS, existing[:1] + missing)
    assert_rows(table.insert_missing(incoming_df), missing)
    assert_rows(table.insert_missing(incoming_df), [])
    assert_rows(table.read(), existing + missing)


def test_compaction_sorts_rows_and_reports_unreferenced_directories(
    parquet_table, candles
):
    for symbol in "CAB":
        parquet_table.append(candles(make_candle(symbol, timestamp_at(0), 1)))
    parquet_table.compact()
    (file,) = parquet_table.read().inputFiles()
    assert pq.read_table(file)["symbol"].to_pylist() == ["A", "B", "C"]
    assert [
        Path(directory).exists() for directory in parquet_table.unused_folders()
    ] == 3 * [True]


def test_writer_deletes_only_its_own_expired_versions(
    spark, parquet_table, candles, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_KEPT_VERSIONS", 1)
    ParquetTable(spark, str(tmp_path), CANDLE_TABLE).replace(
        candles(make_candle("A", timestamp_at(0), 1))
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    for price in range(4):
        parquet_table.replace(candles(make_candle("A", timestamp_at(0), price)))
    assert (
        previous_run_paths < set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("write-*"))) == 3
    )
    assert_rows(parquet_table.read(), [make_candle("A", timestamp_at(0), 3)])


def test_hadoop_directory_cannot_remove_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(PermissionError):
        HadoopDirectory(spark, str(tmp_path)).remove("precious")
    assert (tmp_path / "precious").exists()
