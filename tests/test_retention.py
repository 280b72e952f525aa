"""Tests that expiring old ticks neither loses nor duplicates rows, even if a run is interrupted."""

from unittest.mock import patch

import pytest

from tests.building import NAN, timestamp_at, make_candle, make_dataframe, make_tick
from tests.comparing import assert_rows
from tickloom.schemas import CANDLE_HISTORY, TICK_TABLE, TICKS
from tickloom.sources.retention import ColdArchive, RetentionMismatchError, expire_ticks
from tickloom.sources.tables import ParquetTable

RETENTION_CUTOFF_DATE = timestamp_at(0).date()
EXPIRED_TICKS = [
    make_tick("A", 1, timestamp_at(-30)),
    make_tick("A", 1, timestamp_at(-30)),
    make_tick("B", NAN, timestamp_at(days=-9)),
]
RETAINED_TICKS = [make_tick("A", 5, timestamp_at(0))]


@pytest.fixture
def tables(spark, tmp_path):
    ticks = ParquetTable(spark, f"{tmp_path}/ticks", TICK_TABLE)
    ticks.append(make_dataframe(spark, TICKS, EXPIRED_TICKS + RETAINED_TICKS))
    return (
        ticks,
        ColdArchive(spark, f"{tmp_path}/cold"),
        ParquetTable(spark, f"{tmp_path}/candles", CANDLE_HISTORY),
    )


@pytest.mark.parametrize("first_run", ["finished", "stopped"])
def test_late_ticks_merge_idempotently_with_previously_expired_ticks(
    spark, tables, first_run
):
    ticks, archive, candles = tables
    if first_run == "finished":
        expire_ticks(*tables, RETENTION_CUTOFF_DATE)
    else:
        with patch.object(
            candles, "upsert", side_effect=OSError("machine lost")
        ), pytest.raises(OSError):
            expire_ticks(*tables, RETENTION_CUTOFF_DATE)
        assert_rows(ticks.read(), EXPIRED_TICKS + RETAINED_TICKS)
    late_ticks = [
        make_tick("A", 1, timestamp_at(-30)),
        make_tick("A", 3, timestamp_at(-50)),
    ]
    ticks.append(make_dataframe(spark, TICKS, late_ticks))
    for _ in range(2):
        expire_ticks(*tables, RETENTION_CUTOFF_DATE)
        assert_rows(ticks.read(), RETAINED_TICKS)
        assert_rows(archive.read(), EXPIRED_TICKS + late_ticks)
        assert_rows(
            candles.read(),
            [
                make_candle("A", timestamp_at(-60), 3, 3, 1, 1, count=4),
                make_candle("B", timestamp_at(days=-9), NAN),
            ],
        )


@pytest.mark.parametrize("failing, step", [(1, "complete"), (2, "upsert")])
def test_ticks_are_not_deleted_unless_archive_and_candles_reconcile(
    tables, failing, step
):
    with patch.object(tables[failing], step), pytest.raises(RetentionMismatchError):
        expire_ticks(*tables, RETENTION_CUTOFF_DATE)
    assert_rows(tables[0].read(), EXPIRED_TICKS + RETAINED_TICKS)
