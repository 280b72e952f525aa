"""Tick table retention: expired ticks are moved to a cold archive and aggregated into candles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.candles import make_candles
from tickloom.schemas import TICKS
from tickloom.sources import parquet
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.tables import ParquetTable
from tickloom.sources.workspace import materialize

_DAY_KEY = ["symbol", "event_date"]


class RetentionMismatchError(RuntimeError):
    """The archive or the candles don't match the expired ticks, so the ticks were not deleted."""


class ColdArchive:
    """A plain Parquet archive with directories per archival batch, each partitioned by UTC date. Initially empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)

    def read(
        self, batch_id: int | str = "*", days: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the archived ticks, optionally limited to one batch or to the given ISO dates."""
        patterns = (f"move-{batch_id}-*/event_date={day}" for day in days)
        return parquet.read(
            self.spark,
            TICKS,
            *map(self._folder.uri, filter(self._folder.last_name, patterns)),
        )

    def complete(self, batch_id: int, ticks: DataFrame) -> None:
        """Atomically append a batch's ticks, skipping those already written by an earlier attempt."""
        missing_df = (
            ticks.exceptAll(self.read(batch_id))
            if self._folder.last_name(f"move-{batch_id}-*")
            else ticks
        )
        temp_dir = self._folder.new_name(f"_move-{batch_id}")
        parquet.write(
            _with_event_date(missing_df), self._folder.uri(temp_dir), ["event_date"]
        )
        self._folder.rename(temp_dir, temp_dir.lstrip("_"))


def expire_ticks(
    tick_table: ParquetTable,
    archive: ColdArchive,
    candle_table: ParquetTable,
    cutoff_date: date,
) -> None:
    """Move the ticks dated before ``cutoff_date`` to the archive, and upsert their one-minute candles.

    A run is safe to retry after an interruption at any point. Candles are recomputed from all archived ticks of each
    affected day, so ticks that expire in a later run are aggregated together with those of earlier runs.
    """

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        expired_df = batch_df.select(TICKS.names)
        archive.complete(batch_id, expired_df)
        days = [
            day
            for (day,) in _with_event_date(expired_df)
            .select(F.col("event_date").cast("string"))
            .distinct()
            .collect()
        ]
        candles = materialize(make_candles(archive.read(days=days)))
        candle_table.upsert(candles)

        checksums = (
            _compute_checksums(expired_df, 1)
            .union(_compute_checksums(archive.read(batch_id), -1))
            .groupBy("event_date")
        )
        if (
            not checksums.agg(F.sum("rows").alias("a"), F.bit_xor("hash").alias("b"))
            .filter("a != 0 OR b != 0")
            .isEmpty()
        ):
            raise RetentionMismatchError(
                "the archive differs from the expired ticks; did a stopped run keep fewer days?"
            )
        counts_df = reconcile_retention(
            expired_df.limit(0),
            archive.read(days=days),
            candle_table.read_periods_of(candles),
        )
        if not counts_df.filter("candle_ticks != archived_rows").isEmpty():
            raise RetentionMismatchError(
                "the candles of the expired days don't count the archived ticks"
            )

    tick_table.move_out(cutoff_date, archive_batch)


def reconcile_retention(
    retained_df: DataFrame, archived_df: DataFrame, candles: DataFrame
) -> DataFrame:
    """Return the three tables' row counts, and the candles' tick count and price range, per symbol and date."""
    combined_df = candles.withColumn("event_date", utc_date("window_start"))
    for flag_column, ticks in (("kept", retained_df), ("archived", archived_df)):
        combined_df = combined_df.unionByName(
            _with_event_date(ticks).withColumn(flag_column, F.lit(True)),
            allowMissingColumns=True,
        )
    return combined_df.groupBy(_DAY_KEY).agg(
        F.count("kept").alias("kept_rows"),
        F.count("archived").alias("archived_rows"),
        F.count("trade_count").alias("candle_rows"),
        F.coalesce(F.sum("trade_count"), F.lit(0)).alias("candle_ticks"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )


def _with_event_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("event_date", utc_date("event_timestamp"))


def _compute_checksums(ticks: DataFrame, sign: int) -> DataFrame:
    return _with_event_date(ticks).select(
        "event_date", F.lit(sign).alias("rows"), F.xxhash64(*TICKS.names).alias("hash")
    )
