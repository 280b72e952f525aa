"""Reconciliation checks that detect lost or duplicated records in an ingest job's outputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import period_start
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.ticks import extract_payload_ticks
from tickloom.sources.archives import Archive
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.sources.workspace import materialize
from tickloom.streaming.ingest import IngestJob


class UnbalancedOutputs(RuntimeError):
    """Raised when an ingest job's outputs are missing or don't reconcile with its input messages."""


def reconcile_outputs(
    spark: SparkSession,
    topic: Topic,
    raw_archive: Archive | None,
    clean_archive: Archive | None,
    reject_archive: Archive | None,
    candle_table: Table | None,
) -> DataFrame:
    """Reconcile a topic with its outputs and return the counts as rows of ``measure`` and ``amount``.

    The topic must have been ingested from the beginning, and late ticks must have been backfilled first.
    Raises ``UnbalancedOutputs`` if an output is missing or the counts don't match.
    """
    archives = {
        "raw archive": raw_archive,
        "clean archive": clean_archive,
        "rejects": reject_archive,
    }
    missing = [
        name
        for name, archive in archives.items()
        if not (archive and archive.exists(spark))
    ]
    if not (candle_table and candle_table.exists()):
        missing.append("candle table")
    if missing:
        raise UnbalancedOutputs(f"missing outputs: {', '.join(missing)}")
    row_count = F.count("*")
    measure_dfs = [
        _aggregate_measures(topic.read(spark), messages=row_count),
        _aggregate_measures(raw_archive.read(spark), raw_rows=row_count),
        _aggregate_measures(
            clean_archive.read(spark),
            clean_rows=row_count,
            symbols=F.count_distinct("symbol"),
        ),
        _aggregate_measures(reject_archive.read(spark), rejected_rows=row_count),
        _aggregate_measures(
            candle_table.read(),
            candle_rows=row_count,
            candle_ticks=F.sum("trade_count"),
        ),
    ]
    measures = materialize(reduce(DataFrame.unionByName, measure_dfs))
    _check_invariants(dict(measures.collect()))
    return measures


def _aggregate_measures(df: DataFrame, **agg_exprs: Column) -> DataFrame:
    totals = df.agg(
        *[F.coalesce(expr, F.lit(0)).alias(name) for name, expr in agg_exprs.items()]
    )
    return totals.unpivot([], list(agg_exprs), "measure", "amount")


def _check_invariants(counts: Mapping[str, int]) -> None:
    """Raise unless every message is archived, every message is a tick or a reject, and every tick is in a candle."""
    raw_rows = counts["raw_rows"]
    clean_rows = counts["clean_rows"]
    invariants = {
        "messages = raw_rows": counts["messages"] == raw_rows,
        "raw_rows = clean_rows + rejected_rows": raw_rows
        == clean_rows + counts["rejected_rows"],
        "candle_ticks = clean_rows": counts["candle_ticks"] == clean_rows,
    }
    violations = [invariant for invariant, passed in invariants.items() if not passed]
    if violations:
        raise UnbalancedOutputs(
            f"expected {' and '.join(violations)}, but found {dict(counts)}"
        )


def reconcile_windows(job: IngestJob) -> DataFrame:
    """Return raw and clean tick counts per symbol and window, full outer joined with the candle table."""

    def count_by_window(ticks: DataFrame, count_column: str) -> DataFrame:
        window_start = period_start("event_timestamp", job.candle_width).alias(
            "window_start"
        )
        return ticks.groupBy("symbol", window_start).agg(
            F.count("*").alias(count_column)
        )

    raw_counts = count_by_window(
        extract_payload_ticks(job.raw_archive.read(job.spark)), "raw_rows"
    )
    clean_counts = count_by_window(job.clean_archive.read(job.spark), "clean_rows")
    candles = job.candle_table.read().select(
        *CANDLE_KEY, "trade_count", "open_price", "close_price"
    )
    joined = raw_counts.join(clean_counts, CANDLE_KEY, "full").join(
        candles, CANDLE_KEY, "full"
    )
    return joined.fillna(0, ["raw_rows", "clean_rows"])


def get_partition_progress(job: IngestJob, start_offsets: DataFrame) -> DataFrame:
    """Return the archived row counts and next offset for each partition in ``start_offsets``."""
    raw = job.raw_archive.read(job.spark).groupBy("msg_partition")
    clean = job.clean_archive.read(job.spark).groupBy("msg_partition")
    return (
        start_offsets.join(
            raw.agg(F.count("*").alias("raw_rows"), F.max("msg_offset").alias("last")),
            "msg_partition",
            "left",
        )
        .join(clean.agg(F.count("*").alias("clean_rows")), "msg_partition", "left")
        .fillna(0, ["raw_rows", "clean_rows"])
        .withColumn("next_offset", F.coalesce(F.col("last") + 1, "start_offset"))
        .select(
            "msg_partition", "start_offset", "raw_rows", "clean_rows", "next_offset"
        )
    )
