"""Ingest job runs over a captured topic: all outputs, individual outputs, daily replays, and restarts.

Each run processes all captured messages, then reads back and returns its output. Rerunning with the same
``output_dir`` resumes from the existing checkpoints.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.literals import number_map
from tickloom.functions.times import DAY, MINUTE, timestamp_literal, period_number
from tickloom.schemas import CANDLE_TABLE, LOADED_TICK_TABLE
from tickloom.sources import parquet
from tickloom.sources.archives import Archive
from tickloom.sources.database import Database
from tickloom.sources.datasets import (
    QUOTE_RESPONSES,
    STORED_TICKS,
    TICK_MESSAGES,
    Inputs,
)
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.keyless import open_keyless_table
from tickloom.sources.replay import MessageReplayer
from tickloom.sources.tables import ParquetTable
from tickloom.sources.topics import FolderTopic, get_start_offsets
from tickloom.sources.workspace import resolve_output_dir
from tickloom.streaming import verification
from tickloom.streaming.candles import REVISION_LOG
from tickloom.streaming.event_time import WATERMARK_DELAY
from tickloom.streaming.ingest import IngestJob
from tickloom.streaming.publish import PublishJob
from tickloom.streaming.repair import repair_candles


def _open_captured_topic(spark: SparkSession, inputs: Inputs) -> FolderTopic:
    return FolderTopic(TICK_MESSAGES.path(spark, inputs))


def _create_daily_replay(
    spark: SparkSession, inputs: Inputs, folder: str
) -> MessageReplayer:
    return MessageReplayer(
        TICK_MESSAGES.read(spark, inputs),
        period_number("broker_time", DAY),
        f"{folder}/topic",
    )


def stream_ingest_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    width: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the topic into the raw archive, clean archive and candle table, and return the candles."""
    folder = resolve_output_dir(spark, output_dir)
    job = IngestJob.in_folder(
        spark,
        _open_captured_topic(spark, inputs),
        folder,
        candle_width=width,
        lateness=lateness,
    )
    job.catch_up()
    return job.candle_table.read()


def stream_ingest_restart(
    spark: SparkSession,
    inputs: Inputs,
    *,
    stop_at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate an ingest job restart at broker time ``stop_at`` and reconcile the outputs by minute."""
    folder = resolve_output_dir(spark, output_dir)
    is_after_stop = F.col("broker_time") >= timestamp_literal(stop_at)
    replayer = MessageReplayer(
        TICK_MESSAGES.read(spark, inputs), is_after_stop, f"{folder}/topic"
    )
    job = IngestJob.in_folder(spark, replayer.topic, folder)
    replayer.feed(job.catch_up)
    return verification.reconcile_windows(job)


def stream_raw_archive(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Archive every payload as text, valid or not, so that all other outputs can be rebuilt from the archive."""
    folder = resolve_output_dir(spark, output_dir)
    archive = Archive.raw(f"{folder}/raw")
    IngestJob(
        spark,
        _open_captured_topic(spark, inputs),
        f"{folder}/checkpoints",
        raw_archive=archive,
    ).catch_up()
    return archive.read(spark)


def stream_clean_archive(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Archive every tick as a typed record, partitioned by UTC event date."""
    folder = resolve_output_dir(spark, output_dir)
    archive = Archive.clean(f"{folder}/clean")
    IngestJob(
        spark,
        _open_captured_topic(spark, inputs),
        f"{folder}/checkpoints",
        clean_archive=archive,
    ).catch_up()
    return archive.read(spark)


def stream_candle_upserts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lateness: timedelta = WATERMARK_DELAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the topic in daily batches by broker time, upserting one current row per candle."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/candles", CANDLE_TABLE)
    replayer = _create_daily_replay(spark, inputs, folder)
    replayer.feed(
        IngestJob(
            spark,
            replayer.topic,
            f"{folder}/checkpoints",
            candle_table=table,
            lateness=lateness,
        ).catch_up
    )
    return table.read()


def stream_candle_revisions(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lateness: timedelta = WATERMARK_DELAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the topic in daily batches by broker time, appending every candle revision to a log."""
    folder = resolve_output_dir(spark, output_dir)
    log = ParquetTable(spark, f"{folder}/candle_revisions", REVISION_LOG)
    replayer = _create_daily_replay(spark, inputs, folder)
    replayer.feed(
        IngestJob(
            spark,
            replayer.topic,
            f"{folder}/checkpoints",
            revision_log=log,
            lateness=lateness,
        ).catch_up
    )
    return log.read()


def repair_late_candles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lateness: timedelta = WATERMARK_DELAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the topic in daily batches, then use the clean archive to recompute candles that missed late ticks."""
    folder = resolve_output_dir(spark, output_dir)
    replayer = _create_daily_replay(spark, inputs, folder)
    job = IngestJob.in_folder(
        spark, replayer.topic, folder, raw_archive=None, lateness=lateness
    )
    replayer.feed(job.catch_up)
    return repair_candles(spark, job.clean_archive, job.candle_table)


def load_tick_table(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic's ticks into a serving table seeded with the stored ticks."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{folder}/ticks", LOADED_TICK_TABLE)
    if not table.exists():
        table.append(
            STORED_TICKS.read(spark, inputs).withColumns(
                dict.fromkeys(table.spec.key, F.lit(None))
            )
        )
    IngestJob(
        spark,
        _open_captured_topic(spark, inputs),
        f"{folder}/checkpoints",
        tick_table=table,
    ).catch_up()
    return table.read()


def take_over_tick_table(
    spark: SparkSession,
    inputs: Inputs,
    *,
    subscribed_at: datetime,
    stop_at: datetime,
    table: str | None = None,
    database: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a keyless tick table cutover: subscribe to the topic at one broker time and restart at a later one.

    ``table`` is a directory path, or a table name if ``database`` is set. It defaults to a copy of the stored ticks.
    """
    folder = HadoopDirectory(spark, resolve_output_dir(spark, output_dir))
    if not (table or database or folder.exists("ticks")):
        parquet.write(STORED_TICKS.read(spark, inputs), folder.uri("ticks"))
    target = open_keyless_table(
        spark, table or ("ticks" if database else folder.uri("ticks")), database
    )

    messages = TICK_MESSAGES.read(spark, inputs)
    start_offset = number_map(
        dict(get_start_offsets(messages, subscribed_at).collect())
    )[F.col("msg_partition")]
    is_before_start = F.col("msg_offset") < start_offset
    is_after_stop = F.col("broker_time") >= timestamp_literal(stop_at)
    replayer = MessageReplayer(
        messages,
        F.when(is_before_start, 0).when(is_after_stop, 2).otherwise(1),
        folder.uri("topic"),
    )

    def run_ingest_job() -> None:
        IngestJob.taking_over(
            spark, replayer.topic, target, folder.uri("checkpoints")
        ).catch_up()

    if messages.filter(is_before_start).isEmpty():
        run_ingest_job()
    replayer.feed(run_ingest_job)
    return target.read()


def stream_from_latest_offsets(
    spark: SparkSession,
    inputs: Inputs,
    *,
    subscribed_at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the topic from the latest offsets as of ``subscribed_at`` and report progress per partition."""
    topic = _open_captured_topic(spark, inputs)
    job = IngestJob.in_folder(
        spark,
        topic,
        resolve_output_dir(spark, output_dir),
        candle_table=None,
        start=subscribed_at,
    )
    job.catch_up()
    return verification.get_partition_progress(
        job, get_start_offsets(topic.read(spark), subscribed_at)
    )


def ingest_balance_check(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic and reconcile the output counts, failing unless every message is accounted for."""
    folder = resolve_output_dir(spark, output_dir)
    rejects = Archive.rejects(f"{folder}/rejects")
    job = IngestJob.in_folder(
        spark, _open_captured_topic(spark, inputs), folder, reject_archive=rejects
    )
    job.catch_up()
    return verification.reconcile_outputs(
        spark, job.topic, job.raw_archive, job.clean_archive, rejects, job.candle_table
    )


def quotes_to_candles(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish captured quotes, ingest the topic, and return the candles."""
    folder = resolve_output_dir(spark, output_dir)
    topic = FolderTopic(f"{folder}/topic")
    PublishJob.in_folder(
        QUOTE_RESPONSES.stream(spark, inputs), topic, folder
    ).catch_up()
    job = IngestJob.in_folder(spark, topic, folder)
    job.catch_up()
    return job.candle_table.read()
