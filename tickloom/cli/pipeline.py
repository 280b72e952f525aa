"""The commands that run the pipeline and look after what it has written."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tickloom.cli import values
from tickloom.schemas import (
    CANDLE_HISTORY,
    CANDLE_TABLE,
    LOADED_TICK_TABLE,
    QUOTE_RESPONSES,
    TableSpec,
)
from tickloom.sources import parquet
from tickloom.sources.archives import Archive
from tickloom.sources.database import DatabaseTable
from tickloom.sources.keyless import open_keyless_table
from tickloom.sources.retention import ColdArchive, expire_ticks
from tickloom.sources.tables import ParquetTable, Table
from tickloom.streaming.candles import REVISION_LOG
from tickloom.streaming.ingest import IngestJob
from tickloom.streaming.publish import PublishJob
from tickloom.streaming.queries import Job
from tickloom.streaming.repair import repair_candles
from tickloom.streaming.verification import reconcile_outputs

_TABLE_SPECS = {
    "candles": CANDLE_TABLE,
    "revisions": REVISION_LOG,
    "ticks": LOADED_TICK_TABLE,
}
_TABLE_HELP = "A TABLE is a folder, or with --database the name of a table there."


def add_commands(commands) -> None:
    def command(execute: Callable, epilog: str | None = None) -> ArgumentParser:
        parser = commands.add_parser(
            execute.__name__,
            help=execute.__doc__,
            description=execute.__doc__,
            epilog=epilog,
        )
        parser.set_defaults(execute=execute)
        return parser

    _add_publish_options(command(publish))
    _add_ingest_options(command(ingest, _TABLE_HELP))
    _add_take_over_options(command(take_over, _TABLE_HELP))
    _add_repair_options(command(repair, _TABLE_HELP))
    _add_output_options(command(verify, _TABLE_HELP))
    _add_compact_options(command(compact))
    _add_expire_options(command(expire))


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Turn captured quote responses into messages on a topic."""
    responses = parquet.stream(spark, QUOTE_RESPONSES, arguments.responses)
    rejects = Archive.failed_quotes(arguments.rejects)
    _run_job(
        PublishJob(
            responses,
            values.topic(arguments),
            rejects,
            arguments.checkpoint,
            arguments.every,
        ),
        arguments,
    )


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Feed the archives and the serving tables from a topic."""
    outputs = _build_sinks(spark, arguments) | {
        "revision_log": _table(spark, arguments, arguments.revisions, REVISION_LOG),
        "tick_table": _table(spark, arguments, arguments.ticks, LOADED_TICK_TABLE),
    }
    if not any(outputs.values()):
        raise values.UsageError("name at least one archive or table to feed")
    job = IngestJob(
        spark,
        values.topic(arguments),
        arguments.checkpoints,
        start=arguments.start,
        archives_every=arguments.archives_every,
        tables_every=arguments.tables_every,
        candle_width=arguments.width,
        lateness=arguments.lateness,
        **outputs,
    )
    _run_job(job, arguments)


def take_over(spark: SparkSession, arguments: Namespace) -> None:
    """Go on filling another system's tick table, which has four columns and no key."""
    table = open_keyless_table(spark, arguments.ticks, values.database(arguments))
    settings = {"start": arguments.start, "tables_every": arguments.every}
    _run_job(
        IngestJob.taking_over(
            spark, values.topic(arguments), table, arguments.checkpoints, **settings
        ),
        arguments,
    )


def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Recompute from the clean archive the candles that missed late ticks."""
    candles = _table(spark, arguments, arguments.candles, CANDLE_TABLE)
    archive = Archive.clean(arguments.clean)
    values.save_or_show(
        repair_candles(
            spark, archive, candles, arguments.start, arguments.end, arguments.width
        ),
        arguments,
    )


def verify(spark: SparkSession, arguments: Namespace) -> None:
    """Fail unless the archives and the candles account for every message of the topic."""
    reconcile_outputs(
        spark, values.topic(arguments), **_build_sinks(spark, arguments)
    ).show()


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Sort and merge the small files of a table in a folder, and list the folders that it no longer needs."""
    table = _open_existing_table(spark, arguments.path, _TABLE_SPECS[arguments.kind])
    table.compact()
    _print_unused_folders(table)


def expire(spark: SparkSession, arguments: Namespace) -> None:
    """Move a tick table's old days to a cold archive and to candles, and list the folders that it no longer needs."""
    ticks = _open_existing_table(spark, arguments.ticks, LOADED_TICK_TABLE)
    candles = ParquetTable(spark, arguments.cold_candles, CANDLE_HISTORY)
    expire_ticks(
        ticks, ColdArchive(spark, arguments.cold_ticks), candles, arguments.first_kept
    )
    _print_unused_folders(ticks)


def _open_existing_table(
    spark: SparkSession, path: str, spec: TableSpec
) -> ParquetTable:
    table = ParquetTable(spark, path, spec)
    if not table.exists():
        raise values.UsageError(f"there is no table in {path}")
    return table


def _print_unused_folders(table: ParquetTable) -> None:
    for folder in table.unused_folders():
        print(folder)


def _run_job(job: Job, arguments: Namespace) -> None:
    if arguments.once:
        job.catch_up()
    else:
        job.run()


def _build_sinks(
    spark: SparkSession, arguments: Namespace
) -> dict[str, Archive | Table | None]:
    return {
        "raw_archive": arguments.raw and Archive.raw(arguments.raw),
        "clean_archive": arguments.clean and Archive.clean(arguments.clean),
        "reject_archive": arguments.rejects and Archive.rejects(arguments.rejects),
        "candle_table": _table(spark, arguments, arguments.candles, CANDLE_TABLE),
    }


def _table(
    spark: SparkSession, arguments: Namespace, place: str | None, spec: TableSpec
) -> Table | None:
    if not place:
        return None
    database = values.database(arguments)
    return (
        DatabaseTable(spark, database, place, spec)
        if database
        else ParquetTable(spark, place, spec)
    )


def _add_publish_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--responses",
        required=True,
        metavar="PATH",
        help="where captured responses appear",
    )
    values.add_topic_options(parser)
    parser.add_argument(
        "--rejects",
        required=True,
        metavar="PATH",
        help="the archive of responses without a quote",
    )
    parser.add_argument(
        "--checkpoint", required=True, metavar="PATH", help="records what has been sent"
    )
    _add_duration_option(
        parser, "--every", PublishJob.every, "the time between batches"
    )
    _add_once_option(parser)


def _add_output_options(parser: ArgumentParser) -> None:
    values.add_topic_options(parser)
    values.add_database_options(parser)
    parser.add_argument("--raw", metavar="PATH", help="the archive of all payloads")
    parser.add_argument("--clean", metavar="PATH", help="the archive of typed ticks")
    parser.add_argument(
        "--rejects", metavar="PATH", help="the archive of payloads that aren't ticks"
    )
    parser.add_argument(
        "--candles", metavar="TABLE", help="the table with one current row per candle"
    )


def _add_ingest_options(parser: ArgumentParser) -> None:
    _add_output_options(parser)
    parser.add_argument(
        "--revisions", metavar="TABLE", help="the log of every revision of every candle"
    )
    parser.add_argument("--ticks", metavar="TABLE", help="the tick serving table")
    _add_progress_options(parser, None, "latest for Kafka and earliest for a folder")
    _add_duration_option(
        parser,
        "--archives-every",
        IngestJob.archives_every,
        "the time between the archives' batches",
    )
    _add_duration_option(
        parser,
        "--tables-every",
        IngestJob.tables_every,
        "the time between the tables' batches",
    )
    _add_duration_option(
        parser, "--width", IngestJob.candle_width, "the width of a candle"
    )
    _add_duration_option(
        parser,
        "--lateness",
        IngestJob.lateness,
        "how long a candle waits for late ticks",
    )
    _add_once_option(parser)


def _add_take_over_options(parser: ArgumentParser) -> None:
    values.add_topic_options(parser)
    values.add_database_options(parser)
    parser.add_argument(
        "--ticks", required=True, metavar="TABLE", help="the existing tick table"
    )
    _add_progress_options(parser, "latest", "latest")
    _add_duration_option(
        parser, "--every", IngestJob.tables_every, "the time between batches"
    )
    _add_once_option(parser)


def _add_repair_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--clean", required=True, metavar="PATH", help="the archive of typed ticks"
    )
    parser.add_argument(
        "--candles", required=True, metavar="TABLE", help="the table to mend"
    )
    parser.add_argument(
        "--start", type=values.moment, help="the first moment to check, in UTC"
    )
    parser.add_argument(
        "--end", type=values.moment, help="the first moment not to check"
    )
    _add_duration_option(
        parser, "--width", IngestJob.candle_width, "the width of the table's candles"
    )
    values.add_database_options(parser)
    values.add_result_options(parser)


def _add_compact_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "kind", choices=_TABLE_SPECS, help="what the ingest job keeps in the table"
    )
    parser.add_argument("path", help="the table's folder")


def _add_expire_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ticks", required=True, metavar="PATH", help="the tick table's folder"
    )
    parser.add_argument(
        "--first-kept",
        required=True,
        type=date.fromisoformat,
        help="the first UTC day that stays",
    )
    parser.add_argument(
        "--cold-ticks",
        required=True,
        metavar="PATH",
        help="the archive of expired ticks",
    )
    parser.add_argument(
        "--cold-candles",
        required=True,
        metavar="PATH",
        help="a table for their candles alone",
    )


def _add_progress_options(
    parser: ArgumentParser, start: str | None, shown: str
) -> None:
    parser.add_argument(
        "--checkpoints",
        required=True,
        metavar="PATH",
        help="where the job keeps its progress",
    )
    meaning = f"where the first run begins: earliest, latest, a moment, or offsets as in 0=15,1=20 (default: {shown})"
    parser.add_argument("--start", type=values.start, default=start, help=meaning)


def _add_duration_option(
    parser: ArgumentParser, option: str, default: timedelta, meaning: str
) -> None:
    explained = f"{meaning} (default: {values.written(default)})"
    parser.add_argument(
        option, type=values.duration, default=default, metavar="SPAN", help=explained
    )


def _add_once_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--once", action="store_true", help="handle what has arrived, then stop"
    )
