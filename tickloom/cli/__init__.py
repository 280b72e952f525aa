"""Command-line interface."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import tickloom
from tickloom.cli import jobs, pipeline, values
from tickloom.schemas import WrongColumns
from tickloom.session import build_session
from tickloom.sources.datasets import UnsuitableInput
from tickloom.streaming.progress import ProgressLogger


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=tickloom.__doc__)
    values.add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    pipeline.add_commands(subparsers)
    jobs.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job failures propagate so that schedulers see a non-zero exit code."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tickloom.__name__).setLevel(logging.INFO)
    spark = build_session(f"tickloom {arguments.command}", dict(arguments.conf))
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        arguments.execute(spark, arguments)
    except (values.UsageError, UnsuitableInput, WrongColumns, FileExistsError) as exc:
        parser.error(str(exc))
    finally:
        spark.streams.removeListener(listener)
