"""CLI commands for running built-in jobs and ad hoc SQL against the input tables."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tickloom.cli import values
from tickloom.plans.catalog import JOBS
from tickloom.sources.database import DatabaseTable
from tickloom.sources.datasets import DATASETS, Inputs, register_views

_PARSERS_BY_TYPE = {
    timedelta: values.duration,
    datetime: values.moment,
    date: date.fromisoformat,
}


def add_commands(subparsers) -> None:
    run_parser = subparsers.add_parser("run", help=run.__doc__, description=run.__doc__)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parser = job_subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_job_options(parser, job)
        _add_common_options(parser, run)
    parser = subparsers.add_parser("sql", help=sql.__doc__, description=sql.__doc__)
    parser.add_argument("statement")
    _add_common_options(parser, sql)


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in report, audit, model or maintenance job."""
    job = JOBS[arguments.job]
    options = vars(arguments) | {"database": values.database(arguments)}
    if "topic" in options:
        options["topic"] = values.topic(arguments)
    job_kwargs = {param.name: options[param.name] for param in _get_job_parameters(job)}
    values.save_or_show(
        job(spark, _resolve_inputs(spark, arguments), **job_kwargs), arguments
    )


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement with the input tables registered as views."""
    register_views(spark, _resolve_inputs(spark, arguments))
    values.save_or_show(spark.sql(arguments.statement), arguments)


def _add_common_options(parser: ArgumentParser, handler: Callable) -> None:
    parser.epilog = f"The inputs are called {', '.join(DATASETS)}."
    parser.add_argument(
        "--inputs",
        metavar="PATH",
        help="the folder that holds each input as NAME.parquet",
    )
    values.add_key_value_option(
        parser,
        "--input",
        "NAME=PATH",
        "or the files, archive or table folder of one input",
    )
    values.add_key_value_option(
        parser, "--input-table", "NAME=TABLE", "or its table in the database"
    )
    values.add_database_options(parser)
    values.add_result_options(parser)
    parser.set_defaults(execute=handler)


def _resolve_inputs(spark: SparkSession, arguments: Namespace) -> Inputs:
    paths = dict(arguments.input)
    tables = dict(arguments.input_table)
    database = values.database(arguments)
    if bool(arguments.inputs) == bool(paths or tables):
        raise values.UsageError(
            "give either the folder of all inputs or the place of each"
        )
    if unknown := (paths | tables).keys() - DATASETS.keys():
        raise values.UsageError(
            f"there is no input called {', '.join(sorted(unknown))}"
        )
    if tables and not database:
        raise values.UsageError("--input-table needs --database")
    db_tables = {
        name: DatabaseTable(spark, database, table, DATASETS[name].spec)
        for name, table in tables.items()
    }
    return arguments.inputs or paths | db_tables


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a CLI option named after each keyword-only job parameter. ``topic`` and ``database`` use several options."""
    for param in _get_job_parameters(job):
        if param.name == "topic":
            values.add_topic_options(parser, required=False)
        elif param.name != "database":
            option = f"--{param.name.replace('_', '-')}"
            required = param.default is param.empty
            help_text = (
                None if required else f"default: {values.written(param.default)}"
            )
            value_parser = _get_value_parser(param.annotation)
            parser.add_argument(
                option,
                type=value_parser,
                required=required,
                default=param.default,
                help=help_text,
            )


def _get_value_parser(type_hint: Any) -> Callable[[str], Any]:
    """Return a function that parses a CLI string into a value of the given type."""

    def parse_optional(text: str) -> Any:
        return (
            None
            if text == values.NONE_LITERAL
            else _get_value_parser(get_args(type_hint)[0])(text)
        )

    def parse_list(text: str) -> list:
        return list(map(_get_value_parser(get_args(type_hint)[0]), text.split(",")))

    return {UnionType: parse_optional, Sequence: parse_list}.get(
        get_origin(type_hint)
    ) or _PARSERS_BY_TYPE.get(type_hint, type_hint)
