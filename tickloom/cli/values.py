"""Parsing and formatting of CLI values, and options shared across commands."""

import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tickloom.sources import parquet
from tickloom.sources.database import Database
from tickloom.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic

# A password passed on the command line would be exposed in process listings and Spark logs.
PASSWORD_ENV_VAR = "TICKLOOM_DATABASE_PASSWORD"

# CLI value for an unset optional setting, such as a disabled limit.
NONE_LITERAL = "none"

_DURATION_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": MILLISECOND}


class UsageError(Exception):
    """Raised when options are individually well formed but invalid in combination."""


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s`` or ``2m``."""
    if not (match := re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)):
        raise ArgumentTypeError(
            f"{text!r} isn't a whole number followed by one of {', '.join(_DURATION_UNITS)}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp. Values without an offset are treated as UTC downstream."""
    return datetime.fromisoformat(text)


def pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} isn't of the form NAME=VALUE")
    return name, value


def start(text: str) -> StartPosition:
    """Parse a start position: ``earliest``, ``latest``, a timestamp, or partition offsets such as ``0=15,1=20``."""
    if text in ("earliest", "latest"):
        return text
    if "=" in text:
        return {
            int(partition): int(offset)
            for partition, offset in map(pair, text.split(","))
        }
    return moment(text)


def written(value: object) -> str:
    """Format a setting as a command-line value."""
    match value:
        case None:
            return NONE_LITERAL
        case timedelta():
            return next(
                f"{value // unit}{suffix}"
                for suffix, unit in _DURATION_UNITS.items()
                if not value % unit
            )
        case datetime():
            return value.isoformat()
        case tuple():
            return ",".join(map(written, value))
    return str(value)


def add_key_value_option(
    parser: ArgumentParser, option: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=pair,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )


def add_topic_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that hold the topic"
    )
    group.add_argument(
        "--topic-dir",
        metavar="PATH",
        help="a Parquet folder that stands in for the topic",
    )
    parser.add_argument(
        "--topic",
        default=FolderTopic.name,
        help="the topic's name (default: %(default)s)",
    )
    add_key_value_option(
        parser,
        "--topic-option",
        "KEY=VALUE",
        "an option of Spark's Kafka connector or file source",
    )


def topic(arguments: Namespace) -> Topic | None:
    options = dict(arguments.topic_option)
    if arguments.kafka:
        return KafkaTopic(arguments.kafka, arguments.topic, options)
    return (
        FolderTopic(arguments.topic_dir, arguments.topic, options=options)
        if arguments.topic_dir
        else None
    )


def add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", metavar="JDBC_URL", help="a PostgreSQL or Derby database"
    )
    parser.add_argument(
        "--database-user",
        metavar="NAME",
        help=f"its login; the password is in ${PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="tasks that use it at once (default: %(default)s)",
    )


def database(arguments: Namespace) -> Database | None:
    if not arguments.database:
        return None
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        arguments.database, arguments.database_user, password, arguments.connections
    )


def add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="else print so many (default: 100)",
    )


def save_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        parquet.write(df, arguments.save)
    else:
        df.show(arguments.show, truncate=False)
