"""Schema definitions and enforcement for the inputs, archives and serving tables."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
PRICE_DECIMAL = DecimalType(38, 8)


def required_fields(**types: DataType) -> StructType:
    """Build a schema of non-nullable columns."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in types.items()
        ]
    )


def nullable_fields(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in order. A null in a required column fails the job, naming the column."""

    def build_cast_expr(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = (
                f"coalesce({expr}, raise_error('column {field.name} must not be null'))"
            )
        return f"{expr} AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


class WrongColumns(ValueError):
    """An externally created table is missing or doesn't have the schema that a job requires."""


def validate_columns(
    table: str, actual: StructType, expected: StructType, allow_extra: bool = False
) -> None:
    """Validate a table's column names and types, reporting every mismatch in one error. Order and case are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = []
    for field in expected:
        actual_type = actual_types.pop(field.name, None)
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type:
            errors.append(
                f"column {field.name} is {actual_type or 'missing'} and must be {expected_type}"
            )
    if not allow_extra:
        errors += [f"column {name} is one too many" for name in actual_types]
    if errors:
        raise WrongColumns(f"in {table}, {'; '.join(errors)}")


class NotNullViolationError(ValueError):
    """An entire write was rejected because a row violated a NOT NULL constraint."""

    def __init__(self, column: str):
        super().__init__(f"column {column} must not be null")
        self.column = column


@contextmanager
def reporting_nulls() -> Iterator[None]:
    """Re-raise a Spark job failure caused by the null check in `enforce_schema` as a `NotNullViolationError`."""
    try:
        yield
    except Exception as exc:
        if match := re.search(
            r"\[USER_RAISED_EXCEPTION\] column (\w+) must not be null", str(exc)
        ):
            raise NotNullViolationError(match[1]) from exc
        raise


MESSAGE_POSITION = required_fields(msg_partition=LONG, msg_offset=LONG)
MESSAGES = concat_schemas(
    required_fields(msg_offset=LONG, msg_partition=LONG, topic=STRING),
    nullable_fields(msg_key=BINARY, msg_value=BINARY),
    required_fields(broker_time=TIMESTAMP, timestamp_type=INT),
)
QUOTE_RESPONSES = concat_schemas(
    required_fields(response_id=LONG, client_id=STRING, requested_symbol=STRING),
    nullable_fields(http_status=INT, body=STRING),
    required_fields(received_at=TIMESTAMP),
)
PRODUCER_SETTINGS = required_fields(
    client_id=STRING, api_url=STRING, poll_interval_ms=LONG, topic=STRING
)
PAYLOADS = nullable_fields(payload=STRING)
TICKS = required_fields(
    event_time=LONG, event_timestamp=TIMESTAMP, symbol=STRING, price=DOUBLE
)
CANDLE_VALUES = required_fields(
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    trade_count=LONG,
)
CANDLES = concat_schemas(
    required_fields(window_start=TIMESTAMP, window_end=TIMESTAMP, symbol=STRING),
    CANDLE_VALUES,
)

RAW_ARCHIVE = concat_schemas(MESSAGE_POSITION, PAYLOADS)
CLEAN_ARCHIVE = concat_schemas(
    MESSAGE_POSITION,
    required_fields(
        symbol=STRING,
        price=DOUBLE,
        event_time=LONG,
        event_timestamp=TIMESTAMP,
        event_date=DATE,
    ),
)
REJECT_ARCHIVE = concat_schemas(
    MESSAGE_POSITION, required_fields(reject_reason=STRING), PAYLOADS
)
FAILED_QUOTES = concat_schemas(
    required_fields(response_id=LONG, requested_symbol=STRING),
    nullable_fields(http_status=INT, body=STRING),
    required_fields(reject_reason=STRING),
)


@dataclass(frozen=True)
class TableSpec:
    """Storage-independent definition of a serving table.

    Attributes:
        schema: The table schema. NOT NULL constraints are enforced on every write.
        key: The columns that identify a row for upserts.
        time_column: The timestamp column used to partition the table, if it grows over time.
        period_column: The name of the partition column, as it appears in directory names.
        hourly: Whether to partition by UTC hour instead of by day. An upsert rewrites the partitions that it
            touches, so this suits a large table that a stream updates every minute.
        order: The columns that reads filter on, used as the sort order within files or as the database index.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period_column: str = "event_date"
    hourly: bool = False
    order: tuple[str, ...] = ()

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return self.order or self.key


TICK_TABLE = TableSpec(TICKS, ("symbol", "event_timestamp", "price"), "event_timestamp")

# Batch jobs partition candles by day. The table that the stream updates every minute is partitioned by hour.
CANDLE_HISTORY = TableSpec(
    CANDLES, ("symbol", "window_start"), "window_start", "candle_date"
)
CANDLE_TABLE = replace(CANDLE_HISTORY, period_column="candle_hour", hourly=True)

# Rows that were inserted manually, or before the stream was connected, have no topic partition or offset.
LOADED_TICK_TABLE = TableSpec(
    concat_schemas(TICKS, nullable_fields(msg_partition=LONG, msg_offset=LONG)),
    key=("msg_partition", "msg_offset"),
    time_column="event_timestamp",
    order=("symbol", "event_timestamp"),
)
