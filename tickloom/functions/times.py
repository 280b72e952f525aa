"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The first millisecond of year 1 and the last millisecond of year 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def to_micros(span: timedelta) -> int:
    return span // MICROSECOND


def to_interval_string(span: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{span // MILLISECOND} milliseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - EPOCH)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Unlike ``floor(a / b)``, this is exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def period_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def period_offset(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's offset within its epoch-aligned period, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(width)))


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - period_offset(timestamp, width)
    )


def shift_timestamp(timestamp: Column | str, span: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time. The duration may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(span))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour_label(timestamp: Column | str) -> Column:
    """Format the UTC hour as an ISO string, such as ``2024-02-29T13``."""
    hour = F.pmod(period_number(timestamp, HOUR), F.lit(DAY // HOUR))
    return F.concat_ws(
        "T", utc_date(timestamp).cast("string"), F.lpad(hour.cast("string"), 2, "0")
    )


def nearest_epoch_second(timestamp: Column | str) -> Column:
    """Return epoch seconds rounded half away from zero, matching a SQL cast of the fractional epoch."""
    return floor_div(F.round(F.unix_micros(timestamp), -6), to_micros(SECOND))


def in_range(timestamp: str, start: datetime | None, end: datetime | None) -> Column:
    """Return whether a timestamp is in ``[start, end)``. A bound of ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(timestamp) >= timestamp_literal(start)
    if end is not None:
        condition &= F.col(timestamp) < timestamp_literal(end)
    return condition


def date_overlaps_range(
    date_column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether a UTC date overlaps ``[start, end)``. On a partition column, this enables partition pruning."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(date_column) >= utc_date(timestamp_literal(start))
    if end is not None:
        condition &= F.col(date_column) <= utc_date(
            timestamp_literal(end - MICROSECOND)
        )
    return condition
