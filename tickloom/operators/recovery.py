"""Recovery of ticks that were rejected only because of their timestamp format."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.functions import text
from tickloom.functions.times import MILLISECOND, floor_div
from tickloom.operators.ticks import parse_payloads

# Field names that producers have used for the event time.
_TIME_FIELDS = ("eventTime", "event_time")

_UNITS_PER_MILLISECOND = {
    "milliseconds": 1,
    "microseconds": 1_000,
    "nanoseconds": 1_000_000,
}
_ISO_WITH_ZONE_PATTERN = r"\A\d{4}-\d\d-\d\dT[\d:.]+(?:Z|[+-]\d\d:\d\d)\z"


def recover_ticks(messages: DataFrame, tolerance: timedelta) -> DataFrame:
    """Recover rejected messages with a valid symbol and price whose timestamp parses in another ``time_form``.

    Cleaning never infers a time unit. Recovery validates against broker time instead: a candidate timestamp
    is accepted only if it is within ``tolerance`` of the time the message was stored.
    """
    parsed = parse_payloads(
        messages.withColumn("payload", text.decode_utf8(F.col("msg_value")))
    )
    raw_time = F.coalesce(
        *[F.get_json_object("payload", f"$.{name}") for name in _TIME_FIELDS]
    )
    rejected = (
        parsed.filter(F.col("reject_reason") == "bad_time")
        .withColumn("written", raw_time)
        .drop("event_time")
    )
    broker_ms = F.unix_millis("broker_time")
    tolerance_ms = tolerance // MILLISECOND
    return (
        rejected.select(
            "*",
            F.explode(_parse_time_candidates(F.col("written"))).alias(
                "time_form", "event_time"
            ),
        )
        .filter(
            F.col("event_time").between(
                broker_ms - tolerance_ms, broker_ms + tolerance_ms
            )
        )
        .withColumn("event_timestamp", F.timestamp_millis("event_time"))
        .select(
            "msg_partition",
            "msg_offset",
            "symbol",
            "price",
            "event_time",
            "event_timestamp",
            "time_form",
        )
    )


def _parse_time_candidates(raw_time: Column) -> Column:
    """Map each timestamp format to ``raw_time`` as epoch milliseconds, or null if it doesn't parse in that format."""
    epoch_value = F.floor(text.to_decimal(raw_time, DecimalType(38, 8))).try_cast(
        "long"
    )
    candidates = {
        unit: floor_div(epoch_value, divisor)
        for unit, divisor in _UNITS_PER_MILLISECOND.items()
    }
    candidates["iso_date"] = F.unix_millis(
        F.when(raw_time.rlike(_ISO_WITH_ZONE_PATTERN), raw_time.try_cast("timestamp"))
    )
    return F.map_from_arrays(F.lit(list(candidates)), F.array(*candidates.values()))
