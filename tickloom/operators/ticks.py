"""Parse message payloads into typed ticks and serialize them. All transforms are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickloom import schemas
from tickloom.functions import text
from tickloom.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS, utc_date

# The order in which a consumer reading all partitions receives messages.
ARRIVAL_ORDER = ("broker_time", "msg_partition", "msg_offset")

# Matches the compact JSON format in which producers serialize ticks.
COMPACT_TICK_PATTERN = rf'\A\{{"symbol":{text.PLAIN_JSON_STRING},"price":{text.JSON_NUMBER},"eventTime":[1-9]\d{{0,17}}\}}\z'


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse ``payload`` and add the four tick columns and ``reject_reason``, keeping every row.

    Missing or invalid fields become null, and ``reject_reason`` reports the first failure. No business rules
    are applied: an empty symbol or a NaN price is accepted, and ``eventTime`` is always read as milliseconds.

    Nearly all payloads use the producers' compact format. Splitting those strings is much faster than
    validating and parsing them, so only the remaining payloads fall back to the JSON parser.
    """
    payload = F.col("payload")
    is_compact = F.col("_compact")
    is_object = F.col("_is_object")
    classified = df.withColumn(
        "_compact", payload.rlike(COMPACT_TICK_PATTERN)
    ).withColumn("_is_object", is_compact | text.is_json_object(payload))
    fallback_payload = text.decode_utf8(F.when(is_object & ~is_compact, payload))
    json_fields = F.json_tuple(fallback_payload, "symbol", "price", "eventTime").alias(
        "_symbol", "_price", "_time"
    )
    compact_price = F.substring_index(F.substring_index(payload, ":", -2), ",", 1).cast(
        "double"
    )
    compact_time = F.substring_index(F.substring_index(payload, ":", -1), "}", 1).cast(
        "long"
    )
    typed = classified.select("*", json_fields).select(
        *df.columns,
        is_object,
        text.with_pushdown_barrier(
            symbol=F.when(is_compact, text.get_split_part(payload, '"', 4)).otherwise(
                F.col("_symbol")
            ),
            price=F.when(is_compact, compact_price).otherwise(
                text.to_double(F.col("_price"))
            ),
            _epoch_ms=F.when(is_compact, compact_time).otherwise(
                text.to_long(F.col("_time"), payload)
            ),
        ),
    )
    event_time = F.when(
        F.col("_epoch_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.col("_epoch_ms")
    )
    reject_reason = (
        F.when(payload.isNull(), "null_payload")
        .when(~is_object, "malformed_json")
        .when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.col("price").isNull(), "bad_price")
        .when(event_time.isNull(), "bad_time")
    )
    return typed.select(
        *df.columns,
        "symbol",
        "price",
        event_time.alias("event_time"),
        F.timestamp_millis(event_time).alias("event_timestamp"),
        reject_reason.alias("reject_reason"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Apply `parse_payloads` to rows with a binary ``msg_value``."""
    return parse_payloads(
        messages.withColumn("payload", F.col("msg_value").cast("string"))
    ).drop("payload")


def extract_payload_ticks(df: DataFrame) -> DataFrame:
    """Return the valid ticks parsed from ``payload``, preserving the other input columns."""
    return (
        parse_payloads(df)
        .filter(F.col("reject_reason").isNull())
        .drop("payload", "reject_reason")
    )


def extract_message_ticks(messages: DataFrame) -> DataFrame:
    """Return the valid ticks parsed from messages, preserving the key, partition, offset and broker time."""
    return (
        parse_messages(messages)
        .filter(F.col("reject_reason").isNull())
        .drop("msg_value", "reject_reason")
    )


def raw_records(messages: DataFrame) -> DataFrame:
    """Return all messages in the raw archive schema. Partition and offset are kept as tie-breakers for replay."""
    return messages.withColumn("payload", text.decode_utf8(F.col("msg_value"))).select(
        schemas.RAW_ARCHIVE.names
    )


def clean_records(messages: DataFrame) -> DataFrame:
    """Return valid ticks in the clean archive schema."""
    with_date = extract_message_ticks(messages).withColumn(
        "event_date", utc_date("event_timestamp")
    )
    return with_date.select(schemas.CLEAN_ARCHIVE.names)


def reject_records(messages: DataFrame) -> DataFrame:
    """Return messages that fail to parse as ticks, with their reject reason."""
    parsed = parse_payloads(raw_records(messages))
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        schemas.REJECT_ARCHIVE.names
    )


def encode_messages(ticks: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the symbol) and ``msg_value`` (the tick serialized as compact JSON)."""
    tick = F.struct("symbol", "price", F.col("event_time").alias("eventTime"))
    return ticks.withColumns({"msg_key": F.col("symbol"), "msg_value": F.to_json(tick)})


def format_published_messages(
    messages: DataFrame, price_type: DataType, *leading_columns: Column
) -> DataFrame:
    """Decode published messages to strings and add the price and event time that a consumer would parse."""
    value = F.col("msg_value").cast("string")
    tick = F.from_json(
        value, schemas.nullable_fields(price=price_type, eventTime=schemas.LONG)
    )
    key = F.col("msg_key").cast("string")
    decoded = messages.select(
        *leading_columns,
        key.alias("msg_key"),
        value.alias("msg_value"),
        F.inline(F.array(tick)),
    )
    return decoded.withColumnRenamed("eventTime", "event_time")
