"""Parsing of captured quote service responses. All transformations are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import text
from tickloom.schemas import PRICE_DECIMAL, FAILED_QUOTES

# The service's usual response format.
_COMPACT_QUOTE_PATTERN = (
    rf'\A\{{"symbol":{text.PLAIN_JSON_STRING},"price":{text.PLAIN_JSON_STRING}\}}\z'
)


def is_http_success() -> Column:
    return F.col("http_status").isNotNull() & F.col("http_status").between(200, 299)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``symbol``, an exact ``price``, ``event_time`` and ``reject_reason``. No row is dropped.

    The service sends symbol and price as JSON strings, and any other type is rejected. It sends no timestamp,
    so ``event_time`` is the receive time in milliseconds. Only bodies in an unusual format are parsed as JSON.
    """
    body = F.col("body")
    is_compact = F.col("_compact")
    is_json = F.col("_is_json")

    def extract_field(name: str, part_number: int) -> Column:
        return F.when(
            is_compact, text.get_split_part(body, '"', part_number)
        ).otherwise(text.get_string_field(F.col("_document"), name))

    parsed = (
        responses.withColumn("_compact", body.rlike(_COMPACT_QUOTE_PATTERN))
        .withColumn(
            "_is_json",
            is_http_success() & body.isNotNull() & (is_compact | text.is_json(body)),
        )
        .withColumn("_document", F.try_parse_json(F.when(is_json & ~is_compact, body)))
        .withColumn("_price", extract_field("price", 8))
        .select(
            *responses.columns,
            text.with_pushdown_barrier(
                symbol=extract_field("symbol", 4),
                price=text.to_decimal(F.col("_price"), PRICE_DECIMAL),
                _readable=is_json,
            ),
        )
    )
    reject_reason = (
        F.when(~is_http_success(), "http_error")
        .when(~F.col("_readable"), "malformed_json")
        .when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.col("price").isNull(), "bad_price")
    )
    validated = parsed.withColumns(
        {"event_time": F.unix_millis("received_at"), "reject_reason": reject_reason}
    )
    return validated.drop("_readable")


def get_accepted_quotes(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a valid quote, with its ``symbol``, ``price`` and ``event_time``."""
    successful_responses = responses.filter(is_http_success())
    return (
        parse_responses(successful_responses)
        .filter(F.col("reject_reason").isNull())
        .drop("body", "reject_reason")
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses without a valid quote, each with its first validation failure."""
    return (
        parse_responses(responses)
        .filter(F.col("reject_reason").isNotNull())
        .select(FAILED_QUOTES.names)
    )
