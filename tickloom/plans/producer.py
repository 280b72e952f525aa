"""Producer jobs: decoding captured quotes, publishing ticks, and auditing producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import producer_audits
from tickloom.operators.quotes import get_accepted_quotes, failed_responses
from tickloom.operators.tick_quality import repair_epochs
from tickloom.operators.ticks import (
    encode_messages,
    extract_message_ticks,
    format_published_messages,
)
from tickloom.sources import parquet
from tickloom.sources.datasets import (
    PRODUCER_SETTINGS,
    QUOTE_RESPONSES,
    STORED_TICKS,
    TICK_MESSAGES,
    Inputs,
)
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.sources.workspace import resolve_output_dir
from tickloom.streaming.publish import PublishJob


def publish_quotes(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish captured quotes as keyed messages, quarantine failed responses, and return the topic's messages.

    Response IDs are used as message offsets, which requires a file-backed topic. `PublishJob` also supports Kafka.
    """
    folder = resolve_output_dir(spark, output_dir)
    topic = FolderTopic(topic_dir or f"{folder}/topic")
    PublishJob.in_folder(
        QUOTE_RESPONSES.stream(spark, inputs), topic, folder
    ).catch_up()
    return format_published_messages(
        topic.read(spark),
        schemas.PRICE_DECIMAL,
        F.col("msg_offset").alias("response_id"),
    )


def republish_ticks(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: Topic | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a topic from the tick table, defaulting to a new file-backed topic.

    Epoch times are derived from the timestamp column, whose unit is unambiguous.
    """
    topic = topic or FolderTopic(f"{resolve_output_dir(spark, output_dir)}/topic")
    topic.publish(encode_messages(repair_epochs(STORED_TICKS.read(spark, inputs))))
    return format_published_messages(topic.read(spark), schemas.DOUBLE)


def decode_quotes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode accepted responses into ticks with exact prices, using the receipt time as the event time."""
    return get_accepted_quotes(QUOTE_RESPONSES.read(spark, inputs)).select(
        "response_id", "symbol", "price", "event_time"
    )


def rejected_quotes(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Write responses without a valid quote to a reject table, each with its first reject reason."""
    failed = failed_responses(QUOTE_RESPONSES.read(spark, inputs))
    return parquet.write_and_read_back(
        failed, f"{resolve_output_dir(spark, output_dir)}/rejected_quotes"
    )


def undelivered_quotes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the accepted quotes that never reached the topic."""
    quotes = get_accepted_quotes(QUOTE_RESPONSES.read(spark, inputs))
    return producer_audits.find_undelivered_quotes(
        quotes, extract_message_ticks(TICK_MESSAGES.read(spark, inputs))
    )


def quotes_vs_stored_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each accepted quote with the stored tick price as of the quote's receipt time."""
    quotes = get_accepted_quotes(QUOTE_RESPONSES.read(spark, inputs))
    return producer_audits.join_stored_prices_as_of(
        quotes, STORED_TICKS.read(spark, inputs)
    )


def api_error_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each client's failed polls per hour, by failure type."""
    return producer_audits.compute_error_rates(QUOTE_RESPONSES.read(spark, inputs))


def poll_cadence_audit(
    spark: SparkSession, inputs: Inputs, *, default_interval_ms: int = 5000
) -> DataFrame:
    """Compare actual and configured polling intervals for each client and symbol."""
    responses = QUOTE_RESPONSES.read(spark, inputs)
    settings = PRODUCER_SETTINGS.read(spark, inputs)
    return producer_audits.compute_poll_cadence(
        responses, settings, default_interval_ms
    )
