"""Streaming queries that monitor ingestion traffic and delivery latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import MILLISECOND
from tickloom.operators.quotes import get_accepted_quotes
from tickloom.operators.skew import hot_keys, two_sided_salted_join
from tickloom.operators.ticks import extract_message_ticks
from tickloom.operators.topic_audits import (
    merge_traffic_counts,
    compute_message_traffic,
)
from tickloom.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    concat_schemas,
    required_fields,
)
from tickloom.sources.commits import Batch
from tickloom.sources.tables import ParquetTable
from tickloom.sources.workspace import cached
from tickloom.streaming.queries import StreamingOutput, for_each_batch

TRAFFIC_TABLE = TableSpec(
    required_fields(
        msg_partition=LONG,
        minute_start=TIMESTAMP,
        message_count=LONG,
        payload_bytes=LONG,
        rejected_count=LONG,
        reject_rate=DOUBLE,
    ),
    key=("msg_partition", "minute_start"),
    time_column="minute_start",
    period_column="broker_date",
)

_JOIN_KEY_SCHEMA = required_fields(symbol=STRING, event_timestamp=TIMESTAMP)
_QUOTE_SCHEMA = required_fields(response_id=LONG)
_MESSAGE_SCHEMA = required_fields(msg_partition=LONG, msg_offset=LONG, delay_ms=LONG)

# The join key of every quote and message seen so far. Each row populates either the quote or the message columns.
JOIN_STATE_TABLE = TableSpec(
    concat_schemas(
        _JOIN_KEY_SCHEMA, _QUOTE_SCHEMA.toNullable(), _MESSAGE_SCHEMA.toNullable()
    ),
    time_column="event_timestamp",
    period_column="event_hour",
    hourly=True,
)
DELIVERY_TABLE = TableSpec(
    concat_schemas(_JOIN_KEY_SCHEMA, _QUOTE_SCHEMA, _MESSAGE_SCHEMA),
    time_column="event_timestamp",
)


def write_ingest_metrics(
    messages: DataFrame, table: ParquetTable, checkpoint: str
) -> StreamingOutput:
    """Merge each batch into the per-minute traffic metrics exactly once. With no watermark, late messages count too."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(
            compute_message_traffic(batch_df),
            lambda existing, incoming: merge_traffic_counts(
                existing.unionByName(incoming)
            ),
            batch,
        )

    return for_each_batch(
        messages.select("msg_partition", "msg_value", "broker_time"),
        process_batch,
        checkpoint,
    )


def write_quote_deliveries(
    responses: DataFrame,
    messages: DataFrame,
    delivery_table: ParquetTable,
    state_table: ParquetTable,
    checkpoint: str,
    max_delay: timedelta,
) -> StreamingOutput:
    """Join messages to quotes on symbol and event timestamp, and append each match with its delay to the broker.

    Producer clocks may run ahead, so ``max_delay`` applies in both directions. A stream-stream join would drop
    captures that are uploaded late and keep all duplicates of a message in one task's state. Instead, each batch
    is joined with itself and with earlier rows for the same hours in ``state_table``, which is written last.
    """
    max_delay_ms = max_delay // MILLISECOND
    quotes = get_accepted_quotes(responses).withColumn(
        "event_timestamp", F.timestamp_millis("event_time")
    )
    ticks = extract_message_ticks(messages).withColumn(
        "delay_ms", F.unix_millis("broker_time") - F.col("event_time")
    )
    on_time_ticks = ticks.filter(F.col("delay_ms").between(-max_delay_ms, max_delay_ms))
    combined = _select_join_side(_QUOTE_SCHEMA, quotes).unionByName(
        _select_join_side(_MESSAGE_SCHEMA, on_time_ticks), allowMissingColumns=True
    )

    def join_quotes(
        quote_df: DataFrame,
        message_df: DataFrame,
        salt_quotes: bool,
        salt_messages: bool,
    ) -> DataFrame:
        sides = _select_join_side(_MESSAGE_SCHEMA, message_df), _select_join_side(
            _QUOTE_SCHEMA, quote_df
        )
        return two_sided_salted_join(
            *sides,
            _JOIN_KEY_SCHEMA.names,
            salt_left=salt_messages,
            salt_right=salt_quotes
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as incoming:
            # Check the batch for hot keys once. If there are none, each join can skip checking its quotes and messages.
            is_skewed = bool(hot_keys(incoming, _JOIN_KEY_SCHEMA.names))
            joined = join_quotes(
                incoming, incoming, salt_quotes=is_skewed, salt_messages=is_skewed
            )
            if state_table.exists():
                existing = state_table.read_periods_of(incoming)
                joined = joined.unionByName(
                    join_quotes(
                        incoming, existing, salt_quotes=is_skewed, salt_messages=True
                    )
                )
                joined = joined.unionByName(
                    join_quotes(
                        existing, incoming, salt_quotes=True, salt_messages=is_skewed
                    )
                )
            delivery_table.append(joined, batch)
            state_table.append(incoming, batch)

    return for_each_batch(combined, process_batch, checkpoint)


def _select_join_side(side_schema: StructType, df: DataFrame) -> DataFrame:
    return df.dropna(subset=side_schema.names).select(
        *_JOIN_KEY_SCHEMA.names, *side_schema.names
    )
