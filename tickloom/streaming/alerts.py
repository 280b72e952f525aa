"""Alerts on price jumps between a symbol's consecutive ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable, exceeds_tolerance
from tickloom.operators.points import POINT_KEY, POINT_SERIES
from tickloom.operators.ticks import ARRIVAL_ORDER, extract_message_ticks
from tickloom.schemas import (
    DOUBLE,
    STRING,
    TIMESTAMP,
    TableSpec,
    concat_schemas,
    required_fields,
)
from tickloom.sources.commits import Batch
from tickloom.sources.tables import Table
from tickloom.sources.workspace import cached
from tickloom.streaming.queries import StreamingOutput, for_each_batch

LAST_ACCEPTED_TICK_TABLE = TableSpec(
    required_fields(symbol=STRING, event_timestamp=TIMESTAMP, price=DOUBLE),
    key=("symbol",),
)
ALERT_TABLE = TableSpec(
    concat_schemas(
        LAST_ACCEPTED_TICK_TABLE.schema,
        required_fields(previous_price=DOUBLE, price_ratio=DOUBLE),
    ),
    key=("symbol", "event_timestamp"),
    time_column="event_timestamp",
)


def filter_in_order_ticks(ticks: DataFrame) -> DataFrame:
    """Drop each symbol's duplicate and out-of-order ticks, and add the ``next`` accepted tick, if any.

    A tick is accepted if it arrived before every tick with a later event time, and the first of those to arrive
    is accepted next. This lets the check run in event-time order, where resent ticks are deduplicated before
    the shuffle and time slices have bounded size. A tick with null arrival columns counts as the first to arrive.
    """
    # Grouping sorts by the key. With the symbol first, adjacent rows are similar and shuffle data compresses well.
    first_arrivals = ticks.groupBy(POINT_KEY).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "price")).alias("first")
    )
    points = POINT_SERIES.gathered(first_arrivals.select(*POINT_KEY, "first.*"))
    tick = F.struct(*ARRIVAL_ORDER, "event_timestamp", "price")
    with_next = POINT_SERIES.remaining(points, next=(F.min, tick))
    accepted = with_next.filter(F.col("next").isNull() | (tick < F.col("next")))
    return accepted.select(*POINT_KEY, "price", "next")


def write_price_jump_alerts(
    messages: DataFrame,
    alert_table: Table,
    state_table: Table,
    checkpoint: str,
    tolerance: float,
) -> StreamingOutput:
    """Append an alert for each price jump between accepted ticks. Batches must be in arrival order.

    Each symbol's last accepted tick is stored in ``state_table`` rather than in per-key state, which would send
    all ticks of a hot symbol through one task. That table is written last, so a batch replayed after a failure
    produces the same alerts.
    """
    is_last = F.col("next").isNull()
    ratio = F.col("next.price") / F.col("price")
    is_jump = exceeds_tolerance(ratio, tolerance)
    alert_cols = [
        "symbol",
        "next.event_timestamp",
        "next.price",
        F.col("price").alias("previous_price"),
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        accepted = filter_in_order_ticks(
            batch_df.unionByName(state_table.read(), allowMissingColumns=True)
        )
        with cached(accepted.filter(is_last | is_jump)) as output_ticks:
            alert_table.append(
                output_ticks.filter(is_jump).select(
                    *alert_cols, ratio.alias("price_ratio")
                ),
                batch,
            )
            state_table.upsert(output_ticks.filter(is_last))

    ticks = extract_message_ticks(messages).filter(is_usable("price"))
    return for_each_batch(
        ticks.select(*POINT_KEY, "price", *ARRIVAL_ORDER), process_batch, checkpoint
    )
