"""Watermarks that are safe for the full range of tick timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    EPOCH,
    MILLISECOND,
    MINUTE,
    timestamp_literal,
    to_interval_string,
)

WATERMARK_DELAY = 2 * MINUTE
WATERMARK_COLUMN = "watermarked_at"


def with_watermark(
    df: DataFrame, lateness: timedelta, time_column: str = "event_timestamp"
) -> DataFrame:
    """Add `WATERMARK_COLUMN`, a copy of ``time_column``, and define the watermark on it.

    Spark's watermark starts at the epoch, so even the first batch would silently drop older rows. The copy
    clamps such timestamps to just after the epoch; output timestamps must come from the original column.
    """
    clamped = F.greatest(time_column, timestamp_literal(EPOCH + MILLISECOND))
    return df.withColumn(WATERMARK_COLUMN, clamped).withWatermark(
        WATERMARK_COLUMN, to_interval_string(lateness)
    )
