"""Per-symbol price series with one usable price per timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import QUARTER_HOUR
from tickloom.operators.series import Series

POINT_KEY = ["symbol", "event_timestamp"]

# Producer timestamps have millisecond precision, so a slice holds at most 900,000 points at any tick volume.
POINT_SERIES = Series(("symbol",), ("event_timestamp",), QUARTER_HOUR)


def to_price_points(ticks: DataFrame) -> DataFrame:
    """Filter to finite positive prices and deduplicate by symbol and timestamp, keeping the highest price.

    Partial aggregation removes duplicates before the shuffle, so a burst of resent ticks adds no downstream cost.
    """
    return (
        ticks.filter(is_usable("price"))
        .groupBy(POINT_KEY)
        .agg(F.max("price").alias("price"))
    )
