"""Producer audits: poll error rates, poll cadence, quote delivery and reconciliation with stored prices."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import HOUR, MILLISECOND, QUARTER_HOUR, period_start
from tickloom.operators.points import POINT_KEY, POINT_SERIES
from tickloom.operators.quotes import is_http_success, parse_responses
from tickloom.operators.series import Series
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize

_HTTP_TOO_MANY_REQUESTS = 429


def compute_error_rates(responses: DataFrame) -> DataFrame:
    """Return the error rate per client and hour, with counts of accepted polls and four failure categories."""
    status = F.col("http_status")
    is_accepted = F.col("reject_reason").isNull()
    by_hour = parse_responses(responses).groupBy(
        "client_id", period_start("received_at", HOUR).alias("hour_start")
    )
    counts = by_hour.agg(
        F.count("*").alias("polls"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(status.isNull()).alias("no_answer"),
        F.count_if(status == _HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(~is_http_success() & (status != _HTTP_TOO_MANY_REQUESTS)).alias(
            "other_http"
        ),
        F.count_if(is_http_success() & ~is_accepted).alias("bad_body"),
    )
    return counts.withColumn(
        "error_rate", (F.col("polls") - F.col("accepted")) / F.col("polls")
    )


def compute_poll_cadence(
    responses: DataFrame, settings: DataFrame, default_interval_ms: int
) -> DataFrame:
    """Compare the gaps between each client's polls of a symbol with the client's configured interval.

    The exact median comes from a histogram of gap lengths. A feed's gaps sum to its lifetime, so it has
    fewer than sqrt(2 * lifetime in ms) distinct lengths: about 250,000 for a year, at any volume.
    """
    feed_key = ("client_id", "requested_symbol")
    poll_counts = responses.groupBy(
        *feed_key, F.unix_millis("received_at").alias("at")
    ).agg(F.count("*").alias("polls"))
    with_previous = Series(feed_key, ("at",), QUARTER_HOUR // MILLISECOND).previous(
        poll_counts, "at"
    )
    # The first poll at a timestamp gets the gap since the previous timestamp, if any; the others get a gap of 0.
    first_poll = F.struct(
        (F.col("at") - F.col("previous_at")).alias("gap"), F.lit(1).alias("polls")
    )
    other_polls = F.struct(F.lit(0).alias("gap"), (F.col("polls") - 1).alias("polls"))
    gaps = with_previous.select(
        *feed_key, F.inline(F.array(first_poll, other_polls))
    ).filter("polls > 0")
    gap_histogram = gaps.groupBy(*feed_key, "gap").agg(F.sum("polls").alias("polls"))

    gap = F.col("gap")
    gap_count = F.sum(F.when(F.col("gap").isNotNull(), F.col("polls")))
    feed_window = Window.partitionBy(*feed_key)
    reaches_median = 2 * gap_count.over(feed_window.orderBy("gap")) >= gap_count.over(
        feed_window
    )
    intervals = settings.groupBy("client_id").agg(
        F.min("poll_interval_ms").alias("interval_ms")
    )
    return (
        gap_histogram.join(intervals, "client_id", "left")
        .fillna({"interval_ms": default_interval_ms})
        .withColumn("reaches_middle", reaches_median)
        .groupBy(*feed_key, "interval_ms")
        .agg(
            F.sum("polls").alias("polls"),
            F.min(F.when(F.col("reaches_middle"), gap)).alias("median_gap_ms"),
            F.max(gap).alias("max_gap_ms"),
            F.sum(
                F.when(gap / 2 > F.col("interval_ms"), F.col("polls")).otherwise(0)
            ).alias("slow_gaps"),
        )
    )


def find_undelivered_quotes(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the quotes that have no tick in the topic with the same symbol and millisecond.

    An anti join would send all duplicates of a resent tick to one task. Aggregating the join keys of both sides
    deduplicates them before the shuffle and leaves only the few missing keys to be joined.
    """
    join_key = ["symbol", "event_time"]
    sent_quotes = materialize(quotes.select("response_id", "client_id", *join_key))
    all_keys = sent_quotes.select(*join_key, F.lit(False).alias("arrived")).unionByName(
        ticks.select(*join_key, F.lit(True).alias("arrived"))
    )
    missing_keys = materialize(
        all_keys.groupBy(join_key)
        .agg(F.bool_or("arrived").alias("arrived"))
        .filter("not arrived")
    )
    return salted_join(sent_quotes, missing_keys, join_key, "left_semi").select(
        sent_quotes.columns
    )


def join_stored_prices_as_of(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each quote to its symbol's latest usable stored price as of the time it was received.

    The as-of join unions the lookup timestamps with the stored points and sorts them. Each lookup then takes
    the latest point at or before its timestamp.
    """
    received_at = F.col("received_at").alias("event_timestamp")
    quote_price = F.col("price").cast("double")
    lookups = materialize(
        quotes.select(
            "response_id", "symbol", received_at, quote_price.alias("quote_price")
        )
    )
    stored_prices = ticks.filter(is_usable("price")).select(*POINT_KEY, "price")
    combined = stored_prices.unionByName(
        lookups.select(POINT_KEY), allowMissingColumns=True
    )
    timeline = combined.groupBy(*POINT_KEY, F.isnull("price").alias("is_asked")).agg(
        F.max("price").alias("price")
    )
    as_of_series = replace(POINT_SERIES, order=("event_timestamp", "is_asked"))
    stored_point = F.when(~F.col("is_asked"), F.struct("event_timestamp", "price"))
    as_of_prices = as_of_series.running(timeline, stored=(F.max, stored_point)).filter(
        "is_asked"
    )
    return salted_join(lookups, as_of_prices, POINT_KEY, "left").select(
        "response_id",
        "symbol",
        "quote_price",
        F.col("stored.event_timestamp").alias("stored_at"),
        F.col("stored.price").alias("stored_price"),
        (F.col("quote_price") / F.col("stored.price")).alias("price_ratio"),
    )
