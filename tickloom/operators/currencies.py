"""Convert prices to a target currency. The last three characters of a symbol are its quote currency."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import is_usable
from tickloom.functions.times import to_micros, micros_between
from tickloom.operators.points import POINT_SERIES
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize

_CURRENCY_CODE_LENGTH = 3
_RATE_JOIN_KEY = ["currency", "event_timestamp"]


def convert_prices(
    ticks: DataFrame, target_currency: str, max_rate_age: timedelta
) -> DataFrame:
    """Convert tick prices to the target currency, adding ``rate``, ``rate_at`` and ``converted_price``.

    The rate is the currency pair's latest usable price, no older than ``max_rate_age``. Ticks without a rate get
    nulls. Ticks already in the target currency get a rate of 1 and bypass the join to avoid a shuffle.
    """
    currency = F.when(
        F.length("symbol") >= _CURRENCY_CODE_LENGTH,
        F.right("symbol", F.lit(_CURRENCY_CODE_LENGTH)),
    ).otherwise("")
    with_currency = ticks.select(
        "symbol", "event_timestamp", "price", currency.alias("currency")
    )
    identity_rate = {"rate": F.lit(1.0), "rate_at": F.col("event_timestamp")}
    native_ticks = with_currency.filter(currency == target_currency).withColumns(
        identity_rate
    )
    foreign_ticks = with_currency.filter(currency != target_currency)
    with_rates = salted_join(
        foreign_ticks,
        materialize(
            _get_as_of_rates(ticks, foreign_ticks, target_currency, max_rate_age)
        ),
        _RATE_JOIN_KEY,
        "left",
    )
    converted_price = (F.col("price") * F.col("rate")).alias("converted_price")
    return native_ticks.unionByName(with_rates).select(
        "symbol", "event_timestamp", "price", *identity_rate, converted_price
    )


def _get_as_of_rates(
    ticks: DataFrame,
    foreign_ticks: DataFrame,
    target_currency: str,
    max_rate_age: timedelta,
) -> DataFrame:
    """Return as-of exchange rates for the foreign ticks, deduplicated to one row per currency and timestamp."""
    is_currency_pair = (
        F.length("symbol") == _CURRENCY_CODE_LENGTH + len(target_currency)
    ) & F.col("symbol").endswith(target_currency)
    quotes = ticks.filter(is_currency_pair & is_usable("price")).select(
        F.left("symbol", F.lit(_CURRENCY_CODE_LENGTH)).alias("currency"),
        "event_timestamp",
        "price",
    )
    timeline = (
        quotes.union(foreign_ticks.select(*_RATE_JOIN_KEY, F.lit(None)))
        .groupBy(_RATE_JOIN_KEY)
        .agg(F.max("price").alias("rate"))
    )

    def forward_fill_rate(window: WindowSpec) -> dict[str, Column]:
        quote = F.when(
            F.col("rate").isNotNull(),
            F.struct("rate", F.col("event_timestamp").alias("rate_at")),
        )
        return {
            "latest": F.last(quote, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }

    forward_filled = replace(POINT_SERIES, keys=("currency",)).nearby(
        timeline, forward_fill_rate, before=max_rate_age
    )
    rates = forward_filled.select(*_RATE_JOIN_KEY, "latest.*")
    return rates.filter(
        micros_between("rate_at", "event_timestamp") <= to_micros(max_rate_age)
    )
