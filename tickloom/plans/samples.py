"""Example runs of the jobs that take a symbol or a date, configured for the sample dataset.

The sample ticks cover 28 February to 2 March 2024, and the sample candles cover 27 to 29 February.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import ingestion, learning, market, reports, tick_tables
from tickloom.sources.datasets import Inputs

BENCHMARK_SYMBOL = "ZORUDX"
MAIN_CURRENCY = "UDX"
TRAINING_END = datetime(2024, 2, 29)
SUBSCRIBED_AT = datetime(2024, 2, 29, 12)
STOPPED_AT = datetime(2024, 3, 1, 0, 0, 30)


def get_price_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    start = datetime(2024, 2, 29)
    end = datetime(2024, 3, 2)
    return reports.price_series(
        spark, inputs, symbol=BENCHMARK_SYMBOL, start=start, end=end
    )


def candle_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return reports.get_candle_series(
        spark, inputs, start=datetime(2024, 2, 28), end=datetime(2024, 2, 29, 12)
    )


def compute_benchmark_beta(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return market.beta_to_lead_symbol(spark, inputs, lead_symbol=BENCHMARK_SYMBOL)


def convert_to_common_currency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return market.convert_to_common_currency(spark, inputs, currency=MAIN_CURRENCY)


def expire_old_ticks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return tick_tables.expire_old_ticks(spark, inputs, first_kept=date(2024, 3, 1))


def stream_ingest_restart(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return ingestion.stream_ingest_restart(spark, inputs, stop_at=STOPPED_AT)


def stream_from_latest_offsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return ingestion.stream_from_latest_offsets(
        spark, inputs, subscribed_at=SUBSCRIBED_AT
    )


def cut_over_tick_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return ingestion.take_over_tick_table(
        spark, inputs, subscribed_at=SUBSCRIBED_AT, stop_at=STOPPED_AT
    )


def fit_return_autoregression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return learning.fit_return_autoregression(spark, inputs, training_end=TRAINING_END)


def predict_next_direction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return learning.predict_next_direction(spark, inputs, training_end=TRAINING_END)


def forecast_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return learning.forecast_volatility(spark, inputs, training_end=TRAINING_END)
