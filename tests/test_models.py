"""Tests for the models, using held-out data, exact reference results and injected effects."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import histories
from tests.building import NAN, append_input_files, timestamp_at, make_candle, make_tick
from tests.comparing import assert_rows, rows, sql_rows
from tickloom.models.linear import Term, fit_linear, fit_logistic
from tickloom.plans import learning, samples
from tickloom.plans.common_sql import CANDLE_CTES, TICK_CTES
from tickloom.plans.samples import TRAINING_END

MINUTE = timedelta(minutes=1)


def bucketed_returns(inputs: str, width: timedelta) -> dict[tuple, np.ndarray]:
    buckets = defaultdict(list)
    for symbol, history in histories.returns(inputs).items():
        for time, value in history:
            buckets[symbol, time - (time - datetime.min) % width].append(value)
    return {key: np.array(values) for key, values in buckets.items()}


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def candles_with_returns(symbol: str, returns: list[float]) -> list[tuple]:
    return [
        make_candle(symbol, timestamp_at(minutes=minute), math.exp(log_price))
        for minute, log_price in enumerate(accumulate(returns))
    ]


def test_direction_auc_is_at_least_on_par_with_momentum_baseline(
    spark, inputs, sample_dir
):
    examples = {}
    for symbol, history in histories.returns(inputs).items():
        returns_by_time = dict(history)
        for time, log_return in history:
            if time >= TRAINING_END and returns_by_time.get(time + MINUTE):
                examples[symbol, time, returns_by_time[time + MINUTE] > 0] = log_return
    actual = sorted(rows(samples.predict_next_direction(spark, inputs)))
    assert [row[:3] for row in actual] == list(examples)
    assert all(0 <= row[3] <= 1 for row in actual)
    if inputs == sample_dir:
        _, _, labels, scores = map(list, zip(*actual))
        assert (
            area_under_curve(scores, labels)
            >= area_under_curve(list(examples.values()), labels) - 0.02
        )


def test_volatility_forecast_beats_previous_block_baseline(spark, inputs, sample_dir):
    block_width = 5 * MINUTE
    volatility_by_block = {
        key: math.hypot(*values)
        for key, values in bucketed_returns(inputs, block_width).items()
        if len(values) == 5
    }
    expected = [
        (symbol, start, volatility_by_block[symbol, start - block_width], volatility)
        for (symbol, start), volatility in volatility_by_block.items()
        if start >= TRAINING_END
        and (symbol, start - block_width) in volatility_by_block
    ]
    predictions = rows(samples.forecast_volatility(spark, inputs))
    assert_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row[4] < math.inf for row in predictions)
    if inputs == sample_dir:
        previous, actual, forecast = np.log(
            np.array([row[2:] for row in predictions]) + 0.0001
        ).T
        assert np.mean((forecast - actual) ** 2) < np.mean((previous - actual) ** 2)


@pytest.mark.parametrize("training_rows", [20, 199])
def test_volatility_forecast_beats_baseline_with_small_training_set(
    spark, tmp_path, training_rows
):
    rng, candles = random.Random(1), []
    for i in range(400):
        for hour in (1, -1)[: 1 + (i < training_rows)]:
            log_prices = accumulate(rng.gauss(0, 0.002) for _ in range(11))
            candles += [
                make_candle(
                    f"S{i}", timestamp_at(hours=hour, minutes=m - 1), math.exp(x)
                )
                for m, x in enumerate(log_prices)
            ]
    predictions = rows(
        samples.forecast_volatility(
            spark, append_input_files(tmp_path, candle_log=candles)
        )
    )
    previous, actual, forecast = np.log(
        np.array([row[2:] for row in predictions]) + 0.0001
    ).T
    assert len(predictions) == 400 and np.mean(
        (forecast - actual) ** 2
    ) < 0.9 * np.mean((previous - actual) ** 2)


@pytest.mark.parametrize("examples, slope", [(0, 1.0), (1, 2.0), (99, 2.98)])
def test_linear_weights_shift_smoothly_from_prior_to_data(spark, examples, slope):
    prediction = fit_linear(
        spark.range(examples), [Term(F.lit(1.0), 1.0, 1.0)], F.lit(3.0), noise=1.0
    )
    assert spark.range(1).select(prediction).first()[0] == pytest.approx(slope)


@pytest.mark.parametrize("true_of_four, chance", [(1, 0.25), (4, 1.0)])
def test_logistic_model_recovers_base_rate_even_with_single_class(
    spark, true_of_four, chance
):
    prediction = fit_logistic(
        spark.range(4000), [Term(F.lit(1.0), 0.0, 1.0)], F.col("id") % 4 < true_of_four
    )
    assert spark.range(1).select(prediction).first()[0] == pytest.approx(
        chance, abs=0.002
    )


@pytest.mark.parametrize(
    "job", [samples.predict_next_direction, samples.forecast_volatility]
)
def test_predictions_have_no_lookahead_bias(spark, sample_dir, tmp_path, job):
    cutoff = TRAINING_END + 20 * MINUTE
    early_candles = sql_rows(
        f"WITH {CANDLE_CTES} SELECT * FROM log WHERE window_start < TIMESTAMP '{cutoff}'",
        sample_dir,
    )
    early_predictions = {
        row[:2]: row
        for row in rows(
            job(spark, append_input_files(tmp_path, candle_log=early_candles))
        )
    }
    assert early_predictions
    assert_rows(
        [row for row in rows(job(spark, sample_dir)) if row[:2] in early_predictions],
        early_predictions.values(),
        tolerance=1e-6,
    )


def test_regime_cluster_inertia_does_not_exceed_quadrant_baseline(spark, inputs):
    expected = [
        (*key, math.log(math.sqrt(np.mean(values**2))), float(np.sign(values).mean()))
        for key, values in bucketed_returns(inputs, 15 * MINUTE).items()
        if len(values) >= 5 and values.any()
    ]
    actual = rows(learning.cluster_market_regimes(spark, inputs))
    assert_rows([row[:4] for row in actual], expected)
    regimes_pdf = pd.DataFrame(
        actual, columns=["symbol", "start", "volatility", "trend", "regime"]
    )
    features = regimes_pdf[["volatility", "trend"]].astype(float)
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert regimes_pdf.regime.between(0, 3).all()
    assert compute_inertia(regimes_pdf.regime) <= compute_inertia((scaled > 0) @ [2, 1])


def assert_leading_factor(spark, inputs: str) -> None:
    returns_by_symbol = {
        symbol: pd.Series(dict(history))
        for symbol, history in histories.returns(inputs).items()
    }
    vectors = {
        symbol: returns / np.linalg.norm(returns)
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 20 and returns.any()
    }
    actual = sorted(rows(learning.market_factor_loadings(spark, inputs)))
    assert [row[:2] for row in actual] == [
        (symbol, len(vector)) for symbol, vector in vectors.items()
    ]
    if actual:
        matrix = pd.DataFrame(vectors).fillna(0).to_numpy()
        loadings = np.array([row[2] for row in actual])
        (explained_variance_ratio,) = {row[3] for row in actual}
        assert loadings @ loadings == pytest.approx(1, abs=1e-6) and loadings.sum() >= 0
        assert explained_variance_ratio == pytest.approx(
            np.sum((matrix @ loadings) ** 2) / len(actual), rel=1e-6
        )
        assert explained_variance_ratio == pytest.approx(
            np.linalg.norm(matrix, 2) ** 2 / len(actual), rel=1e-3
        )


def test_market_factor_is_the_leading_singular_vector(spark, inputs):
    assert_leading_factor(spark, inputs)


@pytest.mark.parametrize("symbols", [1, 40])
def test_market_factor_of_uncorrelated_symbols(spark, tmp_path, symbols):
    noise = np.random.default_rng(1).normal(0, 0.01, (symbols, 100))
    candles = [
        row
        for i, returns in enumerate(noise)
        for row in candles_with_returns(f"S{i}", returns)
    ]
    assert_leading_factor(spark, append_input_files(tmp_path, candle_log=candles))


def test_every_tick_gets_an_anomaly_score(spark, inputs):
    actual = rows(
        learning.score_tick_anomalies(spark, inputs),
        "symbol",
        "event_timestamp",
        "price",
        "anomaly_score",
    )
    ticks = sql_rows(
        f"WITH {TICK_CTES} SELECT symbol, event_timestamp, price FROM ticks", inputs
    )
    assert_rows([row[:3] for row in actual], ticks)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_anomalies_are_scored_against_per_symbol_baseline(spark, tmp_path):
    rng, ticks = random.Random(1), []
    for symbol, volatility in (("calm", 0.0005), ("wild", 0.05)):
        prices = [
            math.exp(log_price)
            for log_price in accumulate(rng.gauss(0, volatility) for _ in range(600))
        ]
        prices[100] *= 1.05
        prices[200] = NAN
        ticks += [
            make_tick(symbol, price, timestamp_at(5 * step))
            for step, price in enumerate(prices)
            if not 300 < step < 400
        ]
    scored_df = learning.score_tick_anomalies(
        spark, append_input_files(tmp_path, stored_ticks=ticks)
    )
    shared_anomalies = [
        (timestamp_at(1000), "unusable_price"),
        (timestamp_at(2000), "timing"),
    ]
    expected = [
        ("calm", timestamp_at(500), "price_step"),
        *[
            (symbol, *anomaly)
            for symbol in ("calm", "wild")
            for anomaly in shared_anomalies
        ],
    ]
    assert_rows(
        rows(
            scored_df.where("anomaly_score >= 0.5"),
            "symbol",
            "event_timestamp",
            "anomaly_kind",
        ),
        expected,
    )


def test_regimes_cover_every_close_exactly_once(spark, inputs):
    closes = histories.get_closes_by_symbol(inputs)
    covered_closes = defaultdict(list)
    regimes_df = learning.detect_regime_changes(spark, inputs)
    for symbol, _, first_minute, last_minute, count in sorted(
        rows(regimes_df, *regimes_df.columns[:5])
    ):
        regime_closes = [
            close for close in closes[symbol] if first_minute <= close[0] <= last_minute
        ]
        assert len(regime_closes) == count
        covered_closes[symbol] += regime_closes
    assert covered_closes == closes


def test_detects_injected_regime_changes_and_ignores_single_outlier(spark, tmp_path):
    noise = np.random.default_rng(1).normal(0, 0.001, (3, 300))
    noise[0, 150:] *= 8
    noise[1, 150:] += 0.003
    noise[2, 150:152] += (0.5, -0.5)
    scenarios = zip(("wilder", "rising", "spiked"), noise)
    candles = [
        row
        for symbol, returns in scenarios
        for row in candles_with_returns(symbol, returns)
    ]
    regimes_df = learning.detect_regime_changes(
        spark, append_input_files(tmp_path, candle_log=candles)
    )
    changes = rows(
        regimes_df.where("regime_no > 1"), "symbol", "change_kind", "first_minute"
    )
    assert sorted(change[:2] for change in changes) == [
        ("rising", "drift"),
        ("wilder", "volatility"),
    ]
    assert all(
        abs(change[2] - timestamp_at(minutes=150)) <= 5 * MINUTE for change in changes
    )
