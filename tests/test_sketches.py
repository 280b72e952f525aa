"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from tests import histories
from tests.building import append_input_files, make_message
from tests.comparing import rows, sql_rows
from tickloom.plans import feed_health, market
from tickloom.plans.common_sql import TICK_CTES, TOPIC_CTES, epoch_ms


def assert_quantiles(
    estimates: list,
    quantiles: tuple[float, ...],
    sorted_rows: list[tuple],
    error: float,
) -> None:
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_rows, (estimate,)) + 1
        max_rank = bisect_right(sorted_rows, (estimate,))
        tolerance = error * len(sorted_rows) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_rows)
            <= max_rank + tolerance
        )


def test_approx_price_quantiles(spark, inputs):
    query = f"WITH {TICK_CTES} SELECT symbol, CAST(event_timestamp AS DATE), price FROM usable_ticks"
    daily_prices = histories.query_grouped_rows(query, inputs, keys=2)
    actual = rows(market.approx_price_quantiles(spark, inputs))
    assert sorted(row[:3] for row in actual) == [
        (*key, len(prices)) for key, prices in daily_prices.items()
    ]
    for symbol, day, _, *estimates in actual:
        assert_quantiles(
            estimates, (0.05, 0.5, 0.95), daily_prices[symbol, day], error=0.01
        )


def test_approx_ingest_lag(spark, inputs):
    select_sql = f"WITH {TOPIC_CTES} SELECT date_trunc('hour', broker_time), {epoch_ms('broker_time')} - event_time"
    hourly_lags = histories.query_grouped_rows(f"{select_sql} FROM topic_ticks", inputs)
    actual = rows(feed_health.approx_ingest_lag(spark, inputs))
    assert sorted(row[:2] for row in actual) == [
        (hour, len(lags)) for hour, lags in hourly_lags.items()
    ]
    for hour, _, *estimates, max_lag in actual:
        assert (max_lag,) == hourly_lags[hour][-1]
        assert_quantiles(estimates, (0.5, 0.95, 0.99), hourly_lags[hour], error=0.002)


def test_approx_distinct_ticks(spark, inputs):
    queries = [
        f"""SELECT '{grain}', date_trunc('{grain}', event_timestamp)::TIMESTAMP, count(*), count(DISTINCT symbol),
                   count(DISTINCT (symbol, event_timestamp)) FROM ticks GROUP BY 2"""
        for grain in ("hour", "day")
    ]
    exact = sorted(sql_rows(f"WITH {TICK_CTES} {' UNION ALL '.join(queries)}", inputs))
    for actual, expected in zip(
        sorted(rows(feed_health.approx_distinct_ticks(spark, inputs))),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 3)
            for estimate, count in zip(actual[3:], expected[3:])
        )


def assert_busiest_keys(spark, inputs: str) -> None:
    query = """
        SELECT msg_partition, hex(msg_key), count(*), CAST(sum(count(*)) OVER (PARTITION BY msg_partition) AS BIGINT)
        FROM tick_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key"""
    exact = {row[:2]: row[2:] for row in sql_rows(query, inputs)}
    actual = rows(feed_health.approx_busiest_keys(spark, inputs))
    assert all(
        symbol == bytes.fromhex(key_hex).decode(errors="replace")
        for _, key_hex, symbol, *_ in actual
    )
    estimates = {row[:2]: row[3:] for row in actual}
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.05 * total
    }
    for key, (estimate, total) in estimates.items():
        count = exact[key][0]
        assert (
            total == exact[key][1]
            and count >= 0.04 * total
            and abs(estimate - count) <= 0.01 * total
        )


def test_approx_busiest_keys(spark, inputs):
    assert_busiest_keys(spark, inputs)


def test_approx_busiest_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    keys = (
        1000 * [b"just enough", b""]
        + 790 * [b"too few"]
        + [str(i).encode() for i in range(17_210)]
    )
    messages = [make_message(offset, None, key=key) for offset, key in enumerate(keys)]
    assert_busiest_keys(spark, append_input_files(tmp_path, tick_messages=messages))


def test_keys_decoding_to_same_symbol_are_counted_separately(spark, tmp_path):
    # Both keys are deliberately invalid UTF-8.
    messages = [
        make_message(offset, None, key=key)
        for offset, key in enumerate([b"\xfe", b"\xff", b"\xff"])
    ]
    assert_busiest_keys(spark, append_input_files(tmp_path, tick_messages=messages))
