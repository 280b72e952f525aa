"""A small market dataset of edge cases. All data, including the malformed payloads, is synthetic.

Feeds span the time boundaries at which jobs split their input: midnight, noon, and the top of the hour. The data
is skewed: the benchmark symbol accounts for about a third of the rows, many of them duplicates of a single row.
"""

import math
import random
from datetime import datetime, timedelta

from tests.building import (
    INF,
    NAN,
    timestamp_at,
    make_candle,
    epoch_ms,
    make_message,
    make_payload,
    make_quote_body,
    make_tick,
)
from tickloom.plans.samples import BENCHMARK_SYMBOL

# The two accented letters differ only in Unicode normalization form. The last two symbols sort differently in UTF-16.
SYMBOLS = [
    BENCHMARK_SYMBOL,
    "A",
    "A ",
    "a",
    "",
    'Q"\\',
    "L" * 400,
    "\xe9",
    "e\u0301",
    "\uff21",
    "\U0001f600",
]
SESSIONS = [
    timestamp_at(hours=-12, minutes=-3),
    timestamp_at(minutes=-8),
    timestamp_at(hours=12, minutes=-4),
    timestamp_at(days=1, minutes=-5),
]
EDGE_CASE_PRICES = [0.0, -1.5, NAN, INF, -INF, 1e-12, 1e12]
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1, 0, 10),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(1970, 1, 1),
    datetime(1970, 1, 20, 18, 46),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    '{"symbol":"A","price":1',
    '[{"symbol":"A","price":1,"eventTime":1}]',
    '{"Symbol":"A","price":1,"eventTime":1}',
    '{"symbol":"A","price":"n/a","eventTime":1}',
    '{"symbol":"A","price":1,"eventTime":1709164800000000000}',
    '{"symbol":7,"price":" 1e3 ","eventTime":"1709164800.9","more":{"price":null}}',
]
FAILED_RESPONSES = [
    (None, None),
    (429, make_quote_body("A", "1")),
    (503, "<html>"),
    (200, None),
    (200, '{"symbol":"A"'),
    (200, "[]"),
    (204, '{"symbol":"A","price":1}'),
    (200, make_quote_body("A", " 1")),
]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    observations = _generate_observations(rng)
    return {
        "stored_ticks": _generate_stored_ticks(rng, observations),
        "raw_payloads": [
            (text,)
            for text in [
                make_payload(*observation) for observation in observations[::2]
            ]
            + 2 * MALFORMED_PAYLOADS
        ],
        "tick_messages": _generate_messages(rng, observations),
        "quote_responses": _generate_responses(rng, observations),
        "candle_log": _generate_candle_log(rng),
        "producer_settings": [
            ("fast", "local", interval, "ticks") for interval in (9_000, 4_000, 4_000)
        ],
    }


def _generate_observations(rng: random.Random) -> list[tuple[str, float, datetime]]:
    observations = [
        (symbol, 2.0 + index, timestamp)
        for symbol in SYMBOLS[:2]
        for index, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    for symbol in SYMBOLS:
        price = 10 ** rng.uniform(-3, 4)
        intervals = (
            [0.001, 2, 5, 7.5]
            if symbol == BENCHMARK_SYMBOL
            else [0, 0.0005, 5, 15, 20, 30, 60, 60.001, 180, 300]
        )
        for session_start in SESSIONS:
            timestamp, is_frozen = session_start, False
            while timestamp < session_start + timedelta(minutes=17):
                is_frozen ^= rng.random() < 0.06
                price *= 1 if is_frozen else math.exp(rng.gauss(0, 0.004))
                quoted_price = rng.choices(
                    [price, price * 1.3, rng.choice(EDGE_CASE_PRICES)], [94, 2, 4]
                )[0]
                observations += rng.choices([1, 2], [9, 1])[0] * [
                    (symbol, quoted_price, timestamp)
                ]
                timestamp += timedelta(seconds=rng.choice(intervals))
    return (
        observations
        + 1100 * [(BENCHMARK_SYMBOL, 50.0, timestamp_at(1))]
        + [("ONLY_NAN", NAN, timestamp_at(2)), ("ONCE", 3.0, timestamp_at(3))]
    )


def _generate_stored_ticks(
    rng: random.Random, observations: list[tuple]
) -> list[tuple]:
    epoch_second_ticks = [
        (epoch_ms(timestamp) // 1000, timestamp, "A", 1.0)
        for timestamp in [*EDGE_CASE_TIMESTAMPS, timestamp_at(0.4), timestamp_at(0.5)]
    ]
    return [
        make_tick(*observation) for observation in observations if rng.random() < 0.95
    ] + epoch_second_ticks


def _generate_messages(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    records = [
        (rng.choice(SESSIONS), None, text)
        for text in [*MALFORMED_PAYLOADS, b"\xff\xfe{"]
    ]
    for symbol, price, timestamp in observations:
        delay = rng.choices(
            [0.2, 100, 300, 300.001, 90_000, -240], [900, 50, 10, 10, 27, 3]
        )[0]
        key = rng.choices([symbol.encode(), None, b"A"], [18, 1, 1])[0]
        if rng.random() < 0.97:
            records.append(
                (
                    max(timestamp, SESSIONS[0]) + timedelta(seconds=delay),
                    key,
                    make_payload(symbol, price, timestamp),
                )
            )
    records.append(
        (timestamp_at(days=3), b"A", make_payload("A", 1.0, datetime(9999, 12, 31)))
    )
    offsets = {0: -1, 1: 2**32 - 50, 7: 2**62}
    messages = []
    for arrival_time, key, value in sorted(records, key=lambda record: record[0]):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choices([1, 2, 70_000], [96, 3, 1])[0]
        messages.append(
            make_message(offsets[partition], value, arrival_time, partition, key)
        )
    rng.shuffle(messages)
    return messages


def _generate_responses(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    responses = []
    for index, (symbol, price, timestamp) in enumerate(
        rng.sample(observations, len(observations) // 4), start=-10
    ):
        response = (
            rng.choice(FAILED_RESPONSES)
            if rng.random() < 0.1
            else (200, make_quote_body(symbol, f"{price:.9f}"))
        )
        responses.append(
            (
                index,
                rng.choice(["fast", "fast ", "unlisted"]),
                symbol,
                *response,
                timestamp,
            )
        )
    return responses


def _generate_candle_log(rng: random.Random) -> list[tuple]:
    minutes = [
        timestamp_at(minutes=minute)
        for minute in [*range(-70, 40), *range(100, 115), *range(176, 190), 3000]
    ]
    market_returns = {minute: rng.gauss(0, 0.002) for minute in minutes}
    log = [
        make_candle("A", timestamp, 5) for timestamp in EDGE_CASE_TIMESTAMPS
    ] + 600 * [make_candle(BENCHMARK_SYMBOL, timestamp_at(minutes=5), 7)]
    log += [make_candle("FLAT", minute, 0.1) for minute in minutes]
    log += [
        (
            timestamp_at(minutes=2),
            timestamp_at(minutes=7),
            "WIDE",
            9.0,
            2.0,
            3.0,
            1.0,
            0,
        )
    ]
    for index, symbol in enumerate(SYMBOLS):
        close_price = 10 ** rng.uniform(-6, 4)
        beta = (1, 1, -1, 0)[index % 4]
        for minute in minutes:
            open_price = close_price
            close_price = close_price * math.exp(
                beta * market_returns[minute] + rng.gauss(0, 0.001)
            )
            prices = [
                open_price,
                max(open_price, close_price) * 1.001,
                min(open_price, close_price),
                close_price,
            ]
            if rng.random() < 0.04:
                prices[rng.randrange(4)] = rng.choice(EDGE_CASE_PRICES[:5])
            revisions = [
                make_candle(symbol, minute, *prices, count=6),
                make_candle(symbol, minute, open_price, count=2),
            ]
            revisions += [
                make_candle(symbol, minute, close_price, count=6),
                make_candle(symbol, minute + timedelta(seconds=7), close_price),
            ]
            log += revisions[: rng.choices(range(5), [3, 60, 15, 7, 15])[0]]
    rng.shuffle(log)
    return log
