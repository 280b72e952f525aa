"""Tests for parsing valid and malformed payloads and quote bodies. All test data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import (
    INF,
    NAN,
    make_dataframe,
    make_message,
    make_quote_body,
    make_response,
)
from tests.comparing import assert_rows, rows
from tickloom import schemas
from tickloom.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS
from tickloom.operators.quotes import get_accepted_quotes, parse_responses
from tickloom.operators.ticks import (
    encode_messages,
    parse_payloads,
    extract_payload_ticks,
    raw_records,
)
from tickloom.session import scoped_settings


def make_raw_payload(
    symbol: str = '"A"', price: str = "1.5", time: str = "1000"
) -> str:
    return f'{{"symbol":{symbol},"price":{price},"eventTime":{time}}}'


VALID_PAYLOADS = {
    make_raw_payload(): ("A", 1.5, 1000),
    f" {make_raw_payload()}\n": ("A", 1.5, 1000),
    '{\n "eventTime": 7, "more": {"symbol": "B"}, "price": 2, "symbol": "A"}': (
        "A",
        2.0,
        7,
    ),
    make_raw_payload(symbol='""'): ("", 1.5, 1000),
    make_raw_payload(symbol='" a "'): (" a ", 1.5, 1000),
    make_raw_payload(symbol=r'"\u00e9\"\\:,"'): ('\xe9"\\:,', 1.5, 1000),
    make_raw_payload(symbol='"it\'s"'): ("it's", 1.5, 1000),
    make_raw_payload(symbol="7"): ("7", 1.5, 1000),
    make_raw_payload(symbol="true"): ("true", 1.5, 1000),
    make_raw_payload(price='" 2.50 "'): ("A", 2.5, 1000),
    make_raw_payload(price="-1.2E-7"): ("A", -1.2e-7, 1000),
    make_raw_payload(price="0"): ("A", 0.0, 1000),
    make_raw_payload(price="1e999"): ("A", INF, 1000),
    make_raw_payload(price=" -1e999"): ("A", -INF, 1000),
    make_raw_payload(price='"NaN"'): ("A", NAN, 1000),
    make_raw_payload(price='"-Infinity"'): ("A", -INF, 1000),
    make_raw_payload(time='"1704067200123"'): ("A", 1.5, 1704067200123),
    make_raw_payload(time='"1704067200123.9"'): ("A", 1.5, 1704067200123),
    make_raw_payload(time="12.9"): ("A", 1.5, 12),
    make_raw_payload(time="-12.9"): ("A", 1.5, -12),
    make_raw_payload(time="0.0001"): ("A", 1.5, 0),
    make_raw_payload(time='".5"'): ("A", 1.5, 0),
    make_raw_payload(time="0"): ("A", 1.5, 0),
    make_raw_payload(time=str(MIN_EPOCH_MS)): ("A", 1.5, MIN_EPOCH_MS),
    make_raw_payload(time=str(MAX_EPOCH_MS)): ("A", 1.5, MAX_EPOCH_MS),
}
INVALID_PAYLOADS_BY_REASON = {
    "null_payload": [None],
    "malformed_json": [
        "",
        " ",
        "null",
        "plain text",
        make_raw_payload()[:-1],
        f"[{make_raw_payload()}]",
        f"{make_raw_payload()} and more",
        f"{make_raw_payload()},{make_raw_payload()}",
        f"{make_raw_payload()},1]",
        make_raw_payload().replace('"', "'"),
        make_raw_payload(symbol='"A\tB"'),
        make_raw_payload(price="01"),
        make_raw_payload(price="NaN"),
    ],
    "bad_symbol": [
        "{}",
        make_raw_payload(symbol="null"),
        make_raw_payload().replace("symbol", "Symbol"),
        f'{{"tick":{make_raw_payload()}}}',
    ],
    "bad_price": [
        make_raw_payload(price=price)
        for price in ("null", "true", "[1]", '""', '"n/a"', '"1d"', '"0x1p3"', '"1,5"')
    ],
    "bad_time": [
        make_raw_payload(time=str(time))
        for time in (
            "null",
            '"2024-01-01"',
            1704067200123.9,
            MAX_EPOCH_MS + 1,
            MIN_EPOCH_MS - 1,
            10**18,
            10**30,
        )
    ]
    + [make_raw_payload(time='"1.0E-5"'), make_raw_payload(time='"."')],
}

PRICES = {
    "35128.71000000": "35128.71",
    "0.000000005": "0.00000001",
    "-0.000000005": "-0.00000001",
    "0.000000004": "0",
    "+1.5E3": "1500",
    ".5": "0.5",
    "1E-999999999": "0",
    "9" * 30: "9" * 30,
}
FAILED_RESPONSES = {
    "http_error": [
        (status, make_quote_body("A", "1")) for status in (None, 199, 300, 429)
    ]
    + [(500, "<html>")],
    "malformed_json": [
        (200, body)
        for body in (None, "", '{"symbol":"A"', make_quote_body("A", "1") + "x")
    ],
    "bad_symbol": [
        (200, body)
        for body in ("[]", "null", "7", '{"symbol":7,"price":"1"}', '{"Symbol":"A"}')
    ],
    "bad_price": [
        (299, '{"symbol":"A","price":1}'),
        *[
            (200, make_quote_body("A", price))
            for price in ("", " 1", "NaN", "Infinity", "1e30", "1E999999999", "1d")
        ],
    ],
}

ticks_strategy = st.lists(
    st.tuples(st.text(), st.floats(), st.integers(MIN_EPOCH_MS, MAX_EPOCH_MS)),
    min_size=20,
)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_valid_edge_case_payloads(either_mode):
    parsed_df = parse_payloads(
        make_dataframe(either_mode, schemas.PAYLOADS, zip(VALID_PAYLOADS))
    )
    actual = rows(
        parsed_df, "payload", "symbol", "price", "event_time", "reject_reason"
    )
    assert_rows(
        actual,
        [(payload, *tick, None) for payload, tick in VALID_PAYLOADS.items()],
        tolerance=0,
    )


def test_rejected_payloads_report_first_validation_error(either_mode):
    expected = [
        (payload, reason)
        for reason, payloads in INVALID_PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    parsed_df = parse_payloads(
        make_dataframe(
            either_mode, schemas.PAYLOADS, [(payload,) for payload, _ in expected]
        )
    )
    assert_rows(rows(parsed_df, "payload", "reject_reason"), expected)


@fast_settings
@given(ticks_strategy)
def test_parsing_ignores_json_formatting(spark, ticks):
    ticks = [
        (name, price, time)
        for symbol, price, time in ticks
        if abs(price) < INF
        for name in (symbol, "PLAIN")
    ]
    records = [dict(zip(("symbol", "price", "eventTime"), tick)) for tick in ticks]
    payloads = [
        json.dumps(tick, **options)
        for options in ({"separators": (",", ":")}, {"indent": 1})
        for tick in records
    ]
    parsed_df = extract_payload_ticks(
        make_dataframe(spark, schemas.PAYLOADS, zip(payloads))
    )
    assert_rows(
        rows(parsed_df, "symbol", "price", "event_time"),
        2 * ticks,
        tolerance=0,
        margin=0,
    )


@fast_settings
@given(ticks_strategy)
def test_encoded_ticks_round_trip_exactly(spark, ticks):
    schema = schemas.required_fields(
        symbol=schemas.STRING, price=schemas.DOUBLE, event_time=schemas.LONG
    )
    payloads_df = encode_messages(make_dataframe(spark, schema, ticks)).select(
        F.col("msg_value").alias("payload")
    )
    assert_rows(
        rows(extract_payload_ticks(payloads_df), *schema.names),
        ticks,
        tolerance=0,
        margin=0,
    )


def test_raw_records_replace_only_invalid_utf8_bytes(spark):
    messages = [
        make_message(offset, value)
        for offset, value in enumerate([None, b"", b" {\n", b"a\xffb"])
    ]
    actual = rows(
        raw_records(make_dataframe(spark, schemas.MESSAGES, messages)),
        "msg_offset",
        "payload",
    )
    assert_rows(actual, enumerate([None, "", " {\n", "a\N{REPLACEMENT CHARACTER}b"]))


def test_quote_prices_parse_as_fixed_precision_decimals(either_mode):
    responses = [
        make_response(response_id, make_quote_body("A", price))
        for response_id, price in enumerate(PRICES)
    ]
    quotes_df = get_accepted_quotes(
        make_dataframe(either_mode, schemas.QUOTE_RESPONSES, responses)
    )
    assert sorted(rows(quotes_df, "response_id", "price")) == list(
        enumerate(map(Decimal, PRICES.values()))
    )


def test_failed_responses_report_first_validation_error(either_mode):
    expected = [
        (*response, reason)
        for reason, failures in FAILED_RESPONSES.items()
        for response in failures
    ]
    responses = [
        make_response(response_id, body, status)
        for response_id, (status, body, _) in enumerate(expected)
    ]
    parsed_df = parse_responses(
        make_dataframe(either_mode, schemas.QUOTE_RESPONSES, responses)
    )
    assert_rows(rows(parsed_df, "http_status", "body", "reject_reason"), expected)


def test_quotes_use_body_symbol_and_received_time_in_millis(spark):
    responses = [
        make_response(
            1,
            r'{"price": "1", "more": [], "symbol": " \u00e9"}',
            received=datetime(1970, 1, 1, 0, 0, 0, 1999),
        ),
        make_response(
            2,
            make_quote_body("", "1"),
            received=datetime(1969, 12, 31, 23, 59, 59, 999_999),
        ),
    ]
    quotes_df = get_accepted_quotes(
        make_dataframe(spark, schemas.QUOTE_RESPONSES, responses)
    )
    assert_rows(rows(quotes_df, "symbol", "event_time"), [(" \xe9", 1), ("", -1)])
