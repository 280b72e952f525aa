"""Tests that the audits detect injected faults. All payloads, including the malformed ones, are synthetic."""

import json
import unicodedata
from collections import defaultdict

import pytest

from tests.building import (
    append_input_files,
    timestamp_at,
    epoch_ms,
    make_message,
    make_payload,
    make_tick,
)
from tests.comparing import assert_rows, rows, sql_rows
from tickloom.functions.times import MINUTE
from tickloom.plans import feed_health, feed_health_sql, tick_tables


def topic(input_dir, *ticks: tuple[str, float, float, int]) -> str:
    """Write one message per (symbol, event second, arrival second, partition) tuple and return the input path."""
    messages = [
        make_message(
            offset,
            make_payload(symbol, 1, timestamp_at(event_second)),
            timestamp_at(arrival_second),
            partition,
        )
        for offset, (symbol, event_second, arrival_second, partition) in enumerate(
            ticks
        )
    ]
    return append_input_files(input_dir, tick_messages=messages)


def assert_stalls(spark, inputs: str, expected: list[tuple]) -> None:
    assert_rows(feed_health.partition_stall_audit(spark, inputs), expected)
    assert_rows(sql_rows(feed_health_sql.PARTITION_STALLS, inputs), expected)


def test_fast_clock_makes_ticks_of_other_symbols_late(spark, tmp_path):
    inputs = topic(
        tmp_path,
        ("FAST", 240, 0, 0),
        ("A", 10, 10, 0),
        ("A", 70, 70, 1),
        ("A", 130, 130, 1),
    )
    assert_rows(
        feed_health.late_tick_audit(spark, inputs),
        [(1, 2, "A", timestamp_at(70), timestamp_at(120), timestamp_at(120))],
    )
    assert_rows(feed_health.fast_clock_audit(spark, inputs), [("FAST", 1, 240_000, 1)])
    losses = feed_health.lateness_limit_losses(
        spark, inputs, limits=[MINUTE, 2 * MINUTE, 3 * MINUTE]
    )
    assert_rows(losses, [(60.0, 4, 2, 0.5), (120.0, 4, 1, 0.25), (180.0, 4, 0, 0.0)])


def test_reports_full_clock_skew_when_it_pushes_watermark_ahead(spark, tmp_path):
    inputs = topic(
        tmp_path,
        ("SLIGHTLY", 61, 59, 0),
        ("A", 70, 70, 0),
        ("FAST", 410, 110, 0),
        ("A", 130, 130, 0),
    )
    assert_rows(feed_health.fast_clock_audit(spark, inputs), [("FAST", 1, 300_000, 1)])


def test_reports_every_lateness_limit_for_empty_input(spark, empty_dir):
    losses = feed_health.lateness_limit_losses(
        spark, empty_dir, limits=[MINUTE, 2 * MINUTE]
    )
    assert_rows(losses, [(60.0, 0, 0, 0.0), (120.0, 0, 0, 0.0)])


def test_distinguishes_stalled_from_idle_partitions(spark, tmp_path):
    idle = [("A", 0, 0, 0), ("A", 300, 300, 0)]
    stalled = [
        ("B", 0, 0, 1),
        ("B", 100, 300, 1),
        ("B", 200, 301, 1),
        ("B", 300, 302, 1),
    ]
    single_late_tick = [("C", 0, 0, 2), ("C", 100, 300, 2)]
    events_before_gap = [("D", 50, 50, 3), ("D", 10, 300, 3), ("D", 20, 300, 3)]
    idle_after_burst = [("E", second, second, 4) for second in range(30)] + 2 * [
        ("E", 3500, 3600, 4)
    ]
    inputs = topic(
        tmp_path,
        *idle,
        *stalled,
        *single_late_tick,
        *events_before_gap,
        *idle_after_burst,
    )
    assert_rows(
        feed_health.partition_stall_audit(spark, inputs),
        [(1, timestamp_at(0), timestamp_at(300), 300.0, 4.0, 2)],
    )


@pytest.mark.parametrize(
    "resumed, spacing",
    [(359.8, 0.01), (360, 2.5)],
    ids=["at_second_59.8", "over_ten_minutes"],
)
def test_counts_backlog_regardless_of_arrival_time(spark, tmp_path, resumed, spacing):
    on_time = [("A", second, second, 0) for second in range(60)]
    backlog = [("A", 60 + index, resumed + index * spacing, 0) for index in range(240)]
    inputs = topic(tmp_path, *on_time, *backlog)
    assert_stalls(
        spark,
        inputs,
        [
            (
                0,
                timestamp_at(59),
                timestamp_at(resumed),
                resumed - 59.0,
                resumed - 119.0,
                240,
            )
        ],
    )


def test_assigns_delayed_tick_to_gap_containing_its_event_time(spark, tmp_path):
    on_time = [("A", second, second, 0) for second in (0, 300, 600)]
    in_first_gap = [("A", 100, 601, 0), ("A", 100, 660, 0), ("A", 200, 200_000, 0)]
    in_second_gap = [("A", 400, 602, 0), ("A", 500, 603, 0)]
    outside_gaps = [
        ("A", event_second, 700, 0) for event_second in (-10, 0, 300, 600, 610)
    ]
    in_other_partition = 2 * [("B", 100, 300, 1)]
    inputs = topic(
        tmp_path,
        *on_time,
        *in_first_gap,
        *in_second_gap,
        *outside_gaps,
        *in_other_partition,
    )
    assert_stalls(
        spark,
        inputs,
        [
            (0, timestamp_at(0), timestamp_at(300), 300.0, 4.0, 3),
            (0, timestamp_at(300), timestamp_at(600), 300.0, 4.0, 2),
        ],
    )


def test_multi_hour_stall_counts_ticks_across_midnight(spark, tmp_path):
    backlog = [("A", 60 * minute, 7320 + minute, 0) for minute in range(-119, 120)]
    inputs = topic(tmp_path, ("A", -7200, -7200, 0), ("A", 7200, 7200, 0), *backlog)
    assert_stalls(
        spark,
        inputs,
        [(0, timestamp_at(-7200), timestamp_at(7200), 14_400.0, 239.0, 239)],
    )


def test_recovers_only_event_times_consistent_with_broker_timestamp(spark, tmp_path):
    event_ms = epoch_ms(timestamp_at(0.123))
    cases = [
        ("microseconds", {"eventTime": event_ms * 1000 + 999}),
        ("nanoseconds", {"eventTime": event_ms * 1_000_000}),
        ("milliseconds", {"eventTime": event_ms + 0.75}),
        ("milliseconds", {"event_time": event_ms}),
        ("iso_date", {"eventTime": "2024-02-29T01:00:00.123+01:00"}),
        (None, {"eventTime": "2024-02-29T00:00:00.123"}),
        (None, {"eventTime": epoch_ms(timestamp_at(days=3)) * 1000}),
        (None, {"eventTime": -(2**63)}),
        (None, {"eventTime": event_ms}),
        (None, {}),
    ]
    messages = [
        make_message(offset, json.dumps({"symbol": "A", "price": 1, **time_fields}))
        for offset, (_, time_fields) in enumerate(cases)
    ]
    recovered = tick_tables.recover_rejected_ticks(
        spark, append_input_files(tmp_path, tick_messages=messages)
    )
    expected = [
        (offset, time_format, timestamp_at(0.123))
        for offset, (time_format, _) in enumerate(cases)
        if time_format
    ]
    assert_rows(rows(recovered, "msg_offset", "time_form", "event_timestamp"), expected)


def test_reports_symbol_spelling_variants(spark, inputs):
    spelling_groups = defaultdict(list)
    for symbol, count in sql_rows(
        "SELECT symbol, count(*) FROM stored_ticks GROUP BY 1 ORDER BY 2 DESC, 1",
        inputs,
    ):
        spelling_groups[
            unicodedata.normalize("NFKC", symbol).strip(" ").casefold()
        ].append((symbol, count))
    expected = [
        (*variant, *canonical)
        for canonical, *variants in spelling_groups.values()
        for variant in variants
    ]
    assert_rows(feed_health.symbol_spelling_audit(spark, inputs), expected)


def test_spelling_variants_differ_only_in_case_surrounding_spaces_or_unicode_form(
    spark, tmp_path
):
    canonical = "\N{LATIN CAPITAL LETTER E WITH ACUTE}1"
    variants = [
        canonical.lower(),
        f" {canonical}  ",
        "E\N{COMBINING ACUTE ACCENT}1",
        f"{canonical[0]}\N{FULLWIDTH DIGIT ONE}",
    ]
    distinct_symbols = [
        f"{canonical[0]}\N{ARABIC-INDIC DIGIT ONE}",
        f"{canonical}\x01",
        f"{canonical}\N{ZERO WIDTH SPACE}",
        "E1",
        "\xc9 1",
    ]
    inputs = append_input_files(
        tmp_path,
        stored_ticks=[
            make_tick(symbol, 1, timestamp_at(0))
            for symbol in [canonical, canonical, *variants, *distinct_symbols]
        ],
    )
    assert_rows(
        feed_health.symbol_spelling_audit(spark, inputs),
        [(variant, 1, canonical, 2) for variant in variants],
    )


def test_schema_drift_reports_payload_fields_by_name_and_type(spark, tmp_path):
    drifted_payload = r'{ "a\"\x41" : "1", "": null, "n": 1e999, "n": -2, "o": {"inner": "x"}, "l": ["]"], "t": true, "q": "{" }'
    values = [
        drifted_payload.replace("x41", "u0041"),
        "{}",
        "[{}]",
        '{"cut": 1',
        None,
        make_payload("A", 1, timestamp_at(0)),
    ]
    messages = [
        make_message(offset, value, timestamp_at(offset))
        for offset, value in enumerate(values)
    ]
    inputs = append_input_files(
        tmp_path,
        tick_messages=[
            *messages,
            make_message(9, '{"n": 0, "t": "true"}', timestamp_at(days=1)),
        ],
    )
    drifted_fields = {
        'a"A': "string",
        "": "null",
        "n": "number",
        "o": "object",
        "l": "array",
        "t": "boolean",
        "q": "string",
    }
    tick_fields = {"symbol": "string", "price": "number", "eventTime": "number"}
    today = timestamp_at(0).date()
    tomorrow = timestamp_at(days=1).date()
    expected = [
        (today, *field, 1, 1 / 3, timestamp_at(0)) for field in drifted_fields.items()
    ]
    expected += [
        (today, *field, 1, 1 / 3, timestamp_at(5)) for field in tick_fields.items()
    ]
    expected += [
        (tomorrow, "n", "number", 1, 1.0, timestamp_at(0)),
        (tomorrow, "t", "string", 1, 1.0, timestamp_at(days=1)),
    ]
    assert_rows(feed_health.payload_schema_drift(spark, inputs), expected)
