"""Tests for the CLI, run against the shared test SparkSession."""

import shlex
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from tests.building import (
    append_input_files,
    timestamp_at,
    make_quote_body,
    make_response,
    make_tick,
)
from tests.comparing import assert_rows, rows
from tickloom import cli
from tickloom.cli import values
from tickloom.plans.catalog import JOBS
from tickloom.sources.topics import FolderTopic


@pytest.fixture
def tickloom(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda command: cli.main(shlex.split(command))


def make_quote_responses(*quotes: tuple[int, str, float]) -> list[tuple]:
    return [
        make_response(
            response_id, make_quote_body("A", price), received=timestamp_at(second)
        )
        for response_id, price, second in quotes
    ]


def test_end_to_end_from_quotes_to_reports(spark, tickloom, tmp_path, capsys, caplog):
    root = tmp_path
    topic_args = f"--topic-dir {root}/topic"
    table_args = f"--clean {root}/clean --candles {root}/candles"
    output_args = f"{topic_args} {table_args} --raw {root}/raw --rejects {root}/rejects"
    producer_args = f"--responses {root}/quote_responses.parquet --rejects {root}/failed --checkpoint {root}/sent"
    for batch in (
        make_quote_responses((1, "10", 1), (2, "n/a", 2), (3, "30", 600)),
        make_quote_responses((4, "20", 3)),
    ):
        append_input_files(root, quote_responses=batch)
        tickloom(f"publish {topic_args} {producer_args} --once")
        tickloom(
            f"ingest {output_args} --ticks {root}/ticks --checkpoints {root}/progress --lateness 5m --once"
        )

    with pytest.raises(RuntimeError, match="candle_ticks = clean_rows"):
        tickloom(f"verify {output_args}")
    assert (
        "progress/candles: batch 1 dropped late ticks for 1 closed windows"
        in caplog.text
    )
    tickloom(f"repair {table_args} --start 2024-02-29 --end 2024-03-01")
    tickloom(f"verify {output_args}")

    capsys.readouterr()
    tickloom(f"compact ticks {root}/ticks")
    assert len(capsys.readouterr().out.splitlines()) == 2

    def run_and_read(name: str, command: str, *columns: str) -> list[tuple]:
        tickloom(f"{command} --save {root}/{name}")
        return rows(spark.read.parquet(f"{root}/{name}"), *columns)

    latest_cmd = f"run newest_candle_rows --input candle_log={root}/candles --count 5"
    assert_rows(
        run_and_read("newest", latest_cmd, "close_price", "trade_count"),
        [(30.0, 1), (20.0, 2)],
    )
    series_cmd = f"run price_series --input stored_ticks={root}/clean --symbol none --end 2024-02-29T00:05"
    assert_rows(
        run_and_read("series", series_cmd, "point_no", "price"), [(1, 10.0), (2, 20.0)]
    )
    total_cmd = f"sql 'SELECT sum(price) AS total FROM stored_ticks' --input stored_ticks={root}/ticks"
    assert_rows(run_and_read("total", total_cmd), [(60.0,)])

    archive_args = f"--cold-ticks {root}/cold --cold-candles {root}/cold_candles"
    tickloom(f"expire --ticks {root}/ticks --first-kept 2024-03-01 {archive_args}")
    assert_rows(run_and_read("kept", total_cmd), [(None,)])
    assert_rows(
        run_and_read("expired", total_cmd.replace("/ticks", "/cold")), [(60.0,)]
    )

    append_input_files(root, stored_ticks=[make_tick("A", 1, timestamp_at(0))])
    tickloom(
        f"take_over {topic_args} --ticks {root}/stored_ticks.parquet --checkpoints {root}/new --start earliest --once"
    )
    assert spark.read.parquet(f"{root}/stored_ticks.parquet").count() == 4


def test_job_publishes_to_specified_topic(spark, tickloom, tmp_path):
    inputs = append_input_files(
        tmp_path, stored_ticks=[make_tick("A", 1, timestamp_at(0))]
    )
    tickloom(
        f"run republish_ticks --inputs {inputs} --topic-dir {tmp_path}/topic --topic refilled"
    )
    assert_rows(
        rows(FolderTopic(f"{tmp_path}/topic").read(spark), "topic", "msg_key"),
        [("refilled", b"A")],
    )


def test_sql_allows_input_dir_with_missing_tables(tickloom, tmp_path, capsys):
    inputs = append_input_files(tmp_path, raw_payloads=[("made up",)])
    tickloom(f"sql 'SELECT upper(payload) FROM raw_payloads' --inputs {inputs}")
    assert "MADE UP" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("ingest --topic-dir topic --checkpoints progress", "at least one"),
        (
            "ingest --topic-dir topic --checkpoints progress --lateness soon",
            "whole number",
        ),
        ("run ticker_24h", "either the folder"),
        ("run ticker_24h --input ticks=somewhere", "no input called ticks"),
        ("run ticker_24h --input-table stored_ticks=ticks", "needs --database"),
        ("run ticker_24h --input candle_log=somewhere", "reads stored_ticks"),
        ("run beta_to_lead_symbol --inputs somewhere", "required: --lead-symbol"),
        ("compact ticks nowhere", "no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(tickloom, capsys, line, complaint):
    with pytest.raises(SystemExit):
        tickloom(line)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("job", ["clean_ticks", "enforce_tick_table_contract"])
def test_rejects_rerun_into_same_output_dir(tickloom, tmp_path, capsys, job):
    command = f"run {job} --inputs {append_input_files(tmp_path, raw_payloads=[(None,)])} --output-dir {tmp_path}/out"
    tickloom(command)
    with pytest.raises(SystemExit):
        tickloom(command)
    assert "choose a new folder" in capsys.readouterr().err


def test_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    args = parse("run lateness_limit_losses --cadence 500ms --limits 0s,2h".split())
    assert (args.cadence, args.limits) == (
        timedelta(seconds=0.5),
        [timedelta(0), timedelta(hours=2)],
    )
    start_positions = {
        "latest": "latest",
        "0=15,1=20": {0: 15, 1: 20},
        "2024-02-29T12:00": datetime(2024, 2, 29, 12),
    }
    assert {text: values.start(text) for text in start_positions} == start_positions


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args(["run", name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
