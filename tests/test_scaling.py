"""Tests for the query plan properties that determine scalability on a large cluster."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import timestamp_at
from tickloom.operators import skew
from tickloom.operators.points import POINT_SERIES
from tickloom.operators.ticks import extract_message_ticks
from tickloom.plans import feed_health, market, producer, reports, samples, tick_tables
from tickloom.schemas import TICK_TABLE
from tickloom.session import scoped_settings
from tickloom.sources import workspace
from tickloom.sources.datasets import STORED_TICKS, TICK_MESSAGES
from tickloom.sources.tables import ParquetTable
from tickloom.streaming.alerts import filter_in_order_ticks


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_parsing_runs_once_per_message_in_single_codegen_stage(spark, sample_dir, plan):
    plan_text = plan(
        extract_message_ticks(TICK_MESSAGES.read(spark, sample_dir))
        .where("price > 1")
        .select("symbol", "price")
    )
    assert plan_text.count("json_tuple") == 1 and set(
        re.findall(r"\*\((\d+)\)", plan_text)
    ) == {"1"}
    assert (
        "ReadSchema: struct<msg_value:binary>" in plan_text
        and "Exchange" not in plan_text
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (producer.decode_quotes, 0),
        (reports.newest_candle_rows, 0),
        (reports.minute_averages, 1),
        (samples.candle_series, 1),
        (producer.api_error_rates, 1),
        (feed_health.approx_ingest_lag, 1),
        (feed_health.serving_table_freshness, 1),
        (market.approx_price_quantiles, 1),
    ],
)
def test_jobs_shuffle_at_most_once_after_partial_aggregation(
    spark, sample_dir, plan, job, shuffles
):
    plan_text = plan(job(spark, sample_dir))
    assert (
        plan_text.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*partial_", plan_text))
        == shuffles
    )
    assert "Python" not in plan_text and "Pandas" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        market.exponential_trend_lines,
        market.relative_strength_index,
        market.average_true_range,
    ],
)
def test_indicator_scans_candle_log_once_and_shares_shuffles_across_windows(
    spark, sample_dir, plan, job
):
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plan_text = plan(job(spark, sample_dir))
    assert plan_text.count("FileScan") == 1 and plan_text.count("- Exchange") <= 6


def test_alerts_deduplicate_ticks_then_shuffle_each_field_by_slice_once(
    spark, sample_dir, plan
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_text = plan(
            filter_in_order_ticks(
                extract_message_ticks(TICK_MESSAGES.read(spark, sample_dir))
            )
        )
    after_union, _, union_inputs = plan_text.partition("Union")
    slice_shuffle_input, dedup_shuffle_input, *_ = re.findall(
        r"- Exchange.*\n(.*)", union_inputs
    )
    assert "Exchange" not in after_union and plan_text.count("FileScan") == 1
    assert "partial_min" in dedup_shuffle_input and "struct(" not in slice_shuffle_input


def test_trailing_stats_explode_points_after_last_shuffle(spark, sample_dir, plan):
    after_shuffles, between_shuffles, before_shuffles = plan(
        market.trailing_tick_stats(spark, sample_dir)
    ).split("Exchange")
    assert (
        "posexplode" in after_shuffles
        and "posexplode" not in between_shuffles
        and "offset" not in between_shuffles
    )
    assert "REPARTITION_BY_NUM" in between_shuffles and "partial_max" in before_shuffles


def test_dashboard_filters_are_pushed_down_to_scan(spark, sample_dir, plan):
    with patch.object(skew, "materialize", wraps=skew.materialize) as materialize_spy:
        samples.get_price_series(spark, sample_dir)
    plan_text = plan(*materialize_spy.call_args.args)
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,", plan_text)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp,", plan_text
    )
    assert "event_time:" not in plan_text


def test_range_read_prunes_date_partitions(spark, sample_dir, tmp_path, plan):
    tick_tables.clean_ticks(spark, sample_dir, output_dir=str(tmp_path))
    archive_df = STORED_TICKS.read(
        spark,
        {"stored_ticks": f"{tmp_path}/clean"},
        timestamp_at(0),
        timestamp_at(days=1),
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-02-29.*<= 2024-02-29", plan(archive_df)
    )

    ParquetTable(spark, f"{tmp_path}/ticks", TICK_TABLE).append(
        STORED_TICKS.read(spark, sample_dir)
    )
    serving_df = STORED_TICKS.read(
        spark,
        {"stored_ticks": f"{tmp_path}/ticks"},
        timestamp_at(0),
        timestamp_at(days=1),
    )
    assert {file.split("/")[-2] for file in serving_df.inputFiles()} == {
        "event_date=2024-02-29"
    }


def test_single_symbol_history_is_balanced_across_partitions(spark):
    columns = {
        "symbol": F.lit("A"),
        "event_timestamp": F.timestamp_seconds(F.col("id") * 10),
        "price": F.lit(1.0),
    }
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lagged_df = POINT_SERIES.previous(
            spark.range(50_000).withColumns(columns), "price"
        )
        partition_sizes = [
            count
            for _, count in lagged_df.groupBy(F.spark_partition_id())
            .agg(F.count("previous_price"))
            .collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_materialize_truncates_lineage_via_shared_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir(spark):
    sc = spark.sparkContext
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.multiple(sc, master="yarn", getCheckpointDir=lambda: None),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        workspace.get_shared_dir(spark)
