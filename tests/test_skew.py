"""Tests that salting hot keys balances partitions without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows, rows
from tickloom.operators.skew import (
    hot_keys,
    salted_range_partition,
    numbered,
    salted_join,
    two_sided_salted_join,
)
from tickloom.session import scoped_settings
from tickloom.sources.workspace import cached


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def make_skewed_dataframe(spark, hot_key: int, id_column: str = "id") -> DataFrame:
    """Build a DataFrame where half of the rows share the hot key and the rest have distinct keys."""
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(0, 20_000, numPartitions=16).select(
        key.alias("key"), F.col("id").alias(id_column)
    )


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 2], ids=["matched", "unmatched"])
def test_salted_join(spark, how, hot_key):
    left = make_skewed_dataframe(spark, hot_key)
    right = spark.range(0, 20_000, 3).selectExpr("id AS key", "-id AS value")
    joined = salted_join(left, right, ["key"], how)
    assert_rows(joined, rows(left.join(right, "key", how)))
    assert max_partition_fraction(joined) < 0.35


def test_two_sided_salted_join_with_hot_keys_on_both_sides(spark):
    left = make_skewed_dataframe(spark, 1, "left")
    right = make_skewed_dataframe(spark, 3, "right")
    joined = two_sided_salted_join(left, right, ["key"])
    assert_rows(joined, rows(left.join(right, "key")))
    assert max_partition_fraction(joined) < 0.3


@pytest.mark.parametrize(
    "key, count, parts",
    [
        ("id", 20_000, []),
        ("7", 20_000, [32]),
        ("nullif(id, id)", 20_000, [32]),
        ("7", 100, []),
        ("7", 0, []),
    ],
    ids=["distinct", "equal", "null", "few", "empty"],
)
def test_hot_key_salt_bucket_counts(spark, key, count, parts):
    assert (
        list(hot_keys(spark.range(count).selectExpr(f"{key} AS key"), ["key"]).values())
        == parts
    )


def test_hot_key_and_its_frequency_are_detected_in_one_spark_job(spark):
    sc = spark.sparkContext
    with cached(make_skewed_dataframe(spark, 0)) as cached_df:
        sc.setLocalProperty("spark.jobGroup.id", "hot_keys")
        try:
            (num_buckets,) = hot_keys(cached_df, ["key"]).values()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    assert 12 <= num_buckets <= 20
    assert len(sc.statusTracker().getJobIdsForGroup("hot_keys")) == 1


def test_salted_range_partition_distributes_duplicate_rows(spark):
    assert (
        max_partition_fraction(
            salted_range_partition(
                make_skewed_dataframe(spark, 7).select("key"), ["key"]
            )
        )
        < 0.2
    )


def test_duplicate_rows_from_one_input_partition_are_redistributed(spark):
    key = F.when(F.col("id") < 10_000, 15_000).otherwise(F.col("id"))
    skewed_df = spark.range(0, 30_000, numPartitions=3).select(key.alias("key"))
    skew_threshold = 2 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        max_partition_fraction(salted_range_partition(skewed_df, ["key"]))
        < skew_threshold
    )
    assert (
        max_partition_fraction(
            salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
        )
        < skew_threshold
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    keys = make_skewed_dataframe(spark, 7001).select("key")
    assert_rows(
        numbered(keys, ["key"], "number"),
        enumerate(sorted(key for (key,) in rows(keys)), start=1),
    )
