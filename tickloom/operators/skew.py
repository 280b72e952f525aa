"""Joins, sorting and row numbering for data with skewed keys.

Adaptive query execution (AQE) detects join skew by shuffle block size. Duplicate ticks compress to almost
nothing, so they go undetected and end up in a single task. These functions measure skew by row count instead.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.literals import long_array_literal, number_map
from tickloom.sources.workspace import materialize

# Hot keys are detected from a sample. Sampling only affects partitioning, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys in ``rows`` to spread them across tasks.

    Unless ``hot`` is given, `hot_keys` first scans the join keys, so ``rows`` should be materialized or cached.
    """
    rows, other, salt_columns = _salt_hot_keys(rows, other, key, "_salt", hot)
    return rows.join(other, [*key, *salt_columns], how).drop(*salt_columns)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_left: bool = True,
    salt_right: bool = True,
) -> DataFrame:
    """Inner join two materialized or cached DataFrames, either of which may have hot keys.

    Salting a side costs an extra scan of its join keys, so disable it for a side that is known to have no hot keys.
    """
    left, right, left_salt = _salt_hot_keys(
        left, right, key, "_left_salt", None if salt_left else {}
    )
    right, left, right_salt = _salt_hot_keys(
        right, left, [*key, *left_salt], "_right_salt", None if salt_right else {}
    )
    return left.join(right, [*key, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def salted_range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range partition by ``order``, with a unique tiebreaker so that equal rows can span multiple partitions."""
    return (
        _add_unique_row_id(rows, "_row").repartitionByRange(*order, "_row").drop("_row")
    )


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Prepend a global row number column, starting from 1 in the given order.

    Each task sorts and numbers one range partition. The result is materialized so that a retry can't move a row
    to another partition, and only each partition's size and first ID are collected to the driver.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    with_ids = materialize(
        salted_range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumns(id_columns)
    )
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    }
    offset_array = long_array_literal(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return with_ids.select(
        (F.col("_id") + offset_array[F.col("_range")]).alias(name), *rows.columns
    )


def _add_unique_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID. Sorting first keeps the IDs deterministic across task retries."""
    return rows.sortWithinPartitions(F.xxhash64(*rows.columns)).withColumn(
        name, F.monotonically_increasing_id()
    )


def _salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    salt_column: str,
    hot: Mapping[int, int] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows`` and replicate their matches in ``other``. Return both and the added columns."""
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows, other, []
    key_hash = F.xxhash64(*key)
    num_buckets = F.when(key_hash.isin(list(hot)), number_map(hot)[key_hash]).otherwise(
        1
    )
    salted = _add_unique_row_id(rows, salt_column).withColumn(
        salt_column, F.pmod(F.xxhash64(salt_column), num_buckets)
    )
    return (
        salted,
        other.withColumn(salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        [salt_column],
    )


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, each a quarter of an average shuffle partition.

    A key is hot if it fills more than one bucket, so there are at most four hot keys per shuffle partition.
    """
    total_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The rollup counts the whole sample in the same pass. Its grand total row has a null code and the largest count.
    sample_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*key).alias("code"))
        .rollup("code")
        .count()
    )
    frequent_keys = (
        sample_counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
        .limit(total_buckets + 1)
    )
    counts = dict(frequent_keys.collect())
    sample_size = counts.pop(None, 0)
    return {
        key_hash: math.ceil(total_buckets * count / sample_size)
        for key_hash, count in counts.items()
        if total_buckets * count > sample_size
    }
