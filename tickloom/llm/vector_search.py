"""Exact top-k maximum inner product search over integer vectors.

Queries and data are each partitioned into bounded-size blocks of nearby vectors, and a cover tree is built once per
block. Each query tree is first searched against its most promising data tree, which gives every query a kth-best score.
Remaining block pairs are pruned if the upper bound from their bounding balls is below the lowest of these scores.
Each surviving pair is evaluated with a dual-tree search.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.literals import long_array_literal
from tickloom.functions.times import floor_div
from tickloom.llm.arrays import to_list_array, flat_values
from tickloom.llm.batches import (
    Columns,
    map_partitions,
    deduplicate_by_id,
    with_batch_columns,
)
from tickloom.llm.cover_tree import (
    ROUNDING_MARGIN,
    CoverTree,
    DualTreeSearch,
    build_tree,
    nearest_leaves,
)
from tickloom.sources.workspace import materialize

_TREE_SCHEMA = ", ".join(
    f"{name}: array<{'double' if name == 'radii' else 'long'}>"
    for name in CoverTree._fields
)
_BLOCK_SCHEMA = f"block int, centre array<double>, length double, radius double, tree struct<{_TREE_SCHEMA}>"
_RESULT_COLUMNS = ("query_id", "vec_id", "score")
_SEARCH_RESULT_SCHEMA = "query_block int, floors array<long>, found array<struct<query_id: long, vec_id: long, score: long>>"

# A cover tree over a sample is used only to assign vectors to blocks. These limit the sample's row count and size.
_SAMPLES_PER_BLOCK = 64
_MAX_SAMPLED_VALUES = 1 << 22
_SAMPLES_PER_LEAF = 8

# The inner product of two vectors cannot overflow a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9e18


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the integer ``floor(scale * x)``. Null and non-finite components become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    query_block_values: int = 1 << 17,
    data_block_values: int = 1 << 20,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. A query never matches its own id, and ties are
    broken by the smaller id. ``query_block_values`` and ``data_block_values`` set the approximate number of vector
    components per block. Block and leaf sizes do not affect the results.

    Shorter vectors are zero-padded. Vectors that are null, contain a null, or have a squared norm that would overflow
    are dropped, as are rows with a null id. Duplicate ids are resolved by keeping the greatest vector. Other columns
    are ignored. If there are fewer than ``k`` candidates, all are returned, so empty data gives an empty result.
    """
    if min(k, leaf_size) < 1:
        raise ValueError("k and leaf_size must be positive")
    query_index = _BlockIndex(queries, query_block_values, leaf_size)
    data_index = _BlockIndex(data, data_block_values, leaf_size)
    pairs = materialize(_compute_block_pair_bounds(query_index, data_index))
    initial_query_trees = query_index.named("query").withColumn(
        "floors", F.lit(None).cast("array<long>")
    )
    first_pass = materialize(
        _meetings(
            pairs.filter("is_first"),
            initial_query_trees,
            query_index.count,
            data_index,
            k,
        )
    )

    kth_scores = first_pass.select("query_block", "floors")
    min_kth_scores = kth_scores.select(
        "query_block", F.array_min("floors").alias("worst")
    )
    candidate_pairs = (
        pairs.filter("NOT is_first")
        .join(min_kth_scores, "query_block")
        .filter("greatest >= worst")
    )
    second_pass = _meetings(
        candidate_pairs,
        query_index.named("query").join(kth_scores, "query_block"),
        query_index.count,
        data_index,
        k,
    )

    matches = first_pass.union(second_pass).select(F.inline("found"))
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _BlockIndex:
    """Valid vectors partitioned into ``count`` blocks, each stored as one row with its bounding ball and cover tree."""

    def __init__(self, rows: DataFrame, values_per_block: int, leaf_size: int):
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
        )
        typed_rows = rows.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        vectors = materialize(
            deduplicate_by_id(typed_rows, "vec_id", "vector").filter(
                squared_norm < _MAX_SQUARED_NORM
            )
        )
        total, width = vectors.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        self.count = max(min(math.ceil(total * width / values_per_block), total), 1)
        assigned = (
            self._dealt(vectors, total, width)
            if self.count > 1
            else vectors.withColumn("block", F.lit(0))
        )
        self._rows = materialize(
            assigned.groupBy("block").applyInArrow(
                lambda group: _build_block_row(group, leaf_size), _BLOCK_SCHEMA
            )
        )

    def named(self, side: str) -> DataFrame:
        return self._rows.toDF(*(f"{side}_{name}" for name in self._rows.columns))

    def _dealt(self, vectors: DataFrame, total: int, width: int) -> DataFrame:
        """Range-partition vectors into roughly equal blocks by sample-tree leaf, then by id hash within each leaf."""
        sample_size = max(
            min(_SAMPLES_PER_BLOCK * self.count, _MAX_SAMPLED_VALUES // width), 1
        )
        sample_table = (
            vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample_size)
            .limit(sample_size)
            .toArrow()
        )
        sample = np.vstack(
            [
                _to_matrix(sample_table["vector"].combine_chunks(), width),
                np.zeros(width, np.int64),
            ]
        )
        sample_tree = build_tree(np.arange(len(sample)), sample, _SAMPLES_PER_LEAF)
        with_leaf = with_batch_columns(
            vectors,
            [F.col("vector")],
            "leaf int",
            lambda batch: [nearest_leaves(sample_tree, _to_matrix(batch, width))],
        )
        counts_by_leaf = dict(with_leaf.groupBy("leaf").count().collect())
        sizes = [counts_by_leaf.get(leaf, 0) for leaf in range(len(sample))]
        offset, size = (
            long_array_literal(values)[F.col("leaf")]
            for values in (accumulate(sizes, initial=0), sizes)
        )
        position = offset + F.pmod(F.xxhash64("vec_id"), F.greatest(size, F.lit(1)))
        block = F.least(
            floor_div(position, math.ceil(total / self.count)), F.lit(self.count - 1)
        )
        return with_leaf.select("vec_id", "vector", block.cast("int").alias("block"))


def _compute_block_pair_bounds(
    query_index: _BlockIndex, offering: _BlockIndex
) -> DataFrame:
    """Compute each block pair's score upper bound (``greatest``) and flag the pairs to search first (``is_first``)."""
    data_block_ids = F.explode(F.sequence(F.lit(0), F.lit(offering.count - 1)))
    pairs = (
        query_index.named("query")
        .withColumn("data_block", data_block_ids)
        .join(offering.named("data"), "data_block")
    )
    products = F.zip_with(
        "query_centre", "data_centre", lambda x, y: F.coalesce(x * y, F.lit(0.0))
    )
    max_norm_product = (F.col("query_length") + F.col("query_radius")) * (
        F.col("data_length") + F.col("data_radius")
    )
    slack = (1 + ROUNDING_MARGIN) * max_norm_product - F.col("query_length") * F.col(
        "data_length"
    )
    centroid_score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    pair_bounds = pairs.select(
        "query_block",
        "data_block",
        centroid_score.alias("middle"),
        slack.alias("slack"),
    )
    rank_window = Window.partitionBy("query_block").orderBy(
        F.desc("middle"), "data_block"
    )
    return pair_bounds.withColumns(
        {
            "greatest": F.expr("middle + slack"),
            "is_first": F.rank().over(rank_window) == 1,
        }
    )


def _meetings(
    pairs: DataFrame,
    query_trees: DataFrame,
    query_blocks: int,
    offering: _BlockIndex,
    k: int,
) -> DataFrame:
    """Search each block pair and return one row per pair with its matches and each query's kth-best score.

    The search is CPU-heavy relative to its input size, so Spark must not size these partitions by bytes. If there are
    fewer query trees than partitions, each tree is replicated across salt values (``lane``) to spread its searches.
    """
    num_partitions = min(
        query_blocks * offering.count,
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_salts = math.ceil(num_partitions / query_blocks)
    join_keys = ["query_block", "lane"]
    salted_queries = query_trees.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_data = pairs.join(offering.named("data"), "data_block").withColumn(
        "lane", F.col("data_block") % num_salts
    )
    joined = salted_data.repartition(num_partitions, *join_keys).join(
        salted_queries.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    tree_pairs = joined.select("query_block", "query_tree", "data_tree", "floors")
    return map_partitions(
        tree_pairs, _SEARCH_RESULT_SCHEMA, partial(_search_block_pairs, k)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = flat_values(vectors)
    points = np.zeros((len(vectors), width), np.int64)
    points[np.arange(width) < np.diff(offsets)[:, None]] = values
    return points


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, [0, len(values)])


def _build_block_row(block: pa.Table, leaf_size: int) -> pa.Table:
    vectors = block["vector"].combine_chunks()
    points = _to_matrix(vectors, vectors.value_lengths().to_numpy().max())
    tree = build_tree(block["vec_id"].to_numpy(), points, leaf_size)
    centroid = points.mean(axis=0)
    return pa.table(
        {
            "block": block["block"][:1],
            "centre": _to_single_list_array(centroid),
            "length": [np.linalg.norm(centroid)],
            "radius": [np.linalg.norm(points - centroid, axis=1).max()],
            "tree": pa.StructArray.from_arrays(
                [_to_single_list_array(field.ravel()) for field in tree],
                CoverTree._fields,
            ),
        }
    )


def _deserialize_tree(row: pa.StructScalar) -> CoverTree:
    tree = CoverTree(*(row[name].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))


def _search_block_pairs(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for block, query_tree, data_tree, kth_scores in zip(*batch.columns):
            lower_bounds = kth_scores.values.to_numpy() if kth_scores.is_valid else None
            search = DualTreeSearch(
                _deserialize_tree(query_tree),
                _deserialize_tree(data_tree),
                k,
                lower_bounds,
            )
            matches = pa.StructArray.from_arrays(search.run(), _RESULT_COLUMNS)
            yield [
                [block.as_py()],
                _to_single_list_array(search.floors),
                _to_single_list_array(matches),
            ]
