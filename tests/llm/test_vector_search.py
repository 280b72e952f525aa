"""Top-k vector search tests, checked against brute-force scoring of every pair."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.types import ArrayType

from tests.building import INF, NAN, make_dataframe
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.corpus import assert_matches_sql, add_conflicting_columns
from tickloom.llm import queries, queries_sql, vector_search
from tickloom.llm.cover_tree import DualTreeSearch, build_tree
from tickloom.llm.vector_search import quantize, top_inner_products
from tickloom.schemas import DOUBLE, LONG, nullable_fields

VECTOR_SCHEMA = nullable_fields(vec_id=LONG, vector=ArrayType(LONG))


def run_and_verify_search(
    points: np.ndarray, k: int, leaf_size: int, step: int
) -> DualTreeSearch:
    """Search all points using every ``step``-th point as a query, and assert that the results match brute force."""
    ids = np.arange(len(points))
    vectors = dict(enumerate(points.tolist()))
    search = DualTreeSearch(
        build_tree(ids[::step], points[::step], leaf_size),
        build_tree(ids, points, leaf_size),
        k,
    )
    expected = plain.top_k_inner_products(
        {key: vectors[key] for key in range(0, len(ids), step)}, vectors, k
    )
    assert_rows(
        zip(*(column.tolist() for column in search.run())),
        [(row[0], *row[2:]) for row in expected],
    )
    return search


def test_sample_matches_sql_reference(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )


@settings(deadline=None, max_examples=150)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 3)),
        elements=st.integers(-9, 9),
    ),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_tree_search_is_exact_for_arbitrary_points(points, k, leaf_size):
    run_and_verify_search(points, k, leaf_size, step=2)


def test_prunes_most_pairs_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (40, 16)).repeat(50, axis=0) + rng.integers(
        -9, 9, (2000, 16)
    )
    assert run_and_verify_search(points, 5, 4, step=10).pairs_scored < 0.1 * 200 * 2000


def test_prunes_block_pairs_from_different_clusters(spark):
    rng = np.random.default_rng(2)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(0, 8, 4000)] + rng.integers(
        -20, 20, (4000, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    block_options = {"query_block_values": 32, "data_block_values": 400}
    with patch.object(
        vector_search, "_meetings", wraps=vector_search._meetings
    ) as block_pairs_spy:
        actual = top_inner_products(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, **block_options
        )
    assert_rows(
        actual,
        plain.top_k_inner_products(
            {key: vectors[key] for key in range(0, 4000, 20)}, vectors, 5
        ),
    )
    assert (
        sum(call.args[0].count() for call in block_pairs_spy.call_args_list)
        < 0.5 * 50 * 80
    )


def test_handles_ties_and_heavily_duplicated_vector_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            rng.integers(-2, 3, (400, 4)).tolist() + 200 * [[1, 2, 1, 2]], start=-100
        )
    )
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    block_options = {
        "query_block_values": 100,
        "data_block_values": 500,
        "leaf_size": 8,
    }
    actual = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 20, **block_options
    )
    assert_rows(
        actual,
        plain.top_k_inner_products(
            {key: vectors[key] for key in vectors if key % 7 == 0}, vectors, 20
        ),
    )


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    valid_vectors = {
        0: [1, 2],
        1: [3],
        2: [],
        3: [2_000_000_001, 1],
        4: [2_000_000_001, 2],
        5: [2_000_000_001, 1, 7],
    }
    dropped_rows = [
        (6, None),
        (7, [1, None]),
        (8, [2**62, 0]),
        (None, [1, 1]),
        (0, [1, 2]),
        (1, [2]),
    ]
    vectors_df = add_conflicting_columns(
        make_dataframe(spark, VECTOR_SCHEMA, [*valid_vectors.items(), *dropped_rows]),
        "score",
        "rank",
        "query_id",
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        plain.top_k_inner_products(valid_vectors, valid_vectors, 20),
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    embeddings = make_dataframe(
        spark,
        nullable_fields(x=ArrayType(DOUBLE)),
        [([-0.001, 0.5, NAN, -INF, None, 1e300],), (None,)],
    )
    assert_rows(
        embeddings.select(quantize("x", 64)),
        [([-1, 32, None, None, None, None],), (None,)],
    )


@pytest.mark.parametrize("queries_given, data_given", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match_only(
    spark, queries_given, data_given
):
    single_vector_df = make_dataframe(spark, VECTOR_SCHEMA, [(0, [1])])
    assert top_inner_products(
        single_vector_df.limit(queries_given), single_vector_df.limit(data_given), 3
    ).isEmpty()
