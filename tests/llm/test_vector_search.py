"""Tests for tiled nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from guestkeep.llm.vector_search import QuantisedVectors, nearest_by_inner_product
from guestkeep.session import create_small_df
from tests.llm.support import assert_same_multiset, with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_edge_case_vectors(count, dimension):
    """Generate vectors with widely varying norms and near ties that int8 cannot resolve. A third are identical."""
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(count, dimension)) * 10 ** rng.uniform(-2, 1, (count, 1))
    vectors[1::6] = vectors[1] * (1 + rng.normal(0, 1e-5, vectors[1::6].shape))
    vectors[::3] = vectors[0] * 30
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("dimension, block_vectors", [(16, 50), (1100, 8192)])
def test_top_k_matches_brute_force_search(spark, as_if_large, dimension, block_vectors):
    vectors = make_edge_case_vectors(400, dimension)
    expected = []
    for query_id in range(0, 400, 5):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest_ids = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = nearest_by_inner_product(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 7, block_vectors=block_vectors
    )
    assert_same_multiset(actual.collect(), expected)


def test_quantised_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(0).normal(size=(2000, 64))
    block = QuantisedVectors.of_block(
        pa.table({"id": range(2000), "vector": vectors.tolist()})
    )
    lower_bounds, upper_bounds = (
        bound * block.scales[:, None] for bound in block.bounds(block)
    )
    assert block.codes.dtype == np.int8
    assert (lower_bounds <= vectors @ vectors.T).all() and (
        vectors @ vectors.T <= upper_bounds
    ).all()
    assert (upper_bounds >= np.sort(lower_bounds)[:, -21, None]).mean() < 0.02


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [-2.0, 5.0]),
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, [2.0**100]),
        (5, [2.0**-100]),
        (6, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_colliding_columns(
        create_small_df(spark, rows, VECTORS_SCHEMA), "vector", "rank"
    )
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    expected = [
        (1, 1, 2, -2),
        (1, 2, 3, -2),
        (2, 1, 3, 9),
        (2, 2, 1, -2),
        (3, 1, 2, 9),
        (3, 2, 1, -2),
    ]
    assert_same_multiset(
        nearest_by_inner_product(vectors_df, vectors_df, 20).collect(),
        [*expected, (4, 1, 5, 1), (5, 1, 4, 1)],
    )
    assert nearest_by_inner_product(vectors_df, empty_df, 20).collect() == []
    assert nearest_by_inner_product(empty_df, vectors_df, 20).collect() == []
