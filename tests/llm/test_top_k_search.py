"""Tests for exact top-k maximum inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from placefeed.llm.plain_sql import NEAREST_VECTORS
from placefeed.llm.queries import nearest_vectors
from placefeed.llm.top_k_search import (
    TopKSearch,
    ProjectedVectors,
    quantize,
    top_inner_products,
)
from tests.comparing import assert_matches_statement, assert_rows
from tests.llm.corpus import create_df, add_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        nearest_vectors(spark, data_dir), data_dir, NEAREST_VECTORS
    )


@pytest.mark.parametrize(("centre", "spread"), [(0, 1), (0, 500), (10**9, 2)])
def test_blocks_tiers_ties_and_large_scores_match_brute_force(spark, centre, spread):
    matrix = centre + np.random.default_rng(1).integers(-spread, spread + 1, (5000, 6))
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 40"), vectors_df, 7, components_per_block=200
    )
    assert_rows(result_df, brute_force_top_k(matrix, range(40), 7))


def test_bounds_prune_most_inner_products():
    rng = np.random.default_rng(2)
    base_vectors = (
        rng.normal(size=(20_000, 32)) * 0.7 ** np.arange(32) @ rng.normal(size=(32, 32))
    )
    matrix = (
        100 * base_vectors * rng.lognormal(0, 0.3, (len(base_vectors), 1))
    ).astype(np.int64)
    batch = pa.record_batch(
        {"vec_id": np.arange(len(matrix)), "vector": matrix.tolist()}
    )
    axes = np.linalg.svd(matrix, full_matrices=False)[2][:6].T
    search = TopKSearch(ProjectedVectors.of(batch[:50], axes), 5, known={})
    search.visit(ProjectedVectors.of(batch, axes))
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(matrix, range(50), 5)
    }
    assert set(zip(*search.found().to_pydict().values())) == expected
    assert search.multiplied < 0.03 * 50 * len(matrix)


def test_invalid_vectors_quantize_to_null(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [-float("inf")],
        [3e38],
    ]
    df = create_df(
        spark, "x array<float>", [(x,) for x in [[0.5, -0.0001], [], *invalid_vectors]]
    )
    actual = [row[0] for row in df.select(quantize("x", 1024)).collect()]
    assert actual == [[512, -1], [], *[None] * len(invalid_vectors)]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [9, 9]),
        (2, []),
        (3, None),
        (None, [5, 5]),
    ]
    vectors_df = add_colliding_columns(
        create_df(spark, VECTORS_SCHEMA, [*rows, (4, [-1, -1, 8])])
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 3)"), vectors_df, 10
    )
    assert_rows(result_df, [(0, 1, 1, 3), (0, 2, 2, 0), (0, 3, 4, -3)])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert top_inner_products(vectors_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, vectors_df, 3).collect() == []
