"""Tests for pruned top-k inner-product search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from smeltery.llm.queries import best_inner_products
from smeltery.llm.queries_sql import BEST_INNER_PRODUCTS
from smeltery.llm.top_k import quantize, top_inner_products
from tests.comparison import assert_same_rows, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<long>"
RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "lengths": RNG.normal(size=(900, 12))
    * 0.7 ** np.arange(12)
    * RNG.lognormal(6, 1, (900, 1)),
    "ties": RNG.integers(-1, 2, (900, 3)),
    "beyond_doubles": 10**9 + RNG.integers(-2, 3, (300, 8)),
    "wide": RNG.integers(-99, 99, (30, 200)),
}


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(scored[:k])
        )


def test_best_inner_products_match_duckdb(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_duckdb_query(BEST_INNER_PRODUCTS, data_dir)
    assert_same_rows(best_inner_products(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("tile_components", [1 << 20, 700])
@pytest.mark.parametrize("spread", VECTOR_DISTRIBUTIONS)
def test_pruned_search_matches_brute_force(spark, spread, tile_components):
    rows = list(enumerate(VECTOR_DISTRIBUTIONS[spread].astype(int).tolist()))
    queries = table(spark, VECTORS_SCHEMA, rows[::3])
    candidates = table(spark, VECTORS_SCHEMA, rows)
    result = top_inner_products(queries, candidates, 7, tile_components=tile_components)
    assert collect_sorted_rows(result) == list(brute_force_top_k(rows[::3], rows, 7))


def test_skips_invalid_vectors_and_allows_fewer_than_k_results(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
        [1e9, 1.0],
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [-1.0]),
        (2, []),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 5.0]),
        (3, [1.0, 1.0, 5.0]),
        *((100, v) for v in invalid_vectors),
    ]
    float_vectors = table(
        spark, "vec_id long, embedding array<float>, hash string", rows
    )
    vectors = float_vectors.withColumn("embedding", quantize("embedding", 1_024))
    assert collect_sorted_rows(
        top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)
    ) == [
        (0, 1, 3, 1_024 * 1_023),
        (0, 2, 3, 1_024 * 1_023),
        (0, 3, 2, 0),
        (0, 4, 1, -1_024 * 1_024),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty = table(spark, VECTORS_SCHEMA, [])
    for queries, candidates in [
        (single_row, empty),
        (empty, single_row),
        (single_row, single_row),
    ]:
        assert top_inner_products(queries, candidates).collect() == []
