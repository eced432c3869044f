"""Test pruned top-k inner product search against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from starsift.llm.top_k import segment_statistics, top_inner_products
from tests.llm.corpus import to_multiset, with_conflicting_columns


def search_top_k(spark, rows, element_type, **options):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    vectors_df = with_conflicting_columns(vectors_df)
    return top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, **options
    )


def brute_force(rows) -> Counter:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = Counter()
    for query_id, query in valid_rows:
        scores = [
            (i, sum(x * y for x, y in zip(query, v)))
            for i, v in valid_rows
            if i != query_id
        ]
        scores = [(i, max(-(2**63), min(score, 2**63 - 1))) for i, score in scores]
        top_k = (
            sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:5]
            if query_id % 10 == 0
            else []
        )
        results.update((query_id, rank, *pair) for rank, pair in enumerate(top_k, 1))
    return results


def test_integer_scores_with_many_ties_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(np.cumsum(rng.integers(-1, 2, (700, 13)), axis=1).tolist()))
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    assert to_multiset(
        search_top_k(spark, rows, "long", block_components=13 * 64)
    ) == brute_force(rows)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (1, [0.5]),
        (10, []),
        (2, None),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (20, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (4, [None, 1.0]),
    ]
    assert to_multiset(search_top_k(spark, rows, "float")) == brute_force(rows)


def test_large_integer_scores_are_exact_and_clamped_to_int64(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    assert to_multiset(search_top_k(spark, rows, "long")) == brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert search_top_k(spark, [], "long").isEmpty()


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_upper_bounds_hold_and_finest_level_is_tighter_than_coarsest(width):
    vectors = np.random.default_rng(width).normal(size=(50, width))
    upper_bounds = [level @ level.T for level in segment_statistics(vectors)]
    assert all((bound >= vectors @ vectors.T - 1e-9).all() for bound in upper_bounds)
    assert upper_bounds[-1].mean() <= upper_bounds[0].mean() + 1e-9
