"""Test connected components against a union-find reference implementation."""

import random
from itertools import combinations, pairwise

from pyspark.sql.functions import lit

from starsift.llm import frames, linking
from tests.llm.corpus import find_connected_components


def expected_roots(num_nodes, edges) -> dict[int, int]:
    components = find_connected_components(num_nodes, edges)
    return {
        node: min(members)
        for node, members in enumerate(components)
        if node != min(members)
    }


def test_resolves_long_paths_in_any_order_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    shuffled_nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [*pairwise(range(100)), *pairwise(shuffled_nodes), (170, 170)]
    roots = linking.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(roots.rows.collect()) == expected_roots(171, edges)


def create_entries_df(spark, num_nodes):
    return spark.range(num_nodes).selectExpr(
        "0 AS bucket", "id AS node", "id AS traits", "0 AS rank"
    )


def test_finds_non_pivot_edges_in_every_tile(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_ROWS", 16)
    roots = linking.find_connected_groups(
        create_entries_df(spark, 100),
        lambda a, b: (a + b) % 2 == 0,
        lambda pairs: pairs.rows.where(
            "a + b = 100 OR a + b = 101 OR a * b = 0 AND a + b < 9"
        ),
    )
    edges = [(a, b) for a, b in combinations(range(100), 2) if a + b == 100]
    assert dict(roots.rows.collect()) == expected_roots(
        100, edges + [(0, b) for b in (2, 4, 6, 8)]
    )


def test_large_component_needs_one_comparison_per_member(spark):
    comparison_counts = []

    def verify(pairs):
        comparison_counts.append(pairs.count)
        return pairs.rows

    assert (
        linking.find_connected_groups(
            create_entries_df(spark, 5000), lambda a, b: lit(True), verify
        ).count
        == 4999
    )
    assert comparison_counts == [4999]
