import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from mergewright.operators.graph import (
    find_ancestors,
    find_ancestors_of,
    connected_components,
    compute_dependency_levels,
    find_roots,
)
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows

CHAIN = [(node + 1, node) for node in range(70)]
CYCLES = [
    (100, 100),
    (101, 100),
    (102, 103),
    (103, 104),
    (104, 102),
    (105, 104),
    (106, 105),
]
STAR = [(node, 3) for node in range(200, 260)]
SHORTCUTS = [
    (40, 2),
    (69, 39),
    (20, 10),
    (20, 10),
    (300, 20),
    (300, 106),
    (301, 302),
    (301, 303),
    (303, 302),
]


def create_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "node bigint, parent bigint")


def compute_bfs_distances(edges):
    """Return the shortest distance from each node to every reachable node, using breadth-first search."""
    parents = defaultdict(set)
    for node, parent in edges:
        parents[node].add(parent)
    distances = {}
    for start in list(parents):
        distances[start], frontier, depth = {}, {start}, 0
        while (
            frontier := {parent for node in frontier for parent in parents[node]}
            - distances[start].keys()
        ):
            depth += 1
            distances[start] |= dict.fromkeys(frontier, depth)
    return distances


@pytest.mark.parametrize(
    "pairs",
    [CHAIN + CYCLES + STAR, CYCLES, CHAIN[:1], CHAIN[:4]],
    ids=["mixed", "cycles", "one", "four"],
)
def test_find_roots_returns_root_or_null_for_cycles(spark, pairs):
    distances = compute_bfs_distances(pairs)
    expected = [
        (
            node,
            *next(
                (
                    (ancestor, depth)
                    for ancestor, depth in ancestors.items()
                    if ancestor not in distances
                ),
                (None, None),
            ),
        )
        for node, ancestors in distances.items()
    ]
    assert_rows(find_roots(create_edges_df(spark, pairs)), expected)


def test_find_roots_respects_scope_columns(spark):
    edges_df = create_small_dataframe(
        spark,
        [("a", 1, 2), ("b", 2, 3), ("b", 1, 2)],
        "graph string, node int, parent int",
    )
    assert_rows(
        find_roots(edges_df, ["graph"]),
        [("a", 1, 2, 1), ("b", 1, 3, 2), ("b", 2, 3, 1)],
    )


def test_find_ancestors_returns_shortest_distances(spark):
    edges = CHAIN + CYCLES + SHORTCUTS
    expected = [
        (node, ancestor, depth)
        for node, ancestors in compute_bfs_distances(edges).items()
        for ancestor, depth in ancestors.items()
        if ancestor != node
    ]
    assert_rows(find_ancestors(create_edges_df(spark, edges)), expected)


@pytest.mark.parametrize(
    "starts", [(100, 102, 200, 300, 301), (0,)], ids=["linked", "unlinked"]
)
def test_finds_ancestors_of_start_nodes_only(spark, starts):
    edges = CHAIN[:4] + CYCLES + STAR + SHORTCUTS
    expected = [
        (node, ancestor, depth)
        for node, ancestors in compute_bfs_distances(edges).items()
        for ancestor, depth in ancestors.items()
        if node in starts and ancestor != node
    ]
    assert_rows(
        find_ancestors_of(create_edges_df(spark, edges), col("node").isin(*starts)),
        expected,
    )


def test_dependency_level_is_longest_path_or_null_if_cycle_is_reachable(spark):
    edges = CHAIN + CYCLES + SHORTCUTS
    expected = (
        {node: node for node, _ in CHAIN}
        | {node: None for node, _ in CYCLES}
        | {300: None, 301: 2, 303: 1}
    )
    assert_rows(
        compute_dependency_levels(create_edges_df(spark, edges)), expected.items()
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(1000, 1200), 200))) + [
        (rng.randrange(90), rng.randrange(90)) for _ in range(60)
    ]
    distances = compute_bfs_distances(
        edges + [(parent, node) for node, parent in edges]
    )
    assert_rows(
        connected_components(create_edges_df(spark, edges)),
        [
            (node, min(reachable))
            for node, reachable in distances.items()
            if min(reachable) < node
        ],
    )
