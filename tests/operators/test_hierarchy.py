"""Tests that compare pointer doubling with a naive parent-by-parent traversal."""

from random import Random

import pytest

from ordermill.operators import hierarchy
from ordermill.operators.hierarchy import compute_subtree_totals, find_roots
from tests.support import to_multiset


def build_chain(start_id, length, last_parent):
    """Map each node to the next as its parent, and the last node to `last_parent`."""
    nodes = range(start_id, start_id + length)
    return dict(zip(nodes, [*nodes[1:], last_parent]))


def random_parents(seed):
    rng = Random(seed)
    nodes = rng.sample(range(-500, 500), 150)
    return {node: rng.choice([*nodes, None, None, 9999]) for node in nodes}


HIERARCHIES = {
    "heads only": {1: None, 2: None},
    "ends at powers of two": build_chain(0, 9, None)
    | build_chain(100, 8, 999)
    | build_chain(200, 4, 999),
    "small loops": {1: 1, 2: 3, 3: 2, 0: 2},
    "long loop under a tail of smaller ids": build_chain(100, 21, 100)
    | build_chain(0, 19, 110),
    "long tail of greater ids": {0: 0} | build_chain(50, 40, 0),
    "random": random_parents(seed=3),
}


def walk_ancestors(parents, node):
    """Return the upward path from `node` and the null, missing or repeated ID that ends it."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def expected_root(parents, node):
    path, last_parent = walk_ancestors(parents, node)
    if last_parent in path:
        return node, "loop", min(path[path.index(last_parent) :]), None
    return node, "headed" if last_parent is None else "broken", path[-1], len(path) - 1


def create_hierarchy_df(spark, parents):
    rows = [(node, parent, 1, node % 5) for node, parent in parents.items()]
    return spark.createDataFrame(rows, "id long, parent long, one long, weight long")


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_find_roots_matches_naive_traversal(spark, parents):
    roots_df = find_roots(
        create_hierarchy_df(spark, parents).coalesce(1), "id", "parent"
    )
    assert to_multiset(roots_df) == to_multiset(
        expected_root(parents, node) for node in parents
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals_count_each_node_once(spark, parents):
    subtrees = {
        node: [m for m in parents if node in walk_ancestors(parents, m)[0]]
        for node in parents
    }
    expected = [
        (node, len(subtree), sum(m % 5 for m in subtree))
        for node, subtree in subtrees.items()
    ]
    totals_df = compute_subtree_totals(
        create_hierarchy_df(spark, parents).coalesce(1),
        "id",
        "parent",
        ["one", "weight"],
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def test_find_roots_resolves_1000_levels_in_10_iterations(spark, monkeypatch):
    strides, original_jump = [], hierarchy._jump
    monkeypatch.setattr(
        hierarchy, "_jump", lambda df, n: strides.append(n) or original_jump(df, n)
    )
    roots_df = find_roots(
        create_hierarchy_df(spark, build_chain(0, 1000, None)).coalesce(1),
        "id",
        "parent",
    )
    assert to_multiset(roots_df) == to_multiset(
        (node, "headed", 999, 999 - node) for node in range(1000)
    )
    assert len(strides) == 10
