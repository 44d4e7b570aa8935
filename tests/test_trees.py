"""Test the pointer-jumping tree operators against naive traversal."""

import math
import random
from collections import Counter, defaultdict

import pytest

from askmill.operators.trees import Forest, preorder
from tests.support import create_bigint_df, sort_rows, collect_sorted_rows


def chain(start_id, length, above=None):
    return {
        node: above if node == start_id else node - 1
        for node in range(start_id, start_id + length)
    }


def make_edge_case_graph():
    """Build a wide tree, rooted and orphaned chains, a self-loop and a cycle with a long tail."""
    rng = random.Random(1)
    parents = {node: rng.choice([1, rng.randrange(1, node)]) for node in range(2, 300)}
    parents |= {1: None, 900: 900} | chain(1000, 300) | chain(2000, 36, above=-1)
    return parents | chain(3000, 7, above=3006) | chain(4000, 50, above=3002)


def get_ancestor_path(parents, node):
    """Return the path from ``node`` to its topmost ancestor, or None if it enters a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        path.append(parents[path[-1]])
        if len(path) > len(parents):
            return None
    return path


def check_forest(spark, parents):
    forest = Forest.climb(create_bigint_df(spark, parents.items(), "id", "parent_id"))
    paths = [path for node in parents if (path := get_ancestor_path(parents, node))]
    assert collect_sorted_rows(forest.tops().drop("weight")) == sort_rows(
        (path[0], path[-1], len(path) - 1, parents[path[-1]] is not None)
        for path in paths
    )
    descendant_counts, heights = Counter(), Counter()
    for path in paths:
        for distance, node in enumerate(path):
            descendant_counts[node] += distance > 0
            heights[node] = max(heights[node], distance)
    expected_subtrees = [
        (node, descendant_counts[node], heights[node])
        for node in sorted(descendant_counts)
    ]
    assert collect_sorted_rows(forest.subtrees()) == expected_subtrees
    return forest


def test_forest_handles_mixed_trees_and_cycles(spark):
    check_forest(spark, make_edge_case_graph())


def test_pass_count_is_logarithmic_in_depth_for_large_tables(spark, as_if_large):
    assert len(check_forest(spark, make_edge_case_graph()).levels) == math.ceil(
        math.log2(300)
    )


@pytest.mark.parametrize("length", [5, 6, 7])
def test_orphaned_chain_ending_at_pass_boundary_is_not_treated_as_cycle(spark, length):
    check_forest(spark, chain(1, length, above=-1) | {99: 99})


def test_preorder_matches_depth_first_traversal(spark):
    parents = make_edge_case_graph() | {2000: None}
    scopes = {node: node // 2000 for node in parents}
    children = defaultdict(list)
    for node in sorted(parents):
        children[scopes[node], parents[node]].append(node)
    expected = []
    for scope in set(scopes.values()):
        stack = [(node, 0) for node in reversed(children[scope, None])]
        position = 0
        while stack:
            node, depth = stack.pop()
            position += 1
            expected.append((node, scope, position, depth))
            stack += [(child, depth + 1) for child in reversed(children[scope, node])]
    rows = [(node, scopes[node], parent) for node, parent in parents.items()]
    nodes_df = create_bigint_df(spark, rows, "id", "scope", "parent_id")
    assert collect_sorted_rows(preorder(nodes_df, "scope")) == sort_rows(expected)
