"""Test PageRank against dense power iteration and connected components against set unions."""

import random
from unittest import mock

import numpy as np
import pytest

from askmill.operators import graphs
from askmill.operators.graphs import connected_components, pagerank
from tests.support import create_bigint_df, collect_sorted_rows


def test_pagerank_with_duplicate_edges_and_dangling_nodes(spark):
    rng = random.Random(2)
    num_nodes = 40
    damping = 0.7
    iterations = 7
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(15, 30)])) for _ in range(150)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    np.add.at(weights, tuple(zip(*edges)), 1)
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * scores @ (
            weights / weights.sum(axis=1)[:, None]
        )
    edges_df = create_bigint_df(spark, edges, "source", "target")
    ranks_df = pagerank(spark.range(num_nodes), edges_df, iterations, damping)
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_connected_components_with_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, leaf) for leaf in range(250, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    components = {node: {node} for node in range(650)}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        spark.range(650), create_bigint_df(spark, edges, "source", "target")
    )
    assert collect_sorted_rows(result_df) == [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_pagerank_joins_edges_from_zero_in_degree_nodes_once(spark):
    edges = [
        (source, target)
        for source in range(100)
        for target in range(3)
        if source != target
    ]
    with mock.patch.object(graphs, "lookup", wraps=graphs.lookup) as lookup_spy:
        ranks_df = pagerank(
            spark.range(100),
            create_bigint_df(spark, edges, "source", "target"),
            2,
            0.85,
        )
    assert sum(score for _, score in collect_sorted_rows(ranks_df)) == pytest.approx(1)
    assert sum(call.args[0].count() for call in lookup_spy.call_args_list) < 1.1 * len(
        edges
    )
