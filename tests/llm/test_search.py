import numpy as np
import pytest

from askmill.llm.search import (
    SearchConfig,
    PivotTable,
    choose_pivots,
    distances,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def brute_force_neighbors(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in rows
            if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        neighbors += [(query_id, rank, i, -neg_score) for rank, (neg_score, i) in top_k]
    return sorted(neighbors)


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (20, 32))
    return centroids[rng.integers(20, size=count)] + rng.integers(
        -spread, spread, (count, 32)
    )


@pytest.mark.parametrize("spread, most_evaluated", [(5, 0.15), (500, 1.0)])
def test_pivot_pruning_is_exact_and_skips_other_clusters(spread, most_evaluated):
    matrix = generate_clustered_vectors(2000, spread)
    pivot_dists = distances(matrix, choose_pivots(matrix[:300], 32))
    index = PivotTable(np.arange(2000), matrix, pivot_dists)
    rows = list(enumerate(matrix.tolist()))
    for i in range(30):
        neighbors = zip(*index.search(i, matrix[i], pivot_dists[i], 5))
        assert list(neighbors) == [
            row[2:] for row in brute_force_neighbors(rows, [rows[i]], 5)
        ]
    assert index.evaluated <= most_evaluated * 30 * 2000


@pytest.mark.parametrize("bits", [9, 10, 12, 24, 25, 27, 29])
def test_scores_are_exact_at_every_magnitude(bits):
    matrix = 2**bits + np.random.default_rng(bits).integers(-3, 4, (100, 8))
    pivot_dists = distances(matrix, choose_pivots(matrix, 4))
    index = PivotTable(np.arange(100), matrix, pivot_dists)
    rows = list(enumerate(matrix.tolist()))
    for i in range(10):
        neighbors = zip(*index.search(i, matrix[i], pivot_dists[i], 5))
        assert list(neighbors) == [
            row[2:] for row in brute_force_neighbors(rows, [rows[i]], 5)
        ]


def test_sharded_search_matches_brute_force_with_many_ties(spark, as_if_large):
    matrix = np.random.default_rng(0).integers(-2, 3, (300, 4))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -20))
    config = SearchConfig(pivots=4, sample_rows=20, shard_rows=70, block_queries=10)
    result = top_inner_products(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows[::10]), 5, config
    )
    assert collect_sorted_rows(result) == brute_force_neighbors(rows, rows[::10], 5)


def test_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, []),
        (3, [1, 1, 7]),
        (4, [-3]),
        (4, [-3]),
        (5, [2**61, 1]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])]
    )
    vectors_df = add_conflicting_columns(vectors_df)
    expected = brute_force_neighbors(valid_rows, dict(valid_rows).items(), 9)
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 9)) == expected
    )
    assert (
        collect_sorted_rows(top_inner_products(vectors_df.limit(0), vectors_df, 9))
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    embeddings = spark.createDataFrame(
        enumerate(rows), "id int, embedding array<float>"
    )
    quantized = [
        row[1]
        for row in collect_sorted_rows(
            embeddings.select("id", quantize("embedding", 256))
        )
    ]
    assert quantized == [[128, -1], [], None, None, None, None, None]
