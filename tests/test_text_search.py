"""Test sharded text search results and shuffle volume."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest

from askmill.operators.text_search import search
from tests.support import collect_sorted_rows, count_shuffled_rows


def run_search(spark, documents, queries, n):
    items_df, queries_df = (
        spark.createDataFrame(
            pa.table({id_column: range(len(token_lists)), "words": token_lists})
        )
        for id_column, token_lists in (("item", documents), ("query", queries))
    )
    return search(items_df, queries_df, n)


def test_common_term_matches_are_not_shuffled(spark, as_if_large):
    documents = [list("abcdefghij")] * 3000
    queries = list(combinations("abcdefghij", 3))
    matches_df = run_search(spark, documents, queries, 1)
    assert count_shuffled_rows(matches_df) < len(documents) * len(queries) / 10
    assert [row[:3] for row in collect_sorted_rows(matches_df)] == [
        (query_id, 1, 0) for query_id in range(len(queries))
    ]
