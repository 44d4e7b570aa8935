import itertools
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from askmill.llm import count_tree, jaccard
from askmill.llm.blocking import SimilarityConfig
from askmill.llm.components import label_components
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_prose,
    build_shingle_set,
    to_string_array,
    add_conflicting_columns,
)
from tests.support import create_bigint_df, collect_sorted_rows


def families(seed):
    """Generate clusters of edited copies with similarities above and below the thresholds.

    The result also includes short texts and texts that share a common passage.
    """
    rng, texts = random.Random(seed), []
    for length, num_variants in ((12, 8), (40, 12), (150, 60), (900, 8)):
        cluster = [generate_prose(seed + length, length)]
        for variant in range(num_variants):
            parent_words = rng.choice(cluster).split()
            truncated = " ".join(
                parent_words[rng.choice([0, 0, len(parent_words) // 12]) :]
            )
            cluster.append(
                replace_words(truncated, variant, rng.randint(0, 2 + length // 60))
            )
        texts += cluster
    texts += [
        f"{generate_prose(seed, 80)} {generate_prose(i, rng.randint(0, 25))}"
        for i in range(40)
    ]
    return texts + [generate_prose(i, rng.randint(1, 6)) for i in range(30)]


def brute_force_pairs(texts, similarity):
    shingle_sets = [build_shingle_set(text, similarity.width) for text in texts]
    return [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= similarity.ratio
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for i, j, *_ in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(1, 0.5), SimilarityConfig(3, 0.9), SimilarityConfig(2, 1)],
)
def test_count_tree_finds_all_similar_pairs(similarity):
    texts = families(1)
    shingle_sets = similarity.shingles(to_string_array(*texts)).distinct()
    actual = count_tree.find_similar_set_pairs(shingle_sets, similarity.ratio)
    assert sorted(actual) == brute_force_pairs(texts, similarity)


def test_pruning_limits_candidate_pair_verification():
    shingle_sets = SimilarityConfig().shingles(to_string_array(*families(1))).distinct()
    with mock.patch.object(
        count_tree, "overlap", wraps=count_tree.overlap
    ) as overlap_spy:
        pairs = list(count_tree.find_similar_set_pairs(shingle_sets, Fraction(4, 5)))
    assert overlap_spy.call_count < 1.5 * len(pairs)


def test_near_duplicate_group_emits_only_spanning_tree_edges():
    texts = [replace_words(generate_prose(0, 300), i, 1) for i in range(500)]
    shingle_sets = SimilarityConfig().shingles(to_string_array(*texts)).distinct()
    assert (
        len(
            list(
                count_tree.find_similar_set_pairs(
                    shingle_sets, Fraction(4, 5), np.arange(500)
                )
            )
        )
        == 499
    )


@pytest.mark.parametrize(
    "similarity, page_sets", [(SimilarityConfig(3, 0.9), 8), (SimilarityConfig(), 1000)]
)
def test_duplicate_groups_match_brute_force(spark, similarity, page_sets):
    texts = families(page_sets)
    labels = label_connected_components(
        len(texts), brute_force_pairs(texts, similarity)
    )
    with mock.patch.object(jaccard, "PAGE_SETS", page_sets):
        groups_df = jaccard.find_duplicate_groups(
            documents(spark, enumerate(texts)), similarity
        )
    assert collect_sorted_rows(groups_df) == [
        (
            i,
            len(build_shingle_set(text, similarity.width)),
            labels[i],
            labels.count(labels[i]),
        )
        for i, text in enumerate(texts)
    ]


def test_pairs_between_equivalence_classes_match_brute_force(spark, as_if_large):
    texts = families(3)
    all_pairs = brute_force_pairs(texts, SimilarityConfig())
    class_ids = label_connected_components(
        len(texts), [pair for pair in all_pairs if pair[2] == pair[3]]
    )
    with mock.patch.object(jaccard, "PAGE_SETS", 16):
        pairs_df, members_df = jaccard.find_similar_pairs(
            documents(spark, enumerate(texts))
        )
    assert collect_sorted_rows(members_df) == list(enumerate(class_ids))
    assert collect_sorted_rows(pairs_df) == [
        (i, j, intersection_size / union_size)
        for i, j, intersection_size, union_size in all_pairs
        if class_ids[i] == i and class_ids[j] == j
    ]


LONG_TEXT = generate_prose(5, 150_000)
EDGE_CASE_ROWS = [
    # Null, empty and whitespace-only texts, including a duplicate row.
    *[(1, None), (2, ""), (3, " \n"), (3, " \n")],
    # Only ASCII letters are lowercased, and a short text forms a single shingle.
    *[(4, "Two  WORDS"), (5, "two\twords"), (6, "É"), (7, "é")],
    # Similarity exactly at the threshold: 4 of 5 shingles are shared.
    *[(8, "a b c d e f g h i"), (9, "a b c d e f g h")],
    # Null ids, a duplicate row, and two different texts with the same id.
    *[
        (None, "two words"),
        (None, "alone"),
        (10, "again"),
        (10, "again"),
        (10, "another"),
    ],
    *[
        (12, LONG_TEXT),
        (11, replace_words(LONG_TEXT, 1, 100)),
        (13, f"{LONG_TEXT[:400_000]} {generate_prose(6, 90_000)}"),
    ],
]


def test_duplicate_groups_handle_edge_case_rows(spark):
    groups_df = jaccard.find_duplicate_groups(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_rows(
        groups_df.select("doc_id", "component_id", "component_size")
    ) == [
        *[(None, None, 1), (None, 4, 3), (1, 1, 1), (2, 2, 1), (3, 3, 2), (3, 3, 2)],
        *[(4, 4, 3), (5, 4, 3), (6, 6, 1), (7, 7, 1), (8, 8, 2), (9, 8, 2)],
        *[(10, 10, 1), (10, 10, 2), (10, 10, 2), (11, 11, 2), (12, 11, 2), (13, 13, 1)],
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = jaccard.keep_one_per_group(docs)
    rows = collect_sorted_rows(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(
        collect_sorted_rows(docs)
    )
    assert [row[0] for row in rows] == [None, 1, 2, 3, 4, 6, 7, 8, 10, 10, 11, 13]


def test_labels_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [(101, i) for i in range(102, 200)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    expected = label_connected_components(400, edges)
    labels = dict(
        collect_sorted_rows(
            label_components(create_bigint_df(spark, edges, "source", "target"), 60)
        )
    )
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_config(width, threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(width, threshold)
