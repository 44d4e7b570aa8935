"""Compare top-N Jaccard similarity with a brute-force reference across heavy-user thresholds."""

import random
from collections import defaultdict
from fractions import Fraction
from unittest import mock

import pytest

from askmill.operators import similarity
from tests.support import (
    create_bigint_df,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)


def brute_force_similar_items(interactions, n):
    users_by_item = defaultdict(set)
    for item, user in interactions:
        users_by_item[item].add(user)
    for item, item_users in users_by_item.items():
        candidates = [
            (
                -Fraction(len(item_users & other_users), len(item_users | other_users)),
                other_item,
                len(item_users & other_users),
            )
            for other_item, other_users in users_by_item.items()
            if other_item != item and item_users & other_users
        ]
        for position, (negated_score, other_item, num_shared) in enumerate(
            sorted(candidates)[:n], start=1
        ):
            yield item, position, other_item, num_shared, float(-negated_score)


@pytest.mark.parametrize(
    ("seed", "light_user_items"), [(1, 0), (2, 6), (3, 30), (4, 1000)]
)
def test_most_similar_items_match_brute_force(spark, seed, light_user_items):
    rng = random.Random(seed)
    like_probabilities = [0.9, 0.5, 0.5, 0.3, *[0.15] * 8, *[0.03] * 40]
    interactions = [
        (item, user)
        for user, probability in enumerate(like_probabilities)
        for item in range(120)
        if rng.random() < probability * (6 if item % 40 == 0 else 1)
    ]
    result_df = similarity.find_most_similar(
        create_bigint_df(spark, interactions, "item", "user"), 3, light_user_items
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_similar_items(interactions, 3)
    )


def test_heavy_users_do_not_generate_quadratic_candidate_pairs(spark, monkeypatch):
    rng, num_items = random.Random(5), 900
    interactions = [(item, 0) for item in range(num_items)]
    interactions += [
        (item, user)
        for user in (1, 2)
        for item in range(num_items)
        if rng.random() < 0.7
    ]
    interactions += {
        (rng.randrange(num_items), rng.randrange(3, 300)) for _ in range(num_items)
    }
    pair_counts = []
    original_improve = similarity._improve

    def improve_spy(best_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_improve(best_df, pairs_df, *args)

    monkeypatch.setattr(similarity, "_improve", improve_spy)
    result_df = similarity.find_most_similar(
        create_bigint_df(spark, interactions, "item", "user"), 5
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_similar_items(interactions, 5)
    )
    assert 0 < sum(pair_counts) < 30 * num_items


@pytest.mark.parametrize(("heavy_users", "words"), [(40, 1), (130, 3)])
def test_heavy_users_are_packed_into_bitmap_words(spark, heavy_users, words):
    rng, items = random.Random(6), range(150)
    interactions = [
        (item, user)
        for item in items
        for user in range(heavy_users)
        if rng.random() < 0.3
    ]
    with mock.patch.object(
        similarity, "_improve", wraps=similarity._improve
    ) as improve_spy:
        result_df = similarity.find_most_similar(
            create_bigint_df(spark, interactions, "item", "user"), 5, 20
        )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_similar_items(interactions, 5)
    )
    _, _, bitmaps_df, _ = improve_spy.call_args.args
    assert bitmaps_df.count() <= words * len(items)


def test_light_user_item_pairs_are_not_shuffled_individually(spark):
    rng = random.Random(9)
    num_users = 10
    likes_per_user = 150
    interactions = [
        (item, user)
        for user in range(num_users)
        for item in rng.sample(range(900), likes_per_user)
    ]
    result_df = similarity.find_most_similar(
        create_bigint_df(spark, interactions, "item", "user"), 3
    )
    assert (
        count_shuffled_rows(result_df)
        < num_users * likes_per_user * (likes_per_user - 1) / 2 / 3
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_similar_items(interactions, 3)
    )
