"""Tests for user-user Pearson correlation over co-rated items, whether or not the users share a top item."""

import random
import statistics
from itertools import combinations

import pytest

from cotaste.operators import pearson
from cotaste.plans.scratch import store
from tests.support import RATINGS_SCHEMA, assert_rows_equal, traffic


@pytest.mark.parametrize("only_common_items_fit", [False, True])
def test_weights_are_exact_for_rare_and_popular_items(
    frame, monkeypatch, only_common_items_fit
):
    monkeypatch.setattr(pearson, "BLOCK_ROWS", 25)
    if only_common_items_fit:
        monkeypatch.setattr(pearson, "FEW_RATERS", 20)
        monkeypatch.setattr(pearson, "is_small", lambda items_df: items_df.count() < 8)
    rng = random.Random(1)
    item_probs = [0.7, 0.6, 0.5, 0.3, 0.2, 0.2, 0.1, 0.1]
    users = [
        {
            item: rng.randint(1, 5)
            for item, p in enumerate(item_probs)
            if rng.random() < p
        }
        for _ in range(70)
    ]
    expected = []
    for (id_a, a), (id_b, b) in combinations(enumerate(users), 2):
        x, y = (
            [ratings[item] for item in sorted(a.keys() & b.keys())]
            for ratings in (a, b)
        )
        if (
            len(set(x)) > 1
            and len(set(y)) > 1
            and (weight := round(statistics.correlation(x, y), 9))
        ):
            expected.append((id_a, id_b, len(x), weight))
    rows = [
        (user, item, float(rating))
        for user, ratings in enumerate(users)
        for item, rating in ratings.items()
    ]
    assert_rows_equal(pearson.pearson_users(frame(RATINGS_SCHEMA, rows)), expected)


def test_each_user_pair_is_shuffled_once(spark, as_if_large):
    """Every user rates item -1 and one of ten other items."""
    ratings_expr = "stack(2, -1L, 1d, id % 10, 5d) AS (item_id, rating)"
    train_df = store(spark.range(1000).selectExpr("id AS user_id", ratings_expr))
    n_pairs = 10 * 100 * 99 // 2
    with traffic(spark) as shuffle_metrics:
        assert pearson.pearson_users(train_df).count() == n_pairs
    assert n_pairs <= shuffle_metrics.rows < 1.5 * n_pairs


def test_co_ratings_are_shuffled_as_raw_values_not_partial_sums(spark, as_if_large):
    """Every user rates item -1 and one of 500 other items."""
    ratings_expr = "stack(2, -1L, 1d, id % 500, 2d + pmod(xxhash64(id), 7) / 2) AS (item_id, rating)"
    train_df = store(spark.range(20_000).selectExpr("id AS user_id", ratings_expr))
    n_pairs = 500 * 40 * 39 // 2
    weights_df = pearson.pearson_users(train_df)
    with traffic(spark) as shuffle_metrics:
        assert weights_df.count() == n_pairs
    assert 0 < shuffle_metrics.bytes < 20 * n_pairs
