"""Tests that a large rating log is deduplicated into training ratings with bounded partition sizes."""

from collections import Counter

import pytest

from cotaste.operators.ratings import training_ratings
from cotaste.plans import sizing
from cotaste.plans.scratch import store
from tests.support import (
    USER_ITEM_SCHEMA,
    RATING_LOG_SCHEMA,
    assert_rows_equal,
    collect_tuples,
)


def test_partition_size_stays_bounded_for_large_rating_log(
    spark, frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "GROUPING_TASK_BYTES", 20_000, raising=False)
    columns = (
        "id AS line_id",
        "xxhash64(id DIV 4) AS user_id",
        "xxhash64(id) AS item_id",
        "3d AS rating",
    )
    train_df = training_ratings(
        store(spark.range(40_000).selectExpr(*columns)),
        frame(USER_ITEM_SCHEMA, [(1, 1)]),
    )
    partition_sizes = Counter(
        collect_tuples(train_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 2500


@pytest.mark.parametrize(
    "hot", [[], [(9, item) for item in range(300)], [(9, 9)] * 300]
)
def test_hot_users_and_hot_pairs_do_not_change_training_ratings(
    frame, as_if_large, hot
):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 1), (None, 1), *hot]
    rating_log = [
        (line_id, *pair, float(line_id)) for line_id, pair in enumerate(pairs)
    ]
    holdout_df = frame(USER_ITEM_SCHEMA, [(1, 2), (1, 2), (7, 7), (None, 1)])
    latest_ratings = {
        (user, item): rating
        for _, user, item, rating in rating_log
        if (user, item) != (1, 2)
    }
    actual_df = training_ratings(
        frame(RATING_LOG_SCHEMA, [*rating_log, (999, 2, 1, None)]), holdout_df
    )
    assert_rows_equal(
        actual_df, [(*pair, rating) for pair, rating in latest_ratings.items()]
    )
