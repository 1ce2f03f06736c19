"""Tests that recommender comparison generates recommendations only for the users being evaluated."""

import pytest

from cotaste.jobs.suggestions import compare_recommenders
from cotaste.operators.ratings import store_training_tables
from tests.support import (
    USER_ITEM_SCHEMA,
    RATING_LOG_SCHEMA,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_rows_equal,
    traffic,
)


def test_trains_on_all_users_but_recommends_only_for_evaluated_users(
    spark, frame, tmp_path
):
    ratings = [
        (user, (user + i) % 40, 1.0 + user % 7 / 2)
        for user in range(3000)
        for i in range(2)
    ]
    tables = {
        "log": frame(
            RATING_LOG_SCHEMA, [(line_id, *row) for line_id, row in enumerate(ratings)]
        ),
        "holdout": frame(RATINGS_SCHEMA, [(0, 2, 5.0)]),
        "pairs": frame(f"{PAIRS_SCHEMA}, score double", [(1, 2, 1.0)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    paths = (str(tmp_path / name) for name in [*tables, "out"])
    with traffic(spark) as metrics:
        (row,) = compare_recommenders(spark, *paths).rows.collect()
    assert (row.item_cf_items, row.item_cf_hits) == ("2", 1)
    assert len(set(row.als_items.split(",")) - {"0", "1"}) == 10
    assert metrics.rows_written < 10 * 3000


@pytest.mark.parametrize(
    "hot", [[], [(9, item_id) for item_id in range(300)], [(9, 9)] * 300]
)
def test_store_training_tables_returns_all_and_latest_ratings(frame, as_if_large, hot):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 1), (None, 1), *hot]
    rating_log = [
        (line_id, *pair, float(line_id)) for line_id, pair in enumerate(pairs)
    ]
    expected_train = [row[1:] for row in rating_log if row[1:3] != (1, 2)]
    train_df, latest_df = store_training_tables(
        frame(RATING_LOG_SCHEMA, [*rating_log, (999, 2, 1, None)]),
        frame(USER_ITEM_SCHEMA, [(1, 2), (1, 2)]),
    )
    assert_rows_equal(train_df, expected_train)
    assert_rows_equal(latest_df, {row[:2]: row for row in expected_train}.values())
