"""Test training data preparation, ID indexing and interaction vectors."""

from math import inf, nan

from cotaste.operators import indexing, ratings
from tests.support import (
    USER_ITEM_SCHEMA,
    RATING_LOG_SCHEMA,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_rows_equal,
)


def test_projects_arbitrary_columns_to_rating_log(frame):
    source_df = frame(
        "asin string, stars string, who string, seen bigint", [("a", "4.5", "u", 7)]
    )
    log_df = ratings.project_ratings(
        source_df, item="asin", rating="stars", user="who", order="seen"
    )
    assert_rows_equal(ratings.current_ratings(log_df), [("u", "a", 4.5)])


def test_training_keeps_latest_finite_rating_and_excludes_holdout_pairs(frame):
    log_rows = [
        (5, 1, 1, 0.0),
        (1, 1, 1, 3.0),
        (6, 1, 1, None),
        (7, 1, 1, nan),
        (8, 1, 2, -inf),
        (9, 1, 3, 2.0),
    ]
    holdout_df = frame(RATINGS_SCHEMA, [(1, 3, None), (1, 3, 5.0)])
    assert_rows_equal(
        ratings.training_ratings(frame(RATING_LOG_SCHEMA, log_rows), holdout_df),
        [(1, 1, 0.0)],
    )


def test_pair_id_encoding_round_trips(frame, as_if_large):
    index_df = indexing.dense_id_index(
        frame(USER_ITEM_SCHEMA, [(0, 2**40), (0, -5), (1, 30), (2, 30)]), "item_id"
    )
    pairs = [(2**40, -5), (30, 30), (30, 30)]
    encoded_df = indexing.encode_pair_ids(
        frame(PAIRS_SCHEMA, [*pairs, (30, 31)]), index_df
    ).select("idx_a", "idx_b")
    assert_rows_equal(encoded_df, [(2, 0), (1, 1), (1, 1)])
    assert_rows_equal(
        indexing.decode_pair_ids(encoded_df, index_df).select("id_a", "id_b"), pairs
    )


def test_interaction_vectors_are_split_into_bounded_segments(frame):
    interactions_df = frame(
        USER_ITEM_SCHEMA, [(10, 7), (30, 7), (20, 7), (20, 7), (30, 9)]
    )
    vectors_df = indexing.interaction_vectors(interactions_df, segment_width=2)
    assert_rows_equal(vectors_df, [(0, 3, 0, [0, 1]), (0, 3, 1, [2]), (1, 1, 1, [2])])
