"""Tests for the shuffle volume and skew handling of item similarity searches."""

import pytest

from cotaste.operators import overlap, similarity
from cotaste.plans import skew
from cotaste.plans.scratch import store
from tests.support import assert_rows_equal, traffic, collect_tuples

N_RATINGS = 40_000


@pytest.fixture
def scattered(spark, as_if_large):
    """Return sparse ratings for 2,000 items with almost no raters in common."""
    columns = (
        "pmod(xxhash64(id, 1), 8000) AS user_id",
        "pmod(xxhash64(id, 2), 2000) AS item_id",
    )
    return store(spark.range(N_RATINGS).selectExpr(*columns))


def test_exact_search_shuffles_bounded_rows_per_rating(spark, scattered):
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(similarity.exact_cosine_pairs(scattered), [])
    assert 0 < shuffle_metrics.rows < 5 * N_RATINGS


def test_block_self_join_emits_each_pair_once_for_any_group_size(spark, as_if_large):
    key_expr = "CASE WHEN id < 1200 THEN 0 WHEN id < 1900 THEN id DIV 20 END AS key"
    df = spark.range(2000).selectExpr("id", key_expr, "if(id < 1200, 1200, 20) AS size")
    side_filters = "id % 2 = 0", "id % 3 = 0"
    joined_df = skew.block_self_join(
        df, "key", "size", "abs(a.id - b.id) < 5", ["a.id x", "b.id y"], *side_filters
    )
    nearby_pairs = (
        (a, b)
        for a in range(0, 1900, 2)
        for b in range(max(a - 4, 0), a + 5)
        if b % 3 == 0
    )
    assert_rows_equal(
        joined_df,
        [(a, b) for a, b in nearby_pairs if max(a, b) < 1200 or a // 20 == b // 20],
    )


@pytest.mark.parametrize("value", ["id % 1500", "if(id % 2 = 0, 0, id % 1500)"])
def test_distinct_by_handles_hot_keys_and_duplicates(spark, as_if_large, value):
    df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 300, 1)) AS key", f"{value} AS value"
    )
    assert_rows_equal(skew.distinct_by(df, "key"), set(collect_tuples(df)))


def test_verifying_many_candidates_shuffles_set_members_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    members_df = store(
        spark.range(3000).selectExpr(
            "id AS set_id", "explode(sequence(id, id + 39)) AS member"
        )
    )
    columns = "id AS id_a", "id + 1 AS id_b", "40 AS size_a", "40 AS size_b"
    pairs_df = store(spark.range(2999).selectExpr(*columns))
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(
            overlap.count_common_members(pairs_df, members_df),
            [(i, i + 1, 40, 40, 39) for i in range(2999)],
        )
    assert 0 < shuffle_metrics.rows < 1.3 * 3000 * 40
