"""Test the nearest-item search with the query plans used for large inputs."""

from cotaste.operators.nearest_items import top_similar_items
from cotaste.plans.scratch import store
from tests.support import assert_rows_equal, traffic, collect_tuples


def test_large_input_plan_returns_same_items_and_pairs_raters_in_one_shuffle(
    spark, request
):
    """Each user rated both items in one of 100 disjoint item pairs."""
    ratings_df = store(
        spark.range(40_000).selectExpr("id DIV 2 AS user_id", "id % 200 AS item_id")
    )
    expected = collect_tuples(top_similar_items(ratings_df))
    request.getfixturevalue("as_if_large")
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(top_similar_items(ratings_df), expected)
    assert len(expected) == 200 and 0 < shuffle_metrics.rows < 7.5 * 40_000
