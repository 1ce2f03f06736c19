"""Tests that long MinHash signatures are shuffled once per item, not once per item per task."""

from cotaste.operators import minhash, similarity
from tests.support import assert_rows_equal, traffic


def test_signatures_are_fully_aggregated_before_shuffle(spark, as_if_large):
    ratings_df = spark.range(40_000).selectExpr(
        "xxhash64(id) AS user_id", "id % 1000 AS item_id"
    )
    rater_sets = similarity.item_rater_sets(ratings_df)
    with traffic(spark) as shuffle_metrics:
        assert (
            len(
                minhash.random_signatures(
                    rater_sets, minhash.Banding(4), seed=1
                ).collect()
            )
            == 1000
        )
    assert shuffle_metrics.rows == 1000


def test_bitmaps_are_not_shuffled_to_buckets_with_few_collisions(spark, as_if_large):
    """Only the first and last items have raters in common."""
    ratings_df = spark.range(2001 * 30).selectExpr(
        "id % 60000 AS user_id", "id DIV 30 AS item_id"
    )
    rater_sets = similarity.item_rater_sets(ratings_df)
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(
            similarity.similar_items_high_recall(rater_sets), [(0, 2000, 30, 1.0)]
        )
    assert 0 < shuffle_metrics.bytes < 2001 * 2400
