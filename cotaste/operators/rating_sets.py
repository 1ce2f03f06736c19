"""Build training and evaluation rating datasets from parsed reviews with a ``line_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.indexing import build_user_item_indexes
from cotaste.operators.ratings import PAIR_KEY
from cotaste.operators.reviews import join_reviews_metadata
from cotaste.plans.scratch import RollingCheckpoint, store_with_count
from cotaste.plans.skew import lookup_join

MIN_RATINGS = 3


def _latest_per_pair(reviews: DataFrame, item_col: str) -> DataFrame:
    latest = F.expr("max(struct(line_id, overall AS rating, unix_time)) AS latest")
    grouped = reviews.groupBy(
        F.col("reviewer").alias("user_id"), F.col(item_col).alias("item_id")
    )
    return grouped.agg(latest).select(*PAIR_KEY, "latest.*")


def _filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    valid_reviews = reviews.filter("status = 'ok' AND reviewer IS NOT NULL")
    return valid_reviews.select("line_id", "reviewer", "asin", "overall", "unix_time")


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, line_id, rating, unix_time`` from the last valid line per reviewer and product."""
    return _latest_per_pair(_filter_valid_reviews(reviews), "asin")


def brand_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``product_ratings``, but with brands as items; a review applies to every brand of its product."""
    product_brands = products.select("asin", "brand").distinct()
    return _latest_per_pair(
        join_reviews_metadata(_filter_valid_reviews(reviews), product_brands), "brand"
    )


def filter_k_core(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Materialize the k-core: the largest subset where every user and item has at least ``min_ratings`` rows.

    Removing a user can push an item below the threshold, and vice versa. Each iteration removes all users
    and items currently below it, so the number of iterations is the length of the longest such cascade.
    """
    checkpoint = RollingCheckpoint(ratings.sparkSession)
    while True:
        ratings = checkpoint.store(ratings)
        counts = ratings.groupingSets([[key] for key in PAIR_KEY], *PAIR_KEY).count()
        infrequent, n_infrequent = store_with_count(
            counts.filter(F.col("count") < min_ratings)
        )
        if not n_infrequent:
            return ratings
        ratings = lookup_join(
            ratings,
            {key: infrequent.select(key).dropna() for key in PAIR_KEY},
            "left_anti",
        )


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Flag each user's latest rating as ``held_out``, ordering by ``unix_time`` (nulls first), then ``line_id``."""
    recency_key = "struct(unix_time, line_id, item_id)"
    latest = ratings.groupBy("user_id").agg(F.expr(f"max({recency_key}) AS latest"))
    flagged = lookup_join(ratings, {"user_id": latest}).withColumn(
        "held_out", F.expr(f"{recency_key} = latest")
    )
    return flagged.drop("latest")


def encode_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encode ids as zero-based integers, keeping the originals as ``reviewer, asin``; also return both indexes."""
    user_index, item_index = build_user_item_indexes(ratings)
    user_index = user_index.toDF("reviewer", "user_id")
    item_index = item_index.toDF("asin", "item_id")
    renamed = ratings.withColumnsRenamed({"user_id": "reviewer", "item_id": "asin"})
    return (
        lookup_join(renamed, {"reviewer": user_index, "asin": item_index}),
        user_index,
        item_index,
    )
