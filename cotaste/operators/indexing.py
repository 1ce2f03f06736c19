"""Dense indexes for sparse ids, and the binary item-user interaction matrix built on them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ratings import PAIR_KEY, distinct_pairs
from cotaste.plans.ordering import add_global_row_number
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join
from cotaste.plans.tasks import run_concurrently


def dense_id_index(rows: DataFrame, column: str) -> DataFrame:
    """Return ``id, idx``: the distinct non-null values of a column, numbered from 0 in ascending order."""
    ids = rows.select(column).toDF("id").filter("id IS NOT NULL").distinct()
    return add_global_row_number(ids, "id", "idx")


def build_user_item_indexes(ratings: DataFrame) -> list[DataFrame]:
    """Return the dense user index and the dense item index."""
    return run_concurrently(
        ratings.sparkSession,
        *(partial(dense_id_index, ratings, column) for column in PAIR_KEY),
    )


def interaction_matrix(ratings: DataFrame) -> DataFrame:
    """Return ``item_idx, user_idx, n_raters`` for every nonzero entry of the interaction matrix."""
    interactions = store(distinct_pairs(ratings))
    user_index, item_index = build_user_item_indexes(interactions)
    rater_counts = interactions.groupBy("item_id").agg(F.expr("count(*) AS n_raters"))
    indexes = {
        "user_id": user_index.toDF("user_id", "user_idx"),
        "item_id": store(
            item_index.toDF("item_id", "item_idx").join(rater_counts, "item_id")
        ),
    }
    return lookup_join(interactions, indexes).select("item_idx", "user_idx", "n_raters")


def interaction_vectors(ratings: DataFrame, segment_width: int = 65_536) -> DataFrame:
    """Return the matrix rows as sparse vectors: ``item_idx, n_raters, segment, users``.

    Each row is split into segments of ``segment_width`` columns, which bounds the size of the
    sorted ``users`` array even for the most popular item.
    """
    return (
        interaction_matrix(ratings)
        .groupBy(
            "item_idx", "n_raters", F.expr(f"user_idx DIV {segment_width} AS segment")
        )
        .agg(F.expr("sort_array(collect_list(user_idx)) AS users"))
    )


def _map_pair_ids(pairs: DataFrame, index: DataFrame, key_prefix: str) -> DataFrame:
    lookups = {
        f"{key_prefix}_{side}": index.selectExpr(
            f"id AS id_{side}", f"idx AS idx_{side}"
        )
        for side in "ab"
    }
    return lookup_join(pairs, lookups)


def encode_pair_ids(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``idx_a, idx_b`` to rows with ``id_a, id_b``, dropping rows with an unknown id."""
    return _map_pair_ids(pairs, index, "id")


def decode_pair_ids(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``id_a, id_b`` to rows with ``idx_a, idx_b``, dropping rows with an unknown index."""
    return _map_pair_ids(pairs, index, "idx")
