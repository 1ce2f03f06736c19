"""Queries that load, merge, split, index and summarise ratings."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import ratings as jobs
from cotaste.operators import indexing, ratings
from cotaste.plans.scratch import scratch_path
from cotaste.queries.labels import labelled_union
from cotaste.queries.tables import (
    load_rating_log,
    load_related_items,
    get_split_paths,
    get_table_path,
    load_train_and_holdout,
)


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's line counts by status and whether it passes strict validation."""
    return jobs.validate_rating_files(
        spark, get_table_path(data_dir, "rating_lines")
    ).rows


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the input files into typed columns."""
    path = get_table_path(data_dir, "rating_lines")
    return jobs.load_rating_files(spark, path, scratch_path(spark)).rows


def load_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first two fields of the input files as strings."""
    path = get_table_path(data_dir, "rating_lines")
    return jobs.load_basket_files(spark, path, scratch_path(spark)).rows


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files into the current ratings and report the outcome for each user-item pair."""
    paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_lines"
    )
    return jobs.upsert_ratings(spark, *paths, scratch_path(spark)).rows


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating log excluding the holdout pairs."""
    return jobs.holdout_split(
        spark, *get_split_paths(data_dir), scratch_path(spark)
    ).rows


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct users, items and user-item pairs, and the total row count."""
    return ratings.distinct_entities(load_rating_log(spark, data_dir))


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user IDs and item IDs to contiguous zero-based indexes."""
    user_index_df, item_index_df = indexing.build_user_item_indexes(
        load_rating_log(spark, data_dir)
    )
    return labelled_union("side", {"user": user_index_df, "item": item_index_df})


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the binary item-user matrix."""
    return indexing.interaction_matrix(load_rating_log(spark, data_dir))


def interaction_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the item-user matrix as sparse vectors, split into segments of bounded size."""
    vectors_df = indexing.interaction_vectors(load_rating_log(spark, data_dir))
    return vectors_df.selectExpr(
        "* EXCEPT (users)", "array_join(CAST(users AS array<string>), ',') AS users"
    )


def translate_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied item pairs with the matrix indexes of both items."""
    item_index_df = indexing.dense_id_index(load_rating_log(spark, data_dir), "item_id")
    pairs_df = indexing.encode_pair_ids(
        load_related_items(spark, data_dir), item_index_df
    )
    return pairs_df.select("idx_a", "idx_b", "id_a", "id_b", "score")


def training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of the training ratings per user and per item."""
    train_df, _ = load_train_and_holdout(spark, data_dir)
    means_by_side = {
        "user": ratings.user_means(train_df),
        "item": ratings.item_means(train_df),
    }
    return labelled_union("side", means_by_side).toDF("side", "id", "n", "rating_avg")


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training rating with the user's mean rating over all other items."""
    train_df, _ = load_train_and_holdout(spark, data_dir)
    return ratings.leave_one_out_means(train_df)
