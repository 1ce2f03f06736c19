"""Path helpers and loaders for the query input tables."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.prediction import read_train_holdout_split
from cotaste.sources.filesystem import join_path
from cotaste.sources.readers import read_item_pairs, read_ratings


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return join_path(data_dir, f"{table_name}.parquet")


def get_split_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the rating log and the holdout ratings."""
    return get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "holdout_ratings"
    )


def load_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full rating log."""
    return read_ratings(spark, get_table_path(data_dir, "ratings"))


def load_related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the supplied pairs of related items."""
    return read_item_pairs(spark, get_table_path(data_dir, "item_pairs"))


def load_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised training ratings, deduplicated by user-item pair, and the holdout rows."""
    return read_train_holdout_split(spark, *get_split_paths(data_dir))
