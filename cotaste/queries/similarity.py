"""Queries that run and evaluate item similarity searches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import similarity as jobs
from cotaste.operators import nearest_items, similarity
from cotaste.operators.evaluation import pair_precision_recall
from cotaste.plans.scratch import frees_intermediates, scratch_path
from cotaste.plans.tasks import run_concurrently
from cotaste.queries.tables import load_rating_log, load_related_items, get_table_path

SimilaritySearch = Callable[[DataFrame], DataFrame]


@frees_intermediates
def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-hash MinHash signature of each item's rater set."""
    signatures_df = similarity.minhash_signatures(load_rating_log(spark, data_dir))
    return signatures_df.selectExpr(
        "item_id", "signature[0] AS h1", "signature[1] AS h2"
    )


@frees_intermediates
def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate item pairs that match on at least one of the two MinHash values."""
    return similarity.lsh_candidates(
        similarity.minhash_signatures(load_rating_log(spark, data_dir))
    )


@frees_intermediates
def similar_items_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs with Jaccard similarity >= 0.5 found by two-hash MinHash LSH."""
    return jobs.similar_items_jaccard(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark)
    ).rows


@frees_intermediates
def similar_items_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with cosine similarity >= 0.5 using an approximate search that may miss some."""
    return jobs.similar_items_cosine(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark)
    ).rows


@frees_intermediates
def similar_items_high_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with Jaccard similarity >= 0.5 using a high-recall approximate search."""
    return similarity.similar_items_high_recall(load_rating_log(spark, data_dir)).drop(
        "n_common"
    )


@frees_intermediates
def exact_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item pairs with Jaccard similarity >= 0.5."""
    path = get_table_path(data_dir, "ratings")
    return jobs.exact_similar_items(spark, "jaccard", path, scratch_path(spark)).rows


@frees_intermediates
def exact_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item pairs with cosine similarity >= 0.5."""
    path = get_table_path(data_dir, "ratings")
    return jobs.exact_similar_items(spark, "cosine", path, scratch_path(spark)).rows


@frees_intermediates
def score_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common rater count and exact Jaccard similarity of each supplied pair."""
    paths = get_table_path(data_dir, "ratings"), get_table_path(data_dir, "item_pairs")
    return jobs.score_item_pairs(spark, *paths, scratch_path(spark)).rows


@frees_intermediates
def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar items per item, for a "people also rated" list."""
    return nearest_items.top_similar_items(load_rating_log(spark, data_dir))


def _evaluate_search_quality(
    ratings: DataFrame, approx_fn: SimilaritySearch, exact_fn: SimilaritySearch
) -> DataFrame:
    raters = similarity.item_rater_sets(ratings)
    approx_df, exact_df = run_concurrently(
        ratings.sparkSession, lambda: approx_fn(raters), lambda: exact_fn(raters)
    )
    return pair_precision_recall(approx_df, exact_df)


@frees_intermediates
def jaccard_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of two-hash MinHash LSH against the exact Jaccard pairs."""
    search_fns = similarity.similar_items_jaccard, similarity.exact_jaccard_pairs
    return _evaluate_search_quality(load_rating_log(spark, data_dir), *search_fns)


@frees_intermediates
def cosine_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of the approximate cosine search against the exact cosine pairs."""
    search_fns = similarity.similar_items_cosine, similarity.exact_cosine_pairs
    return _evaluate_search_quality(
        load_rating_log(spark, data_dir), *search_fns
    ).selectExpr("tp + fn AS n_true", "*")


@frees_intermediates
def pair_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of the supplied pairs against the exact Jaccard pairs."""
    exact_df = similarity.exact_jaccard_pairs(load_rating_log(spark, data_dir))
    return pair_precision_recall(load_related_items(spark, data_dir), exact_df)
