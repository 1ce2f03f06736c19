"""Queries on user-based and item-based collaborative filtering."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import hybrid
from cotaste.jobs import prediction as jobs
from cotaste.jobs.reviews import read_products
from cotaste.operators import (
    evaluation,
    item_recommendations,
    neighbourhood,
    pearson,
    predictions,
)
from cotaste.operators.rating_sets import brand_ratings, hold_out_latest
from cotaste.operators.ratings import PAIR_KEY, current_ratings, filter_finite_ratings
from cotaste.operators.reviews import parse_reviews
from cotaste.plans.scratch import frees_intermediates, scratch_path, store
from cotaste.plans.tasks import run_concurrently
from cotaste.queries.labels import labelled_union
from cotaste.queries.tables import (
    load_rating_log,
    load_related_items,
    get_split_paths,
    get_table_path,
    load_train_and_holdout,
)
from cotaste.sources.lines import read_numbered_lines


@frees_intermediates
def pearson_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of ratings for all user pairs eligible to be neighbours."""
    train, _ = load_train_and_holdout(spark, data_dir)
    return pearson.pearson_users(train)


@frees_intermediates
def pearson_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of ratings for the supplied item pairs, in both directions."""
    train, _ = load_train_and_holdout(spark, data_dir)
    return pearson.pearson_items(train, load_related_items(spark, data_dir))


@frees_intermediates
def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven nearest-neighbour users used to predict each held-out user-item pair."""
    return neighbourhood.top_k_neighbours(*load_train_and_holdout(spark, data_dir))


@frees_intermediates
def brand_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's seven nearest neighbours among the reviewers of their most recent brand.

    Most reviewers have the large brands in common, so neighbours are determined by rating similarity.
    """
    reviews = parse_reviews(
        read_numbered_lines(spark, get_table_path(data_dir, "review_lines"))
    )
    ratings = store(
        brand_ratings(
            reviews, read_products(spark, get_table_path(data_dir, "product_lines"))
        )
    )
    split_ratings = store(hold_out_latest(ratings))
    train = filter_finite_ratings(split_ratings.filter("NOT held_out")).select(
        *PAIR_KEY, "rating"
    )
    return neighbourhood.top_k_neighbours(train, split_ratings.filter("held_out"))


@frees_intermediates
def user_cf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw user-based scores, which show how many predictions are clamped or use a fallback."""
    return neighbourhood.user_cf_scores(*load_train_and_holdout(spark, data_dir))


@frees_intermediates
def mean_blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from mean ratings only, as a baseline."""
    return predictions.mean_blend(*load_train_and_holdout(spark, data_dir))


@frees_intermediates
def user_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from each user's seven most correlated neighbours."""
    return jobs.user_based_cf(
        spark, *get_split_paths(data_dir), scratch_path(spark)
    ).rows


@frees_intermediates
def user_based_cf_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based predictions using the legacy formula, for comparison during migration."""
    return neighbourhood.user_based_cf(
        *load_train_and_holdout(spark, data_dir), legacy=True
    )


@frees_intermediates
def item_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from each user's ratings of the supplied related items."""
    paths = *get_split_paths(data_dir), get_table_path(data_dir, "item_pairs")
    return jobs.item_based_cf(spark, *paths, scratch_path(spark)).rows


@frees_intermediates
def item_based_cf_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-based predictions using the legacy formula, for comparison during migration."""
    train, holdout = load_train_and_holdout(spark, data_dir)
    return neighbourhood.item_based_cf(
        train, holdout, load_related_items(spark, data_dir), legacy=True
    )


@frees_intermediates
def item_cf_top_k_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out pairs from their top seven related items, and add scores rescaled to the rating range."""
    train, holdout = load_train_and_holdout(spark, data_dir)
    related_items = load_related_items(spark, data_dir)
    scores = neighbourhood.item_cf_scores(
        train, holdout, related_items, neighbourhood.N_NEIGHBOURS
    )
    return predictions.minmax_rescale(scores, "rescaled")


@frees_intermediates
def similar_items_to_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from the similar items found in the training data."""
    return jobs.similar_items_to_item_cf(
        spark, *get_split_paths(data_dir), scratch_path(spark)
    ).rows


@frees_intermediates
def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated items, scored from their ratings of related items."""
    ratings = store(current_ratings(load_rating_log(spark, data_dir)))
    return item_recommendations.item_cf_recommendations(
        ratings, load_related_items(spark, data_dir)
    )


@frees_intermediates
def hybrid_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with a cross-validated blend of the user-based, item-based and factor models."""
    paths = *get_split_paths(data_dir), get_table_path(data_dir, "item_pairs")
    return hybrid.hybrid_cf(spark, *paths, scratch_path(spark)).rows


def _compare_predictors(
    spark: SparkSession, data_dir: str, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train, holdout = load_train_and_holdout(spark, data_dir)
    related_items = load_related_items(spark, data_dir)
    means = store(predictions.pair_means(train, holdout))
    predictors = {
        "user_based_cf": lambda: neighbourhood.user_based_cf(
            train, holdout, means=means
        ),
        "item_based_cf": lambda: neighbourhood.item_based_cf(
            train, holdout, related_items, means=means
        ),
        "mean_blend_predictions": lambda: predictions.mean_blend(
            train, holdout, means=means
        ),
    }

    def evaluate_predictor(predict: Callable[[], DataFrame]) -> DataFrame:
        return store(evaluate(evaluation.join_predictions(holdout, predict())))

    metrics = run_concurrently(
        spark,
        *(partial(evaluate_predictor, predict) for predict in predictors.values())
    )
    return labelled_union("predictor", dict(zip(predictors, metrics, strict=True)))


@frees_intermediates
def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the user-based, item-based and baseline predictors."""
    return _compare_predictors(spark, data_dir, evaluation.rmse)


@frees_intermediates
def prediction_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-bucket histogram of absolute errors for the user-based, item-based and baseline predictors."""
    return _compare_predictors(spark, data_dir, evaluation.error_histogram)
