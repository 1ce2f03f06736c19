"""Hybrid collaborative filtering job that blends the three rating predictors."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.prediction import publish_predictions
from cotaste.jobs.result import JobResult
from cotaste.operators import neighbourhood
from cotaste.operators.blending import N_FOLDS, blend_predictions
from cotaste.operators.evaluation import join_predictions, rmse
from cotaste.operators.factorization import (
    DEFAULT_SETTINGS,
    AlsSettings,
    als_predict_with_fallback,
    als_train,
)
from cotaste.operators.ratings import PAIR_KEY, holdout_split, training_ratings
from cotaste.plans.scratch import store
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.readers import read_holdout, read_item_pairs, read_ratings

# Maps each predictor's column name to its weight column name.
PREDICTOR_WEIGHT_NAMES = {"user_cf": "w_user", "item_cf": "w_item", "als": "w_als"}


def _store_predictions(predictor: str, predictions_df: DataFrame) -> DataFrame:
    return store(predictions_df.selectExpr(*PAIR_KEY, f"prediction AS {predictor}"))


@overwrites_output("output")
def hybrid_cf(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    pairs_path: str,
    output: str,
    folds: int = N_FOLDS,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Predict holdout ratings with a learned blend of the user-based, item-based and ALS models.

    No base model is trained on holdout pairs, and each pair's blend weights are fitted out of fold. The
    report contains the error metrics of the blend and the RMSE of each individual predictor.
    """
    holdout_df = read_holdout(spark, holdout_path)
    item_pairs_df = read_item_pairs(spark, pairs_path)
    ratings_df = read_ratings(spark, ratings_path)
    train_log_df = store(holdout_split(ratings_df, holdout_df))
    train_df = store(training_ratings(ratings_df, holdout_df))
    user_cf_df, item_cf_df, als_df = run_concurrently(
        spark,
        lambda: _store_predictions(
            "user_cf", neighbourhood.user_based_cf(train_df, holdout_df)
        ),
        lambda: _store_predictions(
            "item_cf", neighbourhood.item_based_cf(train_df, holdout_df, item_pairs_df)
        ),
        lambda: _store_predictions(
            "als",
            als_predict_with_fallback(
                als_train(train_log_df, settings), holdout_df, train_log_df
            ),
        ),
    )
    predictions_df = store(
        user_cf_df.join(item_cf_df, list(PAIR_KEY)).join(als_df, list(PAIR_KEY))
    )
    weight_exprs = (
        f"weights[{i}] AS {name}"
        for i, name in enumerate(PREDICTOR_WEIGHT_NAMES.values())
    )
    blended_df = blend_predictions(
        predictions_df, holdout_df, list(PREDICTOR_WEIGHT_NAMES), folds
    )
    blended_df = store(
        blended_df.selectExpr(
            "* EXCEPT (weights, prediction)", *weight_exprs, "prediction"
        )
    )

    def compute_rmse(predictor: str) -> float | None:
        predictor_df = blended_df.selectExpr(*PAIR_KEY, f"{predictor} AS prediction")
        return rmse(join_predictions(holdout_df, predictor_df)).first().rmse

    report = publish_predictions(blended_df, holdout_df, output).report
    return JobResult(
        blended_df,
        report
        | {f"rmse_{name}": compute_rmse(name) for name in PREDICTOR_WEIGHT_NAMES},
    )
