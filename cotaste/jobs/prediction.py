"""Neighbourhood-based rating prediction jobs, and helpers shared by all prediction jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import neighbourhood
from cotaste.operators.evaluation import error_report, join_predictions
from cotaste.operators.ratings import PAIR_KEY, training_ratings
from cotaste.operators.similarity import DEFAULT_THRESHOLD, similar_items_jaccard
from cotaste.plans.scratch import store
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.filesystem import HadoopPath, join_path
from cotaste.sources.readers import read_holdout, read_item_pairs, read_ratings
from cotaste.sources.writers import write_scored_pairs

logger = logging.getLogger(__name__)


def read_train_holdout_split(
    spark: SparkSession, ratings_path: str, holdout_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised training ratings (one per user-item pair) and the holdout set."""
    holdout_df = read_holdout(spark, holdout_path)
    return (
        store(training_ratings(read_ratings(spark, ratings_path), holdout_df)),
        holdout_df,
    )


def publish_predictions(
    predictions_df: DataFrame, holdout_df: DataFrame, output: str
) -> JobResult:
    """Write materialised predictions as ``user,item,prediction`` lines and report their holdout error."""
    _, report = run_concurrently(
        predictions_df.sparkSession,
        lambda: write_scored_pairs(
            predictions_df.select(*PAIR_KEY, "prediction"), output
        ),
        lambda: error_report(join_predictions(holdout_df, predictions_df))
        .first()
        .asDict(),
    )
    logger.info("Held-out error of %s: %s", output, report)
    return JobResult(predictions_df, report)


@overwrites_output("output")
def user_based_cf(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output: str,
    neighbours: int = neighbourhood.N_NEIGHBOURS,
    legacy: bool = False,
) -> JobResult:
    """Predict holdout ratings from each user's most correlated neighbours."""
    train_df, holdout_df = read_train_holdout_split(spark, ratings_path, holdout_path)
    predictions_df = neighbourhood.user_based_cf(
        train_df, holdout_df, neighbours, legacy
    )
    return publish_predictions(store(predictions_df), holdout_df, output)


@overwrites_output("output")
def item_based_cf(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    pairs_path: str,
    output: str,
    legacy: bool = False,
) -> JobResult:
    """Predict holdout ratings from each user's ratings of similar items."""
    train_df, holdout_df = read_train_holdout_split(spark, ratings_path, holdout_path)
    predictions_df = neighbourhood.item_based_cf(
        train_df, holdout_df, read_item_pairs(spark, pairs_path), legacy
    )
    return publish_predictions(store(predictions_df), holdout_df, output)


def similar_items_to_item_cf(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Write similar items from the training data to ``pairs``, then use them to write ``predictions``.

    Once the pairs are written, a marker file records a fingerprint of their inputs. A rerun reuses the
    pairs if the fingerprint still matches and recomputes them otherwise.
    """
    train_df, holdout_df = read_train_holdout_split(spark, ratings_path, holdout_path)
    pairs_path = join_path(output, "pairs")
    n_rows, digest = train_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(user_id, item_id)))"
    ).first()
    success_marker = HadoopPath(
        spark, join_path(pairs_path, f"_MADE_FROM_{n_rows}_{digest}_{threshold}")
    )
    if not success_marker.exists():
        write_scored_pairs(
            store(similar_items_jaccard(train_df, threshold).drop("n_common")),
            pairs_path,
        )
        success_marker.touch()
    predictions_df = neighbourhood.item_based_cf(
        train_df, holdout_df, read_item_pairs(spark, pairs_path)
    )
    return publish_predictions(
        store(predictions_df), holdout_df, join_path(output, "predictions")
    )
