"""Linear blending of rating predictors, with weights evaluated by cross-validation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numeric import is_finite
from cotaste.operators.ratings import PAIR_KEY, filter_finite_ratings
from cotaste.plans.skew import lookup_join

N_FOLDS = 5
# Directions whose variance is below this tolerance, relative to the predictors' scale, are rounding noise.
_NUMERICAL_TOLERANCE = 1e-13


def _solve_least_squares(
    means: Sequence[float], covariances: Sequence[Sequence[float]]
) -> list[float]:
    """Return the intercept and weights, given the moments of the predictors followed by the rating.

    Uses the minimum-norm solution if predictors are constant or collinear.
    """
    means = np.nan_to_num(means)
    covariances = np.nan_to_num(covariances, posinf=0, neginf=0)
    eigvals, eigvecs = np.linalg.eigh(covariances[:, :-1])
    is_nonzero = eigvals > max(
        _NUMERICAL_TOLERANCE * eigvals[-1],
        (_NUMERICAL_TOLERANCE * np.abs(means).max()) ** 2,
    )
    weights = eigvecs[:, is_nonzero] @ (
        covariances[:, -1] @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    )
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def blend_predictions(
    predictions: DataFrame,
    holdout: DataFrame,
    predictors: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add ``fold, intercept, weights, prediction`` to materialized user-item rows with ``predictors`` columns.

    Pairs are hashed into folds numbered from 1. Each fold's coefficients minimise the squared error on the
    holdout rows of all other folds, so a rating never leaks into its own prediction. Training uses only rows
    whose rating and predictors are all finite; a fold with no training rows gets nulls.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    with_folds = predictions.withColumn(
        "fold", F.expr(f"int(pmod(xxhash64(user_id, item_id), {n_folds})) + 1")
    )
    finite_predictions = with_folds.filter(" AND ".join(map(is_finite, predictors)))
    labelled = lookup_join(
        filter_finite_ratings(holdout).select(*PAIR_KEY, "rating"),
        {PAIR_KEY: finite_predictions},
    )
    training_rows = labelled.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(1, {n_folds}), fold))")
    )
    columns = [*predictors, "rating"]
    covariances = [
        F.array(*(F.covar_pop(predictor, column) for column in columns))
        for predictor in predictors
    ]
    moments = (
        training_rows.groupBy("fold")
        .agg(F.array(*map(F.avg, columns)), F.array(*covariances))
        .collect()
    )

    solutions = [
        (fold, _solve_least_squares(*fold_moments)) for fold, *fold_moments in moments
    ]
    coefficients = pa.Table.from_pylist(
        [
            {"fold": fold, "intercept": solution[0], "weights": solution[1:]}
            for fold, solution in solutions
        ],
        pa.schema(
            {
                "fold": pa.int32(),
                "intercept": pa.float64(),
                "weights": pa.list_(pa.float64()),
            }
        ),
    )
    with_weights = with_folds.join(
        F.broadcast(holdout.sparkSession.createDataFrame(coefficients)), "fold", "left"
    )
    weighted_sum = " + ".join(
        f"weights[{i}] * {predictor}" for i, predictor in enumerate(predictors)
    )
    return with_weights.selectExpr(
        *with_folds.columns,
        "intercept",
        "weights",
        f"intercept + {weighted_sum} AS prediction",
    )
