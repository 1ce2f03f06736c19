"""Convert raw scores to predicted star ratings with clipping, fallbacks and rescaling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ratings import PAIR_KEY, distinct_pairs, item_means, user_means
from cotaste.plans.scratch import store_with_metrics
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import lookup_join

# Rating scale bounds, the threshold above which a score snaps to the maximum, and the mean blend weights.
LOWEST_STARS = 1.0
HIGHEST_STARS = 5.0
SNAP_ABOVE = 4.8
ITEM_MEAN_WEIGHT = 0.4
USER_MEAN_WEIGHT = 0.6


def _snap_to_range_sql(value_expr: str, upper_threshold: float, else_expr: str) -> str:
    return f"""CASE WHEN {value_expr} < 0 THEN {LOWEST_STARS}d
                    WHEN {value_expr} > {upper_threshold}d THEN {HIGHEST_STARS}d
                    ELSE {else_expr} END"""


def bound_ratings(
    scores: DataFrame, snap_above: float = SNAP_ABOVE, legacy: bool = False
) -> DataFrame:
    """Set ``score`` to 1 star where it is below 0, and to 5 stars where it exceeds ``snap_above``.

    With ``legacy``, scores in between are set to null so that the fallback prediction is used.
    """
    return scores.withColumn(
        "score",
        F.expr(_snap_to_range_sql("score", snap_above, "NULL" if legacy else "score")),
    )


def _with_means(pairs: DataFrame, train: DataFrame) -> DataFrame:
    mean_lookups = {
        "user_id": user_means(train).selectExpr("user_id", "mean AS user_mean"),
        "item_id": item_means(train).selectExpr("item_id", "mean AS item_mean"),
    }
    return lookup_join(pairs, mean_lookups, "left").withColumn(
        "overall_mean", train.selectExpr("avg(rating)").scalar()
    )


def _blend_means(means: DataFrame, item_weight: float, user_weight: float) -> DataFrame:
    blend_expr = f"{item_weight}d * item_mean + {user_weight}d * user_mean"
    return means.selectExpr(
        "* EXCEPT (user_mean, item_mean, overall_mean)",
        """CASE WHEN item_mean IS NOT NULL AND user_mean IS NOT NULL THEN 'blend'
                WHEN item_mean IS NOT NULL THEN 'item'
                WHEN user_mean IS NOT NULL THEN 'user'
                ELSE 'overall' END AS basis""",
        f"coalesce({blend_expr}, item_mean, user_mean, overall_mean) AS estimate",
    )


def with_mean_estimate(
    pairs: DataFrame,
    train: DataFrame,
    item_weight: float = ITEM_MEAN_WEIGHT,
    user_weight: float = USER_MEAN_WEIGHT,
) -> DataFrame:
    """Add a baseline ``estimate``, computed from training means only, to ``user_id, item_id`` rows.

    ``basis`` is ``blend`` if both means exist, ``item`` or ``user`` if only one does, and ``overall`` otherwise.
    """
    return _blend_means(_with_means(pairs, train), item_weight, user_weight)


def pair_means(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Return each distinct target pair with its ``user_mean``, ``item_mean`` and the ``overall_mean``."""
    return _with_means(store_if_large(distinct_pairs(target_pairs)), train)


def mean_blend(
    train: DataFrame,
    target_pairs: DataFrame,
    item_weight: float = ITEM_MEAN_WEIGHT,
    user_weight: float = USER_MEAN_WEIGHT,
    means: DataFrame | None = None,
) -> DataFrame:
    """Return mean-based ``user_id, item_id, basis, prediction`` rows for each distinct target pair.

    Pass a materialized ``pair_means`` result as ``means`` to reuse it across blends of the same inputs.
    """
    means = pair_means(train, target_pairs) if means is None else means
    return _blend_means(means, item_weight, user_weight).selectExpr(
        *PAIR_KEY,
        "basis",
        f"{_snap_to_range_sql('estimate', HIGHEST_STARS, 'estimate')} AS prediction",
    )


def apply_fallback(scores: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return a ``prediction`` for each pair in ``fallback``: its ``score`` if present, else the fallback value."""
    return fallback.join(scores, list(PAIR_KEY), "left").selectExpr(
        *PAIR_KEY, "coalesce(score, prediction) AS prediction"
    )


def minmax_rescale(
    scores: DataFrame,
    name: str = "prediction",
    low: float = 0.0,
    high: float = HIGHEST_STARS,
) -> DataFrame:
    """Add column ``name`` with ``score`` min-max scaled to ``[low, high]``; null if all scores are equal."""
    scores, metrics = store_with_metrics(
        scores, "min(score) AS least", "max(score) AS most"
    )
    min_score, max_score = (
        F.lit(metrics[key]).cast("double") for key in ("least", "most")
    )
    normalized = F.try_divide(F.col("score") - min_score, max_score - min_score)
    return scores.withColumn(name, low + (high - low) * normalized)
