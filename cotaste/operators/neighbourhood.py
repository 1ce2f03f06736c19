"""User-based (Resnick et al., 1994) and item-based (Sarwar, 2001) collaborative filtering.

``train`` has one finite rating per ``user_id, item_id``; it is read several times and should be
materialized. ``wanted`` holds the target user-item pairs to predict and may contain duplicates.

The ``legacy`` flags reproduce an older, less accurate formula, so that a migrating team can match
its existing predictions before changing the formula.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numeric import round_score
from cotaste.operators.list_pairs import intersect_lists
from cotaste.operators.pearson import pearson_items, pearson_with_raters
from cotaste.operators.predictions import bound_ratings, apply_fallback, mean_blend
from cotaste.operators.ratings import (
    PAIR_KEY,
    distinct_pairs,
    user_totals,
    with_leave_one_out_mean,
)
from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import lookup_join
from cotaste.plans.tasks import run_concurrently

N_NEIGHBOURS = 7

_MEAN_DEVIATION = "sum(weight * (rating - other_mean)) / sum(abs(weight))"


def _top_k_by_weight(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(
        candidates, PAIR_KEY, "abs(weight) DESC, neighbour_id DESC", k, "neighbour_rank"
    )


def _find_correlated_raters(
    train: DataFrame, wanted: DataFrame, k: int, higher_only: bool = False
) -> DataFrame:
    """Return each target pair's candidate neighbours, with their Pearson ``weight`` and ``rating`` of the item."""
    pairs = store_if_large(distinct_pairs(wanted))
    weights = pearson_with_raters(train, pairs, k, higher_only)
    weights = weights.selectExpr("id_a AS user_id", "id_b AS neighbour_id", "weight")
    neighbour_ratings = train.withColumnRenamed("user_id", "neighbour_id")
    return intersect_lists(
        pairs, store(weights), neighbour_ratings, PAIR_KEY, "neighbour_id"
    )


def top_k_neighbours(
    train: DataFrame, wanted: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return each target pair's top ``k`` raters by absolute weight; ties go to the higher id."""
    return _top_k_by_weight(_find_correlated_raters(train, wanted, k), k).select(
        *PAIR_KEY, "neighbour_rank", "neighbour_id", "weight", "rating"
    )


def _store_with_user_totals(
    train: DataFrame, find_neighbours: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Materialize the neighbour search result and the per-user rating totals concurrently."""
    return run_concurrently(
        train.sparkSession,
        lambda: store(find_neighbours()),
        lambda: store(user_totals(train)),
    )


def _add_user_mean_to_offsets(offsets: DataFrame, totals: DataFrame) -> DataFrame:
    with_totals = lookup_join(store_if_large(offsets), {"user_id": totals})
    return with_totals.selectExpr(
        *PAIR_KEY, f"{round_score('total / n + offset')} AS score"
    )


def user_cf_scores(
    train: DataFrame, wanted: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Compute a user-based ``score`` for each target pair that has neighbours.

    The score is the user's mean rating plus the weighted mean deviation of each neighbour's rating
    from that neighbour's leave-one-out mean.
    """
    neighbours, totals = _store_with_user_totals(
        train, lambda: top_k_neighbours(train, wanted, k)
    )
    with_means = with_leave_one_out_mean(neighbours, totals, "neighbour_id")
    return _add_user_mean_to_offsets(
        with_means.groupBy(*PAIR_KEY).agg(F.expr(f"{_MEAN_DEVIATION} AS offset")),
        totals,
    )


def legacy_user_cf_scores(
    train: DataFrame, wanted: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Compute scores with the legacy formula, which differs from ``user_cf_scores`` in four ways.

    - Only raters with a higher id than the user are candidates.
    - With at most ``k`` candidates, the score is the user's mean.
    - Neighbours with equal weights all contribute the rating of the highest id among them.
    - All ratings are centred on the leave-one-out mean of the candidate with the highest id.
    """
    candidates, totals = _store_with_user_totals(
        train, lambda: _find_correlated_raters(train, wanted, k + 1, higher_only=True)
    )
    max_id_raters = candidates.groupBy(*PAIR_KEY).agg(
        F.expr("count(*) AS n_candidates"),
        F.expr("max(neighbour_id) AS last_id"),
        F.expr("max_by(rating, neighbour_id) AS rating"),
    )
    baselines = with_leave_one_out_mean(
        store_if_large(max_id_raters), totals, "last_id"
    ).drop("rating")
    weight_window = "PARTITION BY user_id, item_id, weight ORDER BY neighbour_id DESC"
    offsets = (
        _top_k_by_weight(candidates, k)
        .selectExpr(
            *PAIR_KEY, "weight", f"first(rating) OVER ({weight_window}) AS rating"
        )
        .join(baselines, list(PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(F.expr(f"if(max(n_candidates) > {k}, {_MEAN_DEVIATION}, 0) AS offset"))
    )
    return _add_user_mean_to_offsets(offsets, totals)


def item_cf_scores(
    train: DataFrame, wanted: DataFrame, item_pairs: DataFrame, k: int | None = None
) -> DataFrame:
    """Compute ``n_neighbours`` and an item-based ``score`` for each target pair that has neighbours.

    The score is the weighted mean of the user's ratings of correlated items from ``item_pairs``,
    limited to the top ``k`` by absolute weight if ``k`` is set. Negative weights are included.
    """
    weights = pearson_items(train, item_pairs).selectExpr(
        "id_a AS item_id", "id_b AS neighbour_id", "weight"
    )
    neighbour_ratings = train.withColumnRenamed("item_id", "neighbour_id")
    pairs = store_if_large(distinct_pairs(wanted))
    neighbours = intersect_lists(
        pairs, neighbour_ratings, store(weights), PAIR_KEY, "neighbour_id"
    )
    if k is not None:
        neighbours = _top_k_by_weight(neighbours, k)
    return neighbours.groupBy(*PAIR_KEY).agg(
        F.expr("int(count(*)) AS n_neighbours"),
        F.expr(f"{round_score('sum(weight * rating) / sum(abs(weight))')} AS score"),
    )


def _filter_usable_ratings(train: DataFrame, legacy: bool) -> DataFrame:
    """Drop ratings of 0 in legacy mode, which treats them as missing."""
    return train.filter("rating != 0") if legacy else train


def user_based_cf(
    train: DataFrame,
    wanted: DataFrame,
    k: int = N_NEIGHBOURS,
    legacy: bool = False,
    means: DataFrame | None = None,
) -> DataFrame:
    """Return a ``prediction`` for every target pair from similar users, falling back to blended means.

    See ``mean_blend`` for ``means``.
    """
    train = _filter_usable_ratings(train, legacy)
    scores, fallback = run_concurrently(
        train.sparkSession,
        lambda: (legacy_user_cf_scores if legacy else user_cf_scores)(train, wanted, k),
        lambda: store(mean_blend(train, wanted, means=means)),
    )
    return apply_fallback(bound_ratings(scores, legacy=legacy), fallback)


def item_based_cf(
    train: DataFrame,
    wanted: DataFrame,
    item_pairs: DataFrame,
    legacy: bool = False,
    means: DataFrame | None = None,
) -> DataFrame:
    """Return a ``prediction`` for every target pair from related items, falling back to the item mean.

    See ``mean_blend`` for ``means``.
    """
    train = _filter_usable_ratings(train, legacy)
    scores, fallback = run_concurrently(
        train.sparkSession,
        lambda: item_cf_scores(train, wanted, item_pairs),
        lambda: store(
            mean_blend(train, wanted, item_weight=1.0, user_weight=0.0, means=means)
        ),
    )
    return apply_fallback(bound_ratings(scores, legacy=legacy), fallback)
