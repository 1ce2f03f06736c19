"""Item-based collaborative filtering: each user's top unrated items, scored from related items.

Joining every rating to every item link would produce raters times links rows for a popular item, so
such items are handled separately as hubs. Users who gave the same ratings to the same hubs share a
profile (the ``taste`` column), and hub contributions to each candidate are aggregated and ranked
once per profile. Each user then needs only the top of that ranking, with enough extra rows to
exclude the items whose user-specific score differs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numeric import round_score
from cotaste.operators.pearson import pearson_items
from cotaste.plans.ordering import rank_within_groups, top_k
from cotaste.plans.scratch import store
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import salted_join, lookup_join
from cotaste.plans.tasks import run_concurrently

# A hub accounts for more than this fraction of all (rating, link) pairs, so there are fewer than 50 hubs.
HUB_SHARE = 0.02

_SCORE = f"{round_score('vote / mass')} AS score"
_BEST_FIRST = "score DESC, candidate"


def _find_hub_items(ratings: DataFrame, links: DataFrame, k: int) -> list:
    link_counts = links.groupBy("item_id").agg(F.expr("count(*) AS n_links"))
    rater_counts = ratings.groupBy("item_id").agg(F.expr("count(*) AS n_raters"))
    costs = link_counts.join(rater_counts, "item_id").selectExpr(
        "*", "double(n_links) * n_raters AS cost"
    )
    cost_threshold = costs.selectExpr(f"sum(cost) * {HUB_SHARE}d").scalar()
    hubs = costs.filter(f"n_links > {2 * k}").filter(F.col("cost") > cost_threshold)
    return [hub.item_id for hub in hubs.collect()]


def _compute_votes(ratings: DataFrame, links: DataFrame, voter_col: str) -> DataFrame:
    return salted_join(ratings, links, "item_id").selectExpr(
        voter_col, "candidate", "weight * rating AS vote", "abs(weight) AS mass"
    )


def _aggregate_user_votes(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Sum votes per user and candidate. Items the user already rated are included and flagged ``is_rated``."""
    rated = ratings.selectExpr("user_id", "item_id AS candidate")
    return (
        _compute_votes(ratings, links, "user_id")
        .unionByName(rated, allowMissingColumns=True)
        .groupBy("user_id", "candidate")
        .agg(
            F.expr("sum(vote) AS vote"),
            F.expr("sum(mass) AS mass"),
            F.expr("any(vote IS NULL) AS is_rated"),
        )
    )


def _tastes(hub_ratings: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each user's hub rating profile (``taste``) and the vote totals per profile and candidate."""
    profiles = store(
        hub_ratings.groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(item_id, rating))) AS ratings"))
        .selectExpr("*", "to_json(ratings) AS taste")
    )
    votes = _compute_votes(
        profiles.selectExpr("taste", "inline(ratings)").distinct(), links, "taste"
    )
    totals = votes.groupBy("taste", "candidate").agg(
        F.expr("sum(vote) AS vote"), F.expr("sum(mass) AS mass")
    )
    return profiles.select("user_id", "taste"), store(totals)


def _top_k_from_profile_rankings(
    profiles: DataFrame, hub_votes: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return rows covering each user's top ``k`` profile candidates, omitting their ``excluded`` ones."""
    ranking = rank_within_groups(
        hub_votes.selectExpr("taste", "candidate", _SCORE),
        "taste",
        _BEST_FIRST,
        "place",
    )
    required_ranks = profiles.join(
        excluded.groupBy("user_id").count(), "user_id", "left"
    ).selectExpr(
        "user_id", "taste", f"explode(sequence(1L, {k} + coalesce(count, 0))) AS place"
    )
    candidates = lookup_join(
        required_ranks, {("taste", "place"): store_if_large(ranking)}
    )
    return candidates.join(excluded, ["user_id", "candidate"], "left_anti").drop(
        "taste", "place"
    )


def _score_with_hubs(
    ratings: DataFrame, links: DataFrame, hub_ids: list, k: int
) -> DataFrame:
    is_hub = F.col("item_id").isin(hub_ids)
    (profiles, hub_votes), non_hub_votes = run_concurrently(
        ratings.sparkSession,
        lambda: _tastes(ratings.filter(is_hub), links),
        lambda: store_if_large(_aggregate_user_votes(ratings, links.filter(~is_hub))),
    )
    combined = store(
        lookup_join(non_hub_votes, {"user_id": profiles}, "left")
        .join(
            hub_votes.toDF("taste", "candidate", "hub_vote", "hub_mass"),
            ["taste", "candidate"],
            "left",
        )
        .selectExpr(
            "user_id",
            "candidate",
            "is_rated",
            "vote + coalesce(hub_vote, 0) AS vote",
            "mass + coalesce(hub_mass, 0) AS mass",
            "hub_mass IS NOT NULL AS is_ranked",
        )
    )
    user_scores = combined.filter("NOT is_rated").selectExpr(
        "user_id", "candidate", _SCORE
    )
    return user_scores.unionByName(
        _top_k_from_profile_rankings(
            profiles, hub_votes, combined.filter("is_ranked"), k
        )
    )


def item_cf_recommendations(
    ratings: DataFrame,
    related_items: DataFrame,
    k: int = 10,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` as ``user_id, item_rank, item_id, score``, breaking ties by lower item id.

    ``ratings`` must have one finite rating per user-item pair and should be materialized. A candidate's
    score is the correlation-weighted mean of the user's ratings of the items linked to it.

    Correlations are always computed from all ``ratings``. To score only a subset of users, pass
    ``histories``, a materialized table containing all ratings of those users.
    """
    histories = ratings if histories is None else histories
    links = store(
        pearson_items(ratings, related_items).selectExpr(
            "id_a AS item_id", "id_b AS candidate", "weight"
        )
    )
    if hub_ids := _find_hub_items(histories, links, k):
        scores = _score_with_hubs(histories, links, hub_ids, k)
    else:
        unrated = _aggregate_user_votes(histories, links).filter("NOT is_rated")
        scores = unrated.selectExpr("user_id", "candidate", _SCORE)
    return top_k(scores, ["user_id"], _BEST_FIRST, k, "item_rank").selectExpr(
        "user_id", "item_rank", "candidate AS item_id", "score"
    )
