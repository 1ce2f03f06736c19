"""Exact top-k similar items by the cosine similarity of their rater sets, without a threshold.

A single shared rater can make two items neighbours, so prefix filtering does not apply. Candidate
pairs are pruned in two other ways.

Each of an item's raters guarantees it some neighbours, which gives a lower bound (``floor``) on its
k-th highest similarity. Pairs whose sizes and bitmaps cannot reach the lower bound of either item
are pruned inside the join.

Items with the same heavy users (users with many ratings) share a ``club`` hash. Items with the same
``club`` and rater count (``audience``) form an item group and are interchangeable with respect to
heavy users. Each group shares one shortlist, and only its lowest item ids can appear on any shortlist.
Sorting by MinHash makes similar groups adjacent, which gives each group a tight lower bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.bitmaps import bitmap_agg, overlap_upper_bound
from cotaste.functions.numeric import DECIMALS, round_fraction
from cotaste.operators.list_pairs import intersect_lists
from cotaste.operators.ratings import PAIR_KEY
from cotaste.plans.ordering import add_global_row_number, top_k
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import block_join, block_self_join, distinct_by, lookup_join

LIGHT_USER_ITEMS = 1024
# Number of sort orders for item groups, and number of heavy-user MinHash values in each sort key.
N_ORDERS = 4
HASHES_PER_ORDER = 8

_SIMILARITY = (
    f"{round_fraction('(n_common / sqrt(double(size_a) * size_b))')} AS similarity"
)
_CLOSEST_FIRST = "similarity DESC, similar_id"
_KIND = ("club", "audience")
_KIND_PAIR = (
    "a.club AS club_a",
    "a.audience AS size_a",
    "b.club AS club_b",
    "b.audience AS size_b",
)


def _compute_size_bounds(interactions: DataFrame, k: int) -> DataFrame:
    """Return each user's ``n_items`` and ``partner_size``, the (k + 1)-th lowest rater count of their items."""
    item_sizes = interactions.groupBy("item_id").agg(F.expr("count(*) AS size"))
    return (
        lookup_join(interactions, {"item_id": item_sizes})
        .groupBy("user_id", "size")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY user_id ORDER BY size) AS n_within"
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(count) AS n_items"),
            F.expr(f"min(if(n_within > {k}, size, NULL)) AS partner_size"),
        )
    )


def _summarize_items(interactions: DataFrame, is_heavy: str) -> DataFrame:
    """Return ``item_id, size, bitmap, floor, club``; ``club`` is a 128-bit hash of the item's heavy users."""
    hash_parts = [
        f"bit_xor(xxhash64({seed}, user_id)) FILTER (WHERE {is_heavy})"
        for seed in (0, 1)
    ]
    # Subtract a margin larger than the rounding error of a similarity, so that ties are never pruned.
    lower_bound = (
        f"coalesce(1 / sqrt(double(count(*)) * min(partner_size)) - 2e-{DECIMALS}, 0)"
    )
    return interactions.groupBy("item_id").agg(
        F.expr("count(*) AS size"),
        F.expr(f"{bitmap_agg('user_id')} AS bitmap"),
        F.expr(f"{lower_bound} AS floor"),
        F.expr(f"concat({hash_parts[0]}, ':', {hash_parts[1]}) AS club"),
    )


def _add_heavy_overlap(pairs: DataFrame, heavy_user_sets: DataFrame) -> DataFrame:
    """Add ``n_heavy``, the number of heavy users shared by ``club_a`` and ``club_b``."""
    join_keys = ("club_a", "club_b")
    pairs = store(pairs)
    sides = (
        heavy_user_sets.selectExpr(f"club AS {key}", "user_id") for key in join_keys
    )
    common_users = intersect_lists(
        store(pairs.select(*join_keys).distinct()), *sides, join_keys, "user_id"
    )
    counts = store(common_users.groupBy(*join_keys).agg(F.expr("count(*) AS n_heavy")))
    return lookup_join(pairs, {join_keys: counts}, "left").fillna(0, "n_heavy")


def _count_light_overlaps(
    light_interactions: DataFrame, condition: str, *columns: str
) -> DataFrame:
    """Count the shared light users of each pair that may reach either item's lower bound.

    ``needed_a`` and ``needed_b`` hold the minimum overlap required to reach each bound.
    """
    norm = "sqrt(double(a.size) * b.size)"
    may_reach_bound = f"a.item_id < b.item_id AND {overlap_upper_bound('a', 'b')} >= least(a.floor, b.floor) * {norm}"
    select_exprs = [f"{side}.item_id AS item_id_{side}" for side in "ab"]
    select_exprs += [f"ceil({side}.floor * {norm}) AS needed_{side}" for side in "ab"]
    select_exprs += ["double(a.size) * b.size AS sizes", *columns]
    cooccurrences = block_self_join(
        light_interactions,
        "user_id",
        "n_items",
        f"({condition}) AND {may_reach_bound}",
        select_exprs,
    )
    return cooccurrences.groupBy(*cooccurrences.columns).agg(
        F.expr("count(*) AS n_common")
    )


def _candidates_from_light_users(
    light_interactions: DataFrame, heavy_user_sets: DataFrame | None
) -> DataFrame:
    """Return, for each item, the candidates that share a light user with it and reach its lower bound."""
    pairs = _count_light_overlaps(
        light_interactions, "a.club IS NULL OR b.club IS NULL"
    )
    if heavy_user_sets is not None:
        with_heavy_users = light_interactions.filter("club IS NOT NULL")
        heavy_pairs = _count_light_overlaps(
            with_heavy_users, "true", "a.club AS club_a", "b.club AS club_b"
        )
        heavy_pairs = _add_heavy_overlap(heavy_pairs, heavy_user_sets).withColumn(
            "n_common", F.expr("n_common + n_heavy")
        )
        pairs = pairs.union(heavy_pairs.select(*pairs.columns))
    both_directions = (
        "stack(2, item_id_a, needed_a, item_id_b, item_id_b, needed_b, item_id_a)"
    )
    similarity = f"{round_fraction('(n_common / sqrt(sizes))')} AS similarity"
    directed_pairs = pairs.selectExpr(
        f"{both_directions} AS (item_id, needed, similar_id)", "n_common", similarity
    )
    return directed_pairs.filter("n_common >= needed").drop("n_common", "needed")


def _build_shortlists(
    group_pairs: DataFrame,
    heavy_user_sets: DataFrame,
    representatives: DataFrame,
    length: int,
) -> DataFrame:
    """For each item group, keep the top ``length`` representatives of its paired groups.

    The similarity used for ranking counts only the overlap from heavy users.
    """
    overlaps = _add_heavy_overlap(
        group_pairs.distinct(), heavy_user_sets
    ).withColumnRenamed("n_heavy", "n_common")
    candidates = lookup_join(
        store_if_large(overlaps.filter("n_common > 0")),
        {("club_b", "size_b"): representatives},
    )
    candidates = candidates.selectExpr(
        "club_a AS club", "size_a AS audience", "similar_id", _SIMILARITY
    )
    return store(top_k(candidates, _KIND, _CLOSEST_FIRST, length, "place"))


def _sorted_neighbourhood_pairs(groups: DataFrame, length: int) -> DataFrame:
    """Pair each item group with itself and the ``length`` groups on either side in each MinHash order."""
    keyed = groups.selectExpr(*_KIND, "posexplode(sort_keys) AS (order_no, sort_key)")
    ordered = add_global_row_number(
        keyed, "order_no, sort_key, audience, club", "place"
    )
    windows = ordered.selectExpr(
        *_KIND, f"explode(sequence(place - {length}, place + {length})) AS place"
    )
    return windows.alias("a").join(ordered.alias("b"), "place").selectExpr(*_KIND_PAIR)


def _candidates_from_heavy_users(
    heavy_interactions: DataFrame, heavy_user_sets: DataFrame, length: int
) -> DataFrame:
    """Return a shortlist for each item with heavy users, counting only heavy users in the overlap."""
    items = store(
        heavy_interactions.selectExpr("club", "size AS audience", "item_id").distinct()
    )
    representatives = top_k(items, _KIND, "item_id", length, "place").drop("place")
    representatives = store(representatives.toDF("club_b", "size_b", "similar_id"))
    sort_keys = (
        ", ".join(
            f"min(xxhash64({order_idx}, {hash_idx}, user_id))"
            for hash_idx in range(HASHES_PER_ORDER)
        )
        for order_idx in range(N_ORDERS)
    )
    raters = store(
        heavy_interactions.selectExpr(
            "club", "size AS audience", "user_id", "n_items"
        ).distinct()
    )
    groups = raters.groupBy(*_KIND).agg(
        F.expr("count(*) AS size"),
        F.expr(f"{bitmap_agg('user_id')} AS bitmap"),
        F.expr(
            f"array({', '.join(f'array({key})' for key in sort_keys)}) AS sort_keys"
        ),
    )
    groups = store(groups)
    approx_shortlists = _build_shortlists(
        _sorted_neighbourhood_pairs(groups, length),
        heavy_user_sets,
        representatives,
        length,
    )
    lower_bounds = approx_shortlists.filter(f"place = {length}").selectExpr(
        *_KIND, f"similarity - 2e-{DECIMALS} AS floor"
    )
    raters = store(
        lookup_join(
            raters,
            {_KIND: groups.drop("sort_keys").join(lower_bounds, list(_KIND), "left")},
        )
    )
    may_reach_bound = f"{overlap_upper_bound('a', 'b')} >= coalesce(a.floor, 0) * sqrt(double(a.audience) * b.audience)"
    group_pairs = block_join(
        raters, raters, "user_id", "n_items", may_reach_bound
    ).selectExpr(*_KIND_PAIR)
    shortlists = _build_shortlists(
        group_pairs, heavy_user_sets, representatives, length
    )
    return lookup_join(items, {_KIND: shortlists}).select(
        "item_id", "similar_id", "similarity"
    )


def top_similar_items(
    ratings: DataFrame, k: int = 10, max_light_user_items: int = LIGHT_USER_ITEMS
) -> DataFrame:
    """Return each item's ``k`` most similar items as ``item_id, item_rank, similar_id, similarity``.

    Ties go to the lower id. ``max_light_user_items`` only splits the work between two exact
    methods and does not affect the result.
    """
    is_heavy = f"n_items > {max_light_user_items}"
    interactions = store(distinct_by(ratings.select(*PAIR_KEY), "item_id"))
    interactions = store(
        lookup_join(
            interactions, {"user_id": store(_compute_size_bounds(interactions, k))}
        )
    )
    items, metrics = store_with_metrics(
        _summarize_items(interactions, is_heavy), "count(club) AS n_in_clubs"
    )
    interactions = store_if_large(
        lookup_join(
            interactions.filter("n_items > 1").drop("partner_size"), {"item_id": items}
        )
    )

    heavy_interactions = interactions.filter(is_heavy)
    heavy_user_sets = (
        store(heavy_interactions.select("club", "user_id").distinct())
        if metrics["n_in_clubs"]
        else None
    )
    candidates = _candidates_from_light_users(
        interactions.filter(f"NOT {is_heavy}"), heavy_user_sets
    )
    if heavy_user_sets is not None:
        # Request k + 1 candidates because a shortlist may include the item itself.
        heavy_candidates = _candidates_from_heavy_users(
            heavy_interactions, heavy_user_sets, k + 1
        )
        candidates = (
            top_k(candidates, ["item_id"], _CLOSEST_FIRST, k, "place")
            .drop("place")
            .unionByName(heavy_candidates.filter("item_id != similar_id"))
            .repartition("item_id")
            .groupBy("item_id", "similar_id")
            .agg(F.expr("max(similarity) AS similarity"))
        )
    ranked = top_k(candidates, ["item_id"], _CLOSEST_FIRST, k, "item_rank")
    return ranked.select("item_id", "item_rank", "similar_id", "similarity")
