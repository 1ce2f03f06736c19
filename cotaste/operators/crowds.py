"""Neighbour search for users who rated several hot items, without a self-join of those items' raters.

A user's rating profile (``taste``) is their ratings of the hot items. The similarity weight of two users
who share no other item depends only on their profiles, so such neighbours are found by an exact top-k
search over profiles. Individual users are paired only when they share an item that is not hot.

Ties are broken by the higher id, so only the highest ids of each profile are candidates. An item's raters
are scanned in descending id order, with more blocks in each iteration. A query user (seeker) stops early
once they have enough perfect matches; otherwise their k-th best score is the lower bound (``floor``) for
the next blocks. Each tile of seekers and raters emits only each seeker's top k, so no other pairs are
materialized. Identical queries are deduplicated, so the number of comparisons stops growing once every
profile has occurred.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cotaste.operators.taste_search import TiledNeighbourSearch
from cotaste.plans.ordering import rank_within_groups
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.sizing import fan_out
from cotaste.plans.skew import lookup_join

# Use profile search if the hot items, excluding the most popular, exceed this many rater pairs per rating.
PAIRS_PER_RATING = 16
# Maximum number of hot items; less popular items are processed as regular items.
MAX_BESTSELLERS = 256

# A tile holds one block of raters and about TILE_SEEKERS seekers.
BLOCK_RATERS = 32_768
TILE_SEEKERS = 4096
# Factor by which the scanned range of an item's raters grows in each iteration.
GROWTH = 8

_SEARCH = ["user_id", "item_id", "depth", "ceiling"]
_QUESTION = ("item_id", "taste", "depth", "ceiling")
_TILE = ["item_id", "share", "block"]


def find_hot_items(popularity: DataFrame) -> list:
    """Return the ids of items in ``item_id, n_raters`` whose rater pairs outnumber all ratings.

    Returns an empty list if self-joining the raters of all but the most popular of them is cheap.
    """
    pairs_per_rating = (
        F.pow("n_raters", 2) / 2 / popularity.selectExpr("sum(n_raters)").scalar()
    )
    hot_items = popularity.withColumn("pairs", pairs_per_rating).where("pairs > 1")
    top_items = hot_items.sort(F.desc("n_raters"), "item_id").take(MAX_BESTSELLERS)
    is_cheap = sum(item.pairs for item in top_items[1:]) <= PAIRS_PER_RATING
    return [] if is_cheap else [item.item_id for item in top_items]


def build_rating_profiles(hot_item_ratings: DataFrame) -> DataFrame:
    """Return ``user_id, taste`` (a sorted ``item_id, rating`` array) for users with non-constant ratings."""
    profile_expr = F.expr(
        "sort_array(collect_list(struct(item_id, double(rating) AS rating))) AS taste"
    )
    profiles = hot_item_ratings.groupBy("user_id").agg(profile_expr)
    return profiles.where("array_min(taste.rating) < array_max(taste.rating)")


def _prune_raters(seekers: DataFrame, raters: DataFrame) -> DataFrame:
    """Keep raters who can reach the top k, ranked per item by descending id in ``place``."""
    max_depths = store(seekers.groupBy("item_id").agg(F.expr("max(depth) AS depth")))
    candidates = lookup_join(raters, {"item_id": max_depths})
    keyed_candidates = store(
        candidates.selectExpr("user_id", "depth", "struct(item_id, taste) AS kind")
    )
    # Keep one extra rater per item and profile, because one of them may be the seeker.
    top_candidates = rank_within_groups(
        keyed_candidates, "kind", "user_id DESC", "place"
    ).where("place <= depth + 1")
    return store(
        rank_within_groups(
            store(top_candidates.select("user_id", "kind.*")),
            "item_id",
            "user_id DESC",
            "place",
        )
    )


def _search_blocks(
    seekers: DataFrame, raters: DataFrame, higher_only: bool
) -> DataFrame:
    """Return each query's top raters within each block of its item, as ``rater_id, strength``."""
    raters = raters.selectExpr(
        "user_id", "item_id", "taste", f"(place - 1) DIV {BLOCK_RATERS} AS block"
    )
    block_ranges = raters.groupBy("item_id").agg(
        F.expr("min(block) AS low"), F.expr("max(block) AS high")
    )
    bucket_counts = seekers.groupBy("item_id").agg(
        F.expr(f"ceil(count(*) / {TILE_SEEKERS}) AS n_shares")
    )
    tile_layouts = {"item_id": store(block_ranges.join(bucket_counts, "item_id"))}
    tiled_seekers = lookup_join(seekers, tile_layouts).selectExpr(
        "*",
        "pmod(xxhash64(user_id), n_shares) AS share",
        "explode(sequence(low, high)) AS block",
    )
    tiled_raters = lookup_join(raters, tile_layouts).selectExpr(
        "*", "explode(sequence(0, n_shares - 1)) AS share"
    )
    tile_rows = tiled_seekers.unionByName(tiled_raters, allowMissingColumns=True).drop(
        "low", "high", "n_shares"
    )
    schema = tile_rows.selectExpr(
        *_SEARCH, "user_id AS rater_id", "bigint(NULL) AS strength"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def search_tile(tile: pa.Table) -> pa.Table:
        results = [arrow_schema.empty_table()]
        for seeker_idx, rater_idx, scores in TiledNeighbourSearch(
            tile, higher_only
        ).choices():
            columns = [
                *tile.select(_SEARCH).take(seeker_idx).columns,
                tile["user_id"].take(rater_idx),
                scores,
            ]
            results.append(pa.table(columns, schema=arrow_schema))
        return pa.concat_tables(results)

    return fan_out(tile_rows, *_TILE).groupBy(*_TILE).applyInArrow(search_tile, schema)


def _search_rater_blocks(
    seekers: DataFrame, raters: DataFrame, higher_only: bool
) -> DataFrame:
    """Return each query's top raters across all blocks, as ``rater_id``."""
    raters = _prune_raters(seekers, raters)
    pending = seekers.withColumn("floor", F.lit(0))
    top_k = None
    n_scanned = 0
    scan_limit = BLOCK_RATERS
    while True:
        candidates = _search_blocks(
            pending,
            raters.where(F.col("place").between(n_scanned + 1, scan_limit)),
            higher_only,
        )
        candidates = (
            candidates if top_k is None else candidates.union(top_k.drop("choice"))
        )
        window_spec = (
            f"PARTITION BY {', '.join(_SEARCH)} ORDER BY strength DESC, rater_id DESC"
        )
        top_k = store(
            candidates.selectExpr(
                "*", f"row_number() OVER ({window_spec}) AS choice"
            ).where("choice <= depth")
        )

        next_raters = raters.where(f"place = {scan_limit + 1}").selectExpr(
            "item_id", "user_id AS next_id"
        )
        lower_bounds = top_k.where("choice = depth").selectExpr(
            *_SEARCH, "strength AS floor"
        )
        pending = lookup_join(pending.drop("floor"), {"item_id": next_raters}).join(
            lower_bounds, _SEARCH, "left"
        )
        can_improve = (
            "floor < ceiling AND next_id > user_id"
            if higher_only
            else "floor < ceiling"
        )
        pending = store(pending.fillna(0, "floor").where(can_improve).drop("next_id"))
        if pending.isEmpty():
            return top_k.select(*_SEARCH, "rater_id")
        n_scanned = scan_limit
        scan_limit = scan_limit * GROWTH


def _search_deduplicated(seekers: DataFrame, raters: DataFrame) -> DataFrame:
    """Search once per distinct query and return the results for all its seekers as ``user_id, rater_id``.

    One representative (``envoy``) searches for each group. It fetches one extra neighbour, because any
    other member may appear in its results. It never matches itself, so it is added to the others' results.
    """
    queries = seekers.groupBy(*_QUESTION).agg(
        F.expr("min(user_id) AS envoy"), F.expr("depth + int(count(*) > 1) AS deeper")
    )
    queries = store(queries)
    representatives = queries.selectExpr(
        "envoy AS user_id", "item_id", "taste", "deeper AS depth", "ceiling"
    )
    join_key = ("envoy", "item_id", "deeper", "ceiling")
    neighbours = _search_rater_blocks(representatives, raters, higher_only=False).toDF(
        *join_key, "rater_id"
    )
    duplicates = lookup_join(
        seekers, {_QUESTION: queries.where("deeper > depth")}
    ).where("user_id != envoy")
    duplicates = store(duplicates.select("user_id", *join_key))
    propagated = lookup_join(duplicates, {join_key: neighbours}).select(
        "user_id", "rater_id"
    )
    return propagated.union(duplicates.select("user_id", "envoy")).union(
        neighbours.select("envoy", "rater_id")
    )


def _search_deduplicated_higher_ids(seekers: DataFrame, raters: DataFrame) -> DataFrame:
    """Like ``_search_deduplicated``, but only match raters with a higher id than the seeker.

    The representative has the lowest id, so its candidates include those of the whole group. Its results
    are reused unless its top-k list is full and contains an id too low for a member, who then falls back to
    an individual search. Ties are broken by the higher id, so when perfect matches are common, only the
    few highest ids of each profile need the fallback.
    """
    queries = store(seekers.groupBy(*_QUESTION).agg(F.expr("min(user_id) AS envoy")))
    representatives = queries.withColumnRenamed("envoy", "user_id")
    join_key = ("envoy", "item_id", "depth", "ceiling")
    neighbours = _search_rater_blocks(representatives, raters, higher_only=True).toDF(
        *join_key, "rater_id"
    )
    duplicates = store(
        lookup_join(seekers, {_QUESTION: queries}).where("user_id != envoy")
    )
    propagated = (
        lookup_join(duplicates, {join_key: neighbours})
        .where("rater_id > user_id")
        .select("user_id", "rater_id")
    )
    pairs = propagated.union(neighbours.select("envoy", "rater_id"))

    neighbour_stats = neighbours.groupBy(*join_key).agg(
        F.expr("count(*) AS n"), F.expr("min(rater_id) AS lowest")
    )
    incomplete = lookup_join(
        duplicates, {join_key: neighbour_stats.where("n = depth")}
    ).where("user_id >= lowest")
    fallback_seekers, n_fallback = store_with_count(incomplete.select(seekers.columns))
    if not n_fallback:
        return pairs
    return pairs.union(
        _search_rater_blocks(fallback_seekers, raters, higher_only=True).select(
            "user_id", "rater_id"
        )
    )


def find_top_raters_by_profile(
    seekers: DataFrame, raters: DataFrame, higher_only: bool = False
) -> DataFrame:
    """Return ``id_a, id_b`` pairs of each seeker and the item's top ``depth`` raters by profile similarity.

    Both inputs have ``user_id, item_id, taste`` and should be materialized. ``seekers`` also has ``depth`` and
    ``ceiling``, as defined in ``TiledNeighbourSearch``. Seekers who share a query get up to two extra users.
    With ``higher_only``, only raters with a higher id than the seeker match. Pairs may be duplicated.
    """
    pairs = (_search_deduplicated_higher_ids if higher_only else _search_deduplicated)(
        seekers, raters
    )
    return pairs.selectExpr("user_id AS id_a", "rater_id AS id_b").where("id_a != id_b")
