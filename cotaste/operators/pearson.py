"""Pearson correlation between users over co-rated items, and between items over common raters.

``train`` has one finite rating per ``user_id, item_id``; it is read several times and should be
materialized. Results are ``id_a, id_b, n_common, weight``, excluding zero and undefined weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.bitmaps import bitmap_agg, may_overlap, overlap_upper_bound
from cotaste.functions.numeric import round_fraction
from cotaste.operators import crowds
from cotaste.operators.list_pairs import intersect_lists
from cotaste.operators.taste_search import PERFECT, SPREAD_ERROR
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.sizing import is_small, store_if_large
from cotaste.plans.skew import BLOCK_ROWS, block_join, lookup_join, pairs_in_groups

# Looking up a rating through a shuffle costs about as much as this many comparisons inside a join.
# Up to FREE_REACH comparisons per user are too cheap to be worth avoiding.
LOOKUP_COST = 4
FREE_REACH = 10_000
# Items with at most this many raters may be treated as equally popular without affecting any weight.
FEW_RATERS = 64
# Salt the aggregation of a user's co-ratings with one salt value per this many rated items.
ITEMS_PER_SHARE = 64

# Sufficient statistics for the correlation: each sum and the term that a point (x, y) adds to it.
_TERMS = {"sx": "x", "sy": "y", "sxy": "x * y", "sxx": "x * x", "syy": "y * y"}
_MAY_SHARE_TWO = f"{overlap_upper_bound('a', 'b')} >= 2"


def _aggregate_sums(co_ratings: DataFrame, *keys: str) -> DataFrame:
    sums = (F.expr(f"sum({term}) AS {name}") for name, term in _TERMS.items())
    return co_ratings.groupBy(*keys).agg(F.expr("count(*) AS n"), *sums)


def _weights_from_sums(sums: DataFrame) -> DataFrame:
    """Compute Pearson weights from sums. For whole and half stars, all terms before the square root are exact."""
    scaled_variances = {
        axis: f"(n * s{axis}{axis} - s{axis} * s{axis})" for axis in "xy"
    }
    has_variance = " AND ".join(
        f"{scaled_variances[axis]} > {SPREAD_ERROR} * n * n * s{axis}{axis}"
        for axis in "xy"
    )
    correlation = f"try_divide(n * sxy - sx * sy, sqrt({scaled_variances['x']} * {scaled_variances['y']}))"
    return (
        sums.filter(has_variance)
        .selectExpr(
            "id_a", "id_b", "n", f"least(greatest({correlation}, -1d), 1d) AS r"
        )
        .selectExpr("id_a", "id_b", "n AS n_common", f"{round_fraction('r')} AS weight")
        .filter("weight != 0")
    )


def _correlate_pairs(
    train: DataFrame, pairs: DataFrame, entity_col: str, over: str
) -> DataFrame:
    """Correlate the given pairs, subtracting each entity's minimum rating to keep the sums small."""
    min_ratings = store_if_large(train.groupBy(entity_col).agg(F.min("rating")))
    min_rating_lookups = {
        "id_a": min_ratings.toDF("id_a", "x0"),
        "id_b": min_ratings.toDF("id_b", "y0"),
    }
    pairs = store_if_large(lookup_join(pairs, min_rating_lookups))
    ratings_a = train.selectExpr(f"{entity_col} AS id_a", over, "rating AS x")
    ratings_b = train.selectExpr(f"{entity_col} AS id_b", over, "rating AS y")
    co_ratings = intersect_lists(
        pairs, ratings_a, ratings_b, ("id_a", "id_b"), over, "x0", "y0"
    )
    return _weights_from_sums(
        _aggregate_sums(
            co_ratings.selectExpr("id_a", "id_b", "x - x0 AS x", "y - y0 AS y"),
            "id_a",
            "id_b",
        )
    )


def pearson_items(train: DataFrame, item_pairs: DataFrame) -> DataFrame:
    """Correlate ``item_pairs`` over their common raters and return each pair in both directions.

    Only input rows with ``id_a < id_b`` are used, and any score column is ignored.
    """
    unique_pairs = store_if_large(
        item_pairs.filter("id_a < id_b").select("id_a", "id_b").distinct()
    )
    return _correlate_pairs(train, unique_pairs, "item_id", over="user_id").selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id_a, id_b)", "n_common", "weight"
    )


def _count_item_raters(train: DataFrame) -> DataFrame:
    return train.groupBy("item_id").agg(F.expr("count(*) AS n_raters"))


def _with_popularity(popularity: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Add ``n_raters`` to each DataFrame, using an upper bound for rare items if that avoids a shuffle."""
    if not is_small(popularity) and is_small(
        frequent_items := store(popularity.filter(f"n_raters > {FEW_RATERS}"))
    ):
        joined_dfs = (
            df.filter("item_id IS NOT NULL").join(frequent_items, "item_id", "left")
            for df in dfs
        )
        return [df.fillna(FEW_RATERS, "n_raters") for df in joined_dfs]
    return [store_if_large(lookup_join(df, {"item_id": popularity})) for df in dfs]


def _summarize_users(ratings: DataFrame) -> DataFrame:
    """Summarize each user whose ratings have non-zero variance.

    ``top_item`` is the most popular item the user rated, and ``reach`` is the total rater count of
    their other items. The hash fraction added to the popularity is only a tie-breaker.
    """
    popularity = "n_raters + xxhash64(item_id) / 2e19"
    summaries = ratings.groupBy("user_id").agg(
        F.expr("count(*) AS size"),
        F.expr(f"{bitmap_agg('item_id')} AS bitmap"),
        F.expr(f"max_by(item_id, {popularity}) AS top_item"),
        F.expr(f"max_by(rating, {popularity}) AS top_rating"),
        F.expr("sum(n_raters) - max(n_raters) AS reach"),
        F.expr("min(rating) < max(rating) AS varies"),
    )
    return summaries.filter("varies").drop("varies")


def _join_on_shared_items(
    postings: DataFrame, is_query_user: str, condition: str, *columns: str
) -> DataFrame:
    """Join query users ``a`` to raters ``b`` on every shared item that is not the top item of both."""
    small_groups = pairs_in_groups(
        postings.filter(f"n_raters <= {BLOCK_ROWS}").drop("n_raters"),
        "item_id",
        is_query_user,
    )
    small_groups = small_groups.filter(
        f"(a.item_id != a.top_item OR b.item_id != b.top_item) AND {condition}"
    )
    large_groups = postings.filter(f"n_raters > {BLOCK_ROWS}")
    raters = large_groups.selectExpr("*", "item_id = top_item AS on_top")
    key_counts = store_if_large(
        raters.groupBy("item_id", "on_top").agg(F.expr("count(*) AS n_in_camp"))
    )
    queries = lookup_join(
        large_groups.filter(is_query_user), {"item_id": key_counts}
    ).filter("item_id != top_item OR NOT on_top")
    raters = lookup_join(raters, {("item_id", "on_top"): key_counts})
    large_groups = block_join(
        queries, raters, ("item_id", "on_top"), "n_in_camp", condition
    )
    return small_groups.selectExpr(*columns).union(large_groups.selectExpr(*columns))


def _correlate_via_shared_items(
    postings: DataFrame, is_query_user: str, condition: str, *extra_columns: str
) -> DataFrame:
    """Correlate each query user ``a`` with the other raters ``b`` of their items.

    A correlation needs two shared items, so users with the same top item can be joined on another
    one, which avoids a quadratic self-join on a hot item. Each user's rating of their top item is
    subtracted from all their ratings. This keeps the sums small and means a shared top item adds
    only to the count. ``is_query_user`` and ``condition`` are SQL predicates and may also reference
    ``extra_columns``.
    """
    posting_columns = (
        "user_id",
        "item_id",
        "rating - top_rating AS rating",
        "top_item",
        "size",
        "bitmap",
        *extra_columns,
    )
    same_top_item = "int(a.top_item = b.top_item)"
    # If the only other shared item can be the top item, both users must have rated the two differently.
    may_have_variance = f"{overlap_upper_bound('a', 'b')} >= 2 + if(a.rating = 0 OR b.rating = 0, {same_top_item}, 0)"
    columns = (
        "a.user_id AS id_a",
        "b.user_id AS id_b",
        f"{same_top_item} AS top",
        "a.rating AS x",
        "b.rating AS y",
    )
    salt = f"pmod(xxhash64(b.user_id), ceil(a.size / {ITEMS_PER_SHARE})) AS share"
    join_condition = f"{condition} AND {may_have_variance}"
    co_ratings = _join_on_shared_items(
        postings.selectExpr(*posting_columns),
        is_query_user,
        join_condition,
        salt,
        *columns,
    )
    # Repartition first: a user pair rarely occurs twice in one task, so partial aggregation gains little.
    # Raw co-ratings are also narrower than sums, and rows of the same query user compress well.
    sums = _aggregate_sums(
        co_ratings.repartition("id_a", "share"), "id_a", "share", "id_b", "top"
    )
    return _weights_from_sums(sums.withColumn("n", F.expr("n + top")))


def pearson_users(train: DataFrame) -> DataFrame:
    """Correlate all user pairs ``id_a < id_b`` over their co-rated items."""
    (ratings,) = _with_popularity(store_if_large(_count_item_raters(train)), train)
    postings = store(
        lookup_join(
            ratings, {"user_id": store(_summarize_users(ratings).drop("reach"))}
        )
    )
    return _correlate_via_shared_items(postings, "true", "a.user_id < b.user_id")


def _candidate_condition_sql(higher_only: bool) -> str:
    return f"a.user_id {'<' if higher_only else '!='} b.user_id AND {may_overlap('a.wanted', 'b.bitmap')}"


def _find_candidate_raters(
    queries: DataFrame, postings: DataFrame, higher_only: bool
) -> DataFrame:
    """Pair each query's user ``id_a`` with the raters ``id_b`` of its ``item_id`` who may be neighbours."""
    is_candidate = f"{_candidate_condition_sql(higher_only)} AND {_MAY_SHARE_TWO}"
    matches = block_join(queries, postings, "item_id", "n_raters", is_candidate)
    return matches.selectExpr("a.user_id AS id_a", "b.user_id AS id_b")


def _find_hot_item_pairs(
    train: DataFrame,
    target_pairs: DataFrame,
    postings: DataFrame,
    is_hot_item: Column,
    k: int,
    higher_only: bool,
) -> DataFrame:
    """Return candidates ``id_a, id_b``: users who share a non-hot item, plus the top raters by rating profile."""
    non_hot_postings = postings.filter(~is_hot_item)
    non_hot_pairs = store(
        _find_candidate_raters(
            non_hot_postings.filter("NOT from_wanted"), non_hot_postings, higher_only
        ).distinct()
    )

    profiles = store(crowds.build_rating_profiles(train.filter(is_hot_item)))
    # Profile weights are not valid for users who also share a non-hot item, so fetch one extra rater for each.
    extra_counts = non_hot_pairs.groupBy(F.expr("id_a AS user_id")).agg(
        F.expr("count(*) AS spare")
    )
    queries = lookup_join(
        target_pairs,
        {"user_id": profiles.join(extra_counts, "user_id", "left").fillna(0, "spare")},
    )
    # With a ceiling of 1 all weights tie, so that search finds the highest id with a non-zero weight.
    search_params = [
        f"{k} + spare, {PERFECT}",
        *(["1 + spare, 1"] if higher_only else []),
    ]
    stack_sql = (
        f"stack({len(search_params)}, {', '.join(search_params)}) AS (depth, ceiling)"
    )
    queries = store(queries.selectExpr("user_id", "item_id", "taste", stack_sql))
    item_lookup = {"item_id": queries.select("item_id").distinct()}
    raters = store_if_large(
        lookup_join(train.select("user_id", "item_id"), item_lookup, "left_semi")
    )
    raters = store(lookup_join(raters, {"user_id": profiles}))
    return non_hot_pairs.union(
        crowds.find_top_raters_by_profile(queries, raters, higher_only)
    )


def pearson_with_raters(
    train: DataFrame, target_pairs: DataFrame, k: int, higher_only: bool = False
) -> DataFrame:
    """Correlate the user ``id_a`` of each distinct target pair with its candidate neighbours ``id_b``.

    Candidates include at least the item's top ``k`` raters by absolute weight, with ties going to the
    higher id. With ``higher_only``, only raters with a higher id than the user are considered, and the
    highest id with a non-zero weight is also included.

    Each user is joined on either their rated items or their target items, whichever is cheaper. If
    there are several hot items, those among the rated items are searched by rating profile.
    """
    popularity = store(_count_item_raters(train))
    ratings, targets = _with_popularity(popularity, train, target_pairs)
    target_summaries = targets.groupBy("user_id").agg(
        F.expr(f"{bitmap_agg('item_id')} AS wanted"),
        F.expr("double(sum(n_raters)) AS wanted_reach"),
    )
    users = _summarize_users(ratings).join(target_summaries, "user_id", "left")
    is_hot_item = F.col("item_id").isin(hot_items := crowds.find_hot_items(popularity))
    if hot_items:
        join_costs = ratings.groupBy("user_id").agg(
            F.sum(F.when(is_hot_item, 0).otherwise(ratings["n_raters"]))
        )
        users = users.drop("reach").join(join_costs.toDF("user_id", "reach"), "user_id")
    users, metrics = store_with_metrics(
        users.selectExpr(
            "*",
            f"reach > {LOOKUP_COST} * wanted_reach * size + {FREE_REACH} AS from_wanted",
        ),
        "count_if(from_wanted) AS from_wanted",
    )
    postings = lookup_join(ratings, {"user_id": users.drop("reach", "wanted_reach")})
    # Joining on rated items reads the postings so often that even a small table is worth materializing.
    postings = store_if_large(postings) if hot_items else store(postings)

    def correlate_user_pairs(pairs: DataFrame) -> DataFrame:
        return _correlate_pairs(
            train, store(pairs.distinct()), "user_id", over="item_id"
        )

    if hot_items:
        profile_targets = store_if_large(
            lookup_join(
                target_pairs, {"user_id": users.filter("NOT from_wanted")}, "left_semi"
            )
        )
        weights = correlate_user_pairs(
            _find_hot_item_pairs(
                train, profile_targets, postings, is_hot_item, k, higher_only
            )
        )
    else:
        target_bitmap = "if(from_wanted, NULL, wanted) AS wanted"
        weights = _correlate_via_shared_items(
            postings,
            "wanted IS NOT NULL",
            _candidate_condition_sql(higher_only),
            target_bitmap,
        )
    if not metrics["from_wanted"]:
        return weights
    queries = lookup_join(targets, {"user_id": users.filter("from_wanted")})
    return weights.union(
        correlate_user_pairs(_find_candidate_raters(queries, postings, higher_only))
    )
