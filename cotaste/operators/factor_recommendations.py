"""Exact top-k unrated items per user under a factor model, without scoring all items.

A dot product is at most the product of the two norms (the LEMP bound; Teflioudi, Gemulla and
Mykytiuk, 2015). All users are first scored against a fixed-size shortlist of the highest-norm item
vectors. This resolves every user whose k-th score already exceeds the bound on all other items.

The remaining users are clustered by direction, which gives a tighter, direction-aware bound on an
item's score. Each cluster (the ``cell`` column) gets its own shortlist, which resolves nearly all
of them. The few left are scored against every item that their cluster's bound does not prune.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.factorization import FactorModel
from cotaste.operators.ratings import PAIR_KEY
from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.sizing import fan_out, store_if_large
from cotaste.plans.skew import lookup_join
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ITEMS = 1000
# Capped because the cluster centroids are serialized with every task.
MAX_CLUSTERS = 1024
USERS_PER_TASK = 20_000
USERS_PER_MATMUL = 256
# Bounds are relaxed by this much so that floating-point error never prunes a valid item.
ROUNDING_TOLERANCE = 1e-9

_CLAMPED_USER_NORM = "greatest(user_length, 1e-300)"
_USER_COLUMNS = ("user_id", "user_factors", "user_length")
_SCORE_THRESHOLD_EXPR = f"coalesce(score - {ROUNDING_TOLERANCE} * (1 + abs(score)), double('-inf')) AS to_beat"
_RECOMMENDATION_SCHEMA = "user_id bigint, item_rank int, item_id bigint, score double"
_RECOMMENDATION_ARROW_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "item_rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k`` scores, masking them in place.

    Ties go to the lower index.
    """
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), k), np.int64)
    values = np.empty((len(scores), k))
    for rank in range(k):
        indices[:, rank] = scores.argmax(axis=1)
        values[:, rank] = scores[rows, indices[:, rank]]
        scores[rows, indices[:, rank]] = -np.inf
    return indices, values


def _top_k_unrated(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` items per user from a bounded set: not in ``rated`` and scoring above ``to_beat``."""
    items = items.sort_by("item_id")
    item_ids = items["item_id"].to_numpy()
    item_vectors = _to_matrix(items["item_factors"])
    result_batches = []
    for batch in filter(len, users.to_batches(USERS_PER_MATMUL)):
        scores = _to_matrix(batch["user_factors"]) @ item_vectors.T
        rated_indices = np.searchsorted(item_ids, pc.list_flatten(batch["rated"]))
        scores[pc.list_parent_indices(batch["rated"]), rated_indices] = -np.inf
        top_indices, top_scores = _pop_top_k(scores, k)
        row, rank = np.nonzero(top_scores > batch["to_beat"].to_numpy()[:, None])
        columns = [
            batch["user_id"].take(row),
            rank + 1,
            item_ids[top_indices[row, rank]],
            top_scores[row, rank],
        ]
        result_batches.append(
            pa.record_batch(columns, schema=_RECOMMENDATION_ARROW_SCHEMA)
        )
    return pa.Table.from_batches(result_batches, _RECOMMENDATION_ARROW_SCHEMA)


def _factors_with_norm(model: FactorModel, side: str) -> DataFrame:
    norm_expr = f"sqrt(reduce({side}_factors, 0d, (total, x) -> total + x * x))"
    return model.side(side).selectExpr("*", f"{norm_expr} AS {side}_length")


def _score_upper_bound_sql(item_norm: float) -> str:
    """Return SQL for the upper bound on a user's score for an item of this norm, allowing for rounding."""
    return f"user_length * {item_norm * (1 + ROUNDING_TOLERANCE)!r}d"


def _mark_unresolved_users(
    users: pa.Table, recs: pa.Table, k: int, tie_break_id: int
) -> pa.Table:
    """Replace each unresolved user's recommendations with one null-rank row of their vector and k-th score.

    A user is resolved if their k-th score exceeds their ``bound``, or equals it and the item id is
    at most ``tie_break_id``.
    """
    kth_recs = recs.filter(pc.equal(recs["item_rank"], k))
    kth_recs = kth_recs.take(
        pc.index_in(users["user_id"], kth_recs["user_id"], skip_nulls=True)
    )
    score = kth_recs["score"].to_numpy()
    bound = users["bound"].to_numpy()
    wins_ties = (
        pc.less_equal(kth_recs["item_id"], tie_break_id).fill_null(False).to_numpy()
    )
    unresolved = pa.table(
        {"score": kth_recs["score"], **{name: users[name] for name in _USER_COLUMNS}}
    )
    unresolved = unresolved.filter(~((score > bound) | (score == bound) & wins_ties))
    resolved = recs.filter(
        pc.invert(pc.is_in(recs["user_id"], unresolved["user_id"], skip_nulls=True))
    )
    return pa.concat_tables([resolved, unresolved], promote_options="permissive")


def _search_shortlist(
    users: DataFrame,
    shortlist: pa.Table,
    rated: DataFrame,
    k: int,
    tie_break_id: int | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unrated items from the shortlist.

    If ``tie_break_id`` is given, unresolved users are marked in the same task that scores them.
    """
    shortlist_ids = F.broadcast(
        users.sparkSession.createDataFrame(shortlist.select(["item_id"]))
    )
    rated_by_user = (
        rated.join(shortlist_ids, "item_id")
        .groupBy("user_id")
        .agg(F.expr("collect_set(item_id) AS rated"))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            recs = _top_k_unrated(batch, shortlist, k)
            if tie_break_id is not None:
                recs = _mark_unresolved_users(batch, recs, k, tie_break_id)
            yield from recs.combine_chunks().to_batches()

    schema = (
        _RECOMMENDATION_SCHEMA
        if tie_break_id is None
        else f"{_RECOMMENDATION_SCHEMA}, user_factors array<double>, user_length double"
    )
    users_with_rated = fan_out(users, "user_id").join(rated_by_user, "user_id", "left")
    return users_with_rated.selectExpr("*", "double('-inf') AS to_beat").mapInArrow(
        score_partition, schema
    )


def _cluster_users(users: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Add each user's cluster (``cell``) and distance to its centroid (``offset``).

    The centroids, also returned, are the normalized vectors of a sample of users.
    """
    users = users.selectExpr(
        "*", f"transform(user_factors, x -> x / {_CLAMPED_USER_NORM}) AS direction"
    )
    sample = (
        users.sort(F.xxhash64("user_id"), "user_id")
        .limit(MAX_CLUSTERS)
        .select("direction")
    )
    centroids = _to_matrix(sample.toArrow()["direction"])

    @F.arrow_udf("cell bigint, offset double")
    def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for directions in map(_to_matrix, batches):
            cluster_ids = (
                directions @ centroids.T - (centroids**2).sum(axis=1) / 2
            ).argmax(axis=1)
            distances = np.linalg.norm(directions - centroids[cluster_ids], axis=1)
            yield pa.StructArray.from_arrays(
                [cluster_ids, distances], ["cell", "offset"]
            )

    clustered_users = users.withColumn("place", find_nearest_centroid("direction"))
    return (
        store(clustered_users.selectExpr("* EXCEPT (direction, place)", "place.*")),
        centroids,
    )


def _select_cluster_candidates(
    users: DataFrame, centroids: np.ndarray, items: DataFrame, limit: int | None
) -> DataFrame:
    """Return each cluster's candidates: the items that could reach the threshold of one of its users.

    ``bound`` is the upper bound on the item's score for any unit vector in the cluster. If ``limit``
    is given, only that many candidates with the highest bounds are kept per cluster.
    """
    min_threshold = F.expr(f"min(to_beat / {_CLAMPED_USER_NORM}) AS floor")
    cluster_stats = (
        users.groupBy("cell")
        .agg(F.expr("max(offset) AS radius"), min_threshold)
        .toArrow()
    )
    cluster_ids, radii, thresholds = (
        cluster_stats[name].to_numpy() for name in ("cell", "radius", "floor")
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_bounds = np.full((len(cluster_ids), limit or 1), -np.inf)
        for batch in filter(len, batches):
            bounds = np.outer(
                radii + ROUNDING_TOLERANCE, batch["item_length"].to_numpy()
            )
            bounds += centroids[cluster_ids] @ _to_matrix(batch["item_factors"]).T
            if limit:
                top_bounds = np.partition(
                    np.hstack([top_bounds, bounds]), -limit, axis=1
                )[:, -limit:]
            cluster_idx, item_idx = np.nonzero(
                bounds >= np.maximum(thresholds, top_bounds[:, 0])[:, None]
            )
            item_columns = (
                batch.select(["item_id", "item_factors"]).take(item_idx).columns
            )
            columns = [
                cluster_ids[cluster_idx],
                bounds[cluster_idx, item_idx],
                *item_columns,
            ]
            yield pa.record_batch(columns, ["cell", "bound", "item_id", "item_factors"])

    candidates = items.mapInArrow(
        generate_candidates,
        "cell bigint, bound double, item_id bigint, item_factors array<double>",
    )
    return store(
        top_k(candidates, ["cell"], "bound DESC, item_id", limit, "place")
        if limit
        else candidates
    )


def _score_cluster_candidates(
    users: DataFrame, candidates: DataFrame, rated: DataFrame, k: int, block_items: int
) -> DataFrame:
    """Score each user against their cluster's candidates, partitioning large clusters by user and item."""
    group_counts = users.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {USERS_PER_TASK}) AS n_groups")
    )
    block_counts = candidates.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {block_items}) AS n_blocks")
    )
    partition_counts = {"cell": store(group_counts.join(block_counts, "cell"))}
    users = lookup_join(users, partition_counts).selectExpr(
        "*", "pmod(xxhash64(user_id), n_groups) AS group_no"
    )
    candidates = lookup_join(candidates, partition_counts).selectExpr(
        "*", "pmod(xxhash64(item_id), n_blocks) AS block"
    )
    rated_with_cluster = store(
        lookup_join(rated, {"user_id": users.select("user_id", "cell")})
    )
    rated_by_block = (
        lookup_join(
            rated_with_cluster,
            {("cell", "item_id"): candidates.select("cell", "item_id", "block")},
        )
        .groupBy("user_id", "block")
        .agg(F.expr("collect_set(item_id) AS rated"))
    )
    user_blocks = users.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    candidates = candidates.selectExpr(
        "*", "explode(sequence(0, n_groups - 1)) AS group_no"
    )
    partition_keys = ("cell", "block", "group_no")
    recs = (
        fan_out(
            store(user_blocks.join(rated_by_block, ["user_id", "block"], "left")),
            *partition_keys,
        )
        .groupBy(*partition_keys)
        .cogroup(candidates.groupBy(*partition_keys))
        .applyInArrow(
            lambda user_group, item_block: _top_k_unrated(user_group, item_block, k),
            _RECOMMENDATION_SCHEMA,
        )
    )
    return top_k(
        recs.drop("item_rank"), ["user_id"], "score DESC, item_id", k, "item_rank"
    )


def _store_unresolved_users(
    users: DataFrame, recs: DataFrame, k: int, resolved_condition: str
) -> tuple[DataFrame, int]:
    """Materialize and count the users not resolved by their k-th item, with their threshold ``to_beat``."""
    return store_with_count(
        users.join(recs.filter(f"item_rank = {k}"), "user_id", "left")
        .filter(f"({resolved_condition}) IS NOT TRUE")
        .selectExpr(*_USER_COLUMNS, _SCORE_THRESHOLD_EXPR)
    )


def _search_clusters(
    users: DataFrame, items: DataFrame, rated: DataFrame, k: int, block_items: int
) -> DataFrame:
    users, centroids = _cluster_users(users)
    shortlists = _select_cluster_candidates(users, centroids, items, limit=block_items)
    recs = store(_score_cluster_candidates(users, shortlists, rated, k, block_items))
    cutoff_bounds = {
        "cell": shortlists.filter(f"place = {block_items}").select("cell", "bound")
    }
    resolved_condition = "bound IS NULL OR score > user_length * bound"
    users, n_unresolved = _store_unresolved_users(
        lookup_join(users, cutoff_bounds, "left"), recs, k, resolved_condition
    )
    if not n_unresolved:
        return recs
    clustered_users, centroids = _cluster_users(users)
    fallback_recs = _score_cluster_candidates(
        clustered_users,
        _select_cluster_candidates(clustered_users, centroids, items, limit=None),
        rated,
        k,
        block_items,
    )
    return recs.join(users, "user_id", "left_anti").unionByName(fallback_recs)


def als_recommendations(
    model: FactorModel, rated: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return each user's top ``k`` items as ``user_id, item_rank, item_id, score``, excluding ``rated`` pairs.

    Ties go to the lower item id. ``block_items`` affects performance only, not the result.
    """
    users = _factors_with_norm(model, "user")
    items = _factors_with_norm(model, "item")
    rated = rated.select(*PAIR_KEY)
    top_norm_items = (
        items.sort(F.desc("item_length"), "item_id").limit(block_items).toArrow()
    )
    if not len(top_norm_items):
        return users.sparkSession.createDataFrame([], _RECOMMENDATION_SCHEMA)
    # Add the lowest item ids to the shortlist for users with a zero vector, for whom all items tie.
    lowest_id_items = items.sort("item_id").limit(4 * k).toArrow()
    is_extra = pc.invert(
        pc.is_in(lowest_id_items["item_id"], top_norm_items["item_id"])
    )
    shortlist = pa.concat_tables([top_norm_items, lowest_id_items.filter(is_extra)])
    if len(top_norm_items) < block_items:
        return store(_search_shortlist(users, shortlist, rated, k))

    users = users.withColumn(
        "bound",
        F.expr(_score_upper_bound_sql(pc.min(top_norm_items["item_length"]).as_py())),
    )
    shortlist_results = store(
        _search_shortlist(
            users, shortlist, rated, k, pc.max(lowest_id_items["item_id"]).as_py()
        )
    )
    recs = shortlist_results.filter("item_rank IS NOT NULL").select(
        _RECOMMENDATION_ARROW_SCHEMA.names
    )
    unresolved_users, n_unresolved = store_with_count(
        shortlist_results.filter("item_rank IS NULL").selectExpr(
            *_USER_COLUMNS, _SCORE_THRESHOLD_EXPR
        )
    )
    if not n_unresolved:
        return recs
    rated = store_if_large(
        lookup_join(rated, {"user_id": unresolved_users.select("user_id")}, "left_semi")
    )
    return recs.unionByName(
        _search_clusters(unresolved_users, items, rated, k, block_items)
    )
