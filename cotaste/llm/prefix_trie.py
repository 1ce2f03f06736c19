"""Prefix trie over conversation turns, used to measure the savings from prefix caching or merging.

Most of the trie consists of tails that belong to a single conversation. A count-min sketch over all prefix
digests detects them: an estimate of one proves that a prefix and all its extensions are unique. Those nodes
are emitted without a shuffle. Only potentially shared prefixes are shuffled and grouped exactly.

Subtree sums do not need a pass per level. A node's *owner* is its member with the smallest ``conv_id``. A
conversation owns every node on its path below its *fork*, the deepest node it shares with a smaller
``conv_id``. Each leaf and each duplicated word is therefore attributed to exactly one conversation, and a
subtree sum reduces to a sum over its members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.conversations import (
    SEGMENT_TURNS,
    normalize_turns,
    compute_prefix_digests,
)
from cotaste.llm.count_min import CountMinSketch
from cotaste.plans.ordering import rank_within_groups
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.sizing import fan_out
from cotaste.plans.skew import lookup_join

_DIGEST = ("depth", "high", "low")


class PrefixTrie:
    """Prefix trie built from ``conv_id, turn, role, text`` rows.

    A conversation's rows are ordered by ``turn``, nulls first, with ties broken by role and then text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are compared
    in full regardless of length. Rows with a null ``conv_id`` and extra columns are ignored.
    ``conv_ids`` may list additional conversations that have no turns.

    Every distinct prefix of turns is a node, and the conversations that start with it are its members.
    The root is the empty prefix and exists only if there is at least one conversation. A node is identified
    by its smallest member ``conv_id`` and its ``depth``. ``segment_turns`` only affects how work is partitioned.
    """

    def __init__(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        segment_turns: int = SEGMENT_TURNS,
    ):
        self._turns = normalize_turns(turns)
        paths, n_prefixes = compute_prefix_digests(turns, conv_ids, segment_turns)
        sketch = CountMinSketch(paths.selectExpr("explode(prefixes.high)"), n_prefixes)
        # Always group a row's first prefix, so that every tail's parent node is in the same row.
        n_grouped = F.greatest(sketch.first_unique(F.col("prefixes.high")), F.lit(1))
        self._paths = store(paths.withColumn("n_grouped", n_grouped))
        candidate_prefixes = self._paths.selectExpr(
            "conv_id",
            "n_turns",
            "get(prefixes, n_grouped).depth AS tail_depth",
            "inline(slice(prefixes, 1, n_grouped))",
        )
        prefix_stats = candidate_prefixes.groupBy(*_DIGEST).agg(
            F.expr("min(conv_id) AS owner"),
            F.expr("count(*) AS n_convs"),
            F.expr("every(depth = n_turns) AS is_leaf"),
        )
        self._members = store(
            lookup_join(candidate_prefixes, {_DIGEST: store(prefix_stats)}).drop(
                "high", "low"
            )
        )

    def _forks(self) -> DataFrame:
        return self._members.groupBy("conv_id").agg(
            F.expr(
                "coalesce(max(depth) FILTER (WHERE owner < conv_id), -1) AS fork_depth"
            ),
            F.expr("max(owner) FILTER (WHERE owner < conv_id) AS fork_owner"),
            F.expr("max(all_words) FILTER (WHERE owner < conv_id) AS fork_words"),
            F.expr(
                "every(depth < n_turns OR is_leaf AND owner = conv_id) AS owns_leaf"
            ),
        )

    def _grouped_nodes(self) -> DataFrame:
        parent_sql = "if(fork_depth = depth - 1, fork_owner, conv_id)"
        members = lookup_join(self._members, {"conv_id": self._forks()})
        nodes = members.groupBy("owner", "depth").agg(
            F.expr(
                f"max({parent_sql}) FILTER (WHERE owner = conv_id) AS parent_conv_id"
            ),
            F.expr("count(*) AS n_convs"),
            F.expr("count_if(fork_depth <= depth AND depth < n_turns) AS n_children"),
            F.expr("count_if(owns_leaf) AS n_leaves"),
            F.expr(
                "sum(if(owner = conv_id, 0, fork_words - all_words + n_words)) AS saved_tokens"
            ),
            F.expr("count_if(depth = n_turns) AS n_ends"),
        )
        return nodes.withColumnRenamed("owner", "conv_id")

    def _tails(self) -> DataFrame:
        """Return ``conv_id, n_turns, depth, parent_conv_id`` for the nodes that were not grouped."""
        first_nodes = self._members.filter("tail_depth = depth + 1").selectExpr(
            "conv_id", "n_turns", "tail_depth AS depth", "owner AS parent_conv_id"
        )
        remaining_depths_sql = (
            "explode(slice(prefixes.depth, n_grouped + 2, size(prefixes.depth)))"
        )
        return first_nodes.union(
            self._paths.selectExpr(
                "conv_id", "n_turns", remaining_depths_sql, "conv_id"
            )
        )

    def nodes(self) -> DataFrame:
        """Return ``conv_id, depth, parent_conv_id`` (null for the root) and the following counts for every node.

        ``n_convs`` counts its members, ``n_children`` its children and ``n_ends`` the members that end at it.
        Over the subtree rooted at the node, ``n_leaves`` counts the leaves, and ``saved_tokens`` sums the
        word count of each node's last turn once for every member after the first.
        """
        is_end_sql = "bigint(depth = n_turns)"
        tails = self._tails().selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            "1L",
            f"1 - {is_end_sql}",
            "1L",
            "0L",
            is_end_sql,
        )
        return store(self._grouped_nodes()).union(tails)

    def ends(self) -> DataFrame:
        """Return each conversation as ``member``, with the ``conv_id, depth, n_convs`` of its terminal node."""
        grouped_ends = self._members.filter("depth = n_turns")
        tail_ends = (
            self._tails()
            .filter("depth = n_turns")
            .selectExpr("conv_id", "conv_id", "depth", "1L")
        )
        return grouped_ends.selectExpr(
            "conv_id AS member", "owner AS conv_id", "depth", "n_convs"
        ).union(tail_ends)

    def forks(self) -> DataFrame:
        """Return ``conv_id, fork_owner, fork_depth, fork_words`` for every ``conv_id`` except the smallest.

        The first ``fork_depth`` turns, totaling ``fork_words`` words, are shared with conversation
        ``fork_owner``. No conversation with a smaller ``conv_id`` shares a longer prefix.
        """
        forks = self._forks().filter("fork_depth >= 0")
        return forks.select("conv_id", "fork_owner", "fork_depth", "fork_words")

    def turns(self) -> DataFrame:
        """Return ``conv_id, depth, role, text`` for the last turn of every non-root node.

        Together with ``forks``, this represents all conversations with shared prefixes deduplicated.
        """
        ranked = store(
            rank_within_groups(
                self._turns, "conv_id", "turn NULLS FIRST, role, text", "depth"
            )
        )
        shared_prefixes = store(self.forks().filter("fork_depth > 0"))
        owned_turns = lookup_join(ranked, {"conv_id": shared_prefixes}, "left").filter(
            "depth > coalesce(fork_depth, 0)"
        )
        return owned_turns.select("conv_id", "depth", "role", "text")


def _resolve_shared_ranges(forks: DataFrame) -> DataFrame:
    """Return ``conv_id, owner, first, last`` for each depth range of a conversation that another one owns.

    An owner's own prefix may in turn be owned by another conversation. These chains are resolved by
    pointer jumping, which doubles the distance covered in each iteration.
    """
    forks = store(
        forks.filter("fork_depth > 0").selectExpr(
            "conv_id", "fork_owner AS owner", "fork_depth"
        )
    )
    starts = forks.selectExpr("conv_id AS owner", "fork_depth + 1 AS first")
    direct = lookup_join(forks, {"owner": starts}, "left").fillna(1, "first")
    ranges = frontier = store(
        direct.selectExpr("conv_id", "owner", "first", "fork_depth AS last")
    )

    def join_owner_ranges(links: DataFrame, owner_ranges: DataFrame) -> DataFrame:
        links = links.selectExpr("conv_id", "owner AS lender")
        return lookup_join(
            links, {"lender": owner_ranges.withColumnRenamed("conv_id", "lender")}
        ).drop("lender")

    while True:
        indirect, n_indirect = store_with_count(join_owner_ranges(frontier, ranges))
        if not n_indirect:
            return ranges
        ranges = ranges.union(indirect)
        frontier = store(join_owner_ranges(frontier, frontier))


def restore_turns(
    turns: DataFrame, forks: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Reconstruct ``conv_id, depth, role, text`` for all turns from a trie's stored ``turns`` and ``forks``.

    Depths start at 1, and a conversation with no turns produces no rows. Extra columns are ignored.
    """
    segments = _resolve_shared_ranges(forks).selectExpr(
        "*", f"explode(sequence(first, last, {segment_turns})) AS start"
    )
    depths_sql = (
        f"explode(sequence(start, least(start + {segment_turns - 1}, last))) AS depth"
    )
    lookup_keys = store(
        fan_out(segments, "conv_id", "start").selectExpr("conv_id", "owner", depths_sql)
    )
    turns = turns.select("conv_id", "depth", "role", "text")
    shared_turns = lookup_join(
        lookup_keys, {("owner", "depth"): turns.withColumnRenamed("conv_id", "owner")}
    )
    return turns.unionByName(shared_turns.drop("owner"))
