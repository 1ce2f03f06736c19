"""Vectorized replay of a bounded span of edge insertions.

Only insertions that merge two groups are processed sequentially. They form a merge tree, which is
used to look up the group of every other insertion and the merge that connects the endpoints of
each pending link.
"""

import numpy as np
import pyarrow as pa

from cotaste.operators.graph.components import label_local_components
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

OUTCOME_COLUMNS = (
    "step",
    "end_degrees",
    "n_splits",
    "n_links",
    "left_a",
    "total_a",
    "left_b",
    "total_b",
)


def _find_spanning_forest_edges(
    n_nodes: int, u: np.ndarray, v: np.ndarray
) -> np.ndarray:
    """Return the indices of edges that merge two groups when inserted in order (Boruvka's algorithm)."""
    labels = np.arange(n_nodes)
    candidates = np.arange(len(u))
    in_forest = np.zeros(len(u), bool)
    while len(candidates := candidates[labels[u[candidates]] != labels[v[candidates]]]):
        min_edge = np.full(n_nodes, len(u))
        np.minimum.at(
            min_edge,
            labels[np.append(u[candidates], v[candidates])],
            np.tile(candidates, 2),
        )
        selected = min_edge[min_edge < len(u)]
        in_forest[selected] = True
        labels = label_local_components(
            n_nodes, labels[u[selected]], labels[v[selected]]
        )[labels]
    return np.flatnonzero(in_forest)


class _MergeTree:
    """Kruskal reconstruction tree with binary lifting for ancestor queries.

    Groups 0 to n - 1 are single nodes. Group n + j is the union of the two ``parts`` of the j-th merge.
    """

    def __init__(self, n_nodes: int, u: np.ndarray, v: np.ndarray):
        self.n_nodes = n_nodes
        self.n_groups = n_nodes + len(u)
        union_find = list(range(self.n_groups))
        children = []
        for merged, endpoints in enumerate(
            zip(u.tolist(), v.tolist(), strict=True), start=n_nodes
        ):
            for group in endpoints:
                while group != merged:
                    if union_find[group] == group:
                        children.append(group)
                    union_find[group], group = merged, union_find[group]
        self.parts = np.array(children, np.int64).reshape(-1, 2)

        parent = np.arange(self.n_groups, dtype=np.int32)
        parent[self.parts] = np.arange(n_nodes, self.n_groups)[:, None]
        self._jumps, self._depth = [parent], (
            parent != np.arange(self.n_groups)
        ).astype(np.int64)
        while self._depth[jump := self._jumps[-1]].any():
            self._depth = self._depth + self._depth[jump]
            self._jumps.append(jump[jump])

    def last_group_before(self, groups: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return each group's highest ancestor with an id below its limit, or the group itself if none."""
        for jump in reversed(self._jumps):
            groups = np.where(jump[groups] < limits, jump[groups], groups)
        return groups

    def first_common_group(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the lowest common ancestor of each pair of distinct nodes."""
        a, b = np.where(self._depth[a] >= self._depth[b], (a, b), (b, a))
        depth_diff = self._depth[a] - self._depth[b]
        for level, jump in enumerate(self._jumps):
            a = np.where(depth_diff >> level & 1, jump[a], a)
        for jump in reversed(self._jumps):
            a, b = np.where(jump[a] != jump[b], (jump[a], jump[b]), (a, b))
        return self._jumps[0][a]

    def sums_within(self, values: np.ndarray) -> np.ndarray:
        """Return the subtree sum of each group: its own value plus those of all its descendants."""
        sums = values.copy()
        for level, jump in enumerate(self._jumps):
            has_ancestor = self._depth >= 1 << level
            np.add.at(sums, jump[has_ancestor], sums[has_ancestor])
        return sums


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def replay(span: pa.Table) -> pa.Table:
    """Return ``OUTCOME_COLUMNS`` for each insertion: the prior state of the one or two groups it connects."""
    span = span.sort_by([("step", "descending")])
    insertions = span[: len(span) - span["step"].null_count]
    node_ids, endpoints = np.unique(
        [span["u"].to_numpy(), span["v"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    u, v = endpoints[:, : len(insertions)]
    merges = _find_spanning_forest_edges(len(node_ids), u, v)
    tree = _MergeTree(len(node_ids), u[merges], v[merges])
    cycle_edges = np.delete(np.arange(len(u)), merges)
    cycle_groups = tree.last_group_before(
        u[cycle_edges], tree.n_nodes + np.searchsorted(merges, cycle_edges)
    )

    added_degree = 2 * np.bincount(cycle_groups, minlength=tree.n_groups)
    remaining, total, links = np.full(tree.n_groups, 2), *np.zeros(
        (2, tree.n_groups), np.int64
    )
    for end, nodes in (("u", u), ("v", v)):
        remaining[nodes], total[nodes] = (
            insertions[f"{end}_{suffix}"].to_numpy() for suffix in ("left", "total")
        )
    remaining = tree.sums_within(remaining + added_degree)
    total = tree.sums_within(total)
    np.add.at(links, tree.first_common_group(*endpoints), span["n_links"].to_numpy())

    outcome = np.zeros((len(OUTCOME_COLUMNS) - 2, len(u)), np.int64)
    a, b = tree.parts.T
    outcome[:, merges] = (
        np.ones_like(a),
        links[tree.n_nodes :],
        remaining[a],
        total[a],
        remaining[b],
        total[b],
    )
    outcome[2:4, cycle_edges] = (remaining - added_degree)[
        cycle_groups
    ] + 2 * _rank_within_groups(cycle_groups), total[cycle_groups]
    return pa.table(
        [insertions["step"], insertions["end_degrees"], *outcome], names=OUTCOME_COLUMNS
    )
