"""Breadth-first search (BFS) for components that fit in one task, with roots distributed across tasks.

Each task receives one component's edges and a batch of its roots, and runs those searches together,
vectorized in NumPy. Search state stays local to the task, regardless of the component's diameter.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cotaste.plans.sizing import core_count, fan_out
from cotaste.plans.skew import lookup_join
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

ROOTS_PER_BATCH = 128
# Credits are aggregated within a batch, so a component's edges only need this many replicas per core.
BATCHES_PER_CORE = 2
# Approximate limit on the (root, vertex) states that one batch of path counts outputs.
STATES_PER_BATCH = 4_000_000
# Limit on the total arcs of searches that run together, chosen to fit in the CPU cache.
ARCS_AT_ONCE = 500_000

_PATHS = pa.schema(
    {"root": "int64", "vertex": "int64", "distance": "int32", "n_paths": "double"}
)


class _BfsLevel(NamedTuple):
    """All shortest-path edges from one BFS depth to the next."""

    parent: np.ndarray
    child: np.ndarray
    edge: np.ndarray


class _Component:
    """A component's arcs (directed edges), sorted by source.

    The state of search s at vertex v has the index ``s * size + v``.
    """

    def __init__(self, edges: pa.Table):
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        self.ids, sources = np.unique(endpoints, return_inverse=True)
        self.size = len(self.ids)
        targets = np.roll(sources, len(edges))
        order = np.argsort(sources)
        self._arc_edge = order % len(edges)
        self._arc_jump = (targets - sources)[order]
        self._degree = np.bincount(sources)
        self._arcs_end = np.cumsum(self._degree)

    def groups_of(self, roots: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and weights of the roots, in groups that are searched together."""
        for group in filter(
            len, roots.to_batches(max(ARCS_AT_ONCE // len(self._arc_edge), 1))
        ):
            yield group["root"].to_numpy(), group["weight"].to_numpy()

    def search(self, root_ids: np.ndarray) -> tuple[np.ndarray, list[_BfsLevel]]:
        """Run BFS from each root and return the shortest-path count of every state and the BFS levels."""
        frontier = np.arange(len(root_ids)) * self.size + np.searchsorted(
            self.ids, root_ids
        )
        n_paths = np.zeros(len(root_ids) * self.size)
        levels = []
        n_paths[frontier] = 1
        while len(frontier):
            vertex = frontier % self.size
            degree = self._degree[vertex]
            parent = np.repeat(frontier, degree)
            arc = np.repeat(
                self._arcs_end[vertex] - np.cumsum(degree), degree
            ) + np.arange(len(parent))
            child = parent + self._arc_jump[arc]
            is_unvisited = n_paths[child] == 0
            level = _BfsLevel(
                parent[is_unvisited],
                child[is_unvisited],
                self._arc_edge[arc[is_unvisited]],
            )
            np.add.at(n_paths, level.child, n_paths[level.parent])
            levels.append(level)
            reached = np.sort(level.child)
            frontier = reached[np.diff(reached, prepend=-1) > 0]
        return n_paths, levels


def _count_paths(edges: pa.Table, roots: pa.Table) -> pa.Table:
    component, batches = _Component(edges), []
    for root_ids, _ in component.groups_of(roots):
        n_paths, levels = component.search(root_ids)
        distances = np.zeros(len(n_paths), np.int32)
        for distance, level in enumerate(levels, start=1):
            distances[level.child] = distance
        endpoints = root_ids.repeat(component.size), np.tile(
            component.ids, len(root_ids)
        )
        batches.append(pa.record_batch([*endpoints, distances, n_paths], schema=_PATHS))
    return pa.Table.from_batches(batches, _PATHS)


def _compute_edge_credits(edges: pa.Table, roots: pa.Table) -> pa.Table:
    component = _Component(edges)
    edge_credit = np.zeros(len(edges))
    for root_ids, weights in component.groups_of(roots):
        n_paths, levels = component.search(root_ids)
        vertex_credit = weights.repeat(component.size)
        for parent, child, edge in reversed(levels):
            flow = n_paths[parent] / n_paths[child] * vertex_credit[child]
            np.add.at(vertex_credit, parent, flow)
            np.add.at(edge_credit, edge, flow)
    return pa.table({"src": edges["src"], "dst": edges["dst"], "credit": edge_credit})


def _search_in_batches(
    edges: DataFrame,
    roots: DataFrame,
    n_batches_expr: str,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    batch_counts = roots.groupBy("component").agg(
        F.expr(f"{n_batches_expr} AS n_batches")
    )

    def group_by_batch(df: DataFrame, batch_expr: str, *columns: str) -> GroupedData:
        batched = lookup_join(df, {"component": batch_counts}).selectExpr(
            "component", f"{batch_expr} AS batch", *columns
        )
        return fan_out(batched, "component", "batch").groupBy("component", "batch")

    return (
        group_by_batch(edges, "explode(sequence(0, n_batches - 1))", "src", "dst")
        .cogroup(
            group_by_batch(roots, "pmod(xxhash64(root), n_batches)", "root", "weight")
        )
        .applyInArrow(search_fn, schema)
    )


def path_counts(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``root, vertex, distance, n_paths`` for every vertex reachable from each root."""
    n_batches_expr = f"ceil(count(*) / least({ROOTS_PER_BATCH}, ceil({STATES_PER_BATCH} / max(n_members))))"
    schema = "root bigint, vertex bigint, distance int, n_paths double"
    return _search_in_batches(edges, roots, n_batches_expr, _count_paths, schema)


def edge_credits(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return partial ``src, dst, credit`` rows that sum to each edge's betweenness from the weighted roots."""
    n_batches_expr = f"least(ceil(count(*) / {ROOTS_PER_BATCH}), {BATCHES_PER_CORE * core_count(edges)})"
    return _search_in_batches(
        edges,
        roots,
        n_batches_expr,
        _compute_edge_credits,
        "src bigint, dst bigint, credit double",
    )
