"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each task contracts the components within a bounded chunk of the edges. A vertex that appears in
several chunks links their local components, and those links form a much smaller graph that is
processed recursively. Random priorities make it shrink by at least a constant factor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.edges import to_directed_edges, canonicalize_edges
from cotaste.plans.scratch import store, store_with_count, store_with_metrics
from cotaste.plans.sizing import core_count, store_if_large
from cotaste.plans.skew import cluster_by, lookup_join
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of edges that any graph operator holds in one task.
MAX_EDGES_PER_TASK = 1_000_000


def _hash_priorities(ids: np.ndarray, seed: int) -> np.ndarray:
    """Map 64-bit ids to pseudorandom priorities with a bijective hash."""
    hashes = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashes *= multiplier | np.uint64(1)
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def label_local_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of the vertices 0 to n - 1 with the lowest vertex in its connected component."""
    root = np.arange(n_vertices)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table each time they reach ``target_rows``, then any remainder."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract(edges: DataFrame, task_edges: int, seed: int) -> DataFrame:
    """Return ``vertex, root, priority``: each vertex's representative within each chunk of the edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, task_edges):
            endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
            priority, first_indices, local_ids = np.unique(
                _hash_priorities(endpoints, seed),
                return_index=True,
                return_inverse=True,
            )
            ids = endpoints[first_indices]
            root = label_local_components(len(priority), *np.split(local_ids, 2))
            yield pa.record_batch(
                {"vertex": ids, "root": ids[root], "priority": priority[root]}
            )

    # Sorting keeps a vertex's edges in one chunk and makes chunking deterministic across task retries.
    sorted_edges = edges.sortWithinPartitions(*edges.columns)
    return sorted_edges.mapInArrow(
        contract_partition, "vertex bigint, root bigint, priority bigint"
    )


def _spread(df: DataFrame, key: str, n_rows: int, task_edges: int) -> DataFrame:
    return cluster_by(df, key, n_tasks=max(n_rows // task_edges + 1, core_count(df)))


def _compute_labels(edges: DataFrame, task_edges: int, depth: int = 0) -> DataFrame:
    """Return ``vertex, label`` from partitioned edges; the label is an arbitrary vertex of the component."""
    # A vertex has one row per chunk that it occurs in.
    vertex_window = "PARTITION BY vertex ORDER BY priority"
    roots = _contract(edges, task_edges, seed=depth).selectExpr(
        "vertex",
        "root",
        f"first(root) OVER ({vertex_window}) AS leader",
        f"row_number() OVER ({vertex_window}) AS place",
    )
    roots, metrics = store_with_metrics(roots, "count_if(root != leader) AS n_ties")
    leaders = roots.filter("place = 1").select("vertex", "leader")
    n_links = metrics["n_ties"]
    if not n_links:
        return leaders.toDF("vertex", "label")

    links = (
        roots.filter("root != leader")
        .selectExpr("root AS src", "leader AS dst")
        .distinct()
    )
    if n_links <= task_edges:
        leader_labels = _contract(links.repartition(1), task_edges, seed=depth).drop(
            "priority"
        )
    else:
        leader_labels = _compute_labels(
            _spread(to_directed_edges(links), "vertex", 2 * n_links, task_edges),
            task_edges,
            depth + 1,
        )
    labelled = lookup_join(
        leaders, {"leader": leader_labels.toDF("leader", "label")}, "left"
    )
    return store_if_large(
        labelled.selectExpr("vertex", "coalesce(label, leader) AS label")
    )


def _assign_components(edges: DataFrame, task_edges: int) -> DataFrame:
    labels = _compute_labels(edges, task_edges)
    components = labels.groupBy("label").agg(
        F.expr("min(vertex) AS component"), F.expr("count(*) AS n_members")
    )
    return lookup_join(labels, {"label": components}).drop("label")


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return ``vertex, component, n_members``; a component's id is its smallest vertex id.

    Isolated vertices in ``vertices`` (column ``vertex``) become singleton components.
    """
    edges = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").dropna()
    if vertices is not None:
        edges = edges.union(vertices.select("vertex", "vertex"))
    edges, n_edges = store_with_count(edges)
    return _assign_components(
        _spread(to_directed_edges(edges), "vertex", 2 * n_edges, task_edges), task_edges
    )


@dataclass(frozen=True)
class Graph:
    """A materialized graph with its connected components, used by the path and community operators.

    ``vertices`` has ``vertex, component, n_members``; ``edges`` has ``src < dst`` and the same two
    component columns. ``task_edges`` affects partitioning only, not results.
    """

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int
    n_edges: int
    largest_component: int
    task_edges: int

    @classmethod
    def of(cls, edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK) -> "Graph":
        """Build a graph from ``src, dst`` rows, ignoring direction, duplicates and self-loops."""
        edges, n_edges = store_with_count(canonicalize_edges(edges))
        edges_by_vertex = _spread(
            to_directed_edges(edges), "vertex", 2 * n_edges, task_edges
        )
        vertices, metrics = store_with_metrics(
            _assign_components(edges_by_vertex, task_edges),
            "count(*) AS all",
            "coalesce(max(n_members), 0) AS largest",
        )
        edges = store(
            lookup_join(edges, {"src": vertices.withColumnRenamed("vertex", "src")})
        )
        return cls(
            vertices, edges, metrics["all"], n_edges, metrics["largest"], task_edges
        )

    def components_with(self, remaining_edges: DataFrame) -> DataFrame:
        """Return the connected components for a subset of ``edges``, including isolated vertices.

        Each original component goes to a single task if it fits, so one contraction is usually enough.
        """
        self_loops = self.vertices.select("vertex", "vertex", "component")
        edges_with_loops = remaining_edges.select("src", "dst", "component").union(
            self_loops
        )
        edges_by_component = _spread(
            edges_with_loops,
            "component",
            self.n_edges + self.n_vertices,
            self.task_edges,
        )
        return _assign_components(edges_by_component.drop("component"), self.task_edges)
