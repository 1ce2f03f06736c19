"""Shortest paths and edge betweenness (Brandes, 2001).

Paths never leave a component, so each component is searched independently: in memory if its edge
count is verified to fit in one task, and with distributed joins otherwise.
"""

import math
from dataclasses import dataclass
from functools import reduce
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph import batched_search, frontier_search
from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.hubs import split_at_hubs
from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.skew import lookup_join

# Number of random pivots per component. Distances are measured from the most central one.
N_PIVOTS = 10


@dataclass(frozen=True)
class ErrorTolerance:
    """Per-component error bounds for approximate betweenness, with failure probability ``risk``.

    ``per_edge`` is a fraction of the component's vertex pairs, and ``in_total`` is a fraction of
    its exact total betweenness.
    """

    per_edge: float = 0.05
    in_total: float = 0.1
    risk: float = 0.01


class _SearchPlan(NamedTuple):
    """The edges and roots of a set of complete components, and the module used to search them."""

    method: ModuleType
    edges: DataFrame
    roots: DataFrame


def _select_roots(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    vertices = graph.vertices
    if sources is not None:
        vertices = store(vertices.join(sources, "vertex", "left_semi"))
    return vertices.selectExpr(
        "vertex AS root", "component", "n_members", "1d AS weight"
    )


def _plan_searches(
    graph: Graph, edges: DataFrame, roots: DataFrame
) -> list[_SearchPlan]:
    batched_only = [_SearchPlan(batched_search, edges, roots)]
    if graph.n_edges <= graph.task_edges:
        return batched_only
    large, n_large = store_with_count(
        edges.groupBy("component").count().filter(f"count > {graph.task_edges}")
    )
    if not n_large:
        return batched_only

    def build_plan(method: ModuleType, how: str) -> _SearchPlan:
        lookups = {"component": large}
        return _SearchPlan(
            method,
            store(lookup_join(edges, lookups, how)),
            store(lookup_join(roots, lookups, how)),
        )

    return [
        build_plan(batched_search, "left_anti"),
        build_plan(frontier_search, "left_semi"),
    ]


def shortest_path_counts(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return ``root, vertex, distance, n_paths`` for paths from every vertex, or only from ``sources``."""
    plans = _plan_searches(graph, graph.edges, _select_roots(graph, sources))
    return reduce(
        DataFrame.union,
        (method.path_counts(edges, roots) for method, edges, roots in plans),
    )


def _compute_betweenness(graph: Graph, edges: DataFrame, roots: DataFrame) -> DataFrame:
    all_credits = graph.edges.selectExpr("src", "dst", "component", "0d AS credit")
    for plan in _plan_searches(graph, edges, roots):
        plan_credits = plan.method.edge_credits(plan.edges, plan.roots)
        all_credits = all_credits.unionByName(plan_credits, allowMissingColumns=True)
    # Halve the sum because every path is counted once from each endpoint.
    return all_credits.groupBy("src", "dst").agg(
        F.expr("sum(credit) / 2 AS betweenness"), F.expr("max(component) AS component")
    )


def edge_betweenness(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return ``src, dst, betweenness, component`` for every edge.

    Betweenness is the sum, over all vertex pairs, of the fraction of their shortest paths that use
    the edge. If ``sources`` is given, only searches from those vertices contribute.
    """
    if sources is None:
        return _compute_betweenness(graph, *split_at_hubs(graph))
    return _compute_betweenness(graph, graph.edges, _select_roots(graph, sources))


def root_sampling_probabilities(
    graph: Graph, tolerance: ErrorTolerance, seed: int = 1
) -> DataFrame:
    """Return the sampling probability (``chance``) each ``root`` needs to satisfy both error bounds.

    Both terms follow from Bernstein's inequality. No root contributes more than 1/n of the pairs to
    an edge, so uniform sampling bounds the error of each of the fewer than n * n / 2 edges. However,
    a peripheral root contributes far more to the total than others do, so the probability also
    increases with the distance from a central pivot (Chechik, Cohen and Kaplan, 2015).
    """
    edge_factor = (1 + tolerance.per_edge) / tolerance.per_edge**2
    total_factor = (
        4
        * (1 + tolerance.in_total)
        / tolerance.in_total**2
        * math.log(6 / tolerance.risk)
    )
    uniform_probability = (
        f"{edge_factor} * ln(3d * n_members * n_members / {tolerance.risk}) / n_members"
    )
    roots = _select_roots(graph).selectExpr(
        "* EXCEPT (weight)", f"least({uniform_probability}, 1) AS chance"
    )
    random_order = f"xxhash64(root, {seed}), root"
    pivots = top_k(
        roots.filter("chance < 1"), ["component"], random_order, N_PIVOTS, "draw"
    )
    pivots, n_pivots = store_with_count(pivots.selectExpr("root AS vertex"))
    if not n_pivots:
        return roots
    distances = store(
        shortest_path_counts(graph, pivots).selectExpr(
            "root AS pivot", "vertex", "distance"
        )
    )
    farness = store(distances.groupBy("pivot").agg(F.expr("sum(distance) AS farness")))
    normalized_distances = (
        lookup_join(distances, {"pivot": farness})
        .groupBy(F.expr("vertex AS root"))
        .agg(
            F.expr("min_by(distance / farness, struct(farness, `pivot`)) AS remoteness")
        )
    )
    probability = F.expr(f"least(chance + {total_factor} * coalesce(remoteness, 0), 1)")
    return (
        roots.join(normalized_distances, "root", "left")
        .withColumn("chance", probability)
        .drop("remoteness")
    )


def sample_roots(probabilities: DataFrame, seed: int) -> DataFrame:
    """Sample each root with probability ``chance`` and set ``weight`` to the inverse probability."""
    sampled = probabilities.filter(
        f"0.5d + xxhash64({seed}, root) / {2**64}d <= chance"
    )
    return sampled.selectExpr("* EXCEPT (chance)", "1 / chance AS weight")


def approximate_betweenness(
    graph: Graph, tolerance: ErrorTolerance = ErrorTolerance(), seed: int = 1
) -> DataFrame:
    """Return ``src, dst, estimate``, an unbiased estimate of edge betweenness from sampled roots.

    The sample size is logarithmic in the component size. With the default tolerance, a component
    of under 10,000 vertices is searched in full, and one of a billion from about 22,000 roots.
    """
    roots = store(
        sample_roots(root_sampling_probabilities(graph, tolerance, seed), seed)
    )
    return _compute_betweenness(graph, graph.edges, roots).selectExpr(
        "src", "dst", "betweenness AS estimate"
    )
