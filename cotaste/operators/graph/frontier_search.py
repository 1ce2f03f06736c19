"""Join-based breadth-first search (BFS) for components of any size.

The search state is a table with one row per root and visited vertex, materialized level by level.
Roots are processed in sequential batches (waves) to bound the size of that table. A wave's levels
are deleted when it completes.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.edges import to_directed_edges
from cotaste.plans.scratch import (
    INTERMEDIATE,
    scratch_path,
    scratch_scope,
    store,
    store_with_count,
)
from cotaste.plans.skew import salted_join
from cotaste.sources.filesystem import join_path

STATES_PER_WAVE = 10_000_000_000

# The vertex join key includes the component, because a hub is replicated across several components.
_PLACE = ("component", "vertex")
_STATE = ["component", "root", "weight", "vertex"]


def _compute_bfs_levels(steps: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per BFS depth, holding the states reached and their ``n_paths``."""
    levels = [
        roots.selectExpr(
            "component", "root", "weight", "root AS vertex", "1d AS n_paths"
        )
    ]
    while True:
        reached = (
            salted_join(levels[-1], steps, _PLACE)
            .groupBy("component", "root", "weight", F.expr("neighbour AS vertex"))
            .agg(F.expr("sum(n_paths) AS n_paths"))
        )
        # In an undirected graph an edge leads back at most one level, so the last two levels suffice.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        frontier, frontier_size = store_with_count(
            reached.join(visited, _STATE, "left_anti")
        )
        if not frontier_size:
            return levels
        levels.append(frontier)


def _count_paths(steps: DataFrame, roots: DataFrame) -> DataFrame:
    counts_by_level = (
        level.selectExpr("root", "vertex", f"{distance} AS distance", "n_paths")
        for distance, level in enumerate(_compute_bfs_levels(steps, roots))
    )
    return reduce(DataFrame.union, counts_by_level)


def _compute_edge_credits(steps: DataFrame, roots: DataFrame) -> DataFrame:
    *upper_levels, deepest_level = _compute_bfs_levels(steps, roots)
    children = deepest_level.selectExpr(*_STATE, "weight / n_paths AS per_path")
    flows = [
        steps.selectExpr("vertex AS child", "neighbour AS vertex", "0d AS flow").limit(
            0
        )
    ]
    for parents in reversed(upper_levels):
        messages = salted_join(children, steps, _PLACE).selectExpr(
            "* EXCEPT (vertex, neighbour)", "vertex AS child", "neighbour AS vertex"
        )
        parent_flows = store(
            parents.join(messages, _STATE, "left").selectExpr(
                "*", "per_path * n_paths AS flow"
            )
        )
        credit_per_path = F.expr(
            "(weight + coalesce(sum(flow), 0)) / max(n_paths) AS per_path"
        )
        children = parent_flows.groupBy(*_STATE).agg(credit_per_path)
        flows.append(
            parent_flows.filter("child IS NOT NULL").select("child", "vertex", "flow")
        )
    return (
        reduce(DataFrame.union, flows)
        .groupBy(
            F.expr("least(child, vertex) AS src"),
            F.expr("greatest(child, vertex) AS dst"),
        )
        .agg(F.expr("sum(flow) AS credit"))
    )


def _search_in_batches(
    edges: DataFrame,
    roots: DataFrame,
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    spark = edges.sparkSession
    n_waves = (
        int(roots.selectExpr("sum(double(n_members))").first()[0] or 0)
        // STATES_PER_WAVE
        + 1
    )
    directed_edges = store(to_directed_edges(edges, "component"))
    output_path = scratch_path(spark, INTERMEDIATE)
    for wave in range(n_waves):
        with scratch_scope(spark):
            wave_result = search_fn(
                directed_edges,
                roots.filter(f"pmod(xxhash64(root), {n_waves}) = {wave}"),
            )
            wave_result.write.parquet(join_path(output_path, f"wave={wave}"))
    return spark.read.parquet(output_path).drop("wave")


def path_counts(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``root, vertex, distance, n_paths`` for every vertex reachable from each root."""
    return _search_in_batches(edges, roots, _count_paths)


def edge_credits(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return partial ``src, dst, credit`` rows that sum to each edge's betweenness from the weighted roots."""
    return _search_in_batches(edges, roots, _compute_edge_credits)
