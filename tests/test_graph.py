"""Tests for graph operators against a worked example and brute force, with task-local and join-based execution."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from cotaste.jobs import graph as jobs
from cotaste.operators.graph import (
    batched_search,
    communities,
    frontier_search,
    hubs,
    modularity,
    paths,
    sweep,
)
from cotaste.operators.graph.components import (
    MAX_EDGES_PER_TASK,
    Graph,
    connected_components,
)
from cotaste.operators.graph.modularity import CutScores
from cotaste.operators.graph.sweep import SPAN_ROW_WEIGHT
from cotaste.plans.scratch import store
from cotaste.plans.sizing import core_count
from cotaste.sources.writers import write_communities
from tests import brute_force
from tests.support import (
    EDGES_SCHEMA,
    assert_rows_equal,
    spy_materialized_row_counts,
    collect_tuples,
    write_lines,
    read_output_text,
)

# Edge betweenness, in removal order, for a triangle and a diamond joined by a bridge.
EXAMPLE = {
    (2, 4): 12.0,
    (2, 3): 5.0,
    (1, 2): 5.0,
    (4, 7): 4.5,
    (4, 5): 4.5,
    (4, 6): 4.0,
}
EXAMPLE |= {(6, 7): 1.5, (5, 6): 1.5, (1, 3): 1.0}


def make_clustered_edges(n_clusters, cluster_size, seed=1):
    """Return the edges of a ring of dense clusters, plus a disconnected path with extreme vertex IDs."""
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10**12), n_clusters * cluster_size)
    clusters = [ids[start::n_clusters] for start in range(n_clusters)]
    edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.6
    ]
    edges += [(clusters[i - 1][0], cluster[1]) for i, cluster in enumerate(clusters)]
    return sorted(
        {tuple(sorted(edge)) for edge in edges} | {(-(2**63), 0), (0, 2**63 - 1)}
    )


def test_worked_example(frame):
    graph = Graph.of(frame(EDGES_SCHEMA, [*EXAMPLE, (4, 2), (4, 4), (None, 1)]))
    ranked_df = communities.compute_removal_order(graph)
    assert_rows_equal(
        ranked_df,
        [(*edge, EXAMPLE[edge], 1, step) for step, edge in enumerate(EXAMPLE, start=1)],
    )
    path_counts_df = paths.shortest_path_counts(
        graph, frame("vertex bigint", [(5,), (99,)])
    )
    assert_rows_equal(path_counts_df.where("vertex = 7"), [(5, 7, 2, 2.0)])

    scores = CutScores(graph, ranked_df)
    assert scores.best("residual") == modularity.Cut(2, 17 / 54)
    assert scores.best("standard") == modularity.Cut(1, 59 / 162)
    members_df = communities.components_after_cut(graph, ranked_df, 2)
    closed_form_df = modularity.modularity(
        graph.edges, members_df, communities.remove_top_edges(ranked_df, 2)
    )
    assert_rows_equal(closed_form_df, [(17 / 54, 59 / 162)])


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 150])
def test_connected_components_with_long_paths_hub_and_isolated_vertices(
    frame, as_if_large, task_edges
):
    shuffled_ids = random.Random(1).sample(range(1000, 1500), 500)
    edges = [(i, i + 1) for i in range(500)] + list(
        zip(shuffled_ids, shuffled_ids[1:], strict=False)
    )
    edges += [(9000, leaf) for leaf in range(2000, 2500)]
    components_df = connected_components(
        frame(EDGES_SCHEMA, edges), frame("vertex bigint", [(-7,), (3,)]), task_edges
    )
    sizes_df = components_df.groupBy("component", "n_members").count()
    assert_rows_equal(
        sizes_df, [(-7, 1, 1), (0, 501, 501), (1000, 500, 500), (2000, 501, 501)]
    )


def test_edge_removal_splits_component_exceeding_task_limit(frame, as_if_large):
    graph = Graph.of(
        frame(EDGES_SCHEMA, [(i, i + 1) for i in range(299)]), task_edges=40
    )
    components_df = graph.components_with(graph.edges.where("dst NOT IN (100, 299)"))
    sizes_df = components_df.groupBy("component", "n_members").count()
    assert_rows_equal(sizes_df, [(0, 100, 100), (100, 199, 199), (299, 1, 1)])


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 10])
def test_batched_and_frontier_search_match_brute_force(frame, monkeypatch, task_edges):
    monkeypatch.setattr(batched_search, "ROOTS_PER_BATCH", 4)
    monkeypatch.setattr(frontier_search, "STATES_PER_WAVE", 200)
    edges = make_clustered_edges(3, 6)
    graph = Graph.of(frame(EDGES_SCHEMA, edges), task_edges)
    expected_paths = [
        (*endpoints, *stats)
        for endpoints, stats in brute_force.shortest_paths(edges).items()
    ]
    assert_rows_equal(
        paths.shortest_path_counts(graph),
        [(*row[:3], float(row[3])) for row in expected_paths],
    )
    expected_scores = [
        (*edge, score) for edge, score in brute_force.betweenness(edges).items()
    ]
    assert_rows_equal(paths.edge_betweenness(graph).drop("component"), expected_scores)


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 12])
def test_hub_splitting_preserves_betweenness(frame, monkeypatch, task_edges):
    monkeypatch.setattr(hubs, "HUB_DEGREE", 8)
    monkeypatch.setattr(hubs, "PIECE_VERTICES", 2)
    edges = sorted({*make_clustered_edges(2, 5), *make_clustered_edges(2, 5, seed=2)})
    hub_neighbors = sorted(
        {vertex for edge in edges for vertex in edge if 0 < vertex < 10**12}
    )[::3]
    edges += [(-5, vertex) for vertex in hub_neighbors] + [
        (leaf, -5) for leaf in range(-30, -20)
    ]
    graph = Graph.of(frame(EDGES_SCHEMA, edges), task_edges)
    assert (
        hubs.split_at_hubs(graph)[0]
        .groupBy("component")
        .count()
        .where("count > 12")
        .count()
        == 2
    )
    expected = [
        (*edge, score) for edge, score in brute_force.betweenness(edges).items()
    ]
    assert_rows_equal(paths.edge_betweenness(graph).drop("component"), expected)


def test_betweenness_avoids_quadratic_cost_on_hub(spark):
    """With 100,000 triangles sharing one hub, a naive search from every vertex would take 10**11 steps."""
    triangles_df = spark.range(200_000).selectExpr(
        "id AS src", "explode(array(-1, id ^ 1)) AS dst"
    )
    scores_df = paths.edge_betweenness(Graph.of(triangles_df))
    assert_rows_equal(
        scores_df.groupBy("betweenness").count(), [(1.0, 100_000), (199_999.0, 200_000)]
    )


def test_path_counts_do_not_overflow_int64(frame):
    diamonds = [
        (3 * i + end, 3 * i + middle)
        for i in range(70)
        for end in (0, 3)
        for middle in (1, 2)
    ]
    path_counts_df = paths.shortest_path_counts(
        Graph.of(frame(EDGES_SCHEMA, diamonds)), frame("vertex bigint", [(0,)])
    )
    assert_rows_equal(path_counts_df.where("vertex = 210"), [(0, 210, 140, 2.0**70)])


def test_sampled_betweenness_is_close_in_large_components_and_exact_in_small_ones(
    frame,
):
    graph = Graph.of(frame(EDGES_SCHEMA, make_clustered_edges(80, 15)))
    tolerance = paths.ErrorTolerance(0.3, 0.3)
    assert (
        paths.sample_roots(
            paths.root_sampling_probabilities(graph, tolerance), seed=1
        ).count()
        < 0.6 * graph.n_vertices
    )
    joined = paths.approximate_betweenness(graph, tolerance).join(
        paths.edge_betweenness(graph), ["src", "dst"]
    )
    joined = joined.join(graph.edges, ["src", "dst"]).toPandas()
    assert len(joined) == graph.n_edges
    for size, group in joined.groupby("n_members"):
        bound = 0.05 * size * (size - 1) / 2 if size > 100 else 1e-9
        assert (group["estimate"] - group["betweenness"]).abs().max() <= bound
        assert group["estimate"].sum() == pytest.approx(
            group["betweenness"].sum(), rel=0.05
        )


@pytest.mark.parametrize(
    "far_leaves", [0, 300, 40_000], ids=["hub with tail", "lopsided", "barbell"]
)
def test_root_sampling_meets_per_edge_and_total_error_bounds_across_seeds(
    spark, far_leaves
):
    """Use a path from 0 to 160 with leaves at its ends. In a tree, edge credits can be derived from subtree sums."""
    n_vertices = 80_000
    tolerance = paths.ErrorTolerance()
    parent_expr = f"CASE WHEN id <= 160 THEN id - 1 WHEN id <= {160 + far_leaves} THEN 160 ELSE 0 END"
    graph = Graph.of(
        spark.range(1, n_vertices).selectExpr(f"{parent_expr} AS src", "id AS dst")
    )
    probabilities_df = store(paths.root_sampling_probabilities(graph, tolerance))

    def sum_subtrees(weights):
        sums = weights.copy()
        sums[:161] = (
            weights[160::-1].cumsum()[::-1] + weights[161 : 161 + far_leaves].sum()
        )
        return sums[1:]

    sizes = sum_subtrees(np.ones(n_vertices))
    exact = sizes * (n_vertices - sizes)
    for seed in range(20):
        roots = paths.sample_roots(probabilities_df, seed).toArrow()
        weights = np.bincount(roots["root"], roots["weight"], n_vertices)
        estimate = (
            sum_subtrees(weights) * (n_vertices - sizes)
            + (weights.sum() - sum_subtrees(weights)) * sizes
        ) / 2
        assert len(roots) < n_vertices / 5
        assert (
            np.abs(estimate - exact).max()
            <= tolerance.per_edge * n_vertices * (n_vertices - 1) / 2
        )
        assert estimate.sum() == pytest.approx(exact.sum(), rel=tolerance.in_total)


def test_component_replication_is_bounded_by_core_count_not_root_count(
    frame, monkeypatch
):
    monkeypatch.setattr(batched_search, "ROOTS_PER_BATCH", 1)
    graph = Graph.of(frame(EDGES_SCHEMA, [(0, leaf) for leaf in range(1, 1000)]))
    credits_df = batched_search.edge_credits(*hubs.split_at_hubs(graph))
    assert (
        credits_df.count()
        <= graph.n_edges * batched_search.BATCHES_PER_CORE * core_count(credits_df)
    )


def test_loose_tolerance_skips_scoring_individual_cuts(frame, monkeypatch):
    monkeypatch.setattr(CutScores, "_totals_within", None)
    materialized_counts = spy_materialized_row_counts(monkeypatch, modularity)
    communities_df = communities.detect_communities(
        Graph.of(frame(EDGES_SCHEMA, EXAMPLE)), tolerance=0.002
    )
    assert_rows_equal(
        communities_df.select("n_removed", "score").distinct(), [(2, 17 / 54)]
    )
    assert materialized_counts == []


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 16 * SPAN_ROW_WEIGHT])
def test_cut_scores_match_brute_force_with_and_without_span_bisection(
    frame, monkeypatch, task_edges
):
    monkeypatch.setattr(modularity, "N_STRIDES", 7)
    edges = make_clustered_edges(4, 6)
    removal_order = random.Random(2).sample(edges, len(edges))
    ranked_df = frame(
        f"{EDGES_SCHEMA}, step bigint",
        [(*edge, step) for step, edge in enumerate(removal_order, start=1)],
    )
    graph = Graph.of(ranked_df, task_edges)
    scores = CutScores(graph, ranked_df.join(graph.edges, ["src", "dst"]))
    expected = brute_force.modularity_by_cut(removal_order)
    assert_rows_equal(
        scores.by_cut(), [(*row[:2], *map(float, row[2:])) for row in expected]
    )
    for column_index, formula in enumerate(modularity.DENOMINATORS, start=2):
        values = [float(row[column_index]) for row in expected]
        assert scores.best(formula) == modularity.Cut(
            values.index(max(values)) + 1, max(values)
        )
        approx_cut = scores.best(formula, tolerance=0.02)
        assert (
            approx_cut.score == values[approx_cut.n_removed - 1] >= max(values) - 0.02
        )


def test_best_cut_recomputes_searched_strides_when_steps_are_not_stored(
    frame, monkeypatch
):
    monkeypatch.setattr(modularity, "N_STRIDES", 7)
    edges = make_clustered_edges(4, 6)
    removal_order = random.Random(2).sample(edges, len(edges))
    ranked_df = frame(
        f"{EDGES_SCHEMA}, step bigint",
        [(*edge, step) for step, edge in enumerate(removal_order, start=1)],
    )
    graph = Graph.of(ranked_df)
    scores = CutScores(
        graph, ranked_df.join(graph.edges, ["src", "dst"]), keep_steps=False
    )
    values = [float(row[2]) for row in brute_force.modularity_by_cut(removal_order)]
    assert scores.best() == modularity.Cut(values.index(max(values)) + 1, max(values))


def test_bisects_only_spans_matching_step_filter(spark, monkeypatch):
    bisected_row_counts = []
    original_halve = sweep._halve
    monkeypatch.setattr(
        sweep,
        "_halve",
        lambda spans, n: bisected_row_counts.append(spans.count())
        or original_halve(spans, n),
    )
    # Two paths of 16 edges each, with edges removed in order from one end.
    edges_df = spark.range(32).selectExpr(
        "id + id DIV 16 AS src", "src + 1 AS dst", "id + 1 AS step"
    )
    graph = Graph.of(edges_df)
    ranked_df = store(edges_df.join(graph.edges, ["src", "dst"]))
    expected = collect_tuples(
        sweep.compute_removal_deltas(graph, ranked_df).where("step = 3")
    )
    assert_rows_equal(
        sweep.compute_removal_deltas(
            replace(graph, task_edges=40), ranked_df, "step = 3"
        ),
        expected,
    )
    # Each half has one row for each of its eight steps, plus one per pending link.
    assert bisected_row_counts == [16, 16]


def test_jobs_write_expected_formats_from_ratings_or_edge_table(spark, tmp_path):
    user_items = [
        (5 * vertex, 10 * edge_index + i)
        for edge_index, edge in enumerate(EXAMPLE)
        for vertex in edge
        for i in range(7)
    ]
    user_items += [(user, item) for user in (5, 35) for item in range(900, 906)]
    ratings_path = write_lines(
        tmp_path / "r.csv",
        ["u,i,r,t", *(f"{user},{item},3,0" for user, item in user_items)],
    )
    jobs.corating_graph(spark, ratings_path, str(tmp_path / "edges"))
    jobs.edge_betweenness(spark, str(tmp_path / "edges"), str(tmp_path / "scores"))
    jobs.detect_communities(spark, ratings_path, str(tmp_path / "members"))
    expected_lines = [
        f"({5 * u},{5 * v},{score})" for (u, v), score in sorted(EXAMPLE.items())
    ]
    assert read_output_text(tmp_path / "scores").splitlines() == expected_lines
    assert read_output_text(tmp_path / "members") == "[5,10,15]\n[20,25,30,35]\n"


def test_write_communities_supports_one_member_per_line(frame, tmp_path):
    members_df = frame("vertex bigint, community bigint", [(10, 2), (3, 3), (2, 2)])
    write_communities(members_df, str(tmp_path / "out"), one_per_line=True)
    assert read_output_text(tmp_path / "out") == "2,2\n2,10\n3,3\n"
