"""Compute the effect of each edge removal on the connected components, for all removals at once.

In reverse order, removals become insertions, which union-find processes in near-linear time.
Components are independent, so each is replayed in its own task. A component too large for one task
is split by step instead: the edges reinserted first form one span, and the rest form a second span
that starts from the components of the first, each contracted to a single node. Spans are bisected
until each fits in a task.

Each row of a span connects two nodes ``u`` and ``v``. A row with a ``step`` is an insertion.
``n_links`` counts pending links: edges of the original graph that are counted once the two nodes
become connected. Each node holds the degree sum of its vertices, both in the remaining graph
(``left``) and in the original graph (``total``).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.components import Graph, connected_components
from cotaste.operators.graph.replay import OUTCOME_COLUMNS, replay
from cotaste.plans.ordering import rank_within_groups
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.sizing import fan_out
from cotaste.plans.skew import lookup_join

# Approximate memory footprint of a span row, relative to an edge stored in an array.
SPAN_ROW_WEIGHT = 4

_INSERTION = ("step", "end_degrees", "u", "u_left", "u_total", "v", "v_left", "v_total")


def _build_component_spans(ranked_edges: DataFrame) -> DataFrame:
    """Build one span per component.

    A vertex's node id is the negated endpoint index of its last edge. This reserves positive ids
    for contracted nodes, which are identified by the step that completed them.
    """
    endpoints = ranked_edges.selectExpr(
        "component", "step", "posexplode(array(src, dst)) AS (side, vertex)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.expr("-max(2 * step + side) AS node"), F.expr("count(*) AS degree")
    )
    endpoints = lookup_join(
        rank_within_groups(endpoints, "vertex", "step DESC", "degree_before"),
        {"vertex": vertices},
    )
    agg_exprs = ["0L AS span", "1L AS n_links", "sum(degree_before - 1) AS end_degrees"]
    for side, end in enumerate("uv"):
        agg_exprs += [
            f"max(if(side = {side}, node, NULL)) AS {end}",
            f"max(if(side = {side}, degree, NULL)) AS {end}_total",
            f"0L AS {end}_left",
        ]
    return endpoints.groupBy("component", "step").agg(*map(F.expr, agg_exprs))


def _build_contraction_map(insertions: DataFrame, task_edges: int) -> DataFrame:
    """Map every ``node`` in the insertions to the ``merged`` node it is contracted into."""
    endpoints = insertions.selectExpr(
        "step",
        "stack(2, u, u_left, u_total, v, v_left, v_total) AS (vertex, n_left, n_total)",
    )
    nodes = endpoints.groupBy("vertex", "n_total").agg(
        F.expr("max(n_left) + count(*) AS n_left"), F.expr("min(step) AS step")
    )
    components = connected_components(
        insertions.selectExpr("u AS src", "v AS dst"), None, task_edges
    )
    nodes = store(nodes.join(components, "vertex"))
    merged = nodes.groupBy("component").agg(
        F.expr(
            "struct(min(step) AS name, sum(n_left) AS n_left, sum(n_total) AS n_total) AS merged"
        )
    )
    return store(
        lookup_join(nodes, {"component": merged}).selectExpr("vertex AS node", "merged")
    )


def _halve(spans: DataFrame, task_edges: int) -> DataFrame:
    """Split every span in two at its ``middle`` step."""
    contraction = _build_contraction_map(spans.filter("step > middle"), task_edges)
    rows = lookup_join(
        spans, {end: contraction.toDF(end, f"{end}_merged") for end in "uv"}, "left"
    )
    # Assign insertions to a half by step, and pending links to the half that connects their nodes.
    split_expr = """stack(2, step, 0L, step > middle,
                         NULL, n_links, coalesce(u_merged.name = v_merged.name, false))
                AS (step, n_links, is_early)"""
    rows = rows.selectExpr("* EXCEPT (step, n_links)", split_expr).withColumns(
        {"span": F.expr("2 * span + int(is_early)")}
        | {
            f"{end}{suffix}": F.expr(
                f"coalesce(if(is_early, NULL, {end}_merged.{field}), {end}{suffix})"
            )
            for end in "uv"
            for suffix, field in (
                ("", "name"),
                ("_left", "n_left"),
                ("_total", "n_total"),
            )
        }
    )
    rows = store(
        rows.filter("step > 0 OR n_links > 0").select(
            "component", "span", "n_links", *_INSERTION
        )
    )
    pending_links = (
        rows.filter("n_links > 0")
        .groupBy(
            "component",
            "span",
            F.expr("least(u, v) AS u"),
            F.expr("greatest(u, v) AS v"),
        )
        .agg(F.expr("sum(n_links) AS n_links"))
    )
    return rows.filter("step > 0").unionByName(pending_links, allowMissingColumns=True)


def _bisect_large_spans(
    spans: DataFrame, task_edges: int, step_filter: str
) -> DataFrame:
    """Bisect spans until each fits in a task, dropping large spans with no step matching ``step_filter``."""
    span_key, small_spans = ("component", "span"), []
    while True:
        spans = store(spans)
        span_stats = spans.groupBy(*span_key).agg(
            F.expr(
                f"{SPAN_ROW_WEIGHT} * count(*) > {task_edges} AND count(step) > 1 AS is_large"
            ),
            F.expr("(min(step) + max(step)) DIV 2 AS middle"),
            F.expr(f"count_if({step_filter}) AS n_wanted"),
        )
        large, metrics = store_with_metrics(
            span_stats.filter("is_large").drop("is_large"), "sum(n_wanted) AS steps"
        )
        small_spans.append(lookup_join(spans, {span_key: large}, "left_anti"))
        if not metrics["steps"]:
            return reduce(DataFrame.unionByName, small_spans)
        spans = _halve(
            lookup_join(spans, {span_key: large.filter("n_wanted > 0")}), task_edges
        )


def compute_removal_deltas(
    graph: Graph, ranked_edges: DataFrame, step_filter: str | None = None
) -> DataFrame:
    """Return the exact change in five graph statistics for each removal ``step`` in ``ranked_edges``.

    ``ranked_edges`` contains all of the graph's edges with their ``component`` and 1-based step.
    ``step_filter`` is a SQL predicate on ``step``; components and spans with no matching step are not replayed.

    A removal increases the number of components by ``splits``, and decreases the following:

    - ``inside``: the number of edges of the original graph that lie within a component.
    - ``vertex_squares``: the sum of squared vertex degrees in the remaining graph.
    - ``left_squares``: the sum of squared component degree sums in the remaining graph.
    - ``total_squares``: the same sum, using the degrees of the original graph.
    """
    if step_filter:
        affected_components = store(
            ranked_edges.filter(step_filter).select("component").distinct()
        )
        ranked_edges = store(
            lookup_join(ranked_edges, {"component": affected_components}, "left_semi")
        )
    spans = _build_component_spans(ranked_edges)
    step_filter = step_filter or "step > 0"
    if SPAN_ROW_WEIGHT * graph.n_edges > graph.task_edges:
        spans = _bisect_large_spans(spans, graph.task_edges, step_filter)
    outcomes = (
        fan_out(spans, "component", "span")
        .groupBy("component", "span")
        .applyInArrow(replay, ", ".join(f"{name} bigint" for name in OUTCOME_COLUMNS))
    )
    # Cast to decimal because squared degree sums overflow 64 bits at about 1.5 billion edges.
    decimal_casts = (
        f"CAST({name} AS decimal(15, 0)) AS {name}" for name in OUTCOME_COLUMNS[1:]
    )
    return (
        outcomes.filter(step_filter)
        .selectExpr("step", *decimal_casts)
        .selectExpr(
            "step",
            "n_splits AS splits",
            "n_links AS inside",
            "2 * end_degrees + 2 AS vertex_squares",
            "2 * left_a * left_b + 4 * (left_a + left_b + 1) AS left_squares",
            "2 * total_a * total_b AS total_squares",
        )
    )
