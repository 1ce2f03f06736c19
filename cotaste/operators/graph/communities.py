"""Community detection by removing the highest-betweenness edges. Betweenness is computed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.edges import vertex_degrees
from cotaste.operators.graph.modularity import CutScores, validate_formula
from cotaste.operators.graph.paths import edge_betweenness
from cotaste.plans.ordering import add_global_row_number, top_k
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join

# Betweenness is rounded before ranking so that floating-point error does not break ties.
BETWEENNESS_DECIMALS = 6


def rank_edges(scored_edges: DataFrame) -> DataFrame:
    """Add the 1-based removal ``step``, ordered by rounded betweenness, ``src`` and ``dst``, all descending."""
    rounded = scored_edges.withColumn(
        "betweenness", F.round("betweenness", BETWEENNESS_DECIMALS)
    )
    return add_global_row_number(
        store(rounded), "betweenness DESC, src DESC, dst DESC", "step", start=1
    )


def compute_removal_order(graph: Graph) -> DataFrame:
    """Return all edges of a graph as ``src, dst, betweenness, component, step``."""
    return rank_edges(edge_betweenness(graph))


def remove_top_edges(ranked_edges: DataFrame, n_removed: int) -> DataFrame:
    """Return the edges that remain after the first ``n_removed`` steps."""
    return ranked_edges.filter(f"step > {n_removed}")


def components_after_cut(
    graph: Graph, ranked_edges: DataFrame, n_removed: int
) -> DataFrame:
    """Return ``vertex, community, n_members, degree`` after a cut, including isolated vertices."""
    remaining_edges = remove_top_edges(ranked_edges, n_removed)
    components = graph.components_with(remaining_edges)
    return components.join(
        vertex_degrees(remaining_edges), "vertex", "left"
    ).selectExpr(
        "vertex", "component AS community", "n_members", "coalesce(degree, 0) AS degree"
    )


def detect_communities(
    graph: Graph, formula: str = "residual", tolerance: float = 0.0
) -> DataFrame:
    """Split a graph at the cut of highest modularity, or at one within ``tolerance`` of it.

    Returns ``vertex, community, n_members`` with the cut's ``n_removed`` and ``score``. A community's
    id is its smallest vertex id. At least one edge is always removed.
    """
    validate_formula(formula)
    ranked_edges = compute_removal_order(graph)
    cut = CutScores(graph, ranked_edges, keep_steps=not tolerance).best(
        formula, tolerance
    )
    members = components_after_cut(graph, ranked_edges, cut.n_removed).drop("degree")
    return members.withColumns(
        {
            "n_removed": F.lit(cut.n_removed).cast("bigint"),
            "score": F.lit(cut.score).cast("double"),
        }
    )


def community_top_items(
    members: DataFrame, ratings: DataFrame, k: int = 5
) -> DataFrame:
    """Return each community's top ``k`` items by distinct raters; ties go to the lower item id."""
    users = store(members.selectExpr("vertex AS user_id", "community", "n_members"))
    rater_counts = (
        lookup_join(ratings.select("user_id", "item_id"), {"user_id": users})
        .groupBy("community", "n_members", "item_id")
        .agg(F.expr("count(DISTINCT user_id) AS n_raters"))
    )
    return top_k(
        rater_counts, ["community"], "n_raters DESC, item_id", k, "item_rank"
    ).select("community", "item_rank", "item_id", "n_raters", "n_members")
