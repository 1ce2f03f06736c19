"""Edge list construction, vertex degrees and adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.overlap import overlap_join, overlap_measure
from cotaste.plans.ordering import concat_sorted_values
from cotaste.plans.scratch import store

MIN_COMMON_ITEMS = 7


def cooccurrence_graph(
    ratings: DataFrame, min_common: int = MIN_COMMON_ITEMS
) -> DataFrame:
    """Return ``src < dst, n_common`` edges between users with at least ``min_common`` co-rated items."""
    user_items = store(
        ratings.selectExpr("user_id AS set_id", "item_id AS member").distinct()
    )
    return overlap_join(user_items, overlap_measure(min_common)).selectExpr(
        "least(id_a, id_b) AS src", "greatest(id_a, id_b) AS dst", "n_common"
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges as ``src < dst``, dropping self-loops and edges with a null endpoint."""
    ordered = edges.selectExpr(
        "bigint(least(src, dst)) AS src", "bigint(greatest(src, dst)) AS dst"
    )
    return ordered.filter("src < dst").distinct()


def to_directed_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every edge in both directions, as ``vertex, neighbour`` plus any ``extra_columns``."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex, neighbour)", *extra_columns
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree`` for the vertices that have at least one edge."""
    return to_directed_edges(edges).groupBy("vertex").agg(F.expr("count(*) AS degree"))


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, neighbours``, with the neighbours comma-separated in ascending order."""
    adjacency_lists = concat_sorted_values(
        to_directed_edges(edges), ["vertex"], "neighbour"
    )
    return adjacency_lists.selectExpr("vertex", "n AS degree", "text AS neighbours")
