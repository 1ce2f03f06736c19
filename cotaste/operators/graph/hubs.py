"""Splitting components at hub vertices to reduce the cost of betweenness.

One user who rated nearly everything connects many small components into a giant one, whose cost is
quadratic. All paths between the parts attached to such a hub pass through it, so each part can be
searched independently with a copy of the hub that represents all vertices outside the part
(Sariyuce, Saule, Kaya and Catalyurek, 2013).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.edges import vertex_degrees
from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.skew import lookup_join

# A component's highest-degree vertex is a hub if its degree exceeds this threshold.
HUB_DEGREE = 2000
# Most parts are single vertices, so they are bucketed into pieces of about this many vertices.
PIECE_VERTICES = 128


def _pieces(graph: Graph, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Assign a ``piece`` and ``piece_size`` to each non-hub vertex in a hub's component."""
    subcomponents = graph.components_with(edges.filter("hub NOT IN (src, dst)"))
    bucketed = store(
        vertices.filter("vertex != hub")
        .join(subcomponents.selectExpr("vertex", "component AS part"), "vertex")
        .selectExpr(
            "*", f"pmod(xxhash64(part), ceil(n_members / {PIECE_VERTICES})) AS bundle"
        )
    )
    pieces = bucketed.groupBy("hub", "bundle").agg(
        F.expr("min(vertex) AS piece"), F.expr("count(*) + 1 AS piece_size")
    )
    return store(lookup_join(bucketed, {("hub", "bundle"): pieces}))


def split_at_hubs(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Split components at their hubs and return edges and weighted roots that preserve betweenness."""
    root_columns = ("vertex AS root", "component", "n_members", "1d AS weight")
    if graph.largest_component <= HUB_DEGREE:
        return graph.edges, graph.vertices.selectExpr(*root_columns)
    hub_candidates = (
        vertex_degrees(graph.edges)
        .filter(f"degree > {HUB_DEGREE}")
        .join(graph.vertices, "vertex")
    )
    max_degree_vertices = top_k(
        hub_candidates, ["component"], "degree DESC, vertex", 1, "place"
    )
    hubs, n_hubs = store_with_count(
        max_degree_vertices.selectExpr("component", "vertex AS hub")
    )
    if not n_hubs:
        return graph.edges, graph.vertices.selectExpr(*root_columns)

    edges = store(lookup_join(graph.edges, {"component": hubs}, "left"))
    vertices = store(lookup_join(graph.vertices, {"component": hubs}, "left"))
    piece_members = _pieces(graph, edges, vertices)
    keyed_edges = edges.filter("hub IS NOT NULL").selectExpr(
        "src", "dst", "if(src = hub, dst, src) AS vertex"
    )
    piece_edges = lookup_join(keyed_edges, {"vertex": piece_members}).select(
        "src", "dst", "piece", "piece_size"
    )
    # No search starts outside the piece, so a hub copy counts paths to outside vertices in both directions.
    hub_copies = piece_members.filter("vertex = piece").selectExpr(
        "hub", "piece", "piece_size", "1d + 2 * (n_members - piece_size)"
    )
    piece_roots = piece_members.selectExpr("vertex", "piece", "piece_size", "1d").union(
        hub_copies
    )
    return (
        store(
            edges.filter("hub IS NULL")
            .select("src", "dst", "component", "n_members")
            .union(piece_edges)
        ),
        store(
            vertices.filter("hub IS NULL").selectExpr(*root_columns).union(piece_roots)
        ),
    )
