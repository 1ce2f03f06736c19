"""Queries on the co-rating graph, which connects users who rated at least seven of the same items."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import graph as jobs
from cotaste.operators.graph import communities, components, edges, paths
from cotaste.operators.graph.communities import compute_removal_order
from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.modularity import DENOMINATORS, CutScores, modularity
from cotaste.plans.scratch import frees_intermediates, scratch_path, store
from cotaste.queries.tables import load_rating_log, get_table_path

CUT_ONE_EDGE_IN = 20
SCORE_TOLERANCE = 0.002
MODULARITY_DECIMALS = 12


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(edges.cooccurrence_graph(load_rating_log(spark, data_dir)))


@frees_intermediates
def corating_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's edges, each with the number of items that both users rated."""
    return jobs.corating_graph(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark)
    ).rows


@frees_intermediates
def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and adjacency list of each user in the graph."""
    return edges.build_adjacency_lists(
        store(edges.cooccurrence_graph(load_rating_log(spark, data_dir)))
    )


@frees_intermediates
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each user in the graph, before any edges are removed."""
    return components.connected_components(
        edges.cooccurrence_graph(load_rating_log(spark, data_dir))
    )


@frees_intermediates
def uncut_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual and standard modularity of the connected components, the baseline for any cut."""
    graph = _graph(spark, data_dir)
    return modularity(
        graph.edges, graph.vertices.withColumnRenamed("component", "community")
    )


@frees_intermediates
def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and the number of shortest paths for every pair of connected users."""
    return paths.shortest_path_counts(_graph(spark, data_dir))


@frees_intermediates
def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the betweenness centrality of each edge."""
    return jobs.edge_betweenness(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark)
    ).rows


@frees_intermediates
def approximate_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness from a sample of root vertices in each component."""
    return paths.approximate_betweenness(_graph(spark, data_dir))


@frees_intermediates
def edge_removal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges by the order in which community detection removes them."""
    return compute_removal_order(_graph(spark, data_dir)).drop("component")


@frees_intermediates
def components_after_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components left after removing the top 5% of edges by betweenness."""
    graph = _graph(spark, data_dir)
    n_removed = -(-graph.n_edges // CUT_ONE_EDGE_IN)
    return communities.components_after_cut(
        graph, compute_removal_order(graph), n_removed
    ).drop("n_members")


@frees_intermediates
def modularity_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual and standard modularity after each edge removal step."""
    graph = _graph(spark, data_dir)
    score_exprs = (
        f"round({formula}_modularity, {MODULARITY_DECIMALS}) AS {formula}_modularity"
        for formula in DENOMINATORS
    )
    return (
        CutScores(graph, compute_removal_order(graph))
        .by_cut()
        .selectExpr("step", "n_components", *score_exprs)
    )


@frees_intermediates
def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the graph to a community, using the cut with the highest residual modularity."""
    members = jobs.detect_communities(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark)
    ).rows
    return members.select("vertex", "community")


@frees_intermediates
def detect_communities_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the graph to a community, using the cut with the highest standard modularity."""
    members = communities.detect_communities(_graph(spark, data_dir), "standard")
    return members.selectExpr("vertex", "community", "score AS modularity")


@frees_intermediates
def approximate_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities at a near-optimal cut, found without scoring most of the cuts."""
    members = communities.detect_communities(
        _graph(spark, data_dir), tolerance=SCORE_TOLERANCE
    )
    return members.drop("n_members")


@frees_intermediates
def community_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top five items by the number of members who rated them."""
    members = communities.detect_communities(_graph(spark, data_dir))
    return communities.community_top_items(members, load_rating_log(spark, data_dir))
