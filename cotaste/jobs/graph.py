"""Jobs on the co-rating graph, which connects users who rated many of the same items."""

from pyspark.sql import SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators.graph import communities, paths
from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.edges import MIN_COMMON_ITEMS, cooccurrence_graph
from cotaste.operators.graph.modularity import validate_formula
from cotaste.plans.scratch import store
from cotaste.sources.lines import is_parquet_path
from cotaste.sources.readers import read_ratings
from cotaste.sources.writers import write_communities, write_edge_scores, write_table


def read_graph(
    spark: SparkSession, path: str, min_common: int = MIN_COMMON_ITEMS
) -> Graph:
    """Load the graph from a ``src, dst`` edge table, or build it from ratings if the input is not one."""
    if is_parquet_path(spark, path):
        df = spark.read.parquet(path)
        if {"src", "dst"} <= set(df.columns):
            return Graph.of(df)
    return Graph.of(cooccurrence_graph(read_ratings(spark, path), min_common))


@overwrites_output("output")
def corating_graph(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    min_common: int = MIN_COMMON_ITEMS,
) -> JobResult:
    """Write the co-rating edge table, which the other graph jobs accept in place of ratings."""
    edges_df = cooccurrence_graph(read_ratings(spark, ratings_path), min_common)
    return JobResult(write_table(edges_df, output))


@overwrites_output("output")
def edge_betweenness(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    min_common: int = MIN_COMMON_ITEMS,
    edge_error: float = 0.0,
) -> JobResult:
    """Write the shortest-path betweenness of each edge.

    If ``edge_error`` is set, scores are approximated to within that fraction of the number of vertex
    pairs in the edge's connected component.
    """
    graph = read_graph(spark, ratings_path, min_common)
    if edge_error:
        estimates_df = paths.approximate_betweenness(
            graph, paths.ErrorTolerance(per_edge=edge_error)
        )
        scores_df = store(estimates_df.withColumnRenamed("estimate", "betweenness"))
    else:
        scores_df = store(paths.edge_betweenness(graph).drop("component"))
    write_edge_scores(scores_df, output)
    return JobResult(scores_df)


@overwrites_output("output")
def detect_communities(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    min_common: int = MIN_COMMON_ITEMS,
    formula: str = "residual",
    tolerance: float = 0.0,
    one_per_line: bool = False,
) -> JobResult:
    """Detect the communities with the highest modularity and write their member lists."""
    validate_formula(formula)
    graph = read_graph(spark, ratings_path, min_common)
    members_df = store(communities.detect_communities(graph, formula, tolerance))
    write_communities(members_df, output, one_per_line)
    return JobResult(members_df)
