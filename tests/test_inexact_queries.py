"""Test the guarantees of approximate queries, which have no exact SQL equivalent, on edge-case and empty tables."""

import numpy as np
import pandas as pd
import pytest

from cotaste.queries import graph, graph_sql, similarity, similarity_sql, streams
from tests import brute_force
from tests.odd_tables import SCHEMAS, generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal, run_sql, collect_tuples

FINITE_RATINGS_SQL = (
    "SELECT user_id, item_id, rating FROM ratings WHERE isfinite(rating)"
)
TRAINING_RATINGS_SQL = f"SELECT * FROM ({FINITE_RATINGS_SQL}) ANTI JOIN holdout_ratings USING (user_id, item_id)"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.mark.parametrize(
    ("query", "sql", "recall"),
    [
        (
            similarity.similar_items_high_recall,
            similarity_sql.EXACT_JACCARD_PAIRS,
            0.99,
        ),
        (similarity.similar_items_cosine, similarity_sql.EXACT_COSINE_PAIRS, 0.95),
    ],
    ids=["jaccard", "cosine"],
)
def test_similarity_search_meets_recall_without_false_positives(
    spark, folder, query, sql, recall
):
    actual = collect_tuples(query(spark, folder))
    exact_pairs = collect_tuples(run_sql(sql, folder).drop("n_common"))
    assert set(actual) <= set(exact_pairs)
    assert len(actual) == len(set(actual)) >= recall * len(exact_pairs) > 0


def test_betweenness_is_exact_when_all_roots_are_sampled(spark, folder):
    expected = collect_tuples(run_sql(graph_sql.EDGE_BETWEENNESS, folder))
    assert_rows_equal(graph.approximate_betweenness(spark, folder), expected)


@pytest.mark.parametrize("on_sample", [False, True])
def test_approximate_communities_have_near_optimal_modularity(
    spark, folder, data_root, on_sample
):
    folder = str(data_root / "sf0.001") if on_sample else folder
    modularity_by_step = {
        step: modularity
        for step, _, modularity, _ in collect_tuples(
            run_sql(graph_sql.MODULARITY_BY_CUT, folder)
        )
    }
    removal_order = collect_tuples(
        run_sql(graph_sql.EDGE_REMOVAL_ORDER, folder)
        .sort_by("step")
        .select(["src", "dst"])
    )
    actual = collect_tuples(graph.approximate_communities(spark, folder))
    ((n_removed, modularity),) = {row[2:] for row in actual}
    assert modularity == pytest.approx(modularity_by_step[n_removed])
    assert modularity >= max(modularity_by_step.values()) - graph.SCORE_TOLERANCE
    vertices = {vertex for edge in removal_order for vertex in edge}
    assert dict(row[:2] for row in actual) == brute_force.connected_components(
        vertices, removal_order[n_removed:]
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()))
    for query in (
        similarity.similar_items_high_recall,
        graph.approximate_betweenness,
        graph.approximate_communities,
        streams.distinct_visitors,
        streams.running_visitors,
    ):
        assert_rows_equal(query(spark, empty_data_dir), [])
    assert_rows_equal(
        similarity.cosine_search_quality(spark, empty_data_dir),
        [(0, 0, 0, 0, None, None)],
    )
