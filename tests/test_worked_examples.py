"""Test queries against hand-computed results. All products, brands and reviewers are fictional."""

import json
from math import nan

import pytest

from cotaste.queries import graph, itemsets, neighbourhood, ratings, streams
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal


def add_line_ids(rows):
    return [(line_id, *row) for line_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # User 1 updates their rating of item 10, then submits a null; user 2's rating of item 30 is held out.
    rows = [
        (1, 10, 1.0),
        (1, 10, 4.0),
        (1, 10, None),
        (1, 20, 0.0),
        (1, 30, 5.0),
        (2, 10, 2.0),
        (2, 30, 1.0),
    ]
    rows += [(3, 40, 9.0), (4, 50, -2.0), (5, 60, nan)]
    holdout = [(2, 30, 1.0), (2, 30, None), (3, 99, 1.0), (99, 50, 1.0), (5, 60, 1.0)]
    purchases = [
        ("u", "9"),
        ("u", "10"),
        ("u", "10"),
        ("v", "10"),
        ("v", "A"),
        ("w", ""),
        (None, "9"),
    ]
    candidates = [
        (1, ["10"]),
        (2, ["9", "10", "9", None, ""]),
        (3, ["9", "A"]),
        (4, ["a"]),
        (5, None),
        (6, []),
    ]
    tables = {"ratings": add_line_ids(rows), "holdout_ratings": holdout}
    tables |= {"basket_pairs": purchases, "candidate_sets": candidates}
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def graph_folder(tmp_path_factory):
    """Write ratings that form triangles 2-3-10 and 20-21-22, connected by the bridge edge 10-20.

    User 30 is one co-rated item short of the edge threshold.
    """
    items_by_group = {
        (2, 3, 10): range(100, 107),
        (20, 21, 22): range(200, 207),
        (10, 20): range(7),
    }
    items_by_group[30,] = [100, *range(100, 106)]
    rows = [
        (user, item, None)
        for users, items in items_by_group.items()
        for user in users
        for item in items
    ]
    return write_tables(
        tmp_path_factory.mktemp("graph"), {"ratings": add_line_ids(rows)}
    )


def test_itemset_support(spark, folder):
    expected = [(1, 1, 2), (2, 2, 1), (3, 2, 0), (4, 1, 0), (5, 0, 2), (6, 0, 2)]
    assert_rows_equal(itemsets.itemset_support(spark, folder), expected)


def test_build_baskets_by_user_and_by_item(spark, folder):
    by_user = [(1, "u", "10,9", 2), (1, "v", "10,A", 2)]
    by_item = [(2, "9", "u", 1), (2, "10", "u,v", 2), (2, "A", "v", 1)]
    assert_rows_equal(itemsets.build_baskets(spark, folder), by_user + by_item)


def test_frequent_brand_sets(spark, tmp_path):
    brands = [("p", "A"), ("p", "b"), ("q", "A"), ("r", " "), ("s", "C")]
    reviewers = {
        "p": "12345",
        "q": "1166",
        "r": "123456",
        "s": ["1", "2", "3", "4", "4", None],
    }
    reviews = [
        {"reviewer": name, "asin": asin}
        for asin, names in reviewers.items()
        for name in names
    ]
    tables = {
        "product_lines": add_line_ids(
            (json.dumps({"asin": asin, "brand": brand}),) for asin, brand in brands
        ),
        "review_lines": add_line_ids((json.dumps(review),) for review in reviews),
    }
    result_df = itemsets.frequent_brand_sets(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        result_df, [("('A')", 1, 6), ("('b')", 1, 5), ("('A','b')", 2, 5)]
    )


def test_graph_adjacency(spark, graph_folder):
    left = [(2, 2, "3,10"), (3, 2, "2,10")]
    right = [(21, 2, "20,22"), (22, 2, "20,21")]
    bridge = [(10, 3, "2,3,20"), (20, 3, "10,21,22")]
    assert_rows_equal(graph.graph_adjacency(spark, graph_folder), left + bridge + right)


def test_community_top_items(spark, graph_folder):
    """The best cut removes the bridge and edge 20-22, giving modularity (6 - 17 / 14) / 14.

    Each triangle remains a single community.
    """
    first_items = {2: 100, 20: 200}
    expected = [
        (community, i + 1, item + i, 3, 3)
        for community, item in first_items.items()
        for i in range(5)
    ]
    assert_rows_equal(graph.community_top_items(spark, graph_folder), expected)


def test_training_means(spark, folder):
    users = [
        ("user", 1, 3, 3.0),
        ("user", 2, 1, 2.0),
        ("user", 3, 1, 9.0),
        ("user", 4, 1, -2.0),
    ]
    items = [(10, 2, 3.0), (20, 1, 0.0), (30, 1, 5.0), (40, 1, 9.0), (50, 1, -2.0)]
    assert_rows_equal(
        ratings.training_means(spark, folder), users + [("item", *row) for row in items]
    )


def test_leave_one_out_means(spark, folder):
    first_user = [(1, 10, 4.0, 2.5), (1, 20, 0.0, 4.5), (1, 30, 5.0, 2.0)]
    other_users = [(2, 10, 2.0, None), (3, 40, 9.0, None), (4, 50, -2.0, None)]
    assert_rows_equal(
        ratings.leave_one_out_means(spark, folder), first_user + other_users
    )


def test_mean_blend_predictions(spark, folder):
    expected = [
        (2, 30, "blend", 3.2),
        (3, 99, "user", 5.0),
        (99, 50, "item", 1.0),
        (5, 60, "overall", 3.0),
    ]
    assert_rows_equal(neighbourhood.mean_blend_predictions(spark, folder), expected)


def test_streaming_item_means(spark, folder):
    expected = [(10, 2, 3.0), (20, 1, 0.0), (30, 2, 3.0), (40, 1, 9.0), (50, 1, -2.0)]
    assert_rows_equal(streams.item_means(spark, folder), expected)
