"""Tests for exact and approximate set similarity search against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.jobs import similarity as jobs
from cotaste.operators import minhash, nearest_items, overlap, similarity
from cotaste.queries import similarity as queries
from cotaste.queries import similarity_sql
from tests import brute_force
from tests.support import (
    USER_ITEM_SCHEMA,
    PAIRS_SCHEMA,
    assert_rows_equal,
    spy_materialized_row_counts,
    run_sql,
    collect_tuples,
    write_lines,
    read_output_text,
)

USERS_BY_ITEM = {10: {0, 1, 2}, 20: {0, 1, 2, 3}, 30: {2, 3}, 40: {4}, 50: {1, 4}}


def to_user_item_pairs(users_by_item):
    return [(user, item) for item, users in users_by_item.items() for user in users]


def generate_item_user_sets(seed):
    """Generate user sets per item, with near duplicates of widely varying size, exact duplicates and two hot users."""
    rng = random.Random(seed)
    base_sets = [
        rng.sample(range(400), size)
        for size in (1, 2, 3, 5, 8, 20, 90, 300)
        for _ in range(2)
    ]
    user_sets = [
        {user for user in base_set if rng.random() < 0.8}
        for base_set in base_sets
        for _ in range(5)
    ]
    user_sets = [
        users | {hot_user for hot_user in (-1, 2**62) if rng.random() < 0.6}
        for users in user_sets
    ] + [{7, 8}] * 14
    return {
        3 * i - 50: users
        for i, users in enumerate(rng.sample(user_sets, len(user_sets)))
        if users
    }


def test_minhash_signatures_and_lsh_candidates_match_worked_example(frame):
    signatures_df = similarity.minhash_signatures(
        frame(USER_ITEM_SCHEMA, to_user_item_pairs(USERS_BY_ITEM) * 2)
    )
    assert_rows_equal(
        signatures_df,
        [(10, [1, 0]), (20, [1, 0]), (30, [2, 0]), (40, [0, 4]), (50, [0, 3])],
    )
    assert_rows_equal(
        similarity.lsh_candidates(signatures_df),
        [(10, 20, 2), (10, 30, 1), (20, 30, 1), (40, 50, 1)],
    )
    assert_rows_equal(
        similarity.lsh_candidates(signatures_df, bands=1, rows=2), [(10, 20, 1)]
    )


def test_jaccard_similarity_scores_supplied_pairs_including_unknown_items(frame):
    pairs_df = frame(
        PAIRS_SCHEMA, [(20, 10), (10, 20), (10, 40), (10, 99), (98, 99), (10, 10)]
    )
    scores_df = similarity.jaccard_similarity(
        frame(USER_ITEM_SCHEMA, to_user_item_pairs(USERS_BY_ITEM)), pairs_df
    )
    assert_rows_equal(
        scores_df,
        [(10, 20, 3, 0.75), (10, 40, 0, 0.0), (10, 99, 0, 0.0), (98, 99, 0, None)],
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
@pytest.mark.parametrize("measure", ["jaccard", "cosine"])
def test_exact_search_finds_every_pair(
    frame, as_if_large, monkeypatch, measure, threshold
):
    monkeypatch.setattr(overlap, "RARE_MEMBER_SETS", 6)
    monkeypatch.setattr(overlap, "LARGEST_SORTED_SET", 200)
    users_by_item = generate_item_user_sets(seed=1)
    actual_df = jobs.EXACT_SEARCH_FUNCTIONS[measure](
        frame(USER_ITEM_SCHEMA, to_user_item_pairs(users_by_item)), threshold
    )
    assert_rows_equal(
        actual_df,
        brute_force.find_similar_pairs(
            users_by_item, getattr(brute_force, measure), threshold
        ),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=20),
    st.integers(1, 4),
)
def test_overlap_join_is_exact_regardless_of_deferred_members(frame, rows, threshold):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(overlap, "RARE_MEMBER_SETS", 2)
        actual_df = overlap.overlap_join(
            frame("set_id long, member long", rows), overlap.overlap_measure(threshold)
        )
    expected = brute_force.find_similar_pairs(
        brute_force.group_by_key(rows), lambda a, b: len(a & b), threshold
    )
    normalized_df = actual_df.selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "n_common"
    )
    assert_rows_equal(normalized_df, [row[:3] for row in expected])


def test_user_who_rated_every_item_does_not_cause_all_pairs_comparison(spark):
    """Comparing all pairs of these 200,000 items would take 20 billion comparisons."""
    ratings_df = spark.range(200_000).selectExpr(
        "id AS item_id", "explode(array(-1, id DIV 2)) AS user_id"
    )
    assert similarity.exact_jaccard_pairs(ratings_df).count() == 100_000
    assert (
        nearest_items.top_similar_items(ratings_df, k=2)
        .filter("similarity = 1")
        .count()
        == 200_000
    )


def test_oversized_lsh_buckets_do_not_change_results(frame, monkeypatch):
    ratings_df = frame(
        USER_ITEM_SCHEMA, to_user_item_pairs(generate_item_user_sets(seed=2))
    )
    expected = collect_tuples(similarity.similar_items_jaccard(ratings_df))
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 4)
    assert_rows_equal(similarity.similar_items_jaccard(ratings_df), expected)
    assert len(expected) < similarity.exact_jaccard_pairs(ratings_df).count()


@pytest.mark.parametrize(
    ("search", "measure", "recall"),
    [
        (similarity.similar_items_cosine, brute_force.cosine, 0.95),
        (similarity.similar_items_high_recall, brute_force.jaccard, 0.99),
    ],
)
def test_approximate_search_has_no_false_positives_and_meets_recall_target(
    frame, search, measure, recall
):
    users_by_item = generate_item_user_sets(seed=3)
    actual = collect_tuples(
        search(frame(USER_ITEM_SCHEMA, to_user_item_pairs(users_by_item) * 2))
    )
    ground_truth = set(brute_force.find_similar_pairs(users_by_item, measure, 0.5))
    assert (
        {pair for pair in ground_truth if pair[3] == 1} <= set(actual) <= ground_truth
    )
    assert len(actual) == len(set(actual)) >= recall * len(ground_truth)


def test_approximate_queries_meet_recall_target_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    for query, sql, recall in [
        (queries.similar_items_high_recall, similarity_sql.EXACT_JACCARD_PAIRS, 0.99),
        (queries.similar_items_cosine, similarity_sql.EXACT_COSINE_PAIRS, 0.95),
    ]:
        actual = collect_tuples(query(spark, data_dir))
        ground_truth = collect_tuples(run_sql(sql, data_dir).drop("n_common"))
        assert set(actual) <= set(ground_truth) and len(actual) >= recall * len(
            ground_truth
        )
    expected_metrics = (
        len(ground_truth),
        len(actual),
        0,
        len(ground_truth) - len(actual),
        1.0,
        len(actual) / len(ground_truth),
    )
    assert_rows_equal(
        queries.cosine_search_quality(spark, data_dir), [expected_metrics]
    )


@pytest.mark.parametrize("light_user_items", [0, 12, 1000])
def test_top_similar_items_are_independent_of_heavy_user_threshold(
    frame, light_user_items
):
    users_by_item = generate_item_user_sets(seed=4)
    expected = []
    for item, users in users_by_item.items():
        scores = {
            other: round(brute_force.cosine(users, raters), 9)
            for other, raters in users_by_item.items()
        }
        ranking = sorted(
            (-score, other)
            for other, score in scores.items()
            if score and other != item
        )
        expected += [
            (item, rank, other, -score)
            for rank, (score, other) in enumerate(ranking[:6], start=1)
        ]
    actual_df = nearest_items.top_similar_items(
        frame(USER_ITEM_SCHEMA, to_user_item_pairs(users_by_item)), 6, light_user_items
    )
    assert_rows_equal(actual_df, expected)


def test_jobs_write_sorted_output_and_evaluate_against_ground_truth(spark, tmp_path):
    path = write_lines(
        tmp_path / "r.csv",
        ["u,i,r,t", *(f"{u},{i},3,0" for u, i in to_user_item_pairs(USERS_BY_ITEM))],
    )
    ground_truth_path = str(tmp_path / "truth")
    output_path = str(tmp_path / "pairs")
    jobs.exact_similar_items(spark, "jaccard", path, ground_truth_path, threshold=0.25)
    result = jobs.similar_items_jaccard(
        spark, path, output_path, ground_truth_path, threshold=0.25
    )
    assert read_output_text(ground_truth_path) == "10,20\n10,30\n10,50\n20,30\n40,50\n"
    assert (
        read_output_text(output_path)
        == "10,20,0.75\n10,30,0.25\n20,30,0.5\n40,50,0.5\n"
    )
    assert result.report == {
        "tp": 4,
        "fp": 0,
        "fn": 1,
        "pair_precision": 1.0,
        "pair_recall": 0.8,
    }


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_out_of_range_thresholds_are_rejected(threshold):
    with pytest.raises(ValueError, match="threshold"):
        overlap.cosine(threshold)


def test_heavy_users_do_not_materialize_all_item_pairs(frame, monkeypatch):
    """Nearly all 4 million item pairs share at least one of the 14 users."""
    row_counts = spy_materialized_row_counts(monkeypatch, nearest_items)
    is_rated = np.random.default_rng(1).random((2000, 14)) < 0.55
    user_item_pairs = [(user, item) for item, user in np.argwhere(is_rated).tolist()]
    actual_df = nearest_items.top_similar_items(
        frame(USER_ITEM_SCHEMA, user_item_pairs)
    )
    cosines = (
        (is_rated * 1)
        @ is_rated.T
        / np.sqrt(np.outer(is_rated.sum(axis=1), is_rated.sum(axis=1)))
    ).round(9)
    np.fill_diagonal(cosines, 0)
    top_items = np.argsort(-cosines, axis=1, kind="stable")[:, :10]
    expected = [
        (item, position + 1, int(other))
        for (item, position), other in np.ndenumerate(top_items)
    ]
    assert_rows_equal(actual_df.drop("similarity"), expected)
    assert max(row_counts) < 10 * len(expected)
