"""Test collaborative filtering on a worked example and against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from cotaste.jobs import prediction as jobs
from cotaste.operators import (
    crowds,
    item_recommendations,
    neighbourhood,
    pearson,
    predictions,
)
from tests import brute_force
from tests.support import (
    USER_ITEM_SCHEMA,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_rows_equal,
    spy_materialized_row_counts,
    list_part_files,
    collect_tuples,
    write_lines,
    read_output_text,
)

# One row per user and one column per item. User 0's rating of item 3 is the prediction target.
RATING_MATRIX = [[5, 3, 4], [3, 1, 2, 3], [4, 3, 4, 5], [1, 5, 5, 2]]
TRAIN = [
    (user, item, float(rating))
    for user, row in enumerate(RATING_MATRIX)
    for item, rating in enumerate(row)
]
ALL_PAIRS = list(combinations(range(4), 2))


def random_ratings(n_users, n_items, stars):
    """Generate random ratings with values from `stars`, skewed towards popular items 0 and 1."""
    rng = random.Random(1)
    probabilities = [0.7, 0.7] + [0.15] * (n_items - 2)
    user_item_pairs = [
        (u, i)
        for u in range(n_users)
        for i in range(n_items)
        if rng.random() < probabilities[i]
    ]
    return [(*pair, rng.choice(stars)) for pair in user_item_pairs]


def to_nested_dict(rows):
    nested = defaultdict(dict)
    for outer_key, inner_key, value in rows:
        nested[outer_key][inner_key] = value
    return nested


def approx_single_value(df):
    ((*_, value),) = collect_tuples(df)
    return pytest.approx(value, abs=1e-6)


@pytest.fixture
def example(frame):
    return frame(RATINGS_SCHEMA, TRAIN), frame(USER_ITEM_SCHEMA, [(0, 3), (0, 3)])


@pytest.fixture
def example_files(tmp_path):
    lines = [
        f"{user},{item},{rating},0"
        for user, item, rating in [(0, 0, 1.0), *TRAIN, (0, 3, 4.0)]
    ]
    ratings_path = write_lines(
        tmp_path / "ratings.csv", ["user,item,rating,time", *lines]
    )
    return ratings_path, write_lines(
        tmp_path / "test.csv", ["user,item,rating", "9,1,1", "0,3,4"]
    )


def test_user_based_worked_example(example):
    assert approx_single_value(neighbourhood.user_cf_scores(*example)) == 5.316987
    assert approx_single_value(neighbourhood.legacy_user_cf_scores(*example)) == 4.0
    assert (
        approx_single_value(neighbourhood.user_based_cf(*example, legacy=True))
        == 3.733333
    )


def test_item_based_worked_example(frame, example):
    item_pairs_df = frame(PAIRS_SCHEMA, ALL_PAIRS)
    assert (
        approx_single_value(neighbourhood.item_based_cf(*example, item_pairs_df))
        == 2.208712
    )
    assert (
        approx_single_value(
            neighbourhood.item_based_cf(*example, item_pairs_df, legacy=True)
        )
        == 3.333333
    )
    assert (
        approx_single_value(neighbourhood.item_cf_scores(*example, item_pairs_df, k=1))
        == 5.0
    )


def test_supports_string_ids(frame):
    schema = "user_id string, item_id string"
    train_df = frame(
        f"{schema}, rating double",
        [(f"u{user}", f"i{item}", r) for user, item, r in TRAIN],
    )
    item_pairs_df = frame(
        "id_a string, id_b string", [(f"i{a}", f"i{b}") for a, b in ALL_PAIRS]
    )
    assert (
        approx_single_value(
            neighbourhood.user_cf_scores(train_df, frame(schema, [("u0", "i3")]))
        )
        == 5.316987
    )
    assert (
        approx_single_value(
            item_recommendations.item_cf_recommendations(train_df, item_pairs_df)
        )
        == 2.208712
    )


def test_legacy_scores_reuse_rating_and_mean_from_higher_user_ids(frame):
    ratings_by_user = {
        0: (1, 2, 1),
        1: (2, 4, None),
        2: (1, 2, 5),
        3: (3, 5, 2),
        4: (2, 3, 4),
        5: (5, 2, 1),
    }
    rows = [
        (user, item, r)
        for user, row in ratings_by_user.items()
        for item, r in enumerate(row)
        if r
    ]
    scores_df = neighbourhood.legacy_user_cf_scores(
        frame(RATINGS_SCHEMA, rows), frame(USER_ITEM_SCHEMA, [(1, 2)]), k=3
    )
    # User 5 has weight -1 and a mean of 3.5; users 4 and 3 have weight 1 and both use user 4's rating.
    assert approx_single_value(scores_df) == 3 + (-(1 - 3.5) + 2 * (4 - 3.5)) / 3


def test_sole_rater_of_item_can_be_a_neighbour(frame):
    train_df = frame(
        RATINGS_SCHEMA,
        [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 4.0), (2, 2, 3.0), (2, 3, 5.0)],
    )
    assert_rows_equal(
        neighbourhood.top_k_neighbours(train_df, frame(USER_ITEM_SCHEMA, [(1, 3)])),
        [(1, 3, 1, 2, -1.0, 5.0)],
    )


def test_user_weights_are_exact_for_ratings_not_representable_as_floats(
    frame, as_if_large
):
    rows = random_ratings(60, 15, stars=[0.1, 3.7, 3.7, 3.7, 4.2])
    by_user = to_nested_dict(rows)
    weights = [
        (
            a,
            b,
            len(by_user[a].keys() & by_user[b].keys()),
            brute_force.pearson(by_user[a], by_user[b]),
        )
        for a, b in combinations(sorted(by_user), 2)
    ]
    assert_rows_equal(
        pearson.pearson_users(frame(RATINGS_SCHEMA, rows)),
        [row for row in weights if row[3]],
    )


def test_raters_of_popular_item_are_not_self_joined(spark):
    """Comparing all pairs of raters of item -1 would take twenty billion comparisons."""
    ratings_expr = "stack(2, -1L, 1d, id DIV 2, 5d) AS (item_id, rating)"
    assert (
        pearson.pearson_users(
            spark.range(200_000).selectExpr("id AS user_id", ratings_expr)
        ).count()
        == 100_000
    )


def test_pearson_is_numerically_stable_for_large_ratings(frame):
    ratings_by_user = {1: (1, 2, 4), 2: (1, 3, 4)}
    rows = [
        (user, item, 1e8 + r)
        for user, row in ratings_by_user.items()
        for item, r in enumerate(row)
    ]
    assert_rows_equal(
        pearson.pearson_users(frame(RATINGS_SCHEMA, rows)), [(1, 2, 3, 0.928571429)]
    )
    transposed_df = frame(RATINGS_SCHEMA, [(item, user, r) for user, item, r in rows])
    weights_df = pearson.pearson_items(transposed_df, frame(PAIRS_SCHEMA, [(1, 2)]))
    assert_rows_equal(weights_df.filter("id_a = 1"), [(1, 2, 3, 0.928571429)])


def split_with_neighbours(rows):
    """Hold out every fourth rating and find the top three neighbours for each by brute force."""
    targets, rows = [row[:2] for row in rows[::4]], [
        row for idx, row in enumerate(rows) if idx % 4
    ]
    by_user, expected = to_nested_dict(rows), []
    for user, item in targets:
        raters = [
            (brute_force.pearson(by_user[user], by_user[u]), u, r)
            for u, i, r in rows
            if i == item
        ]
        top_neighbours = sorted(
            ((abs(w), u, w, r) for w, u, r in raters if w), reverse=True
        )[:3]
        expected += [
            (user, item, rank, *neighbour[1:])
            for rank, neighbour in enumerate(top_neighbours, start=1)
        ]
    return rows, targets, expected


def test_popular_item_optimization_preserves_neighbours_in_default_and_legacy_modes(
    frame, monkeypatch
):
    rng = random.Random(2)
    user_item_pairs = [
        (user, item)
        for user in range(150)
        for item in (*rng.sample(range(4), 3), rng.randint(4, 40))
    ]
    rows, targets, expected = split_with_neighbours(
        rng.sample(
            [(*pair, rng.choice([1.0, 3.5, 5.0])) for pair in user_item_pairs],
            len(user_item_pairs),
        )
    )
    train_df = frame(RATINGS_SCHEMA, rows)
    targets = frame(USER_ITEM_SCHEMA, targets)
    monkeypatch.setattr(crowds, "PAIRS_PER_RATING", 1000)
    legacy_scores = collect_tuples(
        neighbourhood.legacy_user_cf_scores(train_df, targets, 3)
    )
    monkeypatch.setattr(crowds, "PAIRS_PER_RATING", 1)
    assert_rows_equal(neighbourhood.top_k_neighbours(train_df, targets, 3), expected)
    assert_rows_equal(
        neighbourhood.legacy_user_cf_scores(train_df, targets, 3), legacy_scores
    )


def test_weight_count_per_target_pair_is_bounded_for_popular_items(spark, monkeypatch):
    """Comparing every target user with every rater would produce about 90 million weights."""
    row_counts = spy_materialized_row_counts(
        monkeypatch, neighbourhood, pearson, crowds
    )
    user_items_df = spark.range(40_000).selectExpr(
        "id AS user_id", "explode(array(0L, 1L, 2L)) AS item_id"
    )
    is_target = "user_id % 10 = 0 AND item_id = 2"
    train_df = user_items_df.filter(f"NOT ({is_target})").selectExpr(
        "*", "1d + pmod(hash(*), 5) AS rating"
    )
    assert (
        neighbourhood.top_k_neighbours(
            train_df, user_items_df.filter(is_target)
        ).count()
        > 7 * 3000
    )
    assert row_counts[-1] <= 8 * 4000 and max(row_counts) <= 40_000


def test_neighbours_are_independent_of_join_direction(frame, as_if_large, monkeypatch):
    rows, targets, expected = split_with_neighbours(
        random_ratings(60, 15, stars=[1.0, 2.0, 3.5, 5.0])
    )
    monkeypatch.setattr(pearson, "FREE_REACH", 0)
    for lookup_cost in (0, 0.4, 100):
        monkeypatch.setattr(pearson, "LOOKUP_COST", lookup_cost)
        assert_rows_equal(
            neighbourhood.top_k_neighbours(
                frame(RATINGS_SCHEMA, rows), frame(USER_ITEM_SCHEMA, targets), 3
            ),
            expected,
        )


@pytest.mark.parametrize("hub_share", [0.001, 0.1, 1.0])
def test_recommendations_are_independent_of_hub_threshold(
    frame, as_if_large, monkeypatch, hub_share
):
    monkeypatch.setattr(item_recommendations, "HUB_SHARE", hub_share)
    rows = random_ratings(120, 30, stars=[0.0, 1.0, 2.0, 3.5, 5.0])
    item_pairs = [
        (a, b) for a, b in combinations(range(30), 2) if a < 2 or (a + b) % 4 == 0
    ]
    by_item = to_nested_dict((item, user, rating) for user, item, rating in rows)
    weights = {
        (a, b): brute_force.pearson(by_item[a], by_item[b]) for a, b in item_pairs
    }
    expected = []
    for user, user_ratings in to_nested_dict(rows).items():
        scores = []
        for item in by_item.keys() - user_ratings.keys():
            weighted_ratings = [
                (weights.get((min(item, other), max(item, other)), 0), r)
                for other, r in user_ratings.items()
            ]
            if total_weight := sum(abs(weight) for weight, _ in weighted_ratings):
                scores.append(
                    (
                        -round(
                            sum(weight * r for weight, r in weighted_ratings)
                            / total_weight,
                            9,
                        ),
                        item,
                    )
                )
        expected += [
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(sorted(scores)[:3], 1)
        ]
    actual_df = item_recommendations.item_cf_recommendations(
        frame(RATINGS_SCHEMA, rows), frame(PAIRS_SCHEMA, item_pairs), k=3
    )
    assert_rows_equal(actual_df, expected)


def test_scores_are_bounded(frame):
    scores_df = frame("score double", [(-0.1,), (3.0,), (4.8,), (4.9,), (None,)])
    assert collect_tuples(predictions.bound_ratings(scores_df)) == [
        (1,),
        (3,),
        (4.8,),
        (5,),
        (None,),
    ]
    assert collect_tuples(predictions.bound_ratings(scores_df, legacy=True)) == [
        (1,),
        (None,),
        (None,),
        (5,),
        (None,),
    ]


def test_scores_are_minmax_rescaled_unless_all_equal(frame):
    scores_df = frame("score double", [(1.0,), (2.0,), (3.0,)])
    assert_rows_equal(
        predictions.minmax_rescale(scores_df), [(1.0, 0.0), (2.0, 2.5), (3.0, 5.0)]
    )
    assert_rows_equal(
        predictions.minmax_rescale(scores_df.filter("score = 2")), [(2.0, None)]
    )


def test_user_based_job_writes_sorted_output_and_reports_error_metrics(
    spark, example_files, tmp_path
):
    result = jobs.user_based_cf(spark, *example_files, str(tmp_path / "out"))
    assert read_output_text(tmp_path / "out") == "0,3,5.0\n9,1,3.0\n"
    assert result.report == {
        "n": 2,
        "rmse": 2.5**0.5,
        "n0": 0,
        "n1": 1,
        "n2": 1,
        "n3": 0,
        "n4": 0,
    }


def test_item_based_job_reads_headerless_pair_file(spark, example_files, tmp_path):
    pairs_path = write_lines(
        tmp_path / "pairs.txt", [f"{a},{b},0.5" for a, b in ALL_PAIRS]
    )
    jobs.item_based_cf(spark, *example_files, pairs_path, str(tmp_path / "out"))
    assert read_output_text(tmp_path / "out").startswith("0,3,2.208712")


def test_rerun_reuses_pair_file_only_for_same_input(spark, example_files, tmp_path):
    def run_and_list_pair_files(ratings_path, holdout_path):
        jobs.similar_items_to_item_cf(
            spark, ratings_path, holdout_path, str(tmp_path / "out")
        )
        return list_part_files(tmp_path / "out/pairs")

    first_run_files = run_and_list_pair_files(*example_files)
    assert run_and_list_pair_files(*example_files) == first_run_files
    assert (
        run_and_list_pair_files(
            example_files[0], write_lines(tmp_path / "other.csv", ["u,i,r", "1,1,1"])
        )
        != first_run_files
    )
