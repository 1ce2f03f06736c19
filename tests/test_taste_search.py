"""Tests for the correctness and cost of nearest-neighbour search among users who rated many popular items."""

import random
import statistics

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.operators import crowds, neighbourhood, taste_search
from cotaste.operators.taste_search import (
    PERFECT,
    Cones,
    Screen,
    Tastes,
    TiledNeighbourSearch,
)
from cotaste.plans import scratch
from tests import brute_force
from tests.support import USER_ITEM_SCHEMA, RATINGS_SCHEMA, assert_rows_equal


def random_rating_vectors(
    rng, n_users, n_items, density, rating_values=(1.0, 2.0, 3.0, 4.0, 5.0)
):
    def sample_items():
        return [item for item in range(n_items) if rng.random() < density] or [0]

    return [
        {item: rng.choice(rating_values) for item in sample_items()}
        for _ in range(n_users)
    ]


def make_tile(queries, raters):
    """Build an Arrow table from ``(user_id, taste, depth, floor, ceiling)`` queries and ``(user_id, taste)`` raters."""
    rows = [*queries, *((*rater, None, None, None) for rater in raters)]
    user_ids, vectors, *limits = zip(*rows, strict=True)
    vector_type = pa.list_(pa.struct({"item_id": pa.int64(), "rating": pa.float64()}))
    columns = [
        user_ids,
        pa.array([list(vector.items()) for vector in vectors], vector_type),
        *limits,
    ]
    return pa.table(columns, ["user_id", "taste", "depth", "floor", "ceiling"])


def strength(vector_a, vector_b):
    return round(abs(brute_force.pearson(vector_a, vector_b)) * PERFECT)


@given(
    seed=st.integers(0, 10**6),
    n_items=st.integers(2, 9),
    density=st.sampled_from([0.3, 0.9, 1]),
    rating_values=st.sampled_from(
        [(1.0, 2.0, 3.0, 4.0, 5.0), (0.1, 3.7, 3.7, 4.2), (1e8, 1e8 + 1, 1e8 + 2.5)]
    ),
    higher_only=st.booleans(),
)
@settings(max_examples=60, deadline=None)
def test_tiled_search_returns_top_raters_for_each_query(
    seed, n_items, density, rating_values, higher_only
):
    rng = random.Random(seed)
    raters = rng.sample(
        list(
            enumerate(random_rating_vectors(rng, 300, n_items, density, rating_values))
        ),
        150,
    )
    limits = [(0, PERFECT), (0, PERFECT), (PERFECT // 2, PERFECT), (0, 1)]
    queries = [
        (rng.randrange(300), vector, rng.choice([1, 3, 7, 200]), *rng.choice(limits))
        for vector in random_rating_vectors(rng, 12, n_items, 0.8, rating_values)
    ]
    expected = []
    for query_idx, (user, vector, depth, floor, ceiling) in enumerate(queries):
        candidates = [
            row for row in raters if row[0] > user or row[0] < user and not higher_only
        ]
        ranking = sorted(
            (min(strength(vector, rater_vector), ceiling), rater_id)
            for rater_id, rater_vector in candidates
        )
        expected += [
            (query_idx, rater_id, score)
            for score, rater_id in ranking[-depth:]
            if score > floor
        ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(taste_search, "LEAF_RATERS", 4)
        patch.setattr(taste_search, "FIRST_RATERS", 8)
        batches = list(
            TiledNeighbourSearch(make_tile(queries, raters), higher_only).choices()
        )
    neighbours = [
        neighbour for batch in batches for neighbour in zip(*batch, strict=True)
    ]
    actual = [
        (query_idx, raters[row_idx - len(queries)][0], score)
        for query_idx, row_idx, score in neighbours
    ]
    assert sorted(actual) == sorted(expected)


def test_leaf_upper_bound_holds_for_any_query_vector():
    rng = random.Random(1)
    queries = random_rating_vectors(rng, 20, 5, 0.7)
    raters = random_rating_vectors(rng, 2000, 5, 0.95)
    tile = make_tile([(0, vector, 1, 0, 1) for vector in queries], enumerate(raters))
    vectors = Tastes.of(tile["taste"].combine_chunks())
    non_constant_indices = np.flatnonzero(
        [len(set(vector.values())) > 1 for vector in raters]
    )
    with np.errstate(all="ignore"):
        cones = Cones.around(vectors[20:], non_constant_indices)
        bounds, _ = cones.bounds(vectors[:20])
    max_scores = [
        [max(strength(vector, raters[i]) for i in leaf) for leaf in cones.leaves]
        for vector in queries
    ]
    assert (bounds >= max_scores).all() and (bounds < PERFECT).mean() > 0.25


@pytest.mark.parametrize(
    ("n_items", "share"), [(8, 1), (8, 0.5), (24, 0.15), (24, 0.5)]
)
def test_search_cost_scales_sublinearly_with_rater_count(n_items, share):
    rng = random.Random(1)
    raters = list(enumerate(random_rating_vectors(rng, 32_000, n_items, share)))
    queries = [
        (-1, vector, 7, 0, PERFECT)
        for vector in random_rating_vectors(rng, 200, n_items - 1, share)
    ]
    small_search, large_search = (
        TiledNeighbourSearch(make_tile(queries, subset), higher_only=False)
        for subset in (raters[-8000:], raters)
    )
    assert list(small_search.choices()) and list(large_search.choices())
    assert large_search.n_scored < min(
        1.6 * small_search.n_scored, len(queries) * len(raters) / 7
    )


@given(
    seed=st.integers(0, 10**6),
    n_items=st.sampled_from([2, 3, 8, 24, crowds.MAX_BESTSELLERS]),
    densities=st.tuples(*[st.sampled_from([0.1, 0.6, 1])] * 2),
    rating_values=st.sampled_from(
        [(1.0, 2.0, 3.0, 4.0, 5.0), (3.7, 3.7, 3.7001, 1e6), (0.0, 1.0, 1e300)]
    ),
)
@settings(max_examples=100, deadline=None)
def test_prefilter_keeps_raters_tied_with_score_threshold(
    seed, n_items, densities, rating_values
):
    rng = random.Random(seed)
    queries, raters = (
        random_rating_vectors(rng, 10, n_items, density, rating_values)
        for density in densities
    )
    vectors = Tastes.of(
        make_tile([], enumerate(queries + raters))["taste"].combine_chunks()
    )
    with np.errstate(all="ignore"):
        max_correlations = taste_search._correlate(vectors[:10], vectors[10:])[0].max(
            axis=1
        )
        assert (
            Screen.of(vectors[:10])
            .may_reach(Screen.of(vectors[10:]), np.ceil(max_correlations * PERFECT))
            .all()
        )


@pytest.mark.parametrize(("n_items", "share"), [(24, 1), (24, 0.85), (64, 0.5)])
def test_prefilter_prunes_most_pairs_without_losing_neighbours_when_bounds_are_loose(
    n_items, share
):
    rng = random.Random(3)
    raters = list(enumerate(random_rating_vectors(rng, 16_000, n_items, share)))
    queries = [
        (-1, vector, 3, 0, PERFECT)
        for vector in random_rating_vectors(rng, 4, n_items - 1, share)
    ]
    search = TiledNeighbourSearch(make_tile(queries, raters), higher_only=False)
    ((_, row_indices, scores),) = search.choices()
    expected = []
    for _, vector, *_ in queries:
        co_ratings = (
            [
                (vector[item], rater_vector[item])
                for item in vector.keys() & rater_vector
            ]
            for _, rater_vector in raters
        )
        correlations = (
            statistics.correlation(*zip(*rating_pairs, strict=True))
            for rating_pairs in co_ratings
        )
        expected += sorted(
            (round(abs(correlation) * PERFECT), i)
            for i, correlation in enumerate(correlations)
        )[:-4:-1]
    assert list(zip(scores, row_indices - len(queries), strict=True)) == expected
    assert search.n_weighed < search.n_scored / 10


@pytest.mark.parametrize(("n_bestsellers", "share"), [(8, 0.9), (24, 0.3)])
def test_default_and_legacy_modes_match_brute_force_across_blocks(
    frame, monkeypatch, n_bestsellers, share
):
    for name, value in {
        "PAIRS_PER_RATING": 1,
        "BLOCK_RATERS": 12,
        "TILE_SEEKERS": 8,
        "GROWTH": 4,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    rng = random.Random(2)
    vectors = random_rating_vectors(rng, 140, n_bestsellers, share)
    vectors += vectors[:1] * 20
    ratings_by_user = {
        user: vector | {rng.randint(100, 140): 2.5}
        for user, vector in enumerate(vectors)
    }
    # A target pair may also appear in the training ratings, or have an unknown user or item ID.
    target_pairs = {
        (rng.randrange(161), rng.choice([*range(n_bestsellers), 100, 101, 999]))
        for _ in range(200)
    }
    expected_neighbours = []
    expected_legacy_scores = []
    for user, item in target_pairs:
        ranking = brute_force.rank_raters(ratings_by_user, user, item)
        expected_neighbours += [
            (user, item, rank, *rater)
            for rank, rater in enumerate(ranking[:3], start=1)
        ]
        if higher_id_raters := [rater for rater in ranking if rater[0] > user]:
            expected_legacy_scores.append(
                (
                    user,
                    item,
                    brute_force.compute_legacy_score(
                        ratings_by_user, user, higher_id_raters, k=3
                    ),
                )
            )
    train_df = frame(
        RATINGS_SCHEMA,
        [
            (user, *rating)
            for user, vector in ratings_by_user.items()
            for rating in vector.items()
        ],
    )
    assert_rows_equal(
        neighbourhood.top_k_neighbours(
            train_df, frame(USER_ITEM_SCHEMA, target_pairs), 3
        ),
        expected_neighbours,
    )
    assert_rows_equal(
        neighbourhood.legacy_user_cf_scores(
            train_df, frame(USER_ITEM_SCHEMA, target_pairs), 3
        ),
        expected_legacy_scores,
    )


@pytest.fixture
def n_searches(monkeypatch):
    """Return a list that records the number of search queries in each pass over the rater blocks."""
    counts = []
    original_search_blocks = crowds._search_blocks

    def spy_search_blocks(queries_df, *args):
        counts.append(queries_df.count())
        return original_search_blocks(queries_df, *args)

    monkeypatch.setattr(crowds, "_search_blocks", spy_search_blocks)
    return counts


def test_legacy_mode_searches_individually_only_for_highest_user_ids_per_vector(
    frame, n_searches
):
    distinct_vectors = random_rating_vectors(random.Random(4), 5, 8, 1)
    vectors = [
        vector
        for vector, n in zip(distinct_vectors, [60, 30, 30, 1, 3], strict=True)
        for _ in range(n)
    ]
    ratings_by_user = dict(enumerate(random.Random(5).sample(vectors, len(vectors))))
    expected = []
    for user in ratings_by_user:
        if higher_id_raters := [
            rater
            for rater in brute_force.rank_raters(ratings_by_user, user, 0)
            if rater[0] > user
        ]:
            expected.append(
                (
                    user,
                    0,
                    brute_force.compute_legacy_score(
                        ratings_by_user, user, higher_id_raters, k=3
                    ),
                )
            )
    train_df = frame(
        RATINGS_SCHEMA,
        [
            (user, *rating)
            for user, vector in ratings_by_user.items()
            for rating in vector.items()
        ],
    )
    targets_df = frame(USER_ITEM_SCHEMA, [(user, 0) for user in ratings_by_user])
    assert_rows_equal(
        neighbourhood.legacy_user_cf_scores(train_df, targets_df, 3), expected
    )
    # Each user needs two queries: one for the four most strongly correlated raters, and one for the highest rater ID.
    assert n_searches[0] == 2 * len(distinct_vectors) and 0 < sum(
        n_searches[1:]
    ) <= 4 * len(distinct_vectors)


def test_users_with_identical_vectors_share_one_search_and_remain_neighbours(
    frame, as_if_large, n_searches
):
    distinct_vectors = random_rating_vectors(random.Random(4), 8, 8, 1)
    # Half of the users share one rating vector. The smaller groups cover the boundary cases: one user short of
    # filling a top-3 neighbour list, and exactly filling it.
    vectors = [
        vector
        for vector, n in zip(distinct_vectors, [30, 1, 2, 3, 4, 5, 7, 8], strict=True)
        for _ in range(n)
    ]
    ratings_by_user = dict(enumerate(random.Random(5).sample(vectors, len(vectors))))
    expected = [
        (user, 0, rank, *rater)
        for user in ratings_by_user
        for rank, rater in enumerate(
            brute_force.rank_raters(ratings_by_user, user, 0)[:3], start=1
        )
    ]
    train_df = frame(
        RATINGS_SCHEMA,
        [
            (user, *rating)
            for user, vector in ratings_by_user.items()
            for rating in vector.items()
        ],
    )
    targets_df = frame(USER_ITEM_SCHEMA, [(user, 0) for user in ratings_by_user])
    assert_rows_equal(neighbourhood.top_k_neighbours(train_df, targets_df, 3), expected)
    assert n_searches == [len(distinct_vectors)]


@pytest.mark.parametrize(
    ("n_bestsellers", "legacy"), [(8, False), (8, True), (24, False), (24, True)]
)
def test_materialized_rows_scale_linearly_with_user_count(
    spark, monkeypatch, n_bestsellers, legacy
):
    def count_materialized_rows(n_users):
        user_items_df = spark.range(n_users * n_bestsellers).selectExpr(
            f"id DIV {n_bestsellers} AS user_id", f"id % {n_bestsellers} AS item_id"
        )
        target_filter = "user_id % 10 = 0 AND item_id = 2"
        table_paths = []
        original_write = scratch._write
        train_df = user_items_df.filter(f"NOT ({target_filter})").selectExpr(
            "*", "1d + pmod(hash(*), 5) AS rating"
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                scratch,
                "_write",
                lambda df, path: table_paths.append(path) or original_write(df, path),
            )
            neighbourhood.user_based_cf(
                train_df, user_items_df.filter(target_filter), legacy=legacy
            )
        return [pyarrow.dataset.dataset(path).count_rows() for path in table_paths]

    small_counts = count_materialized_rows(1000)
    large_counts = count_materialized_rows(2000)
    assert (
        sum(large_counts) <= 2.1 * sum(small_counts)
        and max(large_counts) <= 2000 * n_bestsellers
    )
