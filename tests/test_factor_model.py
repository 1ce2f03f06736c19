"""Tests for the matrix factorization model: optimality, held-out accuracy, and recommendations against brute force."""

from math import inf

import numpy as np
import pandas as pd
import pytest
from cotaste.jobs.suggestions import compare_recommenders
from tests.support import assert_rows_equal, collect_tuples, write_lines

FACTORS_SCHEMA = "side string, id bigint, factors array<double>"


def make_low_rank_ratings():
    """Return training and held-out ratings from a rank-2 matrix, using IDs well outside the 32-bit range."""
    rng = np.random.default_rng(1)
    matrix = rng.uniform(0.5, 1.6, (80, 2)) @ rng.uniform(0.5, 1.6, (2, 20))
    ratings = [
        (2**62 + user, -(2**40) * item, float(value))
        for (user, item), value in np.ndenumerate(matrix)
    ]
    return [row for i, row in enumerate(ratings) if i % 7], ratings[::7]


def to_rating_log(ratings):
    return [(line_id, *row) for line_id, row in enumerate(ratings)]


def reference_als(train, user_factors, settings):
    def solve_factors(ratings, fixed_factors):
        factors = {}
        for entity_id in {row[0] for row in ratings}:
            design_matrix = np.array(
                [
                    fixed_factors[other_id]
                    for key, other_id, _ in ratings
                    if key == entity_id
                ]
            )
            targets = np.array(
                [rating for key, _, rating in ratings if key == entity_id]
            )
            ridge = settings.penalty * len(targets) * np.eye(settings.n_factors)
            factors[entity_id] = np.linalg.solve(
                design_matrix.T @ design_matrix + ridge, design_matrix.T @ targets
            )
        return factors

    for _ in range(settings.iterations):
        item_factors = solve_factors(
            [(item, user, rating) for user, item, rating in train], user_factors
        )
        user_factors = solve_factors(train, item_factors)
    return {"user": user_factors, "item": item_factors}


def test_recommenders_are_evaluated_on_relevant_held_out_items(spark, tmp_path):
    rating_log = ["u,i,r,t", "1,5,1,", "1,6,2,", "2,5,4,", "2,6,5,", "3,5,3,", "3,6,5,"]
    holdout = ["u,i,r", "3,6,1", "3,6,4", "3,6,5", "3,8,4", "1,8,3.5", "9,5,5", "9,6,5"]
    files = {"log": rating_log, "holdout": holdout, "pairs": ["5,6"]}
    paths = [write_lines(tmp_path / name, lines) for name, lines in files.items()]
    result = compare_recommenders(spark, *paths, str(tmp_path / "out"))
    assert_rows_equal(
        result.rows,
        [(3, 2, "6", 1, 0.25, "6", 1, 0.25), (9, 2, "", 0, 0.25, "", 0, 0.25)],
    )
    assert (result.report["als_hits"], result.report["item_cf_hit_rate"]) == (1, 0.25)
