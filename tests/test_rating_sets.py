"""Test converting reviews to rating files, using synthetic reviews."""

import json
import random
from collections import Counter

import pytest

from cotaste.jobs.reviews import reviews_to_rating_files
from cotaste.operators.rating_sets import filter_k_core
from cotaste.sources.readers import read_holdout, read_ratings
from tests.support import USER_ITEM_SCHEMA, assert_rows_equal, write_lines


@pytest.mark.parametrize("min_ratings", [1, 3, 9])
def test_k_core_matches_row_by_row_pruning(frame, as_if_large, min_ratings):
    rng = random.Random(1)
    pairs = {
        (rng.randrange(70), rng.choice([0, rng.randrange(40), rng.randrange(40)]))
        for _ in range(300)
    }
    k_core = set(pairs)
    while True:
        degrees = Counter(vertex for pair in k_core for vertex in enumerate(pair))
        if not (
            low_degree_pairs := [
                pair
                for pair in k_core
                if min(map(degrees.get, enumerate(pair))) < min_ratings
            ]
        ):
            break
        k_core.remove(low_degree_pairs[0])
    assert_rows_equal(
        filter_k_core(frame(USER_ITEM_SCHEMA, pairs), min_ratings).select(
            "user_id", "item_id"
        ),
        k_core,
    )


def test_ratings_and_holdout_files_are_readable_by_prediction_jobs(spark, tmp_path):
    reviews = [("b", "x", 1, 99), ("b", "x", 2, 5), ("b", "Y", 0.00001, 5)]
    reviews += [("", "x", 3, 1), ("", "Y", 4.5, None)]
    # Item z has only one valid rating; once it is dropped, reviewer c also falls below min_count.
    reviews += [
        ("c", "x", 5, 1),
        ("c", "z", 5, 2),
        (None, "z", 5, 3),
        ("d", "z", "5", 4),
    ]
    fields = "reviewer", "asin", "overall", "unix_time"
    lines = [json.dumps(dict(zip(fields, row, strict=True))) for row in reviews]
    input_path = write_lines(tmp_path / "reviews.json", [*lines, '{"cut off'])
    output_path = tmp_path / "out"
    expected = [(0, 0, "", "Y", 4.5, None, False), (0, 1, "", "x", 3.0, 1, True)]
    expected += [(1, 0, "b", "Y", 0.00001, 5, True), (1, 1, "b", "x", 2.0, 5, False)]
    assert_rows_equal(
        reviews_to_rating_files(spark, input_path, str(output_path), min_count=2).rows,
        expected,
    )
    ratings = [(*row[:2], row[4]) for row in expected]
    assert_rows_equal(
        read_ratings(spark, str(output_path / "ratings")).drop("line_id"), ratings
    )
    assert_rows_equal(read_holdout(spark, str(output_path / "holdout")), ratings[1:3])
    assert_rows_equal(
        spark.read.parquet(str(output_path / "users")), [("", 0), ("b", 1)]
    )
    assert_rows_equal(
        spark.read.parquet(str(output_path / "items")), [("Y", 0), ("x", 1)]
    )
