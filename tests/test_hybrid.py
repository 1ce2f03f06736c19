"""Test the blend of predictors against a least-squares fit on the raw rows."""

import numpy as np
import pytest

from cotaste.jobs.hybrid import PREDICTOR_WEIGHT_NAMES, hybrid_cf
from cotaste.operators.blending import blend_predictions
from cotaste.queries.neighbourhood_sql import ITEM_BASED_CF, USER_BASED_CF
from cotaste.queries.tables import get_split_paths, get_table_path
from tests.odd_tables import SCHEMAS, write_tables
from tests.support import (
    USER_ITEM_SCHEMA,
    RATINGS_SCHEMA,
    assert_matches_sql,
    assert_rows_equal,
    collect_tuples,
    read_output_text,
)

PREDICTIONS_SCHEMA = f"{USER_ITEM_SCHEMA}, a double, b double"
MODEL_NAMES = ["a", "b"]


def run_job(spark, data_dir, output_path):
    return hybrid_cf(
        spark,
        *get_split_paths(data_dir),
        get_table_path(data_dir, "item_pairs"),
        str(output_path),
    )


@pytest.mark.parametrize(
    "second",
    [lambda a, noise: a + noise, lambda a, noise: 2 * a, lambda a, noise: 3.7],
    ids=["free", "dependent", "constant"],
)
def test_fold_weights_match_least_squares_fit_on_other_folds(frame, second):
    samples = np.random.default_rng(1).normal(size=(200, 3)).tolist()
    rows = [
        (user_id, 1, 3 + a, second(3 + a, noise))
        for user_id, (a, noise, _) in enumerate(samples)
    ]
    rows.append((200, 1, None, 1.0))
    ratings = [
        (user_id, 1, 1 + 0.7 * a - 0.2 * noise + error)
        for user_id, (a, noise, error) in enumerate(samples)
    ]
    ratings += ratings[:30] + [(0, 1, 9.0)]
    holdout_df = frame(
        RATINGS_SCHEMA, ratings + [(1, 1, None), (2, 1, float("inf")), (200, 1, 5.0)]
    )
    blended = {
        row[0]: row[2:]
        for row in collect_tuples(
            blend_predictions(frame(PREDICTIONS_SCHEMA, rows), holdout_df, MODEL_NAMES)
        )
    }
    assert blended.pop(200)[-1] is None and {row[2] for row in blended.values()} == {
        1,
        2,
        3,
        4,
        5,
    }
    for a, b, fold, intercept, weights, prediction in blended.values():
        train = np.array(
            [
                (1, *blended[user_id][:2], rating)
                for user_id, _, rating in ratings
                if blended[user_id][2] != fold
            ]
        )
        coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
        assert train[:, :3] @ [intercept, *weights] == pytest.approx(
            train[:, :3] @ coefficients
        )
        assert prediction == pytest.approx(intercept + np.dot(weights, [a, b]))


def test_fold_without_training_data_has_null_weights(frame):
    blended_df = blend_predictions(
        frame(PREDICTIONS_SCHEMA, [(1, 1, 2.0, 3.0)]),
        frame(RATINGS_SCHEMA, [(1, 1, 4.0)]),
        MODEL_NAMES,
    )
    assert_rows_equal(blended_df.drop("fold"), [(1, 1, 2.0, 3.0, None, None, None)])


def test_blend_has_lower_rmse_than_each_predictor(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    result = run_job(spark, data_dir, tmp_path / "out")
    assert result.report["rmse"] < min(
        result.report[f"rmse_{name}"] for name in PREDICTOR_WEIGHT_NAMES
    )
    for name, sql in {"user_cf": USER_BASED_CF, "item_cf": ITEM_BASED_CF}.items():
        assert_matches_sql(
            result.rows.selectExpr("user_id", "item_id", f"{name} AS prediction"),
            sql,
            data_dir,
        )
    output_rows = [
        tuple(map(float, line.split(",")))
        for line in read_output_text(tmp_path / "out").splitlines()
    ]
    assert output_rows == sorted(
        collect_tuples(result.rows.select("user_id", "item_id", "prediction"))
    )


def test_empty_tables_return_no_predictions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", dict.fromkeys(SCHEMAS, ()))
    assert_rows_equal(run_job(spark, data_dir, tmp_path / "out").rows, [])
