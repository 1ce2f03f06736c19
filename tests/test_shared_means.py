"""Tests that fallback means are computed once and reused when comparing predictors."""

from unittest.mock import Mock

from cotaste.operators import predictions
from cotaste.queries.neighbourhood import prediction_error_histogram
from tests.support import (
    RATING_LOG_SCHEMA,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_rows_equal,
)


def test_item_means_are_computed_once_for_all_predictors(
    spark, frame, tmp_path, monkeypatch
):
    tables = {
        "ratings": frame(RATING_LOG_SCHEMA, [(1, 1, 1, 5.0), (2, 2, 2, 1.0)]),
        "holdout_ratings": frame(RATINGS_SCHEMA, [(1, 2, 4.0)]),
        "item_pairs": frame(f"{PAIRS_SCHEMA}, score double", [(1, 2, 1.0)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(predictions, "item_means", Mock(wraps=predictions.item_means))
    histogram_df = prediction_error_histogram(spark, str(tmp_path)).filter("n > 0")
    assert_rows_equal(
        histogram_df,
        [
            ("user_based_cf", 0, 1),
            ("item_based_cf", 3, 1),
            ("mean_blend_predictions", 0, 1),
        ],
    )
    assert predictions.item_means.call_count == 1
