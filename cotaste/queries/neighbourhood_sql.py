"""DuckDB reference SQL for the collaborative filtering queries."""

from cotaste.queries.ratings_sql import CURRENT_RATINGS_CTE, TRAINING_RATINGS_CTES
from cotaste.queries.reviews_sql import REVIEWS_AND_PRODUCTS_CTES
from cotaste.queries.similarity_sql import build_similarity_ctes

_NON_ZERO_TRAINING_RATINGS_CTES = f"""{CURRENT_RATINGS_CTE}, train AS (
    SELECT * FROM current_ratings ANTI JOIN holdout_ratings USING (user_id, item_id) WHERE rating != 0
)"""

_MEANS_CTES = """
wanted AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings),
means AS (
    SELECT *, coalesce(0.4 * item_mean + 0.6 * user_mean, item_mean, user_mean, overall_mean) AS blend,
           coalesce(item_mean, user_mean, overall_mean) AS item_first
    FROM (SELECT *, (SELECT avg(rating) FROM train) AS overall_mean FROM wanted)
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM train GROUP BY ALL) USING (item_id)
)"""

_USER_WEIGHTS_CTE = """
user_weights AS (
    SELECT a.user_id AS id_a, b.user_id AS id_b, count(*) AS n_common,
           round(corr(a.rating, b.rating), 9) AS weight
    FROM train a JOIN train b ON a.item_id = b.item_id AND a.user_id != b.user_id
    GROUP BY id_a, id_b HAVING isfinite(weight) AND weight != 0
)"""

_RATERS_CTES = f"""{_USER_WEIGHTS_CTE}, raters AS (
    SELECT user_id AS neighbour_id, item_id, rating,
           (sum(rating) OVER of_user - rating) / nullif(count(*) OVER of_user - 1, 0) AS other_mean
    FROM train WINDOW of_user AS (PARTITION BY user_id)
), correlated AS (
    SELECT user_id, raters.*, weight
    FROM wanted JOIN raters USING (item_id) JOIN user_weights ON id_a = user_id AND id_b = neighbour_id
)"""

_NEIGHBOUR_RANK_EXPR = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY abs(weight) DESC, neighbour_id DESC)"

_USER_SCORES_CTES = f"""{_RATERS_CTES}, user_scores AS (
    SELECT user_id, item_id,
           round(user_mean + sum(weight * (rating - other_mean)) / sum(abs(weight)), 9) AS score
    FROM (SELECT * FROM correlated QUALIFY {_NEIGHBOUR_RANK_EXPR} <= 7) JOIN means USING (user_id, item_id)
    GROUP BY user_id, item_id, user_mean
)"""


def _item_weights_ctes(pairs_table: str) -> str:
    return f"""
    linked AS (SELECT id_a, id_b FROM {pairs_table} WHERE id_a < id_b),
    item_weights AS (
        SELECT id_a, id_b, count(*) AS n_common, round(corr(a.rating, b.rating), 9) AS weight
        FROM (SELECT * FROM linked UNION SELECT id_b, id_a FROM linked)
        JOIN train a ON a.item_id = id_a JOIN train b ON b.item_id = id_b AND b.user_id = a.user_id
        GROUP BY id_a, id_b HAVING isfinite(weight) AND weight != 0
    ), votes AS (
        SELECT user_id, id_a AS item_id, id_b AS neighbour_id, weight, rating
        FROM item_weights JOIN train ON train.item_id = id_b
    )"""


_WEIGHTED_MEAN_EXPR = "round(sum(weight * rating) / sum(abs(weight)), 9) AS score"
_ITEM_SCORES_CTE = f"item_scores AS (SELECT user_id, item_id, {_WEIGHTED_MEAN_EXPR} FROM votes GROUP BY ALL)"
_SUPPLIED_ITEM_SCORES_CTES = f"{_item_weights_ctes('item_pairs')}, {_ITEM_SCORES_CTE}"


def _bounded_fallback_sql(fallback_col: str) -> str:
    return f"CASE WHEN {fallback_col} < 0 THEN 1 WHEN {fallback_col} > 5 THEN 5 ELSE {fallback_col} END"


def _predictions_sql(
    scores_table: str, fallback_col: str, in_range: str = "score"
) -> str:
    return f"""
    SELECT user_id, item_id,
           CASE WHEN score < 0 THEN 1 WHEN score > 4.8 THEN 5
                ELSE coalesce({in_range}, {_bounded_fallback_sql(fallback_col)}) END AS prediction
    FROM means LEFT JOIN {scores_table} USING (user_id, item_id)"""


PEARSON_USERS = f"WITH {TRAINING_RATINGS_CTES}, {_USER_WEIGHTS_CTE} SELECT * FROM user_weights WHERE id_a < id_b"

PEARSON_ITEMS = f"WITH {TRAINING_RATINGS_CTES}, {_item_weights_ctes('item_pairs')} SELECT * FROM item_weights"

_SELECT_TOP_NEIGHBOURS = f"""
SELECT user_id, item_id, ({_NEIGHBOUR_RANK_EXPR})::INT AS neighbour_rank, neighbour_id, weight, rating
FROM correlated QUALIFY neighbour_rank <= 7"""

TOP_K_NEIGHBOURS = f"WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_RATERS_CTES} {_SELECT_TOP_NEIGHBOURS}"

BRAND_NEIGHBOURS = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}, rated AS (
    SELECT reviewer AS user_id, brand AS item_id, overall AS rating, unix_time, reviews.line_id
    FROM reviews JOIN products USING (asin) WHERE reviewer IS NOT NULL AND overall IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer, brand ORDER BY reviews.line_id DESC) = 1
), wanted AS (
    SELECT DISTINCT ON (user_id) user_id, item_id FROM rated
    ORDER BY unix_time DESC NULLS LAST, line_id DESC, item_id DESC
), train AS (SELECT * FROM rated ANTI JOIN wanted USING (user_id, item_id) WHERE isfinite(rating)),
{_RATERS_CTES} {_SELECT_TOP_NEIGHBOURS}"""

USER_CF_SCORES = f"WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_USER_SCORES_CTES} SELECT * FROM user_scores"

MEAN_BLEND_PREDICTIONS = f"""WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}
SELECT user_id, item_id,
       CASE WHEN user_mean IS NULL AND item_mean IS NULL THEN 'overall'
            WHEN user_mean IS NULL THEN 'item'
            WHEN item_mean IS NULL THEN 'user'
            ELSE 'blend' END AS basis,
       {_bounded_fallback_sql("blend")} AS prediction
FROM means"""

USER_BASED_CF = f"""WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_USER_SCORES_CTES}
{_predictions_sql("user_scores", "blend")}"""

USER_BASED_CF_AS_WRITTEN = f"""WITH {_NON_ZERO_TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_RATERS_CTES}, chosen AS (
    SELECT user_id, item_id, weight, count(*) OVER of_pair AS n_candidates,
           arg_max(other_mean, neighbour_id) OVER of_pair AS centre,
           arg_max(rating, neighbour_id) OVER (PARTITION BY user_id, item_id, weight) AS stand_in
    FROM correlated WHERE neighbour_id > user_id
    WINDOW of_pair AS (PARTITION BY user_id, item_id)
    QUALIFY {_NEIGHBOUR_RANK_EXPR} <= 7
), user_scores AS (
    SELECT user_id, item_id, round(
        user_mean + if(n_candidates > 7, sum(weight * (stand_in - centre)) / sum(abs(weight)), 0), 9
    ) AS score
    FROM chosen JOIN means USING (user_id, item_id) GROUP BY user_id, item_id, user_mean, n_candidates
)
{_predictions_sql("user_scores", "blend", in_range="NULL")}"""

ITEM_BASED_CF = f"""WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_SUPPLIED_ITEM_SCORES_CTES}
{_predictions_sql("item_scores", "item_first")}"""

ITEM_BASED_CF_AS_WRITTEN = f"""WITH {_NON_ZERO_TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_SUPPLIED_ITEM_SCORES_CTES}
{_predictions_sql("item_scores", "item_first", in_range="NULL")}"""

ITEM_CF_TOP_K_SCORES = f"""WITH {TRAINING_RATINGS_CTES}, {_item_weights_ctes("item_pairs")}, scores AS (
    SELECT user_id, item_id, count(*)::INT AS n_neighbours, {_WEIGHTED_MEAN_EXPR}
    FROM (SELECT * FROM votes SEMI JOIN holdout_ratings USING (user_id, item_id) QUALIFY {_NEIGHBOUR_RANK_EXPR} <= 7)
    GROUP BY ALL
)
SELECT *, 5 * (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0) AS rescaled
FROM scores"""

SIMILAR_ITEMS_TO_ITEM_CF = f"""WITH {TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {build_similarity_ctes("train")},
{_item_weights_ctes("hashed_pairs")}, {_ITEM_SCORES_CTE}
{_predictions_sql("item_scores", "item_first")}"""

ITEM_CF_RECOMMENDATIONS = f"""WITH {CURRENT_RATINGS_CTE}, train AS (SELECT * FROM current_ratings),
{_SUPPLIED_ITEM_SCORES_CTES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS item_rank,
       item_id, score
FROM item_scores ANTI JOIN train USING (user_id, item_id) QUALIFY item_rank <= 10"""

_ERRORS_CTES = f"""{TRAINING_RATINGS_CTES}, {_MEANS_CTES}, {_USER_SCORES_CTES}, {_SUPPLIED_ITEM_SCORES_CTES},
predictors(predictor) AS (VALUES ('user_based_cf'), ('item_based_cf'), ('mean_blend_predictions')),
predictions AS (
    SELECT 'user_based_cf' AS predictor, * FROM ({_predictions_sql("user_scores", "blend")})
    UNION ALL SELECT 'item_based_cf', * FROM ({_predictions_sql("item_scores", "item_first")})
    UNION ALL SELECT 'mean_blend_predictions', user_id, item_id, {_bounded_fallback_sql("blend")} FROM means
), errors AS (
    SELECT predictor, rating - prediction AS miss, least(floor(round(abs(miss), 6)), 4)::INT AS bucket
    FROM holdout_ratings JOIN predictions USING (user_id, item_id) WHERE isfinite(miss)
)"""

PREDICTION_RMSE = f"""WITH {_ERRORS_CTES}
SELECT predictor, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse
FROM predictors LEFT JOIN errors USING (predictor) GROUP BY predictor"""

PREDICTION_ERROR_HISTOGRAM = f"""WITH {_ERRORS_CTES}
SELECT predictor, bucket, count(miss) AS n
FROM (SELECT predictor, unnest([0, 1, 2, 3, 4]) AS bucket FROM predictors)
LEFT JOIN errors USING (predictor, bucket) GROUP BY ALL"""
