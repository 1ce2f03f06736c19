"""DuckDB reference SQL for the rating queries."""

CURRENT_RATINGS_CTE = """
current_ratings AS (
    SELECT user_id, item_id, arg_max(rating, line_id) AS rating
    FROM ratings WHERE isfinite(rating) GROUP BY ALL
)"""

TRAINING_RATINGS_CTES = f"""{CURRENT_RATINGS_CTE}, train AS (
    SELECT * FROM current_ratings ANTI JOIN holdout_ratings USING (user_id, item_id)
)"""

_CLASSIFIED_LINES_CTES = r"""
split_lines AS (
    SELECT *, string_split(line, ',') AS f,
           if(starts_with(file_name, 'holdout'), 'holdout', 'ratings') AS kind,
           first(line) OVER (PARTITION BY file_name ORDER BY line_id) AS header
    FROM rating_lines
), classified AS (
    SELECT line_id, file_name, kind, TRY_CAST(f[1] AS BIGINT) AS user_id,
           TRY_CAST(f[2] AS BIGINT) AS item_id, TRY_CAST(f[3] AS DOUBLE) AS rating,
           CASE WHEN line = header THEN 'header'
                WHEN len(f) != if(kind = 'holdout', 3, 4) THEN 'bad_width'
                WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
                     AND regexp_full_match(f[2], '[+-]?[0-9]{1,18}')
                     AND regexp_full_match(f[3], '[+-]?[0-9]{1,18}(\.[0-9]+)?') THEN 'good'
                ELSE 'bad_number' END AS status
    FROM split_lines
)"""

_INDEXES_CTES = """
users AS (
    SELECT user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
    FROM (SELECT DISTINCT user_id FROM ratings)
), items AS (
    SELECT item_id AS id, row_number() OVER (ORDER BY item_id) - 1 AS idx
    FROM (SELECT DISTINCT item_id FROM ratings)
)"""

VALIDATE_RATING_FILES = f"""WITH {_CLASSIFIED_LINES_CTES}
SELECT file_name,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'bad_width') AS n_bad_width,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'good') AS n_good,
       min(line_id) FILTER (status LIKE 'bad%') AS first_bad_line,
       first_bad_line IS NULL AS accepted
FROM classified GROUP BY file_name"""

LOAD_RATING_FILES = f"""WITH {_CLASSIFIED_LINES_CTES}
SELECT line_id, kind, user_id, item_id, rating FROM classified WHERE status = 'good'"""

LOAD_BASKET_FILES = """
SELECT line_id, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS item_id
FROM rating_lines
WHERE line_id NOT IN (SELECT min(line_id) FROM rating_lines GROUP BY file_name)
  AND user_id != '' AND item_id != ''"""

UPSERT_RATINGS = f"""WITH {CURRENT_RATINGS_CTE}, {_CLASSIFIED_LINES_CTES}, delivered AS (
    SELECT user_id, item_id, arg_max(rating, line_id) AS rating
    FROM classified WHERE status = 'good' AND kind = 'ratings' GROUP BY ALL
)
SELECT user_id, item_id, coalesce(delivered.rating, current_ratings.rating) AS rating,
       CASE WHEN current_ratings.rating IS NULL THEN 'inserted'
            WHEN current_ratings.rating != delivered.rating THEN 'updated'
            ELSE 'kept' END AS outcome
FROM current_ratings FULL JOIN delivered USING (user_id, item_id)"""

HOLDOUT_SPLIT = """
SELECT line_id, user_id, item_id, rating
FROM ratings ANTI JOIN holdout_ratings USING (user_id, item_id)"""

DISTINCT_ENTITIES = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs, count(*) AS n_rows
FROM ratings"""

DENSE_ID_INDEX = f"""WITH {_INDEXES_CTES}
SELECT 'user' AS side, * FROM users UNION ALL SELECT 'item', * FROM items"""

INTERACTION_MATRIX = f"""WITH {_INDEXES_CTES}
SELECT items.idx AS item_idx, users.idx AS user_idx, count(*) OVER (PARTITION BY item_id) AS n_raters
FROM (SELECT DISTINCT user_id, item_id FROM ratings)
JOIN users ON users.id = user_id JOIN items ON items.id = item_id"""

INTERACTION_VECTORS = f"""
SELECT item_idx, n_raters, user_idx // 65536 AS segment,
       string_agg(user_idx::VARCHAR, ',' ORDER BY user_idx) AS users
FROM ({INTERACTION_MATRIX}) GROUP BY ALL"""

TRANSLATE_PAIR_IDS = f"""WITH {_INDEXES_CTES}
SELECT a.idx AS idx_a, b.idx AS idx_b, id_a, id_b, score
FROM item_pairs JOIN items a ON a.id = id_a JOIN items b ON b.id = id_b"""

TRAINING_MEANS = f"""WITH {TRAINING_RATINGS_CTES}
SELECT 'user' AS side, user_id AS id, count(*) AS n, avg(rating) AS rating_avg FROM train GROUP BY ALL
UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM train GROUP BY ALL"""

LEAVE_ONE_OUT_MEANS = f"""WITH {TRAINING_RATINGS_CTES}
SELECT *, avg(rating) OVER (
    PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
) AS other_mean
FROM train"""
