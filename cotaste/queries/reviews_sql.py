"""DuckDB reference SQL for the review queries."""

_FIELDS_CTES = """
lines AS (
    SELECT 'review_lines' AS source, line_id, line FROM review_lines
    UNION ALL SELECT 'product_lines', line_id, line FROM product_lines
), objects AS MATERIALIZED (
    SELECT * FROM lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), fields AS (
    SELECT source, line_id, field.key AS name, field.type, field.value ->> '$' AS text,
           CASE field.type WHEN 'VARCHAR' THEN 'string'
                           WHEN 'BIGINT' THEN 'number'
                           WHEN 'UBIGINT' THEN 'number'
                           WHEN 'DOUBLE' THEN 'number'
                           ELSE lower(field.type) END AS kind
    FROM objects, json_each(line) AS field
    QUALIFY row_number() OVER (PARTITION BY source, line_id, name ORDER BY field.id DESC) = 1
)"""

REVIEWS_AND_PRODUCTS_CTES = f"""{_FIELDS_CTES}, records AS (
    SELECT source, line_id,
           max(text) FILTER (name = 'asin' AND kind = 'string') AS asin,
           max(text) FILTER (name = 'brand' AND kind = 'string') AS brand,
           max(text) FILTER (name = 'reviewer' AND kind = 'string') AS reviewer,
           max(TRY_CAST(text AS DOUBLE)) FILTER (name = 'overall' AND kind = 'number') AS overall,
           max(TRY_CAST(text AS BIGINT)) FILTER (name = 'unix_time' AND type LIKE '%BIGINT')
               AS unix_time
    FROM lines LEFT JOIN fields USING (source, line_id)
    GROUP BY ALL
), reviews AS (
    SELECT line_id, asin, reviewer, overall, unix_time FROM records WHERE source = 'review_lines'
), products AS (
    SELECT line_id, asin, brand FROM records
    WHERE source = 'product_lines' AND asin IS NOT NULL AND brand NOT IN ('', ' ')
)"""

PRODUCT_RATING_REPORT = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}
SELECT asin, avg(overall) AS rating_avg FROM reviews WHERE asin IS NOT NULL GROUP BY asin"""

BRAND_RATING_REPORT = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}
SELECT brand, avg(overall) AS rating_avg FROM reviews JOIN products USING (asin) GROUP BY brand"""

LOAD_REVIEWS = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}
SELECT line_id,
       CASE WHEN line_id NOT IN (SELECT line_id FROM objects WHERE source = 'review_lines')
                THEN 'malformed'
            WHEN asin IS NULL THEN 'no_asin'
            WHEN overall IS NULL THEN 'no_rating'
            ELSE 'ok' END AS status,
       asin, reviewer, overall, unix_time
FROM reviews"""

LOAD_BRANDED_PRODUCTS = f"WITH {REVIEWS_AND_PRODUCTS_CTES} SELECT * FROM products"

INFER_JSON_SCHEMA = f"""WITH {_FIELDS_CTES}
SELECT source, name AS field_name, kind, count(*) AS n_lines FROM fields GROUP BY ALL"""

REVIEWS_WITH_BRAND = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}
SELECT reviews.line_id AS review_line, products.line_id AS product_line, asin, brand, overall
FROM reviews JOIN products USING (asin)"""

# Recursive 3-core filter: each iteration keeps the rows whose reviewer and product still have at least three rows.
REVIEWS_TO_RATING_FILES = f"""WITH RECURSIVE {REVIEWS_AND_PRODUCTS_CTES}, steps AS (
    SELECT *, 0 AS step, NULL::BIGINT AS n_before FROM (
        SELECT * FROM reviews WHERE reviewer IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY reviewer, asin)
    )
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, count(*) OVER () AS n_before) FROM steps
    QUALIFY count(*) OVER () IS DISTINCT FROM steps.n_before
        AND count(*) OVER (PARTITION BY reviewer) >= 3 AND count(*) OVER (PARTITION BY asin) >= 3
)
SELECT dense_rank() OVER (ORDER BY reviewer) - 1 AS user_id, dense_rank() OVER (ORDER BY asin) - 1 AS item_id,
       reviewer, asin, overall AS rating, unix_time,
       row_number() OVER (PARTITION BY reviewer ORDER BY unix_time DESC NULLS LAST, line_id DESC) = 1
           AS held_out
FROM (SELECT * FROM steps QUALIFY count(*) OVER (PARTITION BY step) = n_before)"""
