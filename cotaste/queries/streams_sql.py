"""DuckDB reference SQL for the streaming queries whose final output is exactly reproducible."""

from cotaste.queries.ratings_sql import CURRENT_RATINGS_CTE
from cotaste.queries.reviews_sql import REVIEWS_AND_PRODUCTS_CTES

_TRACKED_POSTS_CTES = """
terms AS (SELECT coalesce(list(lower(term)), []) AS terms FROM track_terms WHERE term != ''),
tracked AS (
    SELECT post_id, received_at, post_text FROM posts, terms
    WHERE len(terms.terms) = 0 OR list_has_any(string_split(lower(post_text), ' '), terms.terms)
)"""

_VISITOR_IDS_CTE = """
ids AS (
    SELECT line_id, received_at, TRY_CAST(line AS BIGINT) AS user_id
    FROM visitor_lines WHERE regexp_full_match(line, '[+-]?[0-9]{1,18}')
)"""

_HASHTAGS_EXPR = (
    "list_filter(string_split(post_text, ' '), lambda word: starts_with(word, '#'))"
)


def _build_window_start_sql(time_col: str, slide_offset: str) -> str:
    pane_start = f"time_bucket(INTERVAL 2 SECOND, make_timestamp(epoch_us({time_col})))"
    return f"{pane_start} - to_seconds(2 * {slide_offset}) AS window_start"


def _build_tag_counts_sql(posts_table: str, time_col: str = "received_at") -> str:
    return f"""
    SELECT {_build_window_start_sql(time_col, "back")}, tag, count(*) AS n
    FROM (SELECT {time_col}, unnest({_HASHTAGS_EXPR}) AS tag FROM {posts_table}), range(60) AS slides(back)
    GROUP BY ALL"""


def _build_top_five_sql(counts_sql: str) -> str:
    return f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag))::INT AS tag_rank, tag, n
    FROM ({counts_sql}) QUALIFY tag_rank <= 5"""


KEYWORD_POSTS = f"""WITH {_TRACKED_POSTS_CTES}
SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at, post_text FROM tracked"""

HASHTAG_LOG = f"""
SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at,
       generate_subscripts(tags, 1)::INT AS tag_no, unnest(tags) AS tag
FROM (SELECT *, {_HASHTAGS_EXPR} AS tags FROM posts)"""

HASHTAG_COUNTS = _build_tag_counts_sql("posts")

RECENT_HASHTAG_COUNTS = f"""
SELECT * FROM ({HASHTAG_COUNTS}) QUALIFY window_start > max(window_start) OVER () - INTERVAL 120 SECOND"""

TOP_HASHTAGS = _build_top_five_sql(HASHTAG_COUNTS)

TRACKED_TOP_HASHTAGS = f"WITH {_TRACKED_POSTS_CTES} {_build_top_five_sql(_build_tag_counts_sql('tracked'))}"

EVENT_TIME_HASHTAGS = f"""WITH on_time AS (
    SELECT DISTINCT post_id, posted_at, post_text FROM posts
    WHERE epoch_us(received_at) - epoch_us(posted_at) <= 120000000
) {_build_top_five_sql(_build_tag_counts_sql("on_time", "posted_at"))}"""

POST_LENGTH = f"""
SELECT {_build_window_start_sql("received_at", "back")}, count(*) AS n_posts,
       sum(units)::BIGINT AS total_length, avg(units) AS avg_length
FROM (
    SELECT received_at, length(post_text)
           + len(list_filter(string_split(post_text, ''), lambda c: unicode(c) > 65535)) AS units
    FROM posts WHERE post_text IS NOT NULL
), range(60) AS slides(back)
GROUP BY ALL"""

VISITOR_IDS = f"""WITH {_VISITOR_IDS_CTE}
SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, user_id FROM ids"""

VISITOR_ESTIMATE = f"""WITH {_VISITOR_IDS_CTE}
SELECT {_build_window_start_sql("received_at", "0")}, greatest(max(user_id & -user_id), 1) AS estimate
FROM ids GROUP BY ALL"""

BRAND_RATINGS = f"""WITH {REVIEWS_AND_PRODUCTS_CTES}
SELECT brand, count(overall) AS n_ratings, avg(overall) AS rating_avg
FROM reviews JOIN products USING (asin) GROUP BY brand"""

ITEM_MEANS = f"""WITH {CURRENT_RATINGS_CTE}
SELECT item_id, count(*) AS n, avg(rating) AS rating_avg FROM current_ratings GROUP BY item_id"""
