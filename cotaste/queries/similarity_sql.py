"""DuckDB reference SQL for the similarity queries whose results are exactly reproducible."""


def build_similarity_ctes(source_table: str) -> str:
    """Build CTEs for rater counts, pairwise similarities, MinHash signatures and the pairs found by LSH."""
    return f"""
    cells AS (SELECT DISTINCT user_id, item_id FROM {source_table}),
    sizes AS (SELECT item_id, count(*) AS n FROM cells GROUP BY item_id),
    shared AS (
        SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) AS n_common
        FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
    ), measured AS (
        SELECT shared.*, n_common / (a.n + b.n - n_common) AS jaccard,
               n_common / sqrt(a.n * b.n) AS cosine
        FROM shared JOIN sizes a ON a.item_id = id_a JOIN sizes b ON b.item_id = id_b
    ), numbered AS (
        SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x, count(*) OVER () AS m
        FROM (SELECT DISTINCT user_id FROM cells)
    ), signatures AS (
        SELECT item_id, min((3 * x + 13) % m) AS h1, min((7 * x + 11) % m) AS h2
        FROM cells JOIN numbered USING (user_id) GROUP BY item_id
    ), hashed_pairs AS (
        SELECT id_a, id_b, jaccard AS similarity
        FROM measured JOIN signatures a ON a.item_id = id_a JOIN signatures b ON b.item_id = id_b
        WHERE jaccard >= 0.5 AND (a.h1 = b.h1 OR a.h2 = b.h2)
    )"""


_SIMILARITY_CTES = build_similarity_ctes("ratings")

_SUPPLIED_PAIRS_CTE = """
supplied AS (
    SELECT DISTINCT least(p.id_a, p.id_b) AS id_a, greatest(p.id_a, p.id_b) AS id_b
    FROM item_pairs p WHERE p.id_a != p.id_b
)"""


def _build_quality_sql(pairs_table: str) -> str:
    return f"""
    SELECT count(*) FILTER (is_found AND is_true) AS tp, count(*) FILTER (is_true IS NULL) AS fp,
           count(*) FILTER (is_found IS NULL) AS fn,
           tp / nullif(tp + fp, 0) AS pair_precision, tp / nullif(tp + fn, 0) AS pair_recall
    FROM (SELECT id_a, id_b, true AS is_found FROM {pairs_table})
    FULL JOIN (SELECT id_a, id_b, true AS is_true FROM measured WHERE jaccard >= 0.5) USING (id_a, id_b)"""


MINHASH_SIGNATURES = f"WITH {_SIMILARITY_CTES} SELECT * FROM signatures"

LSH_CANDIDATES = f"""WITH {_SIMILARITY_CTES}
SELECT a.item_id AS id_a, b.item_id AS id_b, (a.h1 = b.h1)::INT + (a.h2 = b.h2)::INT AS n_bands
FROM signatures a JOIN signatures b ON a.item_id < b.item_id AND (a.h1 = b.h1 OR a.h2 = b.h2)"""

SIMILAR_ITEMS_JACCARD = f"WITH {_SIMILARITY_CTES} SELECT * FROM hashed_pairs"

EXACT_JACCARD_PAIRS = f"""WITH {_SIMILARITY_CTES}
SELECT id_a, id_b, n_common, jaccard AS similarity FROM measured WHERE jaccard >= 0.5"""

EXACT_COSINE_PAIRS = f"""WITH {_SIMILARITY_CTES}
SELECT id_a, id_b, n_common, cosine AS similarity FROM measured WHERE cosine >= 0.5"""

SCORE_ITEM_PAIRS = f"""WITH {_SIMILARITY_CTES}, {_SUPPLIED_PAIRS_CTE}, counted AS (
    SELECT id_a, id_b, coalesce(n_common, 0) AS n_common, coalesce(a.n, 0) + coalesce(b.n, 0) AS n
    FROM supplied LEFT JOIN shared USING (id_a, id_b)
    LEFT JOIN sizes a ON a.item_id = id_a LEFT JOIN sizes b ON b.item_id = id_b
)
SELECT id_a, id_b, n_common, n_common / nullif(n - n_common, 0) AS similarity FROM counted"""

TOP_SIMILAR_ITEMS = f"""WITH {_SIMILARITY_CTES}, directed AS (
    SELECT id_a AS item_id, id_b AS similar_id, round(cosine, 9) AS similarity FROM measured
    UNION ALL SELECT id_b, id_a, round(cosine, 9) FROM measured
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id))::INT AS item_rank,
       similar_id, similarity
FROM directed QUALIFY item_rank <= 10"""

JACCARD_SEARCH_QUALITY = f"WITH {_SIMILARITY_CTES} {_build_quality_sql('hashed_pairs')}"

PAIR_LIST_QUALITY = (
    f"WITH {_SIMILARITY_CTES}, {_SUPPLIED_PAIRS_CTE} {_build_quality_sql('supplied')}"
)
