"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), targets AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, t.host, t.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM targets t LEFT JOIN rules r ON ends_with('.' || t.host, '.' || r.host) AND starts_with(t.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counts
), postings AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
           1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms)) AS impact
    FROM counts, corpus
), scores AS (
    SELECT item_id, doc_id, sum(w * impact)::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN postings USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

NUMBERED_TURNS = """
    SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth,
           role, text
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
"""

# Requires preceding CTEs named ``ids`` (all conversation ids) and ``turns`` (numbered by ``depth``).
TRIE_CTES = r"""members AS (
    SELECT conv_id, list([role, text]) OVER (PARTITION BY conv_id ORDER BY depth) AS prefix FROM turns
    UNION ALL
    SELECT conv_id, [] FROM ids
), nodes AS (
    SELECT prefix, min(conv_id) AS conv_id, count(*) AS n_convs,
           coalesce(len(regexp_extract_all(prefix[-1][2], '[^\x20\x09-\x0D]+')), 0) AS n_words,
           coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends_here), '') AS ends
    FROM (SELECT *, len(prefix) = max(len(prefix)) OVER (PARTITION BY conv_id) AS ends_here FROM members)
    GROUP BY prefix
), children AS (
    SELECT prefix[:-2] AS prefix, count(*) AS n_children FROM nodes WHERE len(prefix) > 0 GROUP BY ALL
), subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
           sum((n_convs - 1) * n_words)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(len(prefix) + 1)) AS top FROM nodes LEFT JOIN children USING (prefix))
    GROUP BY ALL
)
SELECT n.conv_id, len(n.prefix) AS depth, parent.conv_id AS parent_conv_id, n.n_convs,
       coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, sha256(n.ends) AS ends_sha256
FROM nodes n JOIN subtrees USING (prefix) LEFT JOIN children USING (prefix)
LEFT JOIN nodes parent ON parent.prefix = if(len(n.prefix) > 0, n.prefix[:-2], NULL)"""

CONVERSATION_TRIE = f"""
WITH turns AS ({NUMBERED_TURNS}), ids AS (SELECT DISTINCT conv_id FROM turns), {TRIE_CTES}
"""
