"""DuckDB reference SQL for the exact (non-approximate) graph queries, written directly from the definitions."""

_GRAPH_CTES = """
cells AS (
    SELECT * FROM (SELECT DISTINCT user_id, item_id FROM ratings)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 7
), edges AS MATERIALIZED (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_common
    FROM cells a JOIN cells b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY src, dst HAVING n_common >= 7
), arcs AS MATERIALIZED (
    SELECT src AS vertex, dst AS neighbour FROM edges UNION ALL SELECT dst, src FROM edges
)"""

_PATHS_CTES = f"""{_GRAPH_CTES}, paths(root, vertex, distance, n_paths) USING KEY (root, vertex) AS (
    SELECT DISTINCT vertex, vertex, 0, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT last.root, neighbour, last.distance + 1, sum(last.n_paths)
    FROM paths last JOIN arcs USING (vertex)
    ANTI JOIN recurring.paths known ON known.root = last.root AND known.vertex = neighbour
    GROUP BY last.root, neighbour, last.distance
)"""

_RANKED_EDGES_CTES = f"""{_PATHS_CTES}, scored AS (
    SELECT src, dst, sum(a.n_paths * b.n_paths / whole.n_paths) AS betweenness
    FROM edges JOIN paths a ON a.vertex = src JOIN paths b ON b.root = dst
    JOIN paths whole ON whole.root = a.root AND whole.vertex = b.vertex
    WHERE a.distance + 1 + b.distance = whole.distance
    GROUP BY src, dst
), ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY betweenness DESC, src DESC, dst DESC) AS step
    FROM (SELECT src, dst, round(betweenness, 6) AS betweenness FROM scored)
)"""

# Two vertices stay connected until the removal step that breaks the last remaining path between them.
_CUTS_CTES = f"""{_RANKED_EDGES_CTES}, ranked_arcs AS MATERIALIZED (
    SELECT src AS vertex, dst AS neighbour, step FROM ranked UNION ALL SELECT dst, src, step FROM ranked
), together(root, vertex, until) USING KEY (root, vertex) AS (
    SELECT DISTINCT vertex, vertex, (SELECT count(*) + 1 FROM edges) FROM arcs
    UNION ALL
    SELECT last.root, neighbour, max(least(last.until, step))
    FROM together last JOIN ranked_arcs USING (vertex)
    LEFT JOIN recurring.together known ON known.root = last.root AND known.vertex = neighbour
    WHERE least(last.until, step) > coalesce(known.until, 0)
    GROUP BY last.root, neighbour
), labels AS (
    SELECT step, vertex, min(root) AS community
    FROM ranked JOIN (SELECT vertex, until, min(root) AS root FROM together GROUP BY ALL) ON until > step
    GROUP BY ALL
), members AS MATERIALIZED (
    SELECT labels.*, count(*) AS total, count(*) FILTER (arc.step > labels.step) AS degree
    FROM labels JOIN ranked_arcs arc USING (vertex) GROUP BY ALL
)"""

_MODULARITY_CTES = f"""{_CUTS_CTES}, sums AS (
    SELECT step, count(*) AS n_components, sum(products) AS products, sum(total * total) AS squares
    FROM (
        SELECT step, sum(total) AS total, sum(degree) * sum(degree) - sum(degree * degree) AS products
        FROM members GROUP BY step, community
    ) GROUP BY step
), scores AS (
    SELECT step, n_components, count(*) AS m, count(*) FILTER (until > step) AS inside,
           (4 * m * inside - products) / (8 * m * m) AS residual,
           (4 * m * inside - squares) / (4 * m * m) AS standard
    FROM sums, (SELECT until FROM edges JOIN together ON root = src AND vertex = dst)
    GROUP BY step, n_components, products, squares
), best AS (
    SELECT * FROM members WHERE step = (SELECT step FROM scores ORDER BY residual DESC, step LIMIT 1)
)"""

CORATING_GRAPH = f"WITH {_GRAPH_CTES} SELECT * FROM edges"

GRAPH_ADJACENCY = f"""WITH {_GRAPH_CTES}
SELECT vertex, count(*) AS degree, string_agg(neighbour::VARCHAR, ',' ORDER BY neighbour) AS neighbours
FROM arcs GROUP BY vertex"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {_PATHS_CTES}
SELECT vertex, min(root) AS component, count(*) AS n_members FROM paths GROUP BY vertex"""

UNCUT_MODULARITY = f"""WITH RECURSIVE {_PATHS_CTES},
degrees AS (SELECT vertex, count(*) AS d, sum(count(*)) OVER () AS two_m FROM arcs GROUP BY vertex),
terms AS (
    SELECT root < paths.vertex AS is_ordered,
           ((neighbour IS NOT NULL)::INT - a.d * b.d / a.two_m) / a.two_m AS term
    FROM paths JOIN degrees a ON a.vertex = root JOIN degrees b ON b.vertex = paths.vertex
    LEFT JOIN arcs ON arcs.vertex = root AND neighbour = paths.vertex
)
SELECT sum(term) FILTER (is_ordered) AS residual_modularity, sum(term) AS standard_modularity FROM terms"""

SHORTEST_PATH_COUNTS = f"WITH RECURSIVE {_PATHS_CTES} SELECT * FROM paths"

EDGE_BETWEENNESS = f"WITH RECURSIVE {_RANKED_EDGES_CTES} SELECT * FROM scored"

EDGE_REMOVAL_ORDER = f"WITH RECURSIVE {_RANKED_EDGES_CTES} SELECT * FROM ranked"

COMPONENTS_AFTER_CUT = f"""WITH RECURSIVE {_CUTS_CTES}
SELECT vertex, community, degree FROM members WHERE step = (SELECT ceil(count(*) / 20) FROM edges)"""

MODULARITY_BY_CUT = f"""WITH RECURSIVE {_MODULARITY_CTES}
SELECT step, n_components, round(residual, 12) AS residual_modularity,
       round(standard, 12) AS standard_modularity
FROM scores"""

DETECT_COMMUNITIES = (
    f"WITH RECURSIVE {_MODULARITY_CTES} SELECT vertex, community FROM best"
)

DETECT_COMMUNITIES_STANDARD = f"""WITH RECURSIVE {_MODULARITY_CTES}
SELECT vertex, community, standard AS modularity
FROM members JOIN (SELECT * FROM scores ORDER BY standard DESC, step LIMIT 1) USING (step)"""

COMMUNITY_TOP_ITEMS = f"""WITH RECURSIVE {_MODULARITY_CTES}, counted AS (
    SELECT community, item_id, count(*) AS n_raters, n_members
    FROM (SELECT *, count(*) OVER (PARTITION BY community) AS n_members FROM best)
    JOIN cells ON user_id = vertex GROUP BY ALL
)
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY n_raters DESC, item_id))::INT AS item_rank,
       item_id, n_raters, n_members
FROM counted QUALIFY item_rank <= 5"""
