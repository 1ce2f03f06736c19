"""DuckDB reference SQL for the itemset queries."""

from cotaste.queries.reviews_sql import REVIEWS_AND_PRODUCTS_CTES

_PURCHASES_CTE = """
purchases AS (SELECT DISTINCT user_id, item_id FROM basket_pairs WHERE user_id != '' AND item_id != '')"""

_USER_BASKETS_CTES = f"{_PURCHASES_CTE}, baskets AS (SELECT user_id AS basket, item_id AS item FROM purchases)"


def _itemset_label_sql(items_expr: str) -> str:
    return f"'(''' || array_to_string({items_expr}, ''',''') || ''')'"


def _frequent_itemsets_ctes(min_support: str) -> str:
    """Build CTEs that recursively extend each frequent itemset occurrence with later-sorting items in its basket."""
    return f"""
    occurrences AS (
        SELECT [item] AS items, basket FROM baskets
        QUALIFY count(*) OVER (PARTITION BY item) >= {min_support}
        UNION ALL
        SELECT list_append(items, item), basket FROM occurrences JOIN baskets USING (basket)
        WHERE item > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, item) >= {min_support}
    ), frequent AS (SELECT items, count(*) AS support FROM occurrences GROUP BY items)"""


_SELECT_ITEMSETS = f"SELECT {_itemset_label_sql('items')} AS itemset, len(items)::INT AS set_size, support FROM frequent"

FREQUENT_PRODUCT_SETS = f"WITH RECURSIVE {_USER_BASKETS_CTES}, {_frequent_itemsets_ctes('10')} {_SELECT_ITEMSETS}"

FREQUENT_USER_SETS = f"""WITH RECURSIVE {_PURCHASES_CTE},
baskets AS (SELECT item_id AS basket, user_id AS item FROM purchases), {_frequent_itemsets_ctes("10")}
{_SELECT_ITEMSETS}"""

FREQUENT_BRAND_SETS = f"""WITH RECURSIVE {REVIEWS_AND_PRODUCTS_CTES}, baskets AS MATERIALIZED (
    SELECT DISTINCT reviewer AS basket, brand AS item
    FROM reviews JOIN products USING (asin) WHERE reviewer IS NOT NULL
), {_frequent_itemsets_ctes("(SELECT greatest(5, count(DISTINCT basket) / 100) FROM baskets)")}
{_SELECT_ITEMSETS}"""

BUILD_BASKETS = f"""WITH {_PURCHASES_CTE}
SELECT 1 AS basket_case, user_id AS basket_id, string_agg(item_id, ',' ORDER BY item_id) AS members,
       count(*) AS n_members
FROM purchases GROUP BY user_id
UNION ALL
SELECT 2, item_id, string_agg(user_id, ',' ORDER BY user_id), count(*) FROM purchases GROUP BY item_id"""

FREQUENT_ITEMS = f"""WITH {_PURCHASES_CTE}
SELECT item_id, count(*) AS support FROM purchases GROUP BY item_id HAVING support >= 10"""

EXTEND_ITEMSETS = f"""WITH {_USER_BASKETS_CTES}, pairs AS (
    SELECT [a.item, b.item] AS pair
    FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item < b.item
    GROUP BY pair HAVING 50 * count(*) >= (SELECT count(DISTINCT basket) FROM baskets)
), triples AS (
    SELECT DISTINCT list_sort(list_append(pair, item)) AS items
    FROM pairs, (SELECT DISTINCT unnest(pair) AS item FROM pairs) WHERE NOT list_contains(pair, item)
)
SELECT {_itemset_label_sql("items")} AS itemset, count(*)::INT AS n_frequent_pairs
FROM triples JOIN pairs ON list_has_all(items, pair) GROUP BY items"""

ITEMSET_SUPPORT = f"""WITH {_USER_BASKETS_CTES},
contents AS (SELECT list(item) AS held FROM baskets GROUP BY basket),
bundles AS (
    SELECT set_id, list_distinct(list_filter(coalesce(item_ids, []), lambda item: item != '')) AS items
    FROM candidate_sets
)
SELECT set_id, len(items)::INT AS set_size, count(held) AS support
FROM bundles LEFT JOIN contents ON list_has_all(held, items) GROUP BY ALL"""

BOUGHT_TOGETHER_RULES = f"""WITH RECURSIVE {_USER_BASKETS_CTES}, {_frequent_itemsets_ctes("10")},
rules AS (
    SELECT list_filter(items, lambda item: item != consequent) AS rest, consequent, support
    FROM (SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
)
SELECT {_itemset_label_sql("rest")} AS antecedent, consequent, rules.support,
       rules.support / body.support AS confidence,
       confidence / (head.support / (SELECT count(DISTINCT basket) FROM baskets)) AS lift
FROM rules JOIN frequent body ON body.items = rest JOIN frequent head ON head.items = [consequent]"""

BASKET_RECOMMENDATIONS = f"""WITH RECURSIVE {_USER_BASKETS_CTES}, {_frequent_itemsets_ctes("10")},
rules AS (
    SELECT list_filter(items, lambda item: item != consequent) AS items, consequent AS item, support
    FROM (SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
), candidates AS (
    SELECT basket, item, max(rules.support / frequent.support) AS confidence
    FROM rules JOIN frequent USING (items) JOIN occurrences USING (items) GROUP BY basket, item
)
SELECT basket AS user_id,
       (row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, item))::INT AS item_rank,
       item AS item_id, confidence
FROM candidates ANTI JOIN baskets USING (basket, item) QUALIFY item_rank <= 10"""
