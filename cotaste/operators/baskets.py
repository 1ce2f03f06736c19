"""Market basket operators. Baskets are stored as distinct ``basket_id, item`` rows, so they have no size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.bitmaps import bitmap_agg, may_contain
from cotaste.plans.ordering import concat_sorted_values
from cotaste.plans.scratch import store
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import salted_join, lookup_join

# Maps each case to its (basket id column, item column).
BASKET_CASES = {1: ("user_id", "item_id"), 2: ("item_id", "user_id")}


def validate_case(case: int) -> None:
    """Raise ``ValueError`` unless ``case`` is 1 (products per user) or 2 (users per product)."""
    if case not in BASKET_CASES:
        raise ValueError(
            f"case must be 1 (products per user) or 2 (users per product), not {case!r}"
        )


def build_baskets(purchases: DataFrame, case: int = 1) -> DataFrame:
    """Convert ``user_id, item_id`` rows into baskets, dropping rows with a null or empty id."""
    validate_case(case)
    valid_purchases = purchases.filter(
        "string(user_id) != '' AND string(item_id) != ''"
    )
    return (
        valid_purchases.select(*BASKET_CASES[case]).toDF("basket_id", "item").distinct()
    )


def summarize_baskets(baskets: DataFrame) -> DataFrame:
    """Return ``basket_id, members, n_members``, with the members sorted and comma-separated."""
    member_lists = concat_sorted_values(baskets, ["basket_id"], "item")
    return member_lists.selectExpr("basket_id", "text AS members", "n AS n_members")


def basket_count(baskets: DataFrame) -> Column:
    """Return the number of baskets as a scalar subquery."""
    return baskets.selectExpr("count(DISTINCT basket_id)").scalar()


def min_support_from_percent(
    baskets: DataFrame, percent: int, lower_bound: int = 1
) -> int:
    """Return ``percent`` percent of the basket count, rounded up and at least ``lower_bound``."""
    n_baskets = baskets.select("basket_id").distinct().count()
    return max(-(-n_baskets * percent // 100), lower_bound)


def frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``item, support`` for items that occur in at least ``min_support`` baskets."""
    supports = baskets.groupBy("item").agg(F.expr("count(*) AS support"))
    return supports.filter(f"support >= {min_support}")


def _split_by_rarest_item(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Split each itemset, keyed by ``bundle``, into its rarest ``item`` (with support) and the ``others``."""
    exploded = store_if_large(
        itemsets.selectExpr("bundle", "explode(items) AS item").distinct()
    )
    return store(
        lookup_join(exploded, {"item": frequent_items(baskets, 1)}, "left")
        .groupBy("bundle")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalesce(support, 0) AS n, item))) AS by_rarity"
            ),
            F.expr(f"{bitmap_agg('item')} AS bitmap"),
        )
        .selectExpr(
            "bundle",
            "bitmap",
            "by_rarity[0].item AS item",
            "by_rarity[0].n AS support",
            "slice(by_rarity.item, 2, size(by_rarity)) AS others",
        )
    )


def _match_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join itemsets to baskets on the rarest ``item``, keeping baskets that also contain all ``others``."""
    bitmaps = baskets.groupBy("basket_id").agg(
        F.expr(f"{bitmap_agg('item')} AS basket_bitmap")
    )
    candidate_baskets = lookup_join(
        baskets, {"item": itemsets.select("item").distinct(), "basket_id": bitmaps}
    )
    return (
        salted_join(itemsets, candidate_baskets, "item")
        .filter(may_contain("basket_bitmap", "bitmap"))
        .selectExpr(
            "bundle", "basket_id", "size(others) AS n_others", "explode(others) AS item"
        )
        .join(baskets, ["basket_id", "item"], "left_semi")
        .groupBy("bundle", "basket_id", "n_others")
        .agg(F.expr("count(*) AS n_found"))
        .filter("n_found = n_others")
        .select("bundle", "basket_id")
    )


def find_containing_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``items, basket_id`` for every basket that contains all of a non-empty ``items`` array."""
    split_itemsets = _split_by_rarest_item(
        itemsets.selectExpr("items AS bundle", "items"), baskets
    )
    singleton_matches = lookup_join(
        baskets, {"item": split_itemsets.filter("size(others) = 0")}
    ).select("bundle", "basket_id")
    multi_item_matches = _match_baskets(
        split_itemsets.filter("size(others) > 0"), baskets
    )
    return singleton_matches.union(multi_item_matches).toDF("items", "basket_id")


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``set_id, set_size, support`` for each ``set_id, item_ids`` candidate itemset.

    Null, empty and duplicate items are ignored, and an empty itemset matches every basket. Support is
    computed once per distinct itemset. ``baskets`` is read several times and should be materialized.
    """
    items_expr = "array_distinct(filter(coalesce(item_ids, array()), item -> string(item) != ''))"
    itemsets = candidates.selectExpr(
        "set_id", f"sort_array({items_expr}) AS items"
    ).selectExpr("*", "unhex(sha2(to_json(items), 256)) AS bundle")
    split_itemsets = _split_by_rarest_item(itemsets, baskets)
    singleton_supports = split_itemsets.filter("size(others) = 0").select(
        "bundle", "support"
    )
    multi_item_sets = split_itemsets.filter("size(others) > 0 AND support > 0").drop(
        "support"
    )
    supports = store(
        singleton_supports.union(
            _match_baskets(multi_item_sets, baskets).groupBy("bundle").count()
        )
    )
    return (
        lookup_join(
            itemsets.selectExpr("set_id", "size(items) AS set_size", "bundle"),
            {"bundle": supports},
            "left",
        )
        .withColumn("n_baskets", basket_count(baskets))
        .selectExpr(
            "set_id",
            "set_size",
            "if(set_size = 0, n_baskets, coalesce(support, 0)) AS support",
        )
    )
