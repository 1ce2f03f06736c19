"""Frequent itemset mining, association rules and basket recommendations.

Frequent pairs, by far the most expensive level, come from the overlap join, so no basket is ever
exploded into its pairs. Every larger itemset belongs to the branch of its rarest item, which needs
only that item's baskets and its partners (the items it frequently co-occurs with). A branch verified
to be small is mined in memory, across several tasks if it could produce very many itemsets; a larger
one is split by running the overlap join within it (Eclat, Zaki 2000; distributed as in Moens,
Aksehirli and Goethals, 2013).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.baskets import (
    basket_count,
    find_containing_baskets,
    frequent_items,
)
from cotaste.operators.overlap import (
    explode_common_members,
    overlap_join,
    overlap_measure,
)
from cotaste.plans.ordering import rank_within_groups, top_k
from cotaste.plans.scratch import store, store_with_count, store_with_metrics
from cotaste.plans.sizing import fan_out, store_if_large
from cotaste.plans.skew import BLOCK_ROWS, lookup_join
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A branch is mined in memory if it has at most this many partners and distinct baskets.
MAX_BRANCH_PARTNERS = 32
MAX_BRANCH_BASKETS = 50_000
# A branch's task count doubles for every partner beyond this limit that a single itemset can contain.
PARTNERS_PER_TASK = 16
# Batch size for extending basket bitmaps, in 64-bit words.
WORDS_AT_ONCE = 1 << 16


class _ConditionalDatabase:
    """Bitmap index of a branch's distinct baskets, where each bit represents ``n`` identical baskets.

    A set of partners is encoded as a bit mask, with the most frequent partner in the lowest bit.
    """

    def __init__(self, baskets: pa.StructArray, min_support: int):
        items = baskets.field("items")
        counts = baskets.field("n").to_numpy()
        encoded = items.flatten().dictionary_encode()
        incidence = np.zeros((len(encoded.dictionary), len(baskets)), bool)
        incidence[encoded.indices, items.value_parent_indices()] = True
        order = np.argsort(-(incidence @ counts), kind="stable")
        self._partners, self._holders = encoded.dictionary.take(order), self._bitmaps(
            incidence[order]
        )
        self._count_digits = self._bitmaps(
            counts >> np.arange(int(counts.max()).bit_length())[:, None] & 1
        )
        self._min_support = min_support

    @staticmethod
    def _bitmaps(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), -(-rows.shape[1] // 64) * 64), bool)
        padded[:, : rows.shape[1]] = rows
        return np.packbits(padded, axis=1).view(np.uint64)

    def _supports(self, bitmaps: np.ndarray) -> np.ndarray:
        """Return the support of each bitmap by summing its basket counts one bit plane at a time."""
        popcounts = (
            np.bitwise_count(bitmaps & plane).sum(axis=1, dtype=int)
            for plane in self._count_digits
        )
        return sum(count << power for power, count in enumerate(popcounts))

    def _grow(
        self, masks: np.ndarray, bitmaps: np.ndarray, first: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield masks and supports of the frequent extensions of ``masks``, starting at partner ``first``."""
        for partner in range(first, len(self._holders)):
            supports = self._supports(intersections := bitmaps & self._holders[partner])
            if (is_frequent := supports >= self._min_support).any():
                extended = masks[is_frequent] | 1 << partner
                intersections = intersections[is_frequent]
                yield extended, supports[is_frequent]
                if bitmaps.size + intersections.size > WORDS_AT_ONCE:
                    yield from self._grow(extended, intersections, partner + 1)
                else:
                    masks = np.append(masks, extended)
                    bitmaps = np.vstack([bitmaps, intersections])

    def mine(self, prefix: pa.Array, n_fixed: int, share: int) -> pa.RecordBatch:
        """Return frequent itemsets with two or more partners whose lowest ``n_fixed`` mask bits equal ``share``."""
        bits = 1 << np.arange(len(self._partners))
        initial = np.array([share]), np.bitwise_and.reduce(
            self._holders[bits & share > 0], keepdims=True
        )
        results = [
            (initial[0], self._supports(initial[1])),
            *self._grow(*initial, n_fixed),
        ]
        masks, supports = map(np.concatenate, zip(*results, strict=True))
        is_new = (np.bitwise_count(masks) > 1) & (supports >= self._min_support)
        membership = np.hstack(
            [np.ones((is_new.sum(), len(prefix)), bool), masks[is_new, None] & bits > 0]
        )
        items = pa.concat_arrays([prefix, self._partners]).take(membership.nonzero()[1])
        itemsets = pa.ListArray.from_arrays(
            np.append(0, membership.sum(axis=1).cumsum()), items
        )
        return pa.record_batch({"items": itemsets, "support": supports[is_new]})


def _split_branches(branches: DataFrame, min_support: int) -> DataFrame:
    """Replicate each branch once per subset of its first partners to bound the itemsets per task.

    A frequent itemset cannot be longer than any of the ``min_support`` longest baskets.
    """
    n_long_baskets = "reduce(baskets, 0L, (n, basket) -> n + if(size(basket.items) >= length, basket.n, 0))"
    lengths = f"sequence({PARTNERS_PER_TASK + 1}, {MAX_BRANCH_PARTNERS})"
    n_fixed = f"size(filter({lengths}, length -> {n_long_baskets} >= {min_support})) AS n_fixed"
    shard_expr = "explode(sequence(0, shiftleft(1, n_fixed) - 1)) AS share"
    return fan_out(
        branches.selectExpr("*", n_fixed).selectExpr("*", shard_expr), "prefix", "share"
    )


def _mine_small_branches(
    rows: DataFrame, min_support: int, max_partners: int
) -> DataFrame:
    """Fully mine small branches, given as ``prefix, member, partner`` rows.

    Baskets with identical partners are deduplicated and counted first, which keeps even a very
    popular item's branch small.
    """

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            database = _ConditionalDatabase(row["baskets"].values, min_support)
            yield database.mine(
                row["prefix"].values, row["n_fixed"].as_py(), row["share"].as_py()
            )

    distinct_baskets = (
        rows.groupBy("prefix", "member")
        .agg(F.expr("sort_array(collect_list(partner)) AS items"))
        .filter("size(items) > 1")
        .groupBy("prefix", "items")
        .agg(F.expr("count(*) AS n"))
    )
    branches = (
        fan_out(distinct_baskets, "prefix")
        .groupBy("prefix")
        .agg(
            F.expr("sort_array(collect_list(struct(items, n))) AS baskets"),
            F.expr("sum(n) AS n_baskets"),
        )
        .filter(f"n_baskets >= {min_support}")
    )
    if max_partners > PARTNERS_PER_TASK:
        shards = _split_branches(branches, min_support)
    else:
        shards = branches.selectExpr("*", "0 AS n_fixed", "0 AS share")
    return shards.mapInArrow(
        mine_partition,
        f"items {rows.schema['prefix'].dataType.simpleString()}, support bigint",
    )


def _mine_larger_itemsets(
    baskets: DataFrame, min_support: int, max_branch_baskets: int
) -> Iterator[DataFrame]:
    # The overlap join's set id is a single item at the first level and an array of items at deeper levels.
    members = baskets.selectExpr("item AS set_id", "basket_id AS member")
    array_template = "array({})"
    basket_upper_bound = "least(sum(n_common) / 2, pow(2, count(*)))"
    is_small = f"count(*) <= {MAX_BRANCH_PARTNERS} AND {basket_upper_bound} <= {max_branch_baskets}"
    while True:
        pairs = store(
            overlap_join(members, overlap_measure(min_support)).selectExpr(
                "*",
                f"{array_template.format('id_a')} AS prefix",
                f"element_at({array_template.format('id_b')}, -1) AS partner",
            )
        )
        yield pairs.selectExpr(
            "array_append(prefix, partner) AS items", "n_common AS support"
        )

        branches = pairs.groupBy("id_a").agg(
            F.expr("count(*) AS n"), F.expr(f"{is_small} AS is_small")
        )
        pairs, metrics = store_with_metrics(
            lookup_join(pairs, {"id_a": branches.filter("n > 1")}),
            "max(if(is_small, n, 0)) AS most_partners",
            "count_if(NOT is_small) AS large",
        )
        if metrics["most_partners"]:
            small_branch_rows = explode_common_members(
                pairs.filter("is_small"), members
            )
            yield _mine_small_branches(
                small_branch_rows, min_support, metrics["most_partners"]
            )
        if not metrics["large"]:
            return
        # Tag each basket with its branch so that the next join only matches within a branch.
        next_members = explode_common_members(
            pairs.filter("NOT is_small"), members
        ).selectExpr(
            "array_append(prefix, partner) AS set_id",
            "struct(element_at(prefix, -1) AS branch, member) AS member",
        )
        members = store(next_members)
        array_template = "{}"


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_branch_baskets: int = MAX_BRANCH_BASKETS
) -> DataFrame:
    """Return sorted ``items`` and ``support`` for all itemsets found in at least ``min_support`` baskets.

    ``baskets`` is read several times and should be materialized. ``max_branch_baskets`` affects only
    performance, not the result.
    """
    singletons = frequent_items(baskets, min_support).selectExpr(
        "array(item) AS items", "support"
    )
    itemsets = reduce(
        DataFrame.union,
        _mine_larger_itemsets(baskets, min_support, max_branch_baskets),
        singletons,
    )
    return itemsets.selectExpr("sort_array(items) AS items", "support")


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``items, support`` for the frequent itemsets of size two."""
    members = baskets.selectExpr("item AS set_id", "basket_id AS member")
    pairs = overlap_join(members, overlap_measure(min_support))
    return pairs.selectExpr(
        "sort_array(array(id_a, id_b)) AS items", "n_common AS support"
    )


def extend_itemsets(frequent: DataFrame) -> DataFrame:
    """Extend each itemset by each other item in the input, returning distinct ``items`` and ``n_parents``.

    Candidates are not pruned, so the result has roughly itemsets times items rows. Items are hashed
    into blocks, and each block is combined with the itemsets in a separate task.
    """
    itemsets = store(frequent.select("items"))
    items, n_items = store_with_count(
        itemsets.selectExpr("explode(items) AS item").distinct()
    )
    n_blocks = n_items // BLOCK_ROWS + 1
    blocks = items.groupBy(F.expr(f"pmod(xxhash64(item), {n_blocks}) AS block")).agg(
        F.expr("collect_list(item) AS additions")
    )
    replicated = itemsets.selectExpr(
        "items", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    return (
        lookup_join(fan_out(replicated, "items", "block"), {"block": blocks})
        .selectExpr("items", "explode(array_except(additions, items)) AS item")
        .selectExpr("sort_array(array_append(items, item)) AS items")
        .groupBy("items")
        .agg(F.expr("int(count(*)) AS n_parents"))
    )


def association_rules(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``antecedent, consequent, support, confidence, lift`` for all rules with a one-item consequent."""
    itemsets = store(itemsets)
    rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS consequent")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "support"
        )
    )
    singletons = itemsets.filter("size(items) = 1")
    support_lookups = {
        "antecedent": itemsets.selectExpr(
            "items AS antecedent", "support AS n_antecedent"
        ),
        "consequent": singletons.selectExpr(
            "items[0] AS consequent", "support AS n_consequent"
        ),
    }
    return (
        lookup_join(rules, support_lookups)
        .withColumn("n_baskets", basket_count(baskets))
        .selectExpr(
            "antecedent",
            "consequent",
            "support",
            "support / n_antecedent AS confidence",
            "support / n_antecedent / (n_consequent / n_baskets) AS lift",
        )
    )


def basket_recommendations(
    rules: DataFrame, baskets: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``basket_id, item_rank, item, confidence`` for the top ``k`` items not already in each basket.

    Items are ranked by their highest-confidence matching rule, with ties broken by lower item. A rule
    is pruned as redundant if a more general rule for the same item has at least the same confidence.
    Of the rest, a basket needs only each antecedent's top ``k`` consequents that it does not contain.
    """
    rules = store(
        rules.selectExpr("antecedent AS items", "consequent AS item", "confidence")
    )
    subsets_expr = "explode(transform(items, left_out -> array_remove(items, left_out))) AS shorter"
    general_rules = {("shorter", "item"): rules.toDF("shorter", "item", "rival")}
    rule_pairs = lookup_join(
        rules.filter("size(items) > 1").selectExpr("*", subsets_expr), general_rules
    )
    non_redundant = store(
        rules.join(
            rule_pairs.filter("rival >= confidence"), ["items", "item"], "left_anti"
        )
    )
    ranked_rules = store(
        rank_within_groups(non_redundant, "items", "confidence DESC, item", "place")
    )

    antecedents = store(
        ranked_rules.groupBy("items").agg(F.expr("count(*) AS n_rules"))
    )
    basket_sizes = baskets.groupBy("basket_id").agg(F.expr("count(*) AS n_items"))
    matches = store(find_containing_baskets(antecedents, baskets))
    ranks_expr = (
        f"explode(sequence(1L, least(n_rules, {k} + n_items - size(items)))) AS place"
    )
    required_ranks = lookup_join(
        matches, {"items": antecedents, "basket_id": basket_sizes}
    ).selectExpr("*", ranks_expr)
    candidates = lookup_join(
        store_if_large(required_ranks), {("items", "place"): ranked_rules}
    )
    item_scores = candidates.groupBy("basket_id", "item").agg(
        F.expr("max(confidence) AS confidence")
    )
    new_items = item_scores.join(baskets, ["basket_id", "item"], "left_anti")
    ranking = top_k(new_items, ["basket_id"], "confidence DESC, item", k, "item_rank")
    return ranking.select("basket_id", "item_rank", "item", "confidence")
