"""Exact set similarity joins over sets represented as distinct ``set_id, member`` rows.

Finding similar items, linked users and frequent pairs all reduce to finding sets with enough common
members. Large sets are never collected into a single array, so there is no limit on set size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.bitmaps import bitmap_agg, overlap_upper_bound
from cotaste.operators.list_pairs import intersect_lists
from cotaste.plans.scratch import store
from cotaste.plans.sizing import is_small, store_if_large
from cotaste.plans.skew import salted_join, block_self_join, lookup_join

# Members that occur in at most this many sets are cheaper to join on than to defer to verification.
RARE_MEMBER_SETS = 32
# A set defers at most this many members or half its required overlap, whichever is greater, so that
# filtering on match counts stays selective.
FREELY_DEFERRED = 32
# Sets larger than this are not sorted in a single task, and therefore defer no members.
LARGEST_SORTED_SET = 20_000


@dataclass(frozen=True)
class SimilarityMeasure:
    """A set similarity score, as SQL over ``n_common, size_a, size_b``, and its threshold.

    ``pair_overlap`` is the minimum overlap for sets of sizes ``{a}`` and ``{b}`` to reach the
    threshold. ``subset_overlap`` is the minimum for a set of any size against one of size ``{b}``.
    """

    score: str
    threshold: float
    pair_overlap: str
    subset_overlap: str

    @property
    def is_reached(self) -> str:
        """SQL predicate that checks whether a pair's score reaches the threshold."""
        return f"{self.score} >= {self.threshold}d"

    def needed(self, smaller_size: str | None, larger_size: str) -> str:
        """Return SQL for the minimum integer overlap of two set sizes; None means any smaller size."""
        overlap = self.pair_overlap if smaller_size else self.subset_overlap
        # The factor stops floating-point error from rounding an exact integer up to the next one.
        return f"ceil(({overlap.format(a=smaller_size, b=larger_size)}) * (1 - 1e-12))"

    def may_reach(self, max_overlap: str) -> str:
        """Return a SQL predicate that set ``a`` is smaller than ``b`` and ``max_overlap`` is sufficient."""
        is_ordered = "(a.size < b.size OR a.size = b.size AND a.set_id < b.set_id)"
        return f"{is_ordered} AND {max_overlap} >= {self.needed('a.size', 'b.size')}"

    @property
    def is_promising(self) -> str:
        """SQL predicate on set summaries: ``a`` is smaller than ``b`` and they may reach the threshold."""
        return self.may_reach(overlap_upper_bound("a", "b"))


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )


def jaccard(threshold: float) -> SimilarityMeasure:
    """Return the Jaccard measure: intersection size divided by union size."""
    _validate_threshold(threshold)
    return SimilarityMeasure(
        score="try_divide(n_common, size_a + size_b - n_common)",
        threshold=threshold,
        pair_overlap=f"({{a}} + {{b}}) * {threshold / (1 + threshold)}d",
        subset_overlap=f"{{b}} * {threshold}d",
    )


def cosine(threshold: float) -> SimilarityMeasure:
    """Return the cosine measure: intersection size divided by the geometric mean of the set sizes."""
    _validate_threshold(threshold)
    return SimilarityMeasure(
        score="try_divide(n_common, sqrt(double(size_a) * size_b))",
        threshold=threshold,
        pair_overlap=f"sqrt(double({{a}}) * {{b}}) * {threshold}d",
        subset_overlap=f"{{b}} * {threshold**2}d",
    )


def overlap_measure(threshold: int) -> SimilarityMeasure:
    """Return the overlap measure: the unnormalized intersection size."""
    if threshold < 1:
        raise ValueError(
            f"A threshold on shared members must be at least 1, not {threshold}"
        )
    return SimilarityMeasure("n_common", threshold, str(threshold), str(threshold))


def summarize_sets(members: DataFrame, *aggregates: str) -> DataFrame:
    """Return ``set_id, size, bitmap`` and any additional SQL aggregates for each set."""
    columns = ["count(*) AS size", f"{bitmap_agg('member')} AS bitmap", *aggregates]
    return members.groupBy("set_id").agg(*map(F.expr, columns))


def _build_postings(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Rank each set's members by descending frequency (``depth``) and compute how many to defer.

    Deferred members are excluded from the join and checked during verification. The smaller set of
    a pair must match a larger fraction of its members, so it can defer more.
    """
    min_overlap_as_smaller = measure.needed("size", "size")
    min_overlap_as_larger = measure.needed(None, "size")
    member_counts = members.groupBy("member").agg(F.expr("count(*) AS n_sets"))
    # Look up only frequent members and oversized sets. There are usually few enough of them to avoid
    # shuffling the members twice.
    outlier_lookups = {
        "member": store_if_large(member_counts.filter(f"n_sets > {RARE_MEMBER_SETS}")),
        "set_id": store_if_large(
            summarize_sets(members).filter(f"size > {LARGEST_SORTED_SET}")
        ),
    }
    set_window = "PARTITION BY set_id, piece ORDER BY n_sets DESC, member"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

    def deferred_count_sql(min_overlap: str) -> str:
        max_deferred = f"least({min_overlap} - 1, greatest({min_overlap} DIV 2, {FREELY_DEFERRED}))"
        return (
            f"if(size > {LARGEST_SORTED_SET}, 0, least(n_widespread, {max_deferred}))"
        )

    return (
        lookup_join(members, outlier_lookups, "left")
        .fillna(RARE_MEMBER_SETS, "n_sets")
        .selectExpr(
            "*", f"pmod(xxhash64(member), ceil(size / {LARGEST_SORTED_SET})) AS piece"
        )
        .selectExpr(
            "* EXCEPT (size, bitmap)",
            f"coalesce(size, count(*) OVER ({set_window} {full_frame})) AS size",
            f"coalesce(bitmap, {bitmap_agg('member', f'OVER ({set_window} {full_frame})')}) AS bitmap",
            f"row_number() OVER ({set_window}) AS depth",
            f"count_if(n_sets > {RARE_MEMBER_SETS}) OVER ({set_window} {full_frame}) AS n_widespread",
        )
        .filter(f"size >= {min_overlap_as_smaller} AND set_id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (piece, n_widespread)",
            f"{deferred_count_sql(min_overlap_as_smaller)} AS deferred_as_smaller",
            f"{deferred_count_sql(min_overlap_as_larger)} AS deferred_as_larger",
        )
    )


def _add_deferred_members(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute ``n_common`` as ``n_matched`` plus each set's deferred members found in the other set."""
    frequent_postings = postings.filter(f"n_sets > {RARE_MEMBER_SETS}")
    deferred_members = frequent_postings.filter(
        "depth <= deferred_as_smaller"
    ).selectExpr(
        "set_id", "member", "depth <= deferred_as_larger AS deferred_by_larger"
    )
    other_members = frequent_postings.selectExpr(
        "set_id AS other", "member", "depth <= deferred_as_smaller AS deferred_by_other"
    )
    # To avoid double counting, a member deferred by both sets is counted only for the smaller set.
    is_new_match = """if(is_smaller, deferred_by_other IS NOT NULL,
                   deferred_by_larger AND NOT deferred_by_other)"""
    both_directions = (
        "stack(2, id_a, id_b, true, id_b, id_a, false) AS (set_id, other, is_smaller)"
    )
    return (
        lookup_join(
            store_if_large(candidates).selectExpr("*", both_directions),
            {"set_id": deferred_members},
            "left",
        )
        .join(other_members, ["other", "member"], "left")
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.expr(f"max(n_matched) + count_if({is_new_match}) AS n_common"))
    )


def overlap_join(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Find all pairs of sets that reach the threshold, as ``id_a, id_b, size_a, size_b, n_common``.

    ``id_a`` is the smaller set, or the lower id if the sizes are equal. ``members`` is read several
    times and should be materialized.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two sets that must share t members
    still join after each defers its t - 1 most frequent members, which avoids a quadratic self-join
    on hot keys. Size and bitmap filters prune most of the remaining matches inside the join, before
    they are shuffled.
    """
    postings = store(_build_postings(members, measure))
    prefix_flags = (
        "depth > deferred_as_smaller AS as_smaller",
        "depth > deferred_as_larger AS as_larger",
    )
    columns = (
        "a.set_id AS id_a",
        "b.set_id AS id_b",
        "a.size AS size_a",
        "b.size AS size_b",
        "greatest(a.deferred_as_smaller, b.deferred_as_larger) AS n_open",
    )
    prefix_matches = block_self_join(
        postings.selectExpr("* EXCEPT (depth)", *prefix_flags),
        key="member",
        size="n_sets",
        condition=measure.is_promising,
        columns=columns,
        is_a="as_smaller",
        is_b="as_larger",
    )
    candidates = (
        prefix_matches.groupBy("id_a", "id_b", "size_a", "size_b", "n_open")
        .agg(F.expr("count(*) AS n_matched"))
        .filter(f"n_matched + n_open >= {measure.needed('size_a', 'size_b')}")
    )
    return _add_deferred_members(candidates, postings).filter(measure.is_reached)


def explode_common_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each ``id_a, id_b, size_a, size_b`` pair into one row per common ``member``.

    Only the smaller set is expanded, so the cost of a pair does not depend on its larger set.
    """
    oriented_pairs = pairs.selectExpr(
        "*",
        "if(size_a <= size_b, id_a, id_b) AS set_id",
        "if(size_a <= size_b, id_b, id_a) AS other",
    )
    other_members = members.withColumnRenamed("set_id", "other")
    exploded = salted_join(oriented_pairs, members, "set_id")
    return exploded.join(other_members, ["other", "member"], "left_semi").drop(
        "set_id", "other"
    )


def count_common_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_common`` to distinct ``id_a, id_b, size_a, size_b`` rows, dropping disjoint pairs."""
    if is_small(pairs) or is_small(members):
        common_members = explode_common_members(pairs, members)
    else:
        sides = (members.selectExpr(f"set_id AS id_{side}", "member") for side in "ab")
        common_members = intersect_lists(
            pairs, *sides, ("id_a", "id_b"), "member", "size_a", "size_b"
        )
    return common_members.groupBy("id_a", "id_b", "size_a", "size_b").agg(
        F.expr("count(*) AS n_common")
    )
