"""Test frequent itemset mining against brute force, and the format of its text report."""

import random

import pytest

from cotaste.jobs.itemsets import frequent_itemsets as run_job
from cotaste.operators import baskets, itemsets
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    list_part_files,
    write_lines,
    read_output_text,
)

BASKETS = {"1": "aabc", "2": "ab", "3": "ac", "4": "bc", "10": "abcd"}


@pytest.fixture
def pairs_path(tmp_path):
    lines = (
        f"{user},{item},ignored" for user, items in BASKETS.items() for item in items
    )
    return write_lines(tmp_path / "pairs.csv", ["user,item", *lines])


@pytest.mark.parametrize("max_branch_baskets", [0, 60, 10_000])
def test_itemsets_are_independent_of_max_branch_baskets(
    frame, monkeypatch, max_branch_baskets
):
    monkeypatch.setattr(itemsets, "PARTNERS_PER_TASK", 2)
    monkeypatch.setattr(itemsets, "WORDS_AT_ONCE", 4)
    rng = random.Random(1)
    transactions = [rng.sample(range(-3, 8), rng.randint(1, 7)) for _ in range(50)] + [
        range(5)
    ] * 4
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    itemsets_df = itemsets.frequent_itemsets(
        frame("basket_id int, item bigint", rows), 5, max_branch_baskets
    )
    assert_rows_equal(itemsets_df, brute_force.frequent_itemsets(transactions, 5))


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Basket -1 alone has five billion pairs of frequent items."""
    basket_id_expr = (
        "explode(array(-1, 2 * (id DIV 2), 2 * (id DIV 2) + 1)) AS basket_id"
    )
    itemsets_df = itemsets.frequent_itemsets(
        spark.range(100_000).selectExpr("id AS item", basket_id_expr), 3
    )
    assert_rows_equal(
        itemsets_df.selectExpr("size(items) AS n").groupBy("n").count(),
        [(1, 100_000), (2, 50_000)],
    )


def test_duplicate_baskets_are_mined_once(spark):
    """One row per itemset and basket would produce half a billion rows."""
    baskets_df = spark.range(120_000).selectExpr(
        "id AS basket_id", "explode(sequence(1, 12)) AS item"
    )
    assert_rows_equal(
        itemsets.frequent_itemsets(baskets_df, 10).groupBy("support").count(),
        [(120_000, 2**12 - 1)],
    )


def test_subsets_of_large_itemset_are_distributed_across_tasks(spark, monkeypatch):
    """The search branch of a single item contains half of all itemsets."""
    monkeypatch.setattr(itemsets, "PARTNERS_PER_TASK", 10)
    monkeypatch.setattr(
        itemsets, "fan_out", lambda df, *columns: df.repartition(8, *columns)
    )
    baskets_df = spark.range(10).selectExpr(
        "id AS basket_id", "explode(sequence(1, 18)) AS item"
    )
    partition_ids_df = itemsets.frequent_itemsets(baskets_df, 10).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        n_itemsets
        for _, n_itemsets in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2**18 - 1 and max(partition_sizes) < 2**18 / 5


def test_report_has_one_line_per_itemset_size_across_part_files(
    spark, pairs_path, tmp_path, as_if_large
):
    run_job(spark, 1, pairs_path, 2, str(tmp_path / "out"))
    assert len(list_part_files(tmp_path / "out")) > 1
    expected_lines = [
        "('a'),('b'),('c')",
        "",
        "('a','b'),('a','c'),('b','c')",
        "",
        "('a','b','c')",
    ]
    assert read_output_text(tmp_path / "out") == "\n".join(expected_lines)


def test_user_itemsets_are_sorted_lexicographically_and_written_one_per_line(
    spark, pairs_path, tmp_path
):
    run_job(spark, 2, pairs_path, 2, str(tmp_path / "out"), one_per_line=True)
    lines = read_output_text(tmp_path / "out").splitlines()
    assert lines[:6] == ["('1')", "('10')", "('2')", "('3')", "('4')", "('1','10')"]
    assert lines[-1] == "('1','10','4')"


@pytest.mark.parametrize(("case", "support"), [(3, 2), (1, 0)])
def test_invalid_arguments_are_rejected(spark, pairs_path, tmp_path, case, support):
    with pytest.raises(ValueError, match="must be"):
        run_job(spark, case, pairs_path, support, str(tmp_path / "out"))


def test_min_support_percent_threshold_is_inclusive(spark):
    assert baskets.min_support_from_percent(spark.range(25).toDF("basket_id"), 28) == 7


def test_candidates_are_not_pruned(frame):
    frequent_df = frame(
        "items array<string>", [(list(pair),) for pair in ("ab", "ac", "bc", "cd")]
    )
    expected = {"abc": 3, "abd": 1, "acd": 2, "bcd": 2}
    assert_rows_equal(
        itemsets.extend_itemsets(frequent_df),
        [(list(items), n) for items, n in expected.items()],
    )


@pytest.mark.parametrize("k", [2, 10])
def test_recommendations_use_highest_confidence_matching_rule(frame, k):
    """Support counts are so low that many confidences tie, and most baskets have over ten candidates."""
    rng = random.Random(2)
    transactions = [set(rng.sample(range(18), rng.randint(1, 7))) for _ in range(90)]
    support = {
        frozenset(items): n
        for items, n in brute_force.frequent_itemsets(transactions, 3)
    }
    rules = [
        (itemset - {item}, item, n)
        for itemset, n in support.items()
        if len(itemset) > 1
        for item in itemset
    ]
    rules = sorted(
        (n / support[antecedent], item, sorted(antecedent))
        for antecedent, item, n in rules
    )
    expected = []
    for basket_id, basket in enumerate(transactions):
        max_confidence = {
            item: confidence
            for confidence, item, antecedent in rules
            if item not in basket and basket >= set(antecedent)
        }
        ranking = sorted(
            max_confidence.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )
        expected += [
            (basket_id, rank, *candidate)
            for rank, candidate in enumerate(ranking[:k], start=1)
        ]
    baskets_df = frame(
        "basket_id int, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(transactions)
            for item in items
        ],
    )
    rules_df = frame("confidence double, consequent int, antecedent array<int>", rules)
    assert_rows_equal(
        itemsets.basket_recommendations(rules_df, baskets_df, k), expected
    )
