"""Test scratch tables, salted joins and distributed row numbering."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cotaste.plans import ordering, scratch, skew
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.filesystem import ManagedFolder
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(4000).selectExpr("id", "if(id % 2 = 0, 0, id % 400) AS key")


def get_largest_partition_fraction(df):
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_tables_are_stored_in_configured_checkpoint_dir(spark):
    stored_df, n_rows = scratch.store_with_count(spark.range(7))
    assert n_rows == stored_df.count() == 7
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stored_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_only_directories_created_in_current_run_can_be_deleted(spark, tmp_path):
    def write_scratch_file():
        return Path(urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert existing_file.exists() and write_scratch_file().exists()
    assert not any(file.exists() for file in scoped_files)
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_query_retains_only_tables_referenced_by_result(spark):
    intermediate_paths = []

    @scratch.frees_intermediates
    def query(session, with_subquery):
        intermediate_df = scratch.store(session.range(3))
        intermediate_paths.append(Path(urlparse(intermediate_df.inputFiles()[0]).path))
        total = (
            intermediate_df.selectExpr("sum(id)").scalar()
            if with_subquery
            else F.lit(3)
        )
        return scratch.store(intermediate_df.filter("id = 1")).withColumn(
            "total", total
        )

    for with_subquery in (False, True):
        assert_rows_equal(query(spark, with_subquery), [(1, 3)])
    assert [path.exists() for path in intermediate_paths] == [False, True]


def test_query_deletes_unreferenced_tables_of_nested_queries(spark):
    inner_paths = []

    @scratch.frees_intermediates
    def inner_query(session):
        df = scratch.store(session.range(3))
        inner_paths.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    outer_query = scratch.frees_intermediates(
        lambda session: scratch.store(inner_query(session)).union(inner_query(session))
    )
    assert outer_query(spark).count() == 6
    assert [path.exists() for path in inner_paths] == [False, True]


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = scratch.RollingCheckpoint(spark)
    df = spark.range(3)
    files = []
    for _ in range(3):
        df = checkpoint.store(df.selectExpr("2 * id AS id"))
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert_rows_equal(df, [(0,), (8,), (16,)])
    assert [file.exists() for file in files] == [False, False, True]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 400, 3).selectExpr("id AS key", "id * 2 AS value")
    assert_rows_equal(
        skew.lookup_join(skewed, {"key": lookup_df}, how),
        collect_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(400).selectExpr("id AS key")
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        get_largest_partition_fraction(skew.lookup_join(skewed, {"key": lookup_df}))
        < 0.25
    )


def test_repeated_lookup_spreads_hot_key_and_shuffles_only_lookup_table(
    spark, skewed, as_if_large, capsys
):
    lookup_df = spark.range(400).selectExpr("id AS key")
    with skew.repeated_lookup(skewed, "key") as join_lookup:
        join_lookup(lookup_df).explain()
        assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
        assert get_largest_partition_fraction(join_lookup(lookup_df)) < 0.25
        assert_rows_equal(
            join_lookup(lookup_df), collect_tuples(skewed.join(lookup_df, "key"))
        )


def test_salted_join_spreads_key_skewed_on_both_sides(skewed, as_if_large):
    right_df = skewed.filter("id < 60").withColumnRenamed("id", "other")
    joined_df = skew.salted_join(skewed, right_df, "key")
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(skewed.join(right_df, "key"))
    )
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_block_join_emits_each_pair_once_across_blocks(spark, as_if_large):
    group_df = spark.range(3000).selectExpr("id", "1 AS key", "3000 AS size")
    pairs_df = skew.block_join(
        group_df, group_df, "key", "size", "a.id + b.id = 2999"
    ).select("a.id", "b.id")
    assert sorted(collect_tuples(pairs_df.toDF("a", "b"))) == [
        (i, 2999 - i) for i in range(3000)
    ]
    assert get_largest_partition_fraction(pairs_df) < 0.6


def test_row_numbers_are_consecutive_across_range_partitions(skewed, as_if_large):
    numbered_df = ordering.add_global_row_number(
        skewed, "key DESC, id", "place", start=5
    )
    sorted_rows = sorted(collect_tuples(skewed), key=lambda row: (-row[1], row[0]))
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=5)],
    )


def test_running_total_accumulates_across_range_partitions(skewed, as_if_large):
    sorted_rows = sorted(collect_tuples(skewed), key=lambda row: (-row[1], row[0]))
    totals = accumulate((row[0] for row in sorted_rows), initial=0)
    totals_df = ordering.running_total(skewed, "key DESC, id", "id", "before")
    assert_rows_equal(
        totals_df,
        [(*row, total) for row, total in zip(sorted_rows, totals, strict=False)],
    )


def test_rank_within_skewed_groups_matches_row_number(skewed, as_if_large):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert_rows_equal(
        ordering.rank_within_groups(skewed, "key", "id DESC", "place"),
        collect_tuples(expected_df),
    )


def test_top_k_is_applied_before_shuffle(skewed, capsys):
    top_df = ordering.top_k(skewed, ["key"], "id DESC", 2, "place")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
    assert_rows_equal(top_df.filter("key = 0"), [(3998, 0, 1), (3996, 0, 2)])


def test_concatenated_values_keep_numeric_order_across_range_partitions(
    skewed, as_if_large
):
    concatenated_df = ordering.concat_sorted_values(skewed, ["key"], "id")
    assert (0, 2000, ",".join(map(str, range(0, 4000, 2)))) in collect_tuples(
        concatenated_df
    )


def test_salt_counts_are_cached_per_table(skewed, monkeypatch):
    salt_counts = skew.salt_counts_per_key(skewed, "key")
    monkeypatch.setattr(type(skewed), "first", None)
    assert skew.salt_counts_per_key(skewed, "key") == salt_counts
