"""Test that pairwise list intersection is exact and shuffles each list only once."""

from cotaste.operators.list_pairs import intersect_lists
from cotaste.plans.scratch import store
from tests.support import assert_rows_equal, traffic


def test_matches_plain_join_with_long_lists_hot_keys_duplicates_and_nulls(
    frame, as_if_large
):
    lists = {
        0: range(1500),
        1: range(0, 2100, 3),
        2: [3, 3, 6, None],
        3: [3],
        None: [3],
    }
    lists |= {key: [key, key + 1, 3] for key in range(4, 80)}
    rows = [
        (key, member, position)
        for key, members in lists.items()
        for position, member in enumerate(members)
    ]
    pairs = [
        (a, b, 7) for a in [*lists, 99] for b in lists if a in (0, 1, 2) or b in (1, 3)
    ] + [(2, 3, 7)]
    list_dfs = frame("a bigint, m int, x int", rows), frame(
        "b bigint, m bigint, y int", rows
    )
    actual_df = intersect_lists(
        frame("a bigint, b bigint, tag int", pairs), *list_dfs, ("a", "b"), "m", "tag"
    )
    expected = [
        (a, b, tag, left_member, x, y)
        for a, b, tag in pairs
        for x, left_member in enumerate(lists.get(a, []))
        for y, right_member in enumerate(lists[b])
        if left_member == right_member and None not in (a, b, left_member)
    ]
    assert_rows_equal(actual_df.select("a", "b", "tag", "m", "x", "y"), expected)


def test_each_list_is_shuffled_once_regardless_of_probe_side(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    members_expr = "explode(sequence(1, 40 + id % 2)) AS m"
    left_df, right_df = (
        store(spark.range(3000).selectExpr(f"id AS {key}", members_expr))
        for key in "ab"
    )
    pairs_df = store(spark.range(2999).selectExpr("id AS a", "id + 1 AS b"))
    with traffic(spark) as shuffle_metrics:
        assert (
            len(intersect_lists(pairs_df, left_df, right_df, ("a", "b"), "m").toArrow())
            == 2999 * 40
        )
    assert 0 < shuffle_metrics.rows < 1.2 * (left_df.count() + right_df.count())
