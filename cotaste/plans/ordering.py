"""Ranking and row numbering that avoid sorting a whole table, or a hot group, in a single task.

Sort orders are SQL strings such as ``"score DESC, item_id"`` and must define a total order with no ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.plans.scratch import store_with_metrics
from cotaste.plans.sizing import is_small
from cotaste.plans.skew import salt_counts_per_key

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
ROW_BITS = 33


def _row_number_sql(group_cols: Sequence[str], order_by: str) -> str:
    return (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the
    limit before the shuffle, so a hot group shuffles at most ``k`` rows per map task.
    """
    ranked = df.selectExpr(
        "*", f"{_row_number_sql(group_cols, order_by)} AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {k}")


def _range_partition_with_offsets(
    df: DataFrame, order_by: str, id_col: str, value_expr: str, start: int
) -> tuple[DataFrame, str, str]:
    """Sort rows in parallel and materialize them, encoding each row's partition and position in ``id_col``.

    Also return SQL for a row's partition id and its offset: ``start`` plus ``value_expr`` summed over earlier partitions.
    """
    sorted_df = df.sparkSession.sql(
        f"SELECT * FROM {{rows}} ORDER BY {order_by}", rows=df
    )
    sorted_df, metrics = store_with_metrics(
        sorted_df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}"),
        f"max({id_col}) AS last",
    )
    last_partition = (metrics["last"] or 0) >> ROW_BITS
    partition_expr = f"int(shiftright({id_col}, {ROW_BITS}))"
    totals = (
        dict(
            sorted_df.groupBy(F.expr(partition_expr))
            .agg(F.sum(F.expr(value_expr)))
            .collect()
        )
        if last_partition
        else {}
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(last_partition)),
        initial=start,
    )
    return (
        sorted_df,
        partition_expr,
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]",
    )


def add_global_row_number(
    df: DataFrame, order_by: str, output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively in the given order.

    Rows are sorted in parallel and materialized with their position within their partition. One row
    count per partition is then collected to convert those positions into global row numbers.
    """
    sorted_df, _, offset_expr = _range_partition_with_offsets(
        df, order_by, output_col, "1", start
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + pmod({output_col}, {1 << ROW_BITS})")
    )


def running_total(
    df: DataFrame, order_by: str, value_expr: str, output_col: str
) -> DataFrame:
    """Add the exclusive cumulative sum of a non-null integer ``value_expr``, computed partition by partition."""
    sorted_df, partition_expr, offset_expr = _range_partition_with_offsets(
        df, order_by, output_col, value_expr, start=0
    )
    local_sum_expr = f"sum({value_expr}) OVER (PARTITION BY {partition_expr} ORDER BY {output_col} ROWS UNBOUNDED PRECEDING)"
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + {local_sum_expr} - {value_expr}")
    )


def rank_within_groups(
    df: DataFrame, group_col: str, order_by: str, rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Hot groups are sorted across multiple tasks."""
    rank_expr = f"bigint({_row_number_sql([group_col], order_by)}) AS {rank_col}"
    (salt_count_expr,) = [None] if is_small(df) else salt_counts_per_key(df, group_col)
    if not salt_count_expr:
        return df.selectExpr("*", rank_expr)
    hot_rows = add_global_row_number(
        df.filter(f"{salt_count_expr} > 1"), f"{group_col}, {order_by}", rank_col
    )
    # Safe to broadcast: there is one row per hot group, and at most MAX_HOT_KEYS such groups.
    group_offsets = F.broadcast(
        hot_rows.groupBy(group_col).agg(F.expr(f"min({rank_col}) AS _first"))
    )
    hot_rows = (
        hot_rows.join(group_offsets, group_col)
        .withColumn(rank_col, F.expr(f"{rank_col} - _first + 1"))
        .drop("_first")
    )
    return (
        df.filter(f"{salt_count_expr} = 1")
        .selectExpr("*", rank_expr)
        .unionByName(hot_rows)
    )


def concat_sorted_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's value count ``n`` and its values as comma-separated ``text``, in ascending order.

    Values are sorted and formatted per range partition, so a hot group is spread across tasks. The
    final aggregation only concatenates the preformatted chunks into one string per group.
    """
    chunks = (
        df.repartitionByRange(*group_cols, value_col)
        .selectExpr(*group_cols, value_col, "spark_partition_id() AS range_no")
        .groupBy(*group_cols, "range_no")
        .agg(F.expr(f"sort_array(collect_list({value_col})) AS sorted"))
        .selectExpr(
            *group_cols,
            "size(sorted) AS n",
            "struct(sorted[0], array_join(CAST(sorted AS array<string>), ',') AS text) AS stretch",
        )
    )
    return chunks.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n"),
        F.expr("array_join(sort_array(collect_list(stretch)).text, ',') AS text"),
    )
