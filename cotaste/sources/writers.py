"""Writers for output tables and text formats.

Every output is a directory. Sorted text is range-partitioned, so concatenating the part files in
name order yields the full sorted output. Writers overwrite earlier outputs of this library,
identified by a marker file, and refuse to overwrite any other non-empty directory.
"""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.functions.text import format_itemset
from cotaste.plans.ordering import concat_sorted_values
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.filesystem import HadoopPath, join_path

OUTPUT_MARKER = "_COTASTE_OUTPUT"


def _get_in_progress_marker(spark: SparkSession, path: str) -> HadoopPath:
    """Return the in-progress marker path, a sibling of the output directory so it survives the overwrite."""
    parent_dir, _, name = HadoopPath(spark, path).uri().rstrip("/").rpartition("/")
    return HadoopPath(spark, unquote(join_path(parent_dir, f"{OUTPUT_MARKER}_{name}")))


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if writing to the path would overwrite data this library did not write."""
    if HadoopPath(spark, join_path(path, OUTPUT_MARKER)).exists():
        return
    target = HadoopPath(spark, path)
    names = target.names()
    only_spark_files = all(name.startswith(("part-", "_", ".")) for name in names)
    if (
        target.is_file()
        or names
        and not (only_spark_files and _get_in_progress_marker(spark, path).exists())
    ):
        raise FileExistsError(
            f"The output path {path!r} holds data that no job of this library wrote."
        )


def _write_output(
    rows: DataFrame, path: str, file_format: str, **options: str | bool
) -> None:
    spark = rows.sparkSession
    require_safe_overwrite(spark, path)
    with _get_in_progress_marker(spark, path).kept_until_done():
        rows.write.save(path, file_format, mode="overwrite", **options)
        HadoopPath(spark, join_path(path, OUTPUT_MARKER)).touch()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _write_output(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> None:
    """Write several Parquet tables concurrently, each to ``output_dir/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, rows, join_path(output_dir, name))
        for name, rows in tables.items()
    )
    run_concurrently(spark, *write_tasks)


def write_csv_table(
    rows: DataFrame, path: str, sort_by: Sequence[str], single_file: bool = False
) -> None:
    """Write sorted CSV with a header, preserving commas, quotes and surrounding whitespace in values.

    With ``single_file``, one task writes all rows, so use it only for aggregated reports.
    """
    sorted_rows = (
        rows.repartition(1).sortWithinPartitions(*sort_by)
        if single_file
        else rows.sort(*sort_by)
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _write_output(
        sorted_rows, path, "csv", header=True, escape='"', **whitespace_options
    )


def write_rating_lines(
    ratings: DataFrame, path: str, timestamp: str | None = None
) -> None:
    """Write ``user,item,rate`` CSV with a header, plus a fourth field if ``timestamp`` names a column.

    Readers of this format reject scientific notation, so ratings are written in plain decimal notation.
    """
    rate_expr = "if(contains(rating, 'E'), format_string('%.20f', rating), string(rating)) AS rate"
    timestamp_exprs = [f"{timestamp} AS timestamp"] if timestamp else []
    lines = ratings.selectExpr(
        "user_id AS user", "item_id AS item", rate_expr, *timestamp_exprs
    )
    write_csv_table(lines, path, ["user", "item"])


def write_scored_pairs(pairs: DataFrame, path: str) -> None:
    """Write headerless ``a,b`` or ``a,b,score`` lines, sorted by the first two columns."""
    _write_output(pairs.sort(*pairs.columns[:2]), path, "csv")


def write_edge_scores(edges: DataFrame, path: str) -> None:
    """Write ``(src,dst,betweenness)`` lines, sorted by source and destination."""
    lines = edges.sort("src", "dst").selectExpr(
        "concat('(', src, ',', dst, ',', betweenness, ')')"
    )
    _write_output(lines, path, "text")


def write_communities(
    members: DataFrame, path: str, one_per_line: bool = False
) -> None:
    """Write one ``[1,2,3]`` line per community, with members and lines in numeric order.

    Lines are sorted by community label, which is the smallest member. Each line is a single string
    value, which limits a community to on the order of a hundred million members. ``one_per_line``
    avoids this limit by writing one ``community,vertex`` record per member, in the same order.
    """
    if one_per_line:
        write_scored_pairs(members.select("community", "vertex"), path)
        return
    member_lists = concat_sorted_values(members, ["community"], "vertex").sort(
        "community"
    )
    _write_output(member_lists.selectExpr("concat('[', text, ']')"), path, "text")


def write_itemsets(itemsets: DataFrame, path: str, one_per_line: bool = False) -> None:
    """Write one line per itemset size, such as ``('a','b'),('a','c')``, separated by blank lines.

    A line can be too large for a single task, so it is never built in memory. Instead, each itemset
    is a separate record, prefixed with its separator and terminated by its closing parenthesis.
    ``one_per_line`` writes one itemset per line, which suits line-based tools for large results.
    """
    sized = itemsets.selectExpr(
        "size(items) AS size", "sort_array(CAST(items AS array<string>)) AS items"
    )
    itemset_expr = format_itemset("items")
    if one_per_line:
        _write_output(
            sized.sort("size", "items").selectExpr(itemset_expr), path, "text"
        )
        return
    # Frequent itemsets are downward closed, so sizes start at 1 and there are at most a few dozen sizes.
    first_per_size = F.broadcast(
        sized.groupBy("size").agg(F.expr("min(items) AS first"))
    )
    separator = (
        r"CASE WHEN items != first THEN ',' WHEN size > 1 THEN '\n\n' ELSE '' END"
    )
    records = (
        sized.join(first_per_size, "size")
        .selectExpr("size", "items", f"concat({separator}, {itemset_expr}) AS record")
        .sort("size", "items")
        .selectExpr("left(record, length(record) - 1)")
    )
    _write_output(records, path, "text", lineSep=")")
