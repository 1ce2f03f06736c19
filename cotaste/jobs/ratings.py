"""Jobs that validate, load and upsert incoming CSV files and build the training table."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import ratings
from cotaste.plans.scratch import store
from cotaste.sources import rating_files
from cotaste.sources.keyed_table import KeyedTable
from cotaste.sources.lines import read_numbered_lines
from cotaste.sources.readers import read_holdout, read_ratings
from cotaste.sources.writers import write_table, write_tables


def _read_classified_lines(spark: SparkSession, files_path: str) -> DataFrame:
    return rating_files.classify_lines(read_numbered_lines(spark, files_path))


def validate_rating_files(
    spark: SparkSession, files_path: str, strict: bool = False
) -> JobResult:
    """Report which input files would fail strict parsing; with ``strict``, raise on the first one."""
    classified_df = _read_classified_lines(spark, files_path)
    if strict:
        rating_files.require_well_formed(classified_df)
    return JobResult(rating_files.summarize_files(classified_df))


def load_rating_files(spark: SparkSession, files_path: str, output: str) -> JobResult:
    """Load input files into the ``ratings`` and ``holdout`` tables, routing malformed lines to ``quarantine``."""
    malformed_line_expr = f"if({rating_files.IS_MALFORMED}, line, NULL) AS line"
    lines_df = store(
        _read_classified_lines(spark, files_path).selectExpr(
            "* EXCEPT (line)", malformed_line_expr
        )
    )
    malformed_df = lines_df.filter(rating_files.IS_MALFORMED)
    write_tables(
        output,
        ratings=rating_files.select_valid_rows(lines_df, "ratings"),
        holdout=rating_files.select_valid_rows(lines_df, "holdout"),
        quarantine=malformed_df.selectExpr(
            "line_id", "file_name", "line", "status AS reason"
        ),
    )
    return JobResult(
        lines_df.filter("status = 'good'").select(
            "line_id", "kind", *ratings.PAIR_KEY, "rating"
        )
    )


@overwrites_output("output")
def load_basket_files(spark: SparkSession, files_path: str, output: str) -> JobResult:
    """Load the first two fields of the input files into a table, overwriting any existing one."""
    pairs_df = rating_files.parse_basket_rows(read_numbered_lines(spark, files_path))
    return JobResult(write_table(pairs_df, output))


def open_current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that ``upsert_ratings`` maintains."""
    return KeyedTable(
        spark, path, ratings.PAIR_KEY, "user_id bigint, item_id bigint, rating double"
    )


def upsert_ratings(
    spark: SparkSession, ratings_path: str, files_path: str, output: str
) -> JobResult:
    """Upsert incoming ratings into the current ratings table, which is initialised from the rating log.

    Only changed pairs are written, and the write is atomic, so the job is safe to interrupt and rerun.
    Returns the full table with each pair's ``outcome``: inserted, updated or kept.
    """
    table = open_current_ratings_table(spark, output)
    if not table.next_version():
        table.upsert(ratings.current_ratings(read_ratings(spark, ratings_path)))
    existing_df = table.read()
    incoming_df = rating_files.select_valid_rows(
        _read_classified_lines(spark, files_path), "ratings"
    )
    incoming_df = store(ratings.current_ratings(incoming_df))
    changes_df = store(
        ratings.diff_ratings(table.read_matching(incoming_df), incoming_df)
    )
    table.upsert(changes_df.drop("outcome"))
    unchanged_df = existing_df.join(changes_df, list(ratings.PAIR_KEY), "left_anti")
    return JobResult(
        changes_df.unionByName(unchanged_df.selectExpr("*", "'kept' AS outcome"))
    )


@overwrites_output("output")
def holdout_split(
    spark: SparkSession, ratings_path: str, holdout_path: str, output: str
) -> JobResult:
    """Write the rating log excluding holdout pairs, overwriting any existing training table."""
    train_df = ratings.holdout_split(
        read_ratings(spark, ratings_path), read_holdout(spark, holdout_path)
    )
    return JobResult(write_table(train_df, output))
