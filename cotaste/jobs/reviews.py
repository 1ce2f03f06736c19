"""Jobs that process reviews and product metadata in JSON Lines format.

Each line must be strict JSON, except that ``single_quotes`` also allows single-quoted strings.
"""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import rating_sets, reviews
from cotaste.plans.scratch import store
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.filesystem import HadoopPath, join_path
from cotaste.sources.lines import read_lines, read_numbered_lines
from cotaste.sources.writers import (
    require_safe_overwrite,
    write_csv_table,
    write_rating_lines,
    write_table,
    write_tables,
)


def read_reviews(
    spark: SparkSession, path: str, single_quotes: bool = False
) -> DataFrame:
    """Read the schema fields and parse ``status`` of each review line."""
    return reviews.parse_reviews(read_lines(spark, path), single_quotes).drop("line")


def read_products(
    spark: SparkSession, path: str, single_quotes: bool = False
) -> DataFrame:
    """Read ``asin, brand`` from each product line."""
    return reviews.parse_products(read_lines(spark, path), single_quotes)


def product_rating_report(
    spark: SparkSession, reviews_path: str, output: str, single_quotes: bool = False
) -> JobResult:
    """Write the average rating per product to a single CSV file. Fails if the output already exists."""
    if HadoopPath(spark, output).exists():
        raise FileExistsError(f"The output folder {output!r} already exists.")
    avg_ratings_df = store(
        reviews.avg_rating_by_item(read_reviews(spark, reviews_path, single_quotes))
    )
    write_csv_table(avg_ratings_df, output, ["asin"], single_file=True)
    return JobResult(avg_ratings_df)


@overwrites_output("output")
def brand_rating_report(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output: str,
    single_quotes: bool = False,
) -> JobResult:
    """Write the average rating per brand to a single CSV file, overwriting any existing output."""
    reviews_df = read_reviews(spark, reviews_path, single_quotes)
    avg_ratings_df = store(
        reviews.avg_rating_by_brand(
            reviews_df, read_products(spark, products_path, single_quotes)
        )
    )
    write_csv_table(avg_ratings_df, output, ["brand"], single_file=True)
    return JobResult(avg_ratings_df)


def load_reviews(
    spark: SparkSession, reviews_path: str, output: str, single_quotes: bool = False
) -> JobResult:
    """Load valid reviews into the ``reviews`` table, routing all other lines to ``quarantine``."""
    parsed_df = reviews.parse_reviews(
        read_numbered_lines(spark, reviews_path), single_quotes
    )
    parsed_df = store(
        parsed_df.selectExpr("* EXCEPT (line)", "if(status = 'ok', NULL, line) AS line")
    )
    write_tables(
        output,
        reviews=parsed_df.filter("status = 'ok'").select(
            "line_id", *reviews.REVIEW_SCHEMA
        ),
        quarantine=parsed_df.filter("status != 'ok'").drop(*reviews.REVIEW_SCHEMA),
    )
    return JobResult(parsed_df.select("line_id", "status", *reviews.REVIEW_SCHEMA))


@overwrites_output("output")
def load_branded_products(
    spark: SparkSession, products_path: str, output: str, single_quotes: bool = False
) -> JobResult:
    """Load products that have a brand into a table, overwriting any existing one."""
    products_df = reviews.parse_products(
        read_numbered_lines(spark, products_path), single_quotes
    )
    branded_df = reviews.filter_valid_brand(products_df).select(
        "line_id", "asin", "brand"
    )
    return JobResult(write_table(branded_df, output))


def reviews_to_rating_files(
    spark: SparkSession,
    reviews_path: str,
    output: str,
    min_count: int = rating_sets.MIN_RATINGS,
    single_quotes: bool = False,
) -> JobResult:
    """Convert reviews to the integer-encoded ``ratings`` and ``holdout`` files used by the prediction jobs.

    Reviews are deduplicated by reviewer and product, keeping the last line. K-core filtering then drops
    reviewers and products until all remaining ones have at least ``min_count`` ratings. Each reviewer's
    latest rating is also written to the holdout set. The ``users`` and ``items`` lookup tables map the
    integer ids back to the original identifiers.
    """
    for name in ("ratings", "holdout", "users", "items"):
        require_safe_overwrite(spark, join_path(output, name))
    parsed_df = reviews.parse_reviews(
        read_numbered_lines(spark, reviews_path), single_quotes
    )
    k_core_df = rating_sets.filter_k_core(
        rating_sets.product_ratings(parsed_df), min_count
    )
    encoded_df, users_df, items_df = rating_sets.encode_ids(
        store(rating_sets.hold_out_latest(k_core_df))
    )
    ratings_df = store(
        encoded_df.select(
            "user_id", "item_id", "reviewer", "asin", "rating", "unix_time", "held_out"
        )
    )
    run_concurrently(
        spark,
        lambda: write_rating_lines(
            ratings_df, join_path(output, "ratings"), timestamp="unix_time"
        ),
        lambda: write_rating_lines(
            ratings_df.filter("held_out"), join_path(output, "holdout")
        ),
        lambda: write_tables(output, users=users_df, items=items_df),
    )
    return JobResult(ratings_df)
