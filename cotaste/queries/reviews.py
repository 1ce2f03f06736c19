"""Queries on ``review_lines`` and ``product_lines``."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import reviews as jobs
from cotaste.operators import reviews
from cotaste.plans.scratch import frees_intermediates, scratch_path
from cotaste.queries.labels import labelled_union
from cotaste.queries.tables import get_table_path
from cotaste.sources.lines import read_lines, read_numbered_lines

SOURCES = ("review_lines", "product_lines")


def product_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per product, as written to the CSV report."""
    path = get_table_path(data_dir, "review_lines")
    return jobs.product_rating_report(spark, path, scratch_path(spark)).rows


def brand_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per brand, as written to the CSV report."""
    paths = (get_table_path(data_dir, name) for name in SOURCES)
    return jobs.brand_rating_report(spark, *paths, scratch_path(spark)).rows


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review line into typed columns with a validation status."""
    return jobs.load_reviews(
        spark, get_table_path(data_dir, "review_lines"), scratch_path(spark)
    ).rows


def load_branded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product records that have an ASIN and a valid brand."""
    path = get_table_path(data_dir, "product_lines")
    return jobs.load_branded_products(spark, path, scratch_path(spark)).rows


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in each source, with a count per JSON type."""
    lines_by_source = {
        name: read_lines(spark, get_table_path(data_dir, name)) for name in SOURCES
    }
    return labelled_union(
        "source",
        {name: reviews.profile_fields(lines_by_source[name]) for name in SOURCES},
    )


def reviews_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to product brands on ASIN, returning one row per matching product record."""
    review_lines_df, product_lines_df = (
        read_numbered_lines(spark, get_table_path(data_dir, name)) for name in SOURCES
    )
    return reviews.join_reviews_metadata(
        reviews.parse_reviews(review_lines_df).selectExpr(
            "line_id AS review_line", "asin", "overall"
        ),
        reviews.parse_products(product_lines_df).selectExpr(
            "line_id AS product_line", "asin", "brand"
        ),
    ).select("review_line", "product_line", "asin", "brand", "overall")


@frees_intermediates
def reviews_to_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported 3-core ratings (at least three per reviewer and product) with integer IDs."""
    return jobs.reviews_to_rating_files(
        spark, get_table_path(data_dir, "review_lines"), scratch_path(spark)
    ).rows
