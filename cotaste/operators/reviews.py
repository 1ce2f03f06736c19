"""Parse product reviews and product metadata, and compute mean ratings by product and by brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.json_lines import infer_field_types, parse_fields
from cotaste.plans.sizing import store_if_large, repartition_small_scan
from cotaste.plans.skew import salted_join, lookup_join

REVIEW_SCHEMA = {
    "asin": "string",
    "reviewer": "string",
    "overall": "double",
    "unix_time": "bigint",
}
PRODUCT_SCHEMA = {"asin": "string", "brand": "string"}

# Values treated as a missing brand. Values are not trimmed, so two spaces count as a valid brand.
BLANK_BRANDS = ("", " ")


def parse_reviews(lines: DataFrame, single_quotes: bool = False) -> DataFrame:
    """Parse JSON lines, adding the review fields and a ``status`` (ok, malformed, no_asin, no_rating)."""
    return parse_fields(
        repartition_small_scan(lines), REVIEW_SCHEMA, single_quotes
    ).selectExpr(
        "* EXCEPT (is_object)",
        """CASE WHEN NOT is_object THEN 'malformed'
                WHEN asin IS NULL THEN 'no_asin'
                WHEN overall IS NULL THEN 'no_rating'
                ELSE 'ok' END AS status""",
    )


def parse_products(lines: DataFrame, single_quotes: bool = False) -> DataFrame:
    """Parse JSON lines of product metadata into ``asin`` and ``brand``, dropping the raw line."""
    return parse_fields(
        repartition_small_scan(lines), PRODUCT_SCHEMA, single_quotes
    ).drop("line", "is_object")


def filter_valid_brand(products: DataFrame) -> DataFrame:
    """Keep the products that have both an ``asin`` and a non-blank ``brand``."""
    return products.filter("asin IS NOT NULL").filter(
        ~F.col("brand").isin(*BLANK_BRANDS)
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count JSON lines by top-level field name and value type."""
    return (
        infer_field_types(repartition_small_scan(lines))
        .groupBy("field_name", "kind")
        .agg(F.expr("count(*) AS n_lines"))
    )


def join_reviews_metadata(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join each review on ``asin`` to every product listing that has a valid brand."""
    branded_products = store_if_large(filter_valid_brand(products))
    return salted_join(
        store_if_large(reviews.filter("asin IS NOT NULL")), branded_products, "asin"
    )


def avg_rating_by_item(reviews: DataFrame) -> DataFrame:
    """Return ``asin, rating_avg``; the mean is null for a product with no ratings."""
    reviews_with_asin = reviews.filter("asin IS NOT NULL")
    return reviews_with_asin.groupBy("asin").agg(F.expr("avg(overall) AS rating_avg"))


def brand_listings(products: DataFrame) -> DataFrame:
    """Return ``asin, brand, times``, where ``times`` counts the product's listings under that brand."""
    return (
        filter_valid_brand(products)
        .groupBy("asin", "brand")
        .agg(F.expr("count(*) AS times"))
    )


def rating_totals_by_brand(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``brand, n_ratings, rating_sum``; reviews of a product listed twice are counted twice.

    Reviews are pre-aggregated to one row per product, so popular products do not skew the join.
    """
    product_totals = reviews.groupBy("asin").agg(
        F.expr("count(overall) AS n"), F.expr("coalesce(sum(overall), 0) AS total")
    )
    return (
        lookup_join(listings, {"asin": product_totals})
        .groupBy("brand")
        .agg(
            F.expr("sum(n * times) AS n_ratings"),
            F.expr("sum(total * times) AS rating_sum"),
        )
    )


def avg_rating_by_brand(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``brand, rating_avg``, averaged over all of the brand's reviews rather than its product means."""
    brand_totals = rating_totals_by_brand(
        reviews, store_if_large(brand_listings(products))
    )
    return brand_totals.selectExpr(
        "brand", "try_divide(rating_sum, n_ratings) AS rating_avg"
    )


def brand_baskets(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct ``basket_id, item`` rows listing the brands that each customer has reviewed."""
    reviewed_products = (
        reviews.filter("reviewer IS NOT NULL").select("reviewer", "asin").distinct()
    )
    joined = join_reviews_metadata(
        reviewed_products, products.select("asin", "brand").distinct()
    )
    return joined.selectExpr("reviewer AS basket_id", "brand AS item").distinct()
