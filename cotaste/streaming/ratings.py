"""Incrementally maintained mean ratings over streams of reviews or ratings.

Batch N is committed as version N of a keyed table, so replayed batches are detected and skipped. A batch
only adds deltas to the stored totals without reading them, so its cost is independent of their number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.operators.ratings import PAIR_KEY, filter_finite_ratings
from cotaste.operators.reviews import brand_listings, rating_totals_by_brand
from cotaste.plans.scratch import scratch_path, scratch_scope, store
from cotaste.sources.filesystem import join_path
from cotaste.sources.keyed_table import KeyedTable

RATING_SCHEMA = {
    "line_id": "bigint",
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
}
N_BUCKETS = 32

_TOTALS_KEY = ("item_id", "magnitude")
_UNIT_EXPR = "pow(2, magnitude)"
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"


class BrandRatings:
    """Maintains the rating count and mean per brand, using static product metadata."""

    def __init__(self, spark: SparkSession, base_dir: str, products: DataFrame):
        self._listings = store(brand_listings(products))
        schema = "brand string, n_ratings bigint, rating_sum double"
        self._brands = KeyedTable(
            spark, join_path(base_dir, "brands"), ["brand"], schema, additive=True
        )

    def update(self, reviews: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of reviews to the per-brand totals."""
        if self._brands.next_version() <= batch_id:
            self._brands.upsert(rating_totals_by_brand(reviews, self._listings))

    def read(self) -> DataFrame:
        """Return ``brand, n_ratings, rating_avg``."""
        totals = self._brands.read()
        return totals.selectExpr(
            "brand", "n_ratings", "try_divide(rating_sum, n_ratings) AS rating_avg"
        )


def track_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Track the latest rating per user-item pair in Spark's state store; use with update output mode.

    Each pair in a batch is emitted with its current ``rating`` and its running ``n_lines`` count. If the
    pair also appeared in other batches, ``earlier`` is its rating from one of them.
    """
    # Batches are identified by their timestamp, which is stable on replay. The clock need not be monotonic.
    tagged = filter_finite_ratings(ratings).selectExpr(
        "*", "unix_micros(current_timestamp()) AS batch"
    )
    pair_state = tagged.groupBy(*PAIR_KEY).agg(
        F.expr("max_by(rating, line_id) AS rating"),
        F.expr("count(*) AS n_lines"),
        F.expr("max(struct(-batch AS negated, line_id, rating)) AS first"),
        F.expr("max(struct(batch, line_id, rating)) AS last"),
    )
    earlier_expr = """CASE WHEN -first.negated != unix_micros(current_timestamp()) THEN first.rating
                      WHEN last.batch != unix_micros(current_timestamp()) THEN last.rating END AS earlier"""
    return pair_state.selectExpr(*PAIR_KEY, "rating", "n_lines", earlier_expr)


class ItemMeans:
    """Maintains each item's mean over the latest rating (highest ``line_id``) from each user.

    A batch updates item counts and sums by adding new ratings and retracting the ones they replace. The
    state store supplies the replaced rating for a pair's first two batches. Only repeated pairs are also
    persisted to a table, which is only queried from a pair's third occurrence onward.

    Sums are stored as decimals per order of magnitude, so retracting even a huge rating leaves no
    rounding error. The table of repeated pairs is bucketed; ``n_buckets`` must never change.
    """

    def __init__(self, spark: SparkSession, base_dir: str, n_buckets: int = N_BUCKETS):
        ratings_ddl = "user_id bigint, item_id bigint, rating double"
        totals_ddl = (
            f"item_id bigint, magnitude int, n bigint, total {_EXACT_DECIMAL_TYPE}"
        )
        self._spark = spark
        self._repeated = KeyedTable(
            spark, join_path(base_dir, "repeated"), PAIR_KEY, ratings_ddl, n_buckets
        )
        self._totals = KeyedTable(
            spark, join_path(base_dir, "items"), _TOTALS_KEY, totals_ddl, additive=True
        )

    def _adjust_totals(self, changes: DataFrame) -> None:
        self._totals.upsert(
            changes.selectExpr(
                "item_id", "stack(2, 1, rating, -1, replaced) AS (sign, stars)"
            )
            .filter("stars IS NOT NULL")
            .selectExpr(
                "*", "int(log2(greatest(abs(stars), 1)) / 15) * 15 AS magnitude"
            )
            .groupBy(*_TOTALS_KEY)
            .agg(
                F.expr("sum(sign) AS n"),
                F.expr(
                    f"sum((sign * stars / {_UNIT_EXPR})::{_EXACT_DECIMAL_TYPE}) AS total"
                ),
            )
        )

    def update(self, pairs: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``track_latest_ratings`` output."""
        with scratch_scope(self._spark):
            # Consume the batch even on a replay with nothing to write, or Spark will not commit the state.
            pairs.write.parquet(staging_path := scratch_path(self._spark))
            # Adaptive execution is disabled in a stateful stream's session, so read back with the caller's.
            pairs = self._spark.read.schema(pairs.schema).parquet(staging_path)
            # Update totals first: once the stored ratings are overwritten, a replay cannot compute the delta.
            if self._totals.next_version() <= batch_id:
                stored = self._repeated.read_matching(
                    pairs.filter("earlier IS NOT NULL AND n_lines > 2")
                )
                changes = pairs.join(
                    stored.toDF(*PAIR_KEY, "stored"), list(PAIR_KEY), "left"
                )
                changes = changes.withColumn(
                    "replaced", F.coalesce("stored", "earlier")
                )
                self._adjust_totals(changes.filter("rating IS DISTINCT FROM replaced"))
            if self._repeated.next_version() <= batch_id:
                self._repeated.upsert(
                    pairs.filter("earlier IS NOT NULL").select(*PAIR_KEY, "rating")
                )

    def read(self) -> DataFrame:
        """Return ``item_id, n, rating_avg``."""
        mean_rating = F.expr(
            f"sum(double(total) * {_UNIT_EXPR}) / sum(n) AS rating_avg"
        )
        return (
            self._totals.read()
            .groupBy("item_id")
            .agg(F.expr("sum(n) AS n"), mean_rating)
        )
