"""Queries that run a streaming job over an entire table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import streams as jobs
from cotaste.plans.scratch import scratch_path
from cotaste.queries.tables import get_table_path
from cotaste.streaming.feeds import StreamSource


def _create_feed(data_dir: str, name: str) -> StreamSource:
    return StreamSource(get_table_path(data_dir, name), interval=None)


def _read_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "track_terms"))


def keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain a tracked keyword."""
    terms_df = _read_tracked_terms(spark, data_dir)
    return jobs.keyword_posts(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark), terms_df
    ).finish()


def hashtag_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence."""
    return jobs.hashtag_log(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark)
    ).finish()


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag counts per two-minute sliding window."""
    return jobs.hashtag_counts(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark)
    ).finish()


def recent_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag counts for the windows in the stream's last two minutes, without scanning older windows."""
    counts_path = scratch_path(spark)
    jobs.hashtag_counts(
        spark, _create_feed(data_dir, "posts"), counts_path
    ).query.awaitTermination()
    return jobs.export_hashtag_counts(spark, counts_path, scratch_path(spark)).rows


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per two-minute sliding window."""
    return jobs.top_hashtags(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark)
    ).finish()


def tracked_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per window among posts that contain a tracked keyword."""
    terms_df = _read_tracked_terms(spark, data_dir)
    return jobs.top_hashtags(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark), terms_df
    ).finish()


def event_time_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per event-time window, excluding late and duplicate posts."""
    return jobs.event_time_hashtags(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark)
    ).finish()


def post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and mean post length per two-minute sliding window."""
    return jobs.post_length(
        spark, _create_feed(data_dir, "posts"), scratch_path(spark)
    ).finish()


def visitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the visitor stream into integer IDs, dropping invalid lines."""
    return jobs.visitor_ids(
        spark, _create_feed(data_dir, "visitor_lines"), scratch_path(spark)
    ).finish()


def visitor_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Flajolet-Martin estimate of distinct visitors per two-second tumbling window."""
    source = _create_feed(data_dir, "visitor_lines")
    return jobs.visitor_estimate(spark, source, scratch_path(spark)).finish()


def distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct visitor count per two-minute window."""
    source = _create_feed(data_dir, "visitor_lines")
    return jobs.distinct_visitors(spark, source, scratch_path(spark)).finish()


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative visit and distinct visitor counts for each minute since the stream started."""
    source = _create_feed(data_dir, "visitor_lines")
    return jobs.running_visitors(spark, source, scratch_path(spark)).finish()


def brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per brand after streaming all reviews."""
    source = _create_feed(data_dir, "review_lines")
    products_path = get_table_path(data_dir, "product_lines")
    return jobs.brand_ratings(
        spark, source, products_path, scratch_path(spark)
    ).finish()


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean over the latest rating per user after streaming the full rating log."""
    return jobs.item_means(
        spark, _create_feed(data_dir, "ratings"), scratch_path(spark)
    ).finish()
