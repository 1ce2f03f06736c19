"""Streaming jobs that incrementally update tables in an output directory.

The checkpoint is stored in the same directory. A job restarted on that directory resumes where it
stopped, without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult, StreamJob
from cotaste.jobs.reviews import read_products
from cotaste.operators.reviews import parse_reviews
from cotaste.sources.filesystem import HadoopPath, join_path
from cotaste.sources.writers import write_table
from cotaste.streaming import feeds, posts, visitors
from cotaste.streaming.feeds import StreamSource
from cotaste.streaming.ratings import (
    N_BUCKETS,
    RATING_SCHEMA,
    BrandRatings,
    ItemMeans,
    track_latest_ratings,
)
from cotaste.streaming.tables import append_batch, read_table
from cotaste.streaming.windows import (
    SLIDE_SECONDS,
    SlidingWindows,
    WindowStatistic,
    WindowTable,
    open_window_results,
)

SLIDING_WINDOWS = SlidingWindows()
TUMBLING_WINDOWS = SlidingWindows(SLIDE_SECONDS, SLIDE_SECONDS)

Keywords = Sequence[str] | DataFrame


def _start_stream_job(
    stream_df: DataFrame,
    feed: StreamSource,
    output: str,
    update: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
    **options: str,
) -> StreamJob:
    query = feeds.write_stream(
        stream_df, update, join_path(output, "checkpoint"), feed.interval, **options
    )
    return StreamJob(query, read)


def _publish_statistic(
    events: DataFrame,
    statistic: WindowStatistic,
    feed: StreamSource,
    output: str,
    echo: bool,
) -> StreamJob:
    table = WindowTable(events.sparkSession, output, statistic, echo)
    return _start_stream_job(events, feed, output, table.update, table.read)


def _read_post_stream(spark: SparkSession, feed: StreamSource) -> DataFrame:
    return feeds.read_text_stream(spark, feed, feeds.POST_SCHEMA)


def _read_visitor_stream(spark: SparkSession, feed: StreamSource) -> DataFrame:
    return feeds.read_text_stream(spark, feed, feeds.VISITOR_SCHEMA)


def keyword_posts(
    spark: SparkSession, feed: StreamSource, output: str, keywords: Keywords = ()
) -> StreamJob:
    """Append posts that mention a keyword to the ``posts`` table."""
    keyword_filter = posts.build_keyword_filter(keywords)
    path = join_path(output, "posts")
    return _start_stream_job(
        _read_post_stream(spark, feed),
        feed,
        output,
        update=lambda batch, batch_id: append_batch(
            keyword_filter(batch), path, batch_id
        ),
        read=lambda: read_table(
            spark, path, "post_id bigint, received_at timestamp, post_text string"
        ),
    )


def hashtag_log(spark: SparkSession, feed: StreamSource, output: str) -> StreamJob:
    """Append one row per hashtag occurrence to the ``tags`` table."""
    path = join_path(output, "tags")
    hashtags = posts.extract_hashtags(_read_post_stream(spark, feed)).withColumnRenamed(
        "ts", "received_at"
    )
    query = feeds.write_stream(
        hashtags, "parquet", join_path(output, "checkpoint"), feed.interval, path=path
    )
    return StreamJob(query, lambda: read_table(spark, path, hashtags.schema.toDDL()))


def hashtag_counts(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    windows: SlidingWindows = SLIDING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish hashtag counts per arrival-time window."""
    hashtags = posts.extract_hashtags(_read_post_stream(spark, feed))
    return _publish_statistic(
        hashtags, posts.hashtag_counts(windows), feed, output, echo
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    timestamp = datetime.fromisoformat(text) if text else None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)


@overwrites_output("output")
def export_hashtag_counts(
    spark: SparkSession,
    stream_output: str,
    output: str,
    since: str | None = None,
    until: str | None = None,
    last_seconds: int = SLIDING_WINDOWS.length,
) -> JobResult:
    """Export a snapshot of windowed hashtag counts from a stream's output directory to a static table.

    Selects windows that start in ``[since, until)``. Both bounds are ISO 8601 timestamps and default to
    UTC. If neither is given, selects the windows in the stream's most recent ``last_seconds``. The
    stream may still be running, and the cost depends only on the selected time range.
    """
    if not HadoopPath(spark, join_path(stream_output, "checkpoint")).exists():
        raise ValueError(f"{stream_output!r} is not the output folder of a stream.")
    table = open_window_results(
        spark, stream_output, posts.hashtag_counts(SLIDING_WINDOWS)
    )
    counts = (
        table.current(_parse_timestamp(since), _parse_timestamp(until))
        if since or until
        else table.latest(last_seconds)
    )
    return JobResult(write_table(counts, output))


def top_hashtags(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    keywords: Keywords = (),
    k: int = posts.TOP_HASHTAGS,
    windows: SlidingWindows = SLIDING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish the top ``k`` hashtags per window, optionally filtering posts by keyword."""
    keyword_filter = posts.build_keyword_filter(keywords)
    table = WindowTable(spark, output, posts.top_hashtags(windows, k), echo)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.update(posts.extract_hashtags(keyword_filter(batch)), batch_id)

    return _start_stream_job(
        _read_post_stream(spark, feed), feed, output, process_batch, table.read
    )


def event_time_hashtags(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    max_delay: int = posts.MAX_DELAY_SECONDS,
    k: int = posts.TOP_HASHTAGS,
    windows: SlidingWindows = SLIDING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish the top ``k`` hashtags per event-time window, deduplicating posts.

    Posts with no event time, or that arrive more than ``max_delay`` seconds late, go to the ``set_aside`` table.
    """
    deduplicator = posts.PostDeduplicator(spark, join_path(output, "seen"))
    table = WindowTable(spark, output, posts.top_hashtags(windows, k), echo)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_time_posts, rejected_posts = posts.split_late_posts(batch, max_delay)
        append_batch(rejected_posts, join_path(output, "set_aside"), batch_id)
        new_posts = deduplicator.filter(
            on_time_posts.filter("contains(post_text, '#')"), batch_id
        )
        table.update(posts.extract_hashtags(new_posts, time="posted_at"), batch_id)

    return _start_stream_job(
        _read_post_stream(spark, feed), feed, output, process_batch, table.read
    )


def post_length(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    windows: SlidingWindows = SLIDING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish the post count and mean post length per window."""
    return _publish_statistic(
        posts.compute_post_lengths(_read_post_stream(spark, feed)),
        posts.mean_length(windows),
        feed,
        output,
        echo,
    )


def visitor_ids(spark: SparkSession, feed: StreamSource, output: str) -> StreamJob:
    """Append valid visitor IDs to the ``ids`` table and malformed lines to ``quarantine``."""
    ids_path = join_path(output, "ids")
    quarantine_path = join_path(output, "quarantine")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            batch.filter("user_id IS NOT NULL").drop("line"), ids_path, batch_id
        )
        append_batch(
            batch.filter("user_id IS NULL").drop("user_id"), quarantine_path, batch_id
        )

    return _start_stream_job(
        visitors.parse_ids(_read_visitor_stream(spark, feed)),
        feed,
        output,
        process_batch,
        read=lambda: read_table(
            spark, ids_path, "line_id bigint, received_at timestamp, user_id bigint"
        ),
    )


def visitor_estimate(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    hashed: bool = False,
    windows: SlidingWindows = TUMBLING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish the Flajolet-Martin estimate of distinct visitors per window."""
    statistic = visitors.fm_distinct_estimate(windows, hashed)
    return _publish_statistic(
        visitors.extract_visits(_read_visitor_stream(spark, feed)),
        statistic,
        feed,
        output,
        echo,
    )


def distinct_visitors(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    windows: SlidingWindows = SLIDING_WINDOWS,
    echo: bool = False,
) -> StreamJob:
    """Publish a low-error approximate count of distinct visitors per window."""
    statistic = visitors.distinct_visitors(windows)
    return _publish_statistic(
        visitors.extract_visits(_read_visitor_stream(spark, feed)),
        statistic,
        feed,
        output,
        echo,
    )


def running_visitors(spark: SparkSession, feed: StreamSource, output: str) -> StreamJob:
    """Publish cumulative visit and distinct visitor counts for each minute since the stream started."""
    table = visitors.RunningVisitors(spark, output)
    return _start_stream_job(
        visitors.extract_visits(_read_visitor_stream(spark, feed)),
        feed,
        output,
        table.update,
        table.read,
    )


def brand_ratings(
    spark: SparkSession, feed: StreamSource, products_path: str, output: str
) -> StreamJob:
    """Maintain the mean rating per brand from a stream of JSON Lines reviews."""
    table = BrandRatings(spark, output, read_products(spark, products_path))
    # Read JSON files as text so that the same strict parsing rules apply as in batch jobs.
    text_source = replace(feed, format="text") if feed.format == "json" else feed
    return _start_stream_job(
        feeds.read_text_stream(spark, text_source, feeds.LINE_SCHEMA),
        feed,
        output,
        update=lambda batch, batch_id: table.update(parse_reviews(batch), batch_id),
        read=table.read,
    )


def item_means(
    spark: SparkSession, feed: StreamSource, output: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Maintain the mean rating per item from the rating log, using each user's latest rating of the item."""
    table = ItemMeans(spark, output, n_buckets)
    rating_updates = track_latest_ratings(
        feeds.read_record_stream(spark, feed, RATING_SCHEMA)
    )
    return _start_stream_job(
        rating_updates, feed, output, table.update, table.read, outputMode="update"
    )
