"""Filters and statistics for a stream of posts."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.functions.text import hashtags, utf16_length, words
from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join
from cotaste.streaming.tables import TimePartitionedTable
from cotaste.streaming.windows import (
    MIN_PERIOD_SECONDS,
    SlidingWindows,
    WindowStatistic,
)

TOP_HASHTAGS = 5
MAX_DELAY_SECONDS = 120
# Larger keyword tables are joined with the posts instead of being inlined in the filter expression.
MAX_LISTED_KEYWORDS = 1000

PostFilter = Callable[[DataFrame], DataFrame]


def _filter_by_list(keywords: Sequence[str]) -> PostFilter:
    if not keywords:
        return lambda posts: posts
    lowercase_keywords = [F.lower(F.lit(keyword)) for keyword in keywords]
    has_keyword = F.exists(
        F.expr(words("lower(post_text)")), lambda word: word.isin(lowercase_keywords)
    )
    return lambda posts: posts.filter(has_keyword)


def _filter_by_join(terms: DataFrame) -> PostFilter:
    lowercase_terms = store(terms.selectExpr("lower(term) AS word").distinct())

    def filter_posts(posts: DataFrame) -> DataFrame:
        keyed_posts = posts.selectExpr("*", "sha2(post_text, 256) AS _text_key")
        tokens = keyed_posts.selectExpr(
            "_text_key", f"explode({words('lower(post_text)')}) AS word"
        )
        matches = (
            lookup_join(tokens, {"word": lowercase_terms}, "left_semi")
            .select("_text_key")
            .distinct()
        )
        return lookup_join(keyed_posts, {"_text_key": matches}, "left_semi").select(
            *posts.columns
        )

    return filter_posts


def build_keyword_filter(
    keywords: Sequence[str | None] | DataFrame, max_inline: int = MAX_LISTED_KEYWORDS
) -> PostFilter:
    """Build a filter that keeps posts with a case-insensitive, whole-word match on any keyword.

    ``keywords`` is a list or a DataFrame with a ``term`` column. Null and empty keywords are ignored;
    if none remain, the filter keeps every post.
    """
    if not isinstance(keywords, DataFrame):
        return _filter_by_list([keyword for keyword in keywords if keyword])
    terms = keywords.select("term").filter("term != ''")
    collected_terms = [row.term for row in terms.take(max_inline + 1)]
    return (
        _filter_by_list(collected_terms)
        if len(collected_terms) <= max_inline
        else _filter_by_join(terms)
    )


def extract_hashtags(posts: DataFrame, time: str = "received_at") -> DataFrame:
    """Return ``post_id, ts, tag_no, tag`` for each hashtag occurrence, numbered from 1 within each post."""
    exploded = posts.selectExpr(
        "post_id", time, f"posexplode({hashtags('post_text')}) AS (place, tag)"
    )
    return exploded.selectExpr("post_id", f"{time} AS ts", "place + 1 AS tag_no", "tag")


def hashtag_counts(windows: SlidingWindows) -> WindowStatistic:
    """Define a statistic that counts the occurrences of each ``tag`` per window."""
    schema = "window_start timestamp, tag string, n bigint"
    return WindowStatistic(windows, schema, {"n": ("count(*)", "sum")}, keys=("tag",))


def rank_hashtags(counts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return the ``k`` most frequent tags per window, breaking ties by tag in code point order."""
    ranked = top_k(counts, ["window_start"], "n DESC, tag", k, "tag_rank")
    return ranked.select("window_start", "tag_rank", "tag", "n")


def top_hashtags(windows: SlidingWindows, k: int = TOP_HASHTAGS) -> WindowStatistic:
    """Define a statistic for the ``k`` most frequent tags per window."""
    return replace(
        hashtag_counts(windows),
        schema="window_start timestamp, tag_rank int, tag string, n bigint",
        finish=lambda counts: rank_hashtags(counts, k),
        rank="tag_rank",
    )


def compute_post_lengths(posts: DataFrame, utf16: bool = True) -> DataFrame:
    """Return ``ts, length`` for posts with non-null text, in UTF-16 code units or in code points."""
    length_expr = utf16_length("post_text") if utf16 else "length(post_text)"
    return posts.filter("post_text IS NOT NULL").selectExpr(
        "received_at AS ts", f"{length_expr} AS length"
    )


def mean_length(windows: SlidingWindows) -> WindowStatistic:
    """Define a statistic for the post count and the total and mean ``length`` per window."""
    return WindowStatistic(
        windows,
        "window_start timestamp, n_posts bigint, total_length bigint, avg_length double",
        {"n_posts": ("count(*)", "sum"), "total_length": ("sum(length)", "sum")},
        finish=lambda totals: totals.selectExpr(
            "*", "total_length / n_posts AS avg_length"
        ),
    )


def split_late_posts(
    posts: DataFrame, max_delay: int = MAX_DELAY_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Split posts into those received within ``max_delay`` seconds and those that are late or undated."""
    on_time = (
        f"unix_micros(received_at) - unix_micros(posted_at) <= {max_delay * 1_000_000}"
    )
    rejects = posts.filter(f"({on_time}) IS NOT TRUE")
    return posts.filter(on_time), rejects.selectExpr(
        "*", "if(posted_at IS NULL, 'undated', 'late') AS reason"
    )


class PostDeduplicator:
    """Deduplicates timestamped posts across batches by digest, however late a duplicate arrives.

    Duplicates share the same ``posted_at``, so each batch is only checked against the periods it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._seen = TimePartitionedTable(spark, path, MIN_PERIOD_SECONDS)

    def filter(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct ``post_id, posted_at, post_text`` rows not seen in an earlier batch."""
        digest_expr = "unhex(sha2(to_json(struct(post_id, unix_micros(posted_at), post_text)), 256))"
        keyed_posts = posts.selectExpr(
            "post_id", "posted_at", "post_text", f"{digest_expr} AS digest"
        )
        dedup_keys = keyed_posts.select("posted_at", "digest").distinct()
        affected_periods = self._seen.append(
            dedup_keys, "unix_seconds(posted_at)", batch_id
        ).periods
        new_posts = keyed_posts.distinct()
        if affected_periods:
            seen_keys = self._seen.read(affected_periods, dedup_keys.schema).filter(
                f"batch < {batch_id}"
            )
            new_posts = new_posts.join(seen_keys, "digest", "left_anti")
        return new_posts.drop("digest")
