"""Tests that streaming jobs match batch results regardless of row order, batching and restarts. Posts are synthetic."""

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotaste.jobs import streams as jobs
from cotaste.queries import streams as queries
from cotaste.queries import streams_sql as sql
from cotaste.queries.tables import get_table_path
from cotaste.sources.keyed_table import KeyedTable
from cotaste.streaming import feeds, posts, visitors
from cotaste.streaming.feeds import StreamSource
from cotaste.streaming.ratings import RATING_SCHEMA, ItemMeans
from cotaste.streaming.windows import SlidingWindows, WindowTable
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    collect_tuples,
    write_lines,
)

POSTS_SCHEMA = "post_id bigint, received_at timestamp, post_text string"
NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
TUMBLING_WINDOWS = SlidingWindows(2, 2)

# Exact distinct counts to compare the estimates against. A sketch is exact at very low cardinality.
EXACT_DISTINCT_VISITORS = f"""
SELECT time_bucket(INTERVAL 2 SECOND, received_at) - to_seconds(2 * back) AS window_start,
       count(DISTINCT user_id) AS estimate
FROM ({sql.VISITOR_IDS}), range(60) AS slides(back) GROUP BY ALL"""
EXACT_RUNNING_VISITORS = f"""
WITH visits AS (SELECT date_trunc('minute', received_at) AS began, user_id FROM ({sql.VISITOR_IDS}))
SELECT minute_start, count(*) AS n_lines, count(DISTINCT user_id) AS estimate
FROM (SELECT DISTINCT began AS minute_start FROM visits) JOIN visits ON began <= minute_start GROUP BY ALL"""


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def fail_once_after_second_batch(monkeypatch):
    """Fail a job after it writes a micro-batch but before Spark commits it to the checkpoint, forcing a replay."""
    original_write_stream = feeds.write_stream
    failed_batch_ids = []

    def failing_write_stream(df, update, *args, **kwargs):
        def update_then_fail(batch_df, batch_id):
            update(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped by the test")

        return original_write_stream(df, update_then_fail, *args, **kwargs)

    monkeypatch.setattr(feeds, "write_stream", failing_write_stream)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (jobs.keyword_posts, "posts", sql.KEYWORD_POSTS),
        (jobs.hashtag_counts, "posts", sql.HASHTAG_COUNTS),
        (jobs.top_hashtags, "posts", sql.TRACKED_TOP_HASHTAGS),
        (jobs.event_time_hashtags, "posts", sql.EVENT_TIME_HASHTAGS),
        (jobs.post_length, "posts", sql.POST_LENGTH),
        (jobs.visitor_ids, "visitor_lines", sql.VISITOR_IDS),
        (jobs.visitor_estimate, "visitor_lines", sql.VISITOR_ESTIMATE),
        (jobs.distinct_visitors, "visitor_lines", EXACT_DISTINCT_VISITORS),
        (jobs.running_visitors, "visitor_lines", EXACT_RUNNING_VISITORS),
        (jobs.brand_ratings, "review_lines", sql.BRAND_RATINGS),
        (jobs.item_means, "ratings", sql.ITEM_MEANS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.usefixtures("fail_once_after_second_batch")
def test_late_rows_and_batch_replay_do_not_change_results(
    spark, odd_folder, tmp_path, job, table, expected
):
    keyword_kwargs = {
        "keywords": spark.read.parquet(get_table_path(odd_folder, "track_terms"))
    }
    product_kwargs = {"products_path": get_table_path(odd_folder, "product_lines")}
    job_kwargs = {
        jobs.keyword_posts: keyword_kwargs,
        jobs.top_hashtags: keyword_kwargs,
        jobs.brand_ratings: product_kwargs,
    }.get(job, {})
    rows = pq.read_table(get_table_path(odd_folder, table))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_files_and_run(**files):
        for name, chunk in files.items():
            pq.write_table(chunk, input_dir / f"{name}.parquet")
        source = StreamSource(
            str(input_dir), options={"maxFilesPerTrigger": "1"}, interval=None
        )
        return job(spark, source, output=str(tmp_path / "out"), **job_kwargs).finish()

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        write_files_and_run(first=rows[3:50], second=rows[50:])
    assert_matches_sql(
        write_files_and_run(third=rows[:3], empty=rows[:0]), expected, odd_folder
    )


def test_hashtag_log_resumes_after_failed_batch(spark, odd_folder, tmp_path):
    rows = pq.read_table(get_table_path(odd_folder, "posts"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job():
        return jobs.hashtag_log(
            spark, StreamSource(str(input_dir), interval=None), str(tmp_path / "out")
        ).finish()

    pq.write_table(rows[:50], input_dir / "first.parquet")
    run_job()
    # Write a deliberately corrupt input file, then replace it with a valid one.
    (input_dir / "second.parquet").write_text("this is not a Parquet file")
    with pytest.raises(StreamingQueryException):
        run_job()
    pq.write_table(rows[50:], input_dir / "second.parquet")
    assert_matches_sql(run_job(), sql.HASHTAG_LOG, odd_folder)


def test_brand_ratings_reads_json_file_source(spark, tmp_path):
    products_path = write_lines(
        tmp_path / "products.json", ['{"asin": "a", "brand": "X"}']
    )
    write_lines(
        tmp_path / "inbox/1.json",
        ['{"asin": "a", "overall": 4}', '{"asin": "a", "overall": "1"}'],
    )
    source = StreamSource(str(tmp_path / "inbox"), "json", interval=None)
    assert_rows_equal(
        jobs.brand_ratings(
            spark, source, products_path, str(tmp_path / "out")
        ).finish(),
        [("X", 1, 4.0)],
    )


def test_source_without_path_uses_source_timestamps(spark, tmp_path):
    source = StreamSource(
        None,
        "rate-micro-batch",
        {"rowsPerBatch": "20", "startTimestamp": "5000"},
        interval=None,
    )
    assert_rows_equal(
        jobs.visitor_estimate(spark, source, str(tmp_path)).finish(), [(4_000_000, 16)]
    )


def test_running_totals_continue_from_earlier_periods(spark, frame, tmp_path):
    table = visitors.RunningVisitors(spark, str(tmp_path))
    for batch_id, (hour, user_id) in enumerate([(9, 1), (15, 2), (12, 1), (15, 3)]):
        table.update(
            frame("ts timestamp, user_id bigint", [(NOON.replace(hour=hour), user_id)]),
            batch_id,
        )
    assert [row[1:] for row in sorted(collect_tuples(table.read()))] == [
        (1, 1),
        (2, 1),
        (4, 3),
    ]


@pytest.mark.parametrize(
    ("statistic", "n_changed"),
    [
        (posts.hashtag_counts(SlidingWindows()), 60),
        (posts.top_hashtags(SlidingWindows()), 300),
    ],
)
def test_update_writes_only_affected_windows_and_preserves_reader_snapshot(
    spark, tmp_path, statistic, n_changed
):
    hashtags_df = spark.range(5000).selectExpr(
        "timestamp_seconds(id DIV 10) AS ts", "string(id % 50) AS tag"
    )
    table = WindowTable(spark, str(tmp_path), statistic)
    table.update(hashtags_df, 0)
    snapshot_df = table.read()
    table.update(hashtags_df.filter("unix_seconds(ts) = 250 AND tag = '7'"), 1)
    assert (
        spark.read.parquet(str(tmp_path / "windows")).filter("batch = 1").count()
        == n_changed
    )
    assert_rows_equal(snapshot_df, collect_tuples(statistic.over_batch(hashtags_df)))


@pytest.fixture
def deliver_ratings(spark, tmp_path):
    """Return a function that adds files to the rating log, runs one micro-batch per file and returns the item means."""
    input_dir = tmp_path / "ratings.parquet"
    input_dir.mkdir()

    def write_batches_and_run(*batches):
        for rows in batches:
            table = pa.table(list(zip(*rows, strict=True)), list(RATING_SCHEMA))
            pq.write_table(table, input_dir / f"{rows[0][0]}.parquet")
        source = StreamSource(
            str(input_dir), options={"maxFilesPerTrigger": "1"}, interval=None
        )
        return jobs.item_means(
            spark, source, str(tmp_path / "out"), n_buckets=8
        ).finish()

    return write_batches_and_run


def test_item_means_read_only_affected_buckets_and_retract_huge_rating(
    tmp_path, deliver_ratings
):
    deliver_ratings([(user, user, 1, 0.1) for user in range(1000)])
    deliver_ratings(
        [(1000, 0, 1, 1e300), *((1000 + user, user, 1, 0.1) for user in range(1, 100))]
    )
    # Only pairs rated twice are stored in a table. Corrupt every bucket except user 0's, so reading any other fails.
    assert len(pq.read_table(tmp_path / "out/repeated")) == 100
    for file in (tmp_path / "out/repeated").rglob("*.parquet"):
        if 0 not in pq.ParquetFile(file).read()["user_id"].to_pylist():
            file.write_text("this is not a Parquet file")
    first_or_second_ratings = [(2000 + user, user, 1, 0.1) for user in range(500, 2000)]
    assert_rows_equal(
        deliver_ratings([(2000, 0, 1, 200.1), *first_or_second_ratings]),
        [(1, 2000, 0.2)],
    )


def test_item_means_handle_repeated_and_out_of_order_ratings(deliver_ratings):
    rng = random.Random(1)
    rating_log = [
        (line_id, rng.randrange(40), rng.randrange(3), rng.randint(0, 10) / 2)
        for line_id in range(400)
    ]
    latest_ratings = {(user, item): rating for _, user, item, rating in rating_log}
    shuffled_log = rng.sample(rating_log, len(rating_log))
    ratings_by_item = [
        [rating for pair, rating in latest_ratings.items() if pair[1] == item]
        for item in range(3)
    ]
    expected = [
        (item, len(ratings), sum(ratings) / len(ratings))
        for item, ratings in enumerate(ratings_by_item)
    ]
    assert_rows_equal(
        deliver_ratings(*(shuffled_log[i::5] for i in range(5))), expected
    )


def test_first_and_second_ratings_do_not_scan_keyed_tables(
    deliver_ratings, monkeypatch
):
    monkeypatch.setattr(ItemMeans, "read", lambda self: self)
    monkeypatch.setattr(KeyedTable, "_scan", None)
    item_means = deliver_ratings(
        [(item, 1, item, 1.0) for item in range(50)], [(50, 1, 0, 5.0), (51, 2, 1, 4.0)]
    )
    monkeypatch.undo()
    assert_rows_equal(
        item_means.read(),
        [(0, 1, 5.0), (1, 2, 2.5), *((item, 1, 1.0) for item in range(2, 50))],
    )


def test_late_and_undated_posts_are_quarantined(spark, odd_folder, tmp_path):
    source = StreamSource(get_table_path(odd_folder, "posts"), interval=None)
    jobs.event_time_hashtags(spark, source, str(tmp_path)).finish()
    expected_sql = """SELECT post_id, if(posted_at IS NULL, 'undated', 'late') AS reason FROM posts
                  WHERE posted_at IS NULL OR epoch_us(received_at) - epoch_us(posted_at) > 120e6"""
    quarantine_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "post_id", "reason"
    )
    assert_matches_sql(quarantine_df, expected_sql, odd_folder)


def test_windows_are_published_while_text_stream_is_active(spark, tmp_path):
    write_lines(tmp_path / "inbox/first.txt", ["Rain #wet", "sun #dry"])
    source = StreamSource(str(tmp_path / "inbox"), "text", interval="100 milliseconds")
    job = jobs.top_hashtags(spark, source, str(tmp_path / "out"), keywords=["rain"])
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_rows_equal(job.read().drop("window_start"), [(1, "#wet", 1)] * 60)
    finally:
        job.query.stop()


def test_stateful_aggregation_matches_batch_result_within_watermark(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    statistic = posts.hashtag_counts(SlidingWindows())
    stream_df = feeds.read_text_stream(
        spark, StreamSource(get_table_path(data_dir, "posts")), feeds.POST_SCHEMA
    )
    counts_df = statistic.over_stream(
        posts.extract_hashtags(stream_df), watermark="1 hour"
    )
    query = feeds.write_stream(
        counts_df,
        "memory",
        str(tmp_path),
        None,
        outputMode="complete",
        queryName="tags",
    )
    query.awaitTermination()
    assert_matches_sql(spark.table("tags"), sql.HASHTAG_COUNTS, data_dir)
    batch_df = posts.extract_hashtags(
        spark.read.parquet(get_table_path(data_dir, "posts"))
    )
    assert_matches_sql(statistic.over_batch(batch_df), sql.HASHTAG_COUNTS, data_dir)


@pytest.mark.parametrize(
    ("query", "truth"),
    [
        (queries.distinct_visitors, EXACT_DISTINCT_VISITORS),
        (queries.running_visitors, EXACT_RUNNING_VISITORS),
    ],
    ids=["windows", "running"],
)
def test_visitor_estimates_are_within_five_percent(spark, data_root, query, truth):
    data_dir = str(data_root / "sf0.1")
    actual = sorted(collect_tuples(query(spark, data_dir)))
    expected = sorted(collect_tuples(run_sql(truth, data_dir)))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05
    )


def test_hashtags_preserve_case_and_punctuation(frame):
    posts_df = frame(
        POSTS_SCHEMA,
        [(1, NOON, text) for text in ("#a #b #a", "x#c #A #a,", "# hi", None)],
    )
    top_hashtags_df = posts.top_hashtags(TUMBLING_WINDOWS, k=4).over_batch(
        posts.extract_hashtags(posts_df)
    )
    assert_rows_equal(
        top_hashtags_df.drop("window_start"),
        [(1, "#a", 2), (2, "#", 1), (3, "#A", 1), (4, "#a,", 1)],
    )


def test_post_length_counts_utf16_code_units_or_code_points(frame):
    posts_df = frame(POSTS_SCHEMA, [(1, NOON, "a😀"), (2, NOON, ""), (3, NOON, None)])
    for utf16, total_length in ((True, 3), (False, 2)):
        lengths_df = posts.mean_length(TUMBLING_WINDOWS).over_batch(
            posts.compute_post_lengths(posts_df, utf16)
        )
        assert_rows_equal(
            lengths_df.drop("window_start"), [(2, total_length, total_length / 2)]
        )


@pytest.mark.parametrize("max_listed", [100, 1])
def test_keyword_filter_matches_whole_words_case_insensitively(frame, max_listed):
    matching = ["WORD word", "x Été", "x Été", "ΟΔΟΣ", "İz", "Key", "a.c"]
    non_matching = [
        "#word",
        "word,",
        "a\tword",
        "two words",
        "οδοσ",
        "iz",
        "abc",
        "",
        None,
    ]
    keywords = [
        "Word",
        "word",
        "éTÉ",
        "οδος",
        "i̇z",
        "key",
        "a.c",
        "two words",
        "",
        None,
    ]
    keywords_df = frame("term string", [(keyword,) for keyword in keywords])
    posts_df = frame(
        POSTS_SCHEMA, [(1, NOON, text) for text in matching + non_matching]
    )
    assert_rows_equal(
        posts.build_keyword_filter(keywords_df, max_listed)(posts_df).select(
            "post_text"
        ),
        [(t,) for t in matching],
    )
    assert posts.build_keyword_filter(["", None])(posts_df).count() == posts_df.count()


@pytest.mark.parametrize(
    ("ids", "estimate"), [((1, 12, 40), 8), ((0, 524289), 1), ((-(2**59),), 2**59)]
)
def test_flajolet_martin_estimate(frame, ids, estimate):
    lines_df = frame(
        "received_at timestamp, line string", [(NOON, str(user_id)) for user_id in ids]
    )
    actual_df = visitors.fm_distinct_estimate(TUMBLING_WINDOWS).over_batch(
        visitors.extract_visits(lines_df)
    )
    assert_rows_equal(actual_df.select("estimate"), [(estimate,)])


def test_hashing_corrects_estimate_for_non_uniform_ids(spark):
    odd_ids_df = spark.range(1, 8192, 2).selectExpr(
        "timestamp_seconds(0) AS ts", "id AS user_id"
    )
    estimate = (
        visitors.fm_distinct_estimate(TUMBLING_WINDOWS, hashed=True)
        .over_batch(odd_ids_df)
        .first()
        .estimate
    )
    assert 4096 / 16 <= estimate <= 4096 * 16


def test_restart_with_different_window_config_is_rejected(spark, odd_folder, tmp_path):
    source = StreamSource(get_table_path(odd_folder, "posts"), interval=None)
    jobs.post_length(spark, source, str(tmp_path)).finish()
    with pytest.raises(ValueError, match="other windows"):
        jobs.post_length(spark, source, str(tmp_path), SlidingWindows(60, 3))


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(5, 2)
