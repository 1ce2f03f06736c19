"""Test time-range reads of a stream's window table: the rows returned and the files scanned."""

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotaste import cli
from cotaste.streaming import posts
from cotaste.streaming.windows import SlidingWindows, WindowTable
from tests.support import assert_rows_equal, collect_tuples, write_lines

TAG_EVENTS_SCHEMA = "ts timestamp, tag string"


def from_epoch_seconds(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)


@pytest.mark.parametrize(
    "statistic",
    [posts.hashtag_counts(SlidingWindows()), posts.top_hashtags(SlidingWindows(), k=2)],
)
def test_time_range_reads_match_batch_result(spark, frame, tmp_path, statistic):
    table = WindowTable(spark, str(tmp_path), statistic)
    rng = random.Random(1)
    events = []
    assert_rows_equal(table.read_newest(), [])
    # Two batches arrive late, one of them only partially, and there is a long gap in event time.
    for batch_id, time_ranges in enumerate(
        [[(-50, 250)], [(250, 500)], [(100, 260)], [(470, 490), (2000, 2170)]]
    ):
        batch = [
            (from_epoch_seconds(rng.uniform(*time_range)), rng.choice("abc"))
            for time_range in time_ranges
            for _ in range(40)
        ]
        table.update(frame(TAG_EVENTS_SCHEMA, batch), batch_id)
        events += batch
    expected = collect_tuples(statistic.over_batch(frame(TAG_EVENTS_SCHEMA, events)))
    for since, until in [
        (None, None),
        (None, 0),
        (240, 480),
        (239.5, 240.5),
        (255, None),
        (900, 1000),
    ]:
        start, end = since or -1e9, 1e9 if until is None else until
        expected_in_range = [row for row in expected if start <= row[0] / 1e6 < end]
        assert_rows_equal(
            table.read(from_epoch_seconds(since), from_epoch_seconds(until)),
            expected_in_range,
        )
    latest_start = max(expected)[0]
    for seconds in (1, 2, 3, 120, 10_000):
        assert_rows_equal(
            table.read_newest(seconds),
            [row for row in expected if row[0] > latest_start - seconds * 1e6],
        )


def test_files_scanned_for_latest_windows_stay_constant_as_batches_accumulate(
    spark, frame, tmp_path
):
    """Only every hundredth batch goes through the stream; for speed, the rest are written directly in the same layout."""
    table = WindowTable(spark, str(tmp_path), posts.hashtag_counts(SlidingWindows()))
    file_counts = []
    for batch_id in range(1, 401):
        if batch_id % 100 == 0:
            table.update(
                frame(TAG_EVENTS_SCHEMA, [(from_epoch_seconds(2 * batch_id), "#a")]),
                batch_id,
            )
            file_counts.append(
                (
                    len(table.read_newest(20).inputFiles()),
                    len(table.read().inputFiles()),
                )
            )
            assert table.read_newest(20).count() == 10
            continue
        window_starts = range(2 * batch_id - 118, 2 * batch_id + 1, 2)
        common_fields = {
            "tag": "#a",
            "n": 1,
            "newest": window_starts[-1],
            "batch": batch_id,
        }
        rows = [
            {
                "window_start": from_epoch_seconds(start),
                "period": start // 240 * 240,
                **common_fields,
            }
            for start in window_starts
        ]
        pq.write_to_dataset(
            pa.Table.from_pylist(rows),
            tmp_path / "windows",
            ["period", "newest", "batch"],
        )
    assert [n_latest_files for n_latest_files, _ in file_counts] == [
        10
    ] * 4 and file_counts[-1][1] > 400


def test_hashtag_counts_are_exported_from_stream_output(spark, tmp_path, capsys):
    # The posts are synthetic test data.
    lines = [
        f'{{"received_at": "2024-06-01T{hour}:00:00Z", "post_text": "#at{hour}"}}'
        for hour in (10, 12)
    ]
    input_path = write_lines(tmp_path / "inbox/1.json", lines)
    stream_output_path = tmp_path / "tags"
    export_path = tmp_path / "out"
    cli.main(
        [
            "stream-hashtag-counts",
            input_path,
            str(stream_output_path),
            "--format",
            "json",
            "--once",
        ]
    )

    def export_and_count_by_tag(*options):
        cli.main(
            [
                "export-hashtag-counts",
                str(stream_output_path),
                str(export_path),
                *options,
            ]
        )
        return spark.read.parquet(str(export_path)).groupBy("tag").count()

    assert_rows_equal(export_and_count_by_tag(), [("#at12", 60)])
    time_range_args = (
        "--since",
        "2024-06-01T09:59:50",
        "--until",
        "2024-06-01T12:00+02:00",
    )
    assert_rows_equal(export_and_count_by_tag(*time_range_args), [("#at10", 5)])
    with pytest.raises(SystemExit):
        cli.main(["export-hashtag-counts", str(tmp_path / "inbox"), str(export_path)])
    assert "not the output folder of a stream" in capsys.readouterr().err
