"""Test reading, validating and upserting rating files. The data is synthetic, and some is deliberately malformed."""

import gzip
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cotaste.jobs import ratings as jobs
from cotaste.sources import keyed_table, readers
from cotaste.sources.keyed_table import KeyedTable
from cotaste.sources.lines import read_numbered_lines
from cotaste.sources.rating_files import MalformedLineError
from tests.support import (
    RATING_LOG_SCHEMA,
    assert_rows_equal,
    collect_tuples,
    write_lines,
)

HEADER = "user,item,rating,time"


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    write_lines(tmp_path / "a.csv", range(1, 11))
    write_lines(tmp_path / "b.csv", range(11, 501))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"501\r\n502"))
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.select("line_id", "line"),
        [(line_id, str(line_id)) for line_id in range(1, 503)],
    )


def test_empty_file_returns_no_ratings(spark, tmp_path):
    assert_rows_equal(
        readers.read_ratings(spark, write_lines(tmp_path / "empty.csv", [])), []
    )


def test_header_is_skipped_in_each_file_with_same_name(spark, tmp_path):
    write_lines(tmp_path / "monday/pairs.csv", ["who,what", "u,1"])
    write_lines(
        tmp_path / "tuesday/pairs.csv", ["who,what", '"v", 02,x', "who,what", ",3", "w"]
    )
    pairs_df = readers.read_basket_pairs(spark, f"{tmp_path}/*/pairs.csv")
    assert_rows_equal(pairs_df, [("u", "1"), ('"v"', " 02"), ("who", "what")])


def test_csv_and_parquet_inputs_return_same_ratings(spark, frame, tmp_path):
    rows = [(2, 7, 2**40, 4.5), (4, -1, 3, 0.0)]
    frame(RATING_LOG_SCHEMA, rows).write.parquet(str(tmp_path / "table"))
    path = write_lines(
        tmp_path / "r.csv", [HEADER, f"007,{2**40},4.5,", HEADER, "-1,+3,0,yesterday"]
    )
    assert_rows_equal(readers.read_ratings(spark, path), rows)
    assert_rows_equal(readers.read_ratings(spark, str(tmp_path / "table")), rows)


@pytest.mark.parametrize("line", ["", "1,2,3", "1, 2,3,4", "1,2,NaN,4"])
def test_malformed_line_raises_with_file_name_and_line_number(spark, tmp_path, line):
    write_lines(tmp_path / "first.csv", [HEADER, "1,2,3,4"])
    write_lines(tmp_path / "second.csv", [HEADER, "1,2,3,4", line])
    with pytest.raises(MalformedLineError, match="second.csv, line 3 "):
        readers.read_ratings(spark, str(tmp_path))


def test_validation_reports_errors_and_raises_in_strict_mode(spark, tmp_path):
    path = write_lines(
        tmp_path / "holdout.csv", ["u,i,r", "1,2,3", "1,2,x", "u,i,r", "1,2,3,4"]
    )
    assert_rows_equal(
        jobs.validate_rating_files(spark, path).rows,
        [("holdout.csv", 2, 1, 1, 1, 3, False)],
    )
    with pytest.raises(MalformedLineError, match="holdout.csv, line 3 .*bad_number"):
        jobs.validate_rating_files(spark, path, strict=True)


def test_load_rating_files_is_idempotent(spark, tmp_path):
    write_lines(tmp_path / "in/holdout.csv", ["u,i,r", "1,2,3"])
    write_lines(tmp_path / "in/ratings.csv", [HEADER, "4,5,1.5,0", "4,5"])
    for _ in range(2):
        jobs.load_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected_by_table = {
        "holdout": (2, 1, 2, 3.0),
        "ratings": (4, 4, 5, 1.5),
        "quarantine": (5, "ratings.csv", "4,5", "bad_width"),
    }
    for name, row in expected_by_table.items():
        assert_rows_equal(spark.read.parquet(str(tmp_path / "out" / name)), [row])


def test_item_pairs_are_read_with_optional_score(spark, tmp_path):
    pairs_df = readers.read_item_pairs(
        spark, write_lines(tmp_path / "pairs.txt", ["1,2,5.0E-4", "3,4", "5,6,"])
    )
    assert_rows_equal(pairs_df, [(1, 2, 0.0005), (3, 4, None), (5, 6, None)])


@pytest.mark.parametrize("line", ["1", "1,x", "1,2,x", "1,2,3,4"])
def test_malformed_item_pair_raises(spark, tmp_path, line):
    with pytest.raises(PySparkException, match="Malformed item pair in pairs.txt"):
        readers.read_item_pairs(
            spark, write_lines(tmp_path / "pairs.txt", [line])
        ).select("id_a").collect()


def test_upsert_ratings_is_idempotent(spark, tmp_path):
    log_path = write_lines(
        tmp_path / "log.csv", [HEADER, "1,1,1,", "1,1,2,", "1,2,3,", "1,3,4,"]
    )
    updates_path = write_lines(
        tmp_path / "ratings-1.csv",
        [HEADER, "1,2,1,", "1,2,5,", "1,3,4,", "2,2,2,", "x"],
    )
    expected = [
        (1, 1, 2.0, "kept"),
        (1, 2, 5.0, "updated"),
        (1, 3, 4.0, "kept"),
        (2, 2, 2.0, "inserted"),
    ]
    output_path = str(tmp_path / "table")
    assert_rows_equal(
        jobs.upsert_ratings(spark, log_path, updates_path, output_path).rows, expected
    )
    rerun_result = jobs.upsert_ratings(spark, log_path, updates_path, output_path)
    assert_rows_equal(rerun_result.rows, [(*row[:3], "kept") for row in expected])
    assert_rows_equal(
        jobs.open_current_ratings_table(spark, output_path).read(),
        [row[:3] for row in expected],
    )


def test_uncommitted_upsert_is_invisible_and_can_be_retried(spark, frame, tmp_path):
    schema = "key bigint, value string"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema)
    table.upsert(frame(schema, [(1, "old")]))
    frame(schema, [(1, "half"), (2, "half")]).write.parquet(str(tmp_path / "version=1"))
    assert_rows_equal(table.read(), [(1, "old")])
    table.upsert(frame(schema, [(1, "new")]))
    assert_rows_equal(table.read(), [(1, "new")])


def test_full_snapshots_limit_versions_scanned_on_read(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 3)
    schema, expected = "key bigint, value bigint", {}
    table = KeyedTable(spark, str(tmp_path), ["key"], schema)
    for version in range(6):
        changes = {0: version, version + 1: None}
        table.upsert(frame(schema, changes.items()))
        expected |= changes
        assert dict(collect_tuples(table.read())) == expected
    assert table.superseded_folders() == [
        f"{tmp_path}/version={version}" for version in range(3)
    ]


@pytest.mark.parametrize("additive", [False, True])
def test_large_table_is_fully_compacted_at_increasing_intervals(
    spark, frame, tmp_path, monkeypatch, additive
):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 3)
    schema = "key bigint, value bigint"
    expected = Counter() if additive else {}
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, additive=additive)
    for version in range(10):
        changes = (
            {0: version, version: -1, -version: 5}
            if version
            else dict.fromkeys(range(1000), 1)
        )
        table.upsert(frame(schema, changes.items()))
        expected.update(changes)
        if version == 7:
            assert dict(collect_tuples(table.read())) == dict(expected)
            assert table.superseded_folders() == [
                f"{tmp_path}/version={v}" for v in (0, 1, 2, 4, 5)
            ]
    assert dict(collect_tuples(table.read())) == dict(expected)
    assert [
        v for v in range(10) if len(pq.read_table(tmp_path / f"version={v}")) > 7
    ] == [0, 3, 9]
