"""Test helpers for comparing results and reading output files."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa

from cotaste.plans.scratch import store_with_count

RATING_LOG_SCHEMA = "line_id bigint, user_id bigint, item_id bigint, rating double"
RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
USER_ITEM_SCHEMA = "user_id bigint, item_id bigint"
PAIRS_SCHEMA = "id_a bigint, id_b bigint"
EDGES_SCHEMA = "src bigint, dst bigint"


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps as epoch microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, abs_tol=2e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(result, expected):
    """Assert that a result equals the expected rows, ignoring order and allowing a small float tolerance."""
    actual = sorted(collect_tuples(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that a result has the same column names and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir)
    table = result if isinstance(result, pa.Table) else result.toArrow()
    assert table.column_names == expected.column_names
    assert_rows_equal(table, collect_tuples(expected))


def list_part_files(output_dir):
    """Return the part files in an output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def read_output_text(output_dir):
    """Return the concatenated text of all part files in an output directory."""
    return "".join(
        part.read_text(encoding="utf-8") for part in list_part_files(output_dir)
    )


def write_lines(path, lines):
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def traffic(spark):
    """Collect shuffle and output metrics for the Spark jobs run inside the block.

    The yielded object is populated on exit: ``bytes`` and ``rows`` are the shuffle write totals,
    and ``rows_written`` is the number of rows written to files.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)


def spy_materialized_row_counts(monkeypatch, *modules):
    """Patch ``store`` in the given modules and return a list that records each materialized row count."""
    counts = []

    def store_and_count(df):
        materialized_df, n_rows = store_with_count(df)
        counts.append(n_rows)
        return materialized_df

    for module in modules:
        monkeypatch.setattr(module, "store", store_and_count)
    return counts
