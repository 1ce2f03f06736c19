"""Distinct visitor counts over a stream of user IDs, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.functions.numeric import trailing_zero_bits
from cotaste.functions.text import parse_strict_integer
from cotaste.sources.filesystem import join_path
from cotaste.streaming.tables import TimePartitionedTable, MergeOnReadTable
from cotaste.streaming.windows import (
    MIN_PERIOD_SECONDS,
    SlidingWindows,
    WindowStatistic,
)

# 2**14 HyperLogLog registers use at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
_SKETCH_AGG_EXPR = f"hll_sketch_agg(user_id, {SKETCH_BITS})"
_ESTIMATE_SCHEMA = "window_start timestamp, estimate bigint"


def parse_ids(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into a ``user_id`` column, which is null unless the line is exactly one integer."""
    return lines.selectExpr("*", f"{parse_strict_integer('line')} AS user_id")


def extract_visits(lines: DataFrame) -> DataFrame:
    """Return ``ts, user_id`` for each line that is a valid ID."""
    return (
        parse_ids(lines)
        .filter("user_id IS NOT NULL")
        .selectExpr("received_at AS ts", "user_id")
    )


def fm_distinct_estimate(
    windows: SlidingWindows, hashed: bool = False
) -> WindowStatistic:
    """Build the Flajolet-Martin estimate: 2 to the power of the maximum trailing zero bits of any ID.

    Raw IDs are used by default. Set ``hashed`` for IDs whose low bits are not random.
    """
    id_expr = "shiftrightunsigned(xxhash64(user_id), 1)" if hashed else "user_id"
    return WindowStatistic(
        windows,
        _ESTIMATE_SCHEMA,
        {"zeros": (f"max({trailing_zero_bits(id_expr)})", "max")},
        finish=lambda merged: merged.selectExpr(
            "window_start", "shiftleft(1L, zeros) AS estimate"
        ),
    )


def distinct_visitors(windows: SlidingWindows) -> WindowStatistic:
    """Build a HyperLogLog estimate of the number of distinct IDs per window."""
    return WindowStatistic(
        windows,
        _ESTIMATE_SCHEMA,
        {"sketch": (_SKETCH_AGG_EXPR, "hll_union_agg")},
        finish=lambda merged: merged.selectExpr(
            "window_start", "hll_sketch_estimate(sketch) AS estimate"
        ),
    )


def _merged(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    merge_exprs = F.expr("sum(n_lines) AS n_lines"), F.expr(
        "hll_union_agg(sketch) AS sketch"
    )
    return partial_aggs.groupBy(*keys).agg(*merge_exprs)


def _compute_running_totals(minute_aggs: DataFrame, start: int, end: int) -> DataFrame:
    """Compute cumulative aggregates per minute between two epoch seconds, as a parallel prefix scan.

    The time range is bisected recursively. A minute's predecessors are covered by the left siblings
    of the right halves that contain it, so it needs at most one partial aggregate per level.
    """
    n_levels = ((end - start) // 60).bit_length()
    half_index = f"shiftright((unix_seconds(minute_start) - {start}) DIV 60, level)"
    by_level = minute_aggs.selectExpr(
        "*", f"explode(sequence(0, {n_levels - 1})) AS level"
    ).selectExpr(
        "*", f"{half_index} DIV 2 AS stretch", f"{half_index} % 2 = 1 AS is_right"
    )
    left_aggs = _merged(by_level.filter("NOT is_right"), "level", "stretch")
    right_minutes = by_level.filter("is_right").select(
        "minute_start", "level", "stretch"
    )
    preceding_aggs = right_minutes.join(left_aggs, ["level", "stretch"]).drop(
        "level", "stretch"
    )
    return _merged(minute_aggs.unionByName(preceding_aggs), "minute_start")


class RunningVisitors:
    """Cumulative visit and distinct visitor counts, stored in the table ``output_dir/totals``.

    Each minute's row stores its cumulative sketch, so a batch resumes from the last row before the
    earliest period it affects.
    """

    _TOTALS = "minute_start timestamp, n_lines bigint, estimate bigint, sketch binary"
    _SECOND = "unix_seconds(minute_start)"

    def __init__(self, spark: SparkSession, output_dir: str):
        self._minutes = TimePartitionedTable(
            spark, join_path(output_dir, "minutes"), MIN_PERIOD_SECONDS
        )
        self._totals = MergeOnReadTable(
            spark,
            join_path(output_dir, "totals"),
            MIN_PERIOD_SECONDS,
            self._TOTALS,
            ["minute_start"],
        )
        self._periods = self._minutes.periods()

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of visits and upsert the totals for the minutes it may have changed."""
        minute = F.expr(
            "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 60)) AS minute_start"
        )
        new_aggs = events.groupBy(minute).agg(
            F.expr("count(*) AS n_lines"), F.expr(f"{_SKETCH_AGG_EXPR} AS sketch")
        )
        affected_periods = self._minutes.append(
            new_aggs, self._SECOND, batch_id
        ).periods
        if not affected_periods:
            return
        self._periods = sorted({*self._periods, *affected_periods})
        n_unchanged = self._periods.index(affected_periods[0])
        minute_aggs = _merged(
            self._minutes.read(self._periods[n_unchanged:], new_aggs.schema),
            "minute_start",
        )
        start = self._periods[max(n_unchanged - 1, 0)]
        if n_unchanged:
            prior_totals = self._totals.read([start], self._TOTALS).sort(
                F.desc("minute_start"), F.desc("batch")
            )
            minute_aggs = minute_aggs.union(
                prior_totals.limit(1).select(*minute_aggs.columns)
            )
        end = self._periods[-1] + MIN_PERIOD_SECONDS
        updates = _compute_running_totals(minute_aggs, start, end).filter(
            f"{self._SECOND} >= {affected_periods[0]}"
        )
        updates = updates.selectExpr("*", "hll_sketch_estimate(sketch) AS estimate")
        self._totals.publish(updates, batch_id, newest=end - 1)

    def read(self) -> DataFrame:
        """Return ``minute_start, n_lines, estimate`` for every minute with at least one visit."""
        return self._totals.current().drop("sketch")
