"""Sliding-window aggregations, computed in batch, as a watermarked stream, or as a materialized table.

Events are first pre-aggregated into panes, the intervals between consecutive window starts. Only
these partial aggregates are replicated across overlapping windows, so later stages are unaffected
by the event rate or by hot keys.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.plans.sizing import fan_out
from cotaste.plans.skew import lookup_join
from cotaste.sources.filesystem import HadoopPath, join_path
from cotaste.streaming.tables import TimePartitionedTable, MergeOnReadTable

# Default window length and slide interval.
WINDOW_SECONDS = 120
SLIDE_SECONDS = 2

# A batch reads panes in whole periods: shorter periods mean cheaper reads, longer ones fewer files.
MIN_PERIOD_SECONDS = 240
# Bump whenever a change makes existing state directories impossible to resume from.
_LAYOUT_VERSION = "v2"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` seconds that start at every multiple of ``slide`` since the epoch."""

    length: int = WINDOW_SECONDS
    slide: int = SLIDE_SECONDS

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "The window length must be a positive multiple of the slide."
            )

    @property
    def period(self) -> int:
        """The range of window starts computed and stored together, in seconds; at least one window length."""
        return -(-MIN_PERIOD_SECONDS // self.length) * self.length


@dataclass(frozen=True)
class WindowStatistic:
    """A mergeable aggregate over events with a timestamp column ``ts``.

    ``summaries`` maps each column name to a SQL aggregate over events and the function that merges
    its partial results. ``finish`` transforms the merged aggregates into ``schema``. If it ranks
    the keys within a window, ``rank`` names the rank column.
    """

    windows: SlidingWindows
    schema: str
    summaries: Mapping[str, tuple[str, str]]
    keys: tuple[str, ...] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda merged: merged
    rank: str | None = None

    @property
    def row_key(self) -> list[str]:
        """The primary key columns of the result."""
        return ["window_start", *([self.rank] if self.rank else self.keys)]

    def _of_events(self) -> list:
        return [
            F.expr(f"{agg_expr} AS {name}")
            for name, (agg_expr, _) in self.summaries.items()
        ]

    def panes(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events by key and ``pane``, the start of their slide interval in epoch seconds."""
        pane = F.expr(
            f"unix_seconds(ts) - pmod(unix_seconds(ts), {self.windows.slide}) AS pane"
        )
        return (
            events.filter("ts IS NOT NULL")
            .groupBy(pane, *self.keys)
            .agg(*self._of_events())
        )

    def from_panes(
        self, panes: DataFrame, changed_panes: DataFrame | None = None
    ) -> DataFrame:
        """Merge panes into windows, computing only the rows affected by ``changed_panes`` if given."""
        slide = self.windows.slide
        period = self.windows.period
        min_start = f"(pane - {self.windows.length - slide})"
        target_periods = f"explode(sequence({min_start} - pmod({min_start}, {period}), pane, {period})) AS target"
        starts = f"sequence(greatest({min_start}, target), least(pane, target + {period - 1}), {slide})"
        panes = panes.selectExpr("pane", *self.keys, *self.summaries, target_periods)
        if changed_panes is not None:
            keys = () if self.rank else self.keys
            stale_windows = (
                changed_panes.select("pane", *keys)
                .distinct()
                .selectExpr("*", target_periods)
                .selectExpr("*", f"explode({starts}) AS start")
                .groupBy("target", *keys)
                .agg(F.expr("collect_set(start) AS stale"))
            )
            panes = lookup_join(panes, {("target", *keys): stale_windows})
            starts = f"array_intersect({starts}, stale)"
        # Repartition the panes before exploding them, so the window aggregation needs no further shuffle.
        merged = (
            fan_out(panes, "target", *self.keys)
            .selectExpr("*", f"explode({starts}) AS start")
            .groupBy("target", *self.keys, "start")
            .agg(
                *(
                    F.expr(f"{merge_fn}({name}) AS {name}")
                    for name, (_, merge_fn) in self.summaries.items()
                )
            )
            .selectExpr(
                "timestamp_seconds(start) AS window_start", *self.keys, *self.summaries
            )
        )
        return self.finish(merged)

    def over_batch(self, events: DataFrame) -> DataFrame:
        """Compute all windows over a static DataFrame of events."""
        return self.from_panes(self.panes(events))

    def over_stream(self, events: DataFrame, watermark: str) -> DataFrame:
        """Aggregate a stream using Spark's state store, for use with any sink.

        Events later than ``watermark`` may be dropped; use a ``WindowTable`` to keep them all. Ranking
        in ``finish`` is not supported here; apply it to each micro-batch of the append-mode output.
        """
        window = F.window(
            "ts", f"{self.windows.length} seconds", f"{self.windows.slide} seconds"
        )
        merged = (
            events.withWatermark("ts", watermark)
            .groupBy(window, *self.keys)
            .agg(*self._of_events())
        )
        return self.finish(
            merged.selectExpr(
                "window.start AS window_start", *self.keys, *self.summaries
            )
        )


def _require_compatible_state(
    spark: SparkSession, output_dir: str, statistic: WindowStatistic
) -> None:
    """Refuse to continue from panes that were summarised for another statistic or other windows."""
    prefix, windows = "_STATISTIC_", statistic.windows
    marker_parts = [
        *statistic.keys,
        *statistic.summaries,
        windows.length,
        windows.slide,
        _LAYOUT_VERSION,
    ]
    expected_marker = prefix + "_".join(map(str, marker_parts))
    markers = [
        name
        for name in HadoopPath(spark, output_dir).names()
        if name.startswith(prefix)
    ]
    if not markers:
        HadoopPath(spark, join_path(output_dir, expected_marker)).touch()
    elif markers != [expected_marker]:
        raise ValueError(
            f"{output_dir!r} has another layout, another statistic or other windows ({markers[0]})."
        )


def open_window_results(
    spark: SparkSession, output_dir: str, statistic: WindowStatistic
) -> MergeOnReadTable:
    """Open the results table in a stream's output directory; the stream may still be running elsewhere."""
    path = join_path(output_dir, "windows")
    return MergeOnReadTable(
        spark, path, statistic.windows.period, statistic.schema, statistic.row_key
    )


class WindowTable:
    """A statistic's current value for every window, materialized as the Parquet table ``output_dir/windows``.

    State is a log of pane aggregates on shared storage rather than in memory, so no watermark is
    needed: however late an event arrives, the affected rows are recomputed and appended with their
    ``batch`` ID. With ``echo``, each batch also prints the window that ends with its latest pane.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        statistic: WindowStatistic,
        echo: bool = False,
    ):
        _require_compatible_state(spark, output_dir, statistic)
        self._spark = spark
        self._echo = echo
        self._statistic = statistic
        self._panes = TimePartitionedTable(
            spark, join_path(output_dir, "panes"), statistic.windows.period
        )
        self._windows = open_window_results(spark, output_dir, statistic)

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and upsert the windows it may have changed."""
        panes = self._statistic.panes(events)
        windows = self._statistic.windows
        stale_periods, latest_pane = self._panes.append(
            panes, "pane", batch_id, reach=windows.length - windows.slide
        )
        if not stale_periods:
            return
        # A window can start in one period and end in the next.
        required_periods = {
            *stale_periods,
            *(period + windows.period for period in stale_periods),
        }
        stored = self._panes.read(required_periods, panes.schema)
        updates = self._statistic.from_panes(
            stored, stored.filter(f"batch = {batch_id}") if batch_id else None
        )
        self._windows.publish(updates, batch_id, latest_pane)
        if self._echo:
            start = datetime.fromtimestamp(
                latest_pane + windows.slide - windows.length, timezone.utc
            )
            self.read(start, start + timedelta(seconds=1)).sort(
                self._statistic.row_key
            ).show(truncate=False)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the windows published so far, including open ones, optionally filtered by start time.

        ``since`` is inclusive and ``until`` is exclusive. Only files relevant to that range are read.
        """
        return self._windows.current(since, until)

    def read_newest(self, seconds: int | None = None) -> DataFrame:
        """Return the windows that start in the last ``seconds``; by default, those containing the latest event."""
        return self._windows.latest(seconds or self._statistic.windows.length)
