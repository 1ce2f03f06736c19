"""Plain Parquet tables with idempotent micro-batch writes."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotaste.plans.ordering import top_k
from cotaste.sources.filesystem import HadoopPath, join_path


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to the table as partition ``batch=N``; a replay overwrites that partition."""
    rows.write.parquet(join_path(path, f"batch={batch_id}"), mode="overwrite")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's output table with the given schema; the result is empty before the first batch."""
    if not HadoopPath(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("period", "batch")


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    names = HadoopPath(spark, path).names()
    return sorted(
        int(name.split("=")[1]) for name in names if name.startswith(f"{column}=")
    )


class AffectedPeriods(NamedTuple):
    """The sorted periods affected by a batch, and its latest epoch second (``None`` for an empty batch)."""

    periods: list[int]
    newest: int | None


class TimePartitionedTable:
    """A table partitioned by ``period``, a fixed time interval identified by its start in epoch seconds.

    A batch reads and writes only the partitions it affects, so its cost does not grow with the
    age of the stream.
    """

    def __init__(self, spark: SparkSession, path: str, period_seconds: int):
        self._spark = spark
        self._period_seconds = period_seconds
        self.path = path

    def period_of(self, epoch_expr: str) -> str:
        """Return a SQL expression that floors epoch seconds to the start of their period."""
        return f"({epoch_expr} - pmod({epoch_expr}, {self._period_seconds}))"

    def periods(self) -> list[int]:
        """List all stored periods in ascending order."""
        return _list_partition_values(self._spark, self.path, "period")

    def read(self, periods: Iterable[int], schema: StructType | str) -> DataFrame:
        """Read the given periods, skipping missing partitions; at least one must exist."""
        partition_dirs = [
            join_path(self.path, f"period={period}") for period in periods
        ]
        existing_dirs = [
            path for path in partition_dirs if HadoopPath(self._spark, path).exists()
        ]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*existing_dirs)
        )

    def append(
        self, rows: DataFrame, epoch_expr: str, batch_id: int, reach: int = 0
    ) -> AffectedPeriods:
        """Append a batch, overwriting any previous attempt, and return the affected periods.

        A row affects its own period and the period containing the time ``reach`` seconds earlier.
        """
        observation = Observation()
        current = self.period_of(epoch_expr)
        lookback = self.period_of(f"{epoch_expr} - {reach}")
        periods = F.expr(
            f"sort_array(array_union(collect_set({current}), collect_set({lookback}))) AS periods"
        )
        observed = rows.observe(
            observation, periods, F.expr(f"max({epoch_expr}) AS newest")
        )
        self._write(observed, epoch_expr, batch=batch_id)
        return AffectedPeriods(**observation.get)

    def _write(self, rows: DataFrame, epoch_expr: str, **partition_values: int) -> None:
        partition_exprs = (
            f"{value} AS {name}" for name, value in partition_values.items()
        )
        with_partitions = rows.selectExpr(
            "*", f"{self.period_of(epoch_expr)} AS period", *partition_exprs
        )
        writer = with_partitions.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=["period", *partition_values]
        )


class MergeOnReadTable(TimePartitionedTable):
    """A table where each batch appends its changed rows and reads keep the latest batch per ``key``.

    The first key column must be a timestamp. Each period is subpartitioned by ``newest``, an upper bound
    on the batch's timestamps in epoch seconds. A time-range read therefore prunes other periods and any
    batch that ended before the range, however long the stream has run. Later batches never modify
    existing files, so a result stays readable while the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_seconds: int,
        schema: str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, period_seconds)
        self._schema, self._key = schema, key

    def publish(self, rows: DataFrame, batch_id: int, newest: int) -> None:
        """Write a batch with no rows after epoch second ``newest``, overwriting any previous attempt."""
        self._write(
            rows, f"unix_seconds({self._key[0]})", newest=newest, batch=batch_id
        )

    def _newest_seconds(self, period: int) -> list[int]:
        return _list_partition_values(
            self._spark, join_path(self.path, f"period={period}"), "newest"
        )

    def _folders(self, start: float, end: float) -> list[str]:
        """List the partition directories that may contain rows in the epoch-second range ``[start, end)``."""
        periods = [period for period in self.periods() if period < end]
        start_index = bisect_right(periods, start)
        partitions = [f"period={period}" for period in periods[start_index:]]
        if start_index:
            bounds = self._newest_seconds(first_period := periods[start_index - 1])
            partitions += [
                f"period={first_period}/newest={bound}"
                for bound in bounds
                if bound >= start
            ]
        return [join_path(self.path, partition) for partition in partitions]

    def current(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally restricted to the time range ``[since, until)``."""
        start = since.timestamp() if since else -math.inf
        end = until.timestamp() if until else math.inf
        if not (partition_dirs := self._folders(start, end)):
            return self._spark.createDataFrame([], self._schema)
        reader = self._spark.read.schema(f"{self._schema}, batch bigint").option(
            "basePath", self.path
        )
        versions = reader.parquet(*partition_dirs).drop("period", "newest")
        time_column = F.col(self._key[0])
        versions = versions.filter(time_column >= since) if since else versions
        versions = versions.filter(time_column < until) if until else versions
        return top_k(versions, self._key, "batch DESC", 1, "version").drop(
            "batch", "version"
        )

    def latest(self, seconds: int) -> DataFrame:
        """Read the current rows for the last ``seconds`` seconds, ending at the newest published time."""
        *_, newest = next(
            filter(None, map(self._newest_seconds, reversed(self.periods()))), [0]
        )
        return self.current(
            since=datetime.fromtimestamp(newest - seconds + 1, timezone.utc)
        )
