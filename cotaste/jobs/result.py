"""Return types for batch and streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class JobResult:
    """A batch job's output rows and its quality metrics, if any."""

    rows: DataFrame
    report: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()
