"""Helpers for reading streams with explicit schemas and starting streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotaste.sources.filesystem import HadoopPath

DEFAULT_INTERVAL = "2 seconds"
RECORD_FORMATS = ("parquet", "orc", "json", "csv")

# The text column must come last in each schema.
POST_SCHEMA = {
    "post_id": "bigint",
    "received_at": "timestamp",
    "posted_at": "timestamp",
    "post_text": "string",
}
VISITOR_SCHEMA = {"line_id": "bigint", "received_at": "timestamp", "line": "string"}
LINE_SCHEMA = {"line": "string"}


@dataclass(frozen=True)
class StreamSource:
    """Configuration for a streaming source and its trigger interval.

    ``format`` is either a record format, read with an explicit schema, or a line-based source such as
    ``text``, ``socket`` or ``kafka``. With ``interval=None``, a job processes the available data and stops.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    interval: str | None = DEFAULT_INTERVAL


def _resolve_watch_path(spark: SparkSession, path: str | None) -> str | None:
    """Convert a single-file path to a glob, since file sources only watch directories and globs."""
    if path is None or not HadoopPath(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"


def read_record_stream(
    spark: SparkSession, feed: StreamSource, schema: Mapping[str, str]
) -> DataFrame:
    """Read a stream of structured record files with the given schema."""
    if feed.format not in RECORD_FORMATS:
        raise ValueError(
            f"This feed needs one of the formats {RECORD_FORMATS}, not {feed.format!r}"
        )
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    return spark.readStream.load(
        _resolve_watch_path(spark, feed.path), feed.format, ddl, **feed.options
    )


def read_text_stream(
    spark: SparkSession, feed: StreamSource, schema: Mapping[str, str]
) -> DataFrame:
    """Read a stream of records or plain lines into a schema whose last column holds the text.

    For plain lines, ``received_at`` is the source's timestamp or, if it has none, the file modification
    time, which is stable across replays. Columns other than ``received_at`` and the text are null.
    """
    if feed.format in RECORD_FORMATS:
        return read_record_stream(spark, feed, schema)
    options = {"includeTimestamp": "true", **feed.options}
    lines = spark.readStream.load(
        _resolve_watch_path(spark, feed.path), feed.format, **options
    )
    arrival_column = (
        "timestamp"
        if "timestamp" in lines.columns
        else "_metadata.file_modification_time"
    )
    source_columns = {"received_at": arrival_column, list(schema)[-1]: "value"}
    return lines.selectExpr(
        *(
            f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def write_stream(
    rows: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    **options: str,
) -> StreamingQuery:
    """Start a streaming query that writes to a sink format or a ``foreachBatch`` function.

    After a failure, the last batch is replayed with the same batch ID, so the function must be
    idempotent. ``options`` are passed to ``DataStreamWriter.start``.
    """
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format(sink)
    return writer.start(**options)
