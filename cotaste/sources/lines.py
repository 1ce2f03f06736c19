"""Readers for raw lines stored in text files or, unparsed, in a Parquet table."""

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.plans.scratch import store
from cotaste.sources.filesystem import HadoopPath

# Two Unicode noncharacters. They should never occur in text, so each line parses as a single CSV field.
_NO_SEPARATOR = "\ufdd0\ufdd1"


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or the first file under it, has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (HadoopPath(spark, path).first_file_name() or "").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines into a ``line`` column, with no ordering guarantee."""
    if is_parquet_path(spark, path):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).toDF("line")


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each input split's ``file_name`` and the ``shift`` that converts ``place`` to a line number.

    Collects one row per split to the driver, no more than Spark already holds to plan the scan.
    """
    stats = lines.groupBy("path", "split", "name").agg(
        F.expr("max(place) AS last"), F.expr("count(*) AS n")
    )
    splits = stats.toArrow().sort_by([("path", "ascending"), ("split", "ascending")])
    files = list(
        zip(splits["name"].to_pylist(), splits["path"].to_pylist(), strict=True)
    )
    name_freq = Counter(name for name, _ in set(files))
    names = pa.array(
        [name if name_freq[name] == 1 else f"{name} ({path})" for name, path in files],
        "string",
    )
    shifts = pc.subtract(pc.cumulative_sum(splits["n"]), splits["last"])
    offsets = {
        "path": splits["path"],
        "split": splits["split"],
        "file_name": names,
        "shift": shifts,
    }
    return lines.sparkSession.createDataFrame(pa.table(offsets))


def read_lines_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, skipping headers and blank lines; nothing is materialized."""
    return spark.read.csv(path, "line string", header=True, quote="", sep=_NO_SEPARATOR)


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read ``line_id, file_name, line`` from text files or a Parquet table of lines.

    Text lines are numbered from 1 across all files in path order, while large files are still read
    in parallel. Duplicate file names are disambiguated by appending the path.
    The files are scanned once, and only the output of ``parse`` is materialized.
    """
    if is_parquet_path(spark, path):
        return parse(spark.read.parquet(path))
    raw_lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    parsed = store(parse(raw_lines))
    data_columns = parsed.drop("path", "name", "split", "place").columns
    with_offsets = parsed.join(_compute_split_offsets(parsed), ["path", "split"])
    return with_offsets.selectExpr(
        "place + shift AS line_id", "file_name", *data_columns
    )
