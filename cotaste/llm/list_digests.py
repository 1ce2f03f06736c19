"""SHA-256 digests of lists that may be too large to collect into a single value."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

STRETCH_VALUES = 65_536
ROWS_PER_BATCH = 10_000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Group consecutive rows by all but the last column, and hash that column's comma-joined values."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for key, chunks in groupby(rows, lambda row: row[:-1]):
        hasher = hashlib.sha256(next(chunks)[-1].encode())
        for *_, text in chunks:
            hasher.update(f",{text}".encode())
        yield *key, hasher.hexdigest()


def compute_list_digests(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return a ``sha256`` per group, computed over its values sorted ascending and joined by commas.

    Large groups are sorted and serialized across many tasks in bounded-size chunks. SHA-256 cannot be
    parallelized, so the chunks are then streamed through one hasher and never all held in memory at once.
    """
    sorted_df = rows.repartitionByRange(*group, value_col).sortWithinPartitions(
        *group, value_col
    )
    with_chunk_id = sorted_df.withColumn(
        "stretch", F.expr(f"monotonically_increasing_id() DIV {STRETCH_VALUES}")
    )
    chunk_text = F.expr(
        f"array_join(sort_array(collect_list({value_col}))::array<string>, ',') AS sha256"
    )
    chunks = with_chunk_id.groupBy(*group, "stretch").agg(chunk_text)
    chunks = (
        chunks.repartition(*group)
        .sortWithinPartitions(*group, "stretch")
        .drop("stretch")
    )
    schema = to_arrow_schema(chunks.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _digests(batches)
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows, strict=True))), schema
            )

    return chunks.mapInArrow(hash_partition, chunks.schema)
