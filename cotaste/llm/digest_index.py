"""Lookup tables with binary keys, indexed by a sorted array of 64-bit digests."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotaste.llm.batches import to_python_list
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join

ABSENT = -1
# Approximate upper limit on the number of rows looked up in a shard at a time.
PROBES_AT_ONCE = 200_000


def digests(keys: pa.Array) -> np.ndarray:
    """Hash each key to 64 bits."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, to_python_list(keys)), np.uint64, len(keys)
    )


class DigestIndex:
    """An index of entries with a unique ``key``, sorted by ``digest``."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries
        self._digests = entries["digest"].to_numpy(zero_copy_only=True)

    @classmethod
    def of(cls, entries: pa.Table) -> "DigestIndex":
        """Build an index by hashing the keys and sorting the entries by digest."""
        batch = pa.record_batch(
            [column.combine_chunks() for column in entries.columns], entries.schema
        )
        return cls(
            batch.append_column("digest", pa.array(digests(batch["key"]))).sort_by(
                "digest"
            )
        )

    @classmethod
    def mapped(cls, path: str) -> "DigestIndex":
        """Memory-map an index file. Reads are zero-copy, so all workers on a machine share its pages."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def file(self) -> bytes:
        """Serialize the index to the Arrow IPC file format that ``mapped`` reads."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, self.entries.schema) as writer:
            writer.write_batch(self.entries)
        return sink.getvalue().to_pybytes()

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the positions of the keys found in the index, and their entries.

        Digest matches are verified against the stored key. On a hash collision, rows are probed in order.
        """
        key_digests = digests(keys)
        keys = keys.cast(self.entries["key"].type)
        rows, ends = (
            np.searchsorted(self._digests, key_digests, side)
            for side in ("left", "right")
        )
        match_rows = np.full(len(keys), ABSENT)
        while len(pending := np.flatnonzero((match_rows == ABSENT) & (rows < ends))):
            is_match = pc.equal(
                self.entries["key"].take(rows[pending]), keys.take(pending)
            )
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            match_rows[matched] = rows[matched]
            rows += 1
        return np.flatnonzero(match_rows != ABSENT), self.entries.take(
            match_rows[match_rows != ABSENT]
        )


def lookup_sharded_index(
    rows: DataFrame, entries: DataFrame, n_shards: int
) -> DataFrame:
    """Inner-join ``rows`` to ``entries`` on ``key`` when the entries are too large to broadcast.

    The index is hash-partitioned by key, and rows are shuffled to their shard. To handle skew, such as
    a hot key, each shard is replicated across tasks in proportion to the number of rows that probe it.
    """
    schema = StructType([*rows.schema, *entries.drop("key").schema])
    probe_cols = rows.columns
    value_cols = entries.drop("key").columns
    shard = F.pmod(F.xxhash64("key"), F.lit(n_shards))
    rows = store(
        rows.withColumns({"shard": shard, "copy": F.monotonically_increasing_id()})
    )
    replica_counts = {
        "shard": store(
            rows.groupBy("shard").agg(F.expr(f"ceil(count(*) / {PROBES_AT_ONCE}) AS n"))
        )
    }
    rows = (
        lookup_join(rows, replica_counts)
        .withColumn("copy", F.expr("pmod(xxhash64(copy), n)"))
        .drop("n")
    )
    entries = lookup_join(entries.withColumn("shard", shard), replica_counts)
    entries = entries.withColumn("copy", F.expr("explode(sequence(0, n - 1))")).drop(
        "n"
    )

    def probe_shard(probes: pa.Table, shard_entries: pa.Table) -> pa.Table:
        positions, matches = DigestIndex.of(shard_entries).find(
            probes["key"].combine_chunks()
        )
        return pa.table(
            [*probes.select(probe_cols).take(positions), *matches.select(value_cols)],
            [*probe_cols, *value_cols],
        )

    return (
        rows.groupBy("shard", "copy")
        .cogroup(entries.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, schema)
    )
