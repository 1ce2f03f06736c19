"""Upserts on plain Parquet directories, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotaste.sources.filesystem import HadoopPath, join_path

# Tiered compaction fan-in: at each level, this many versions are compacted into the last of them.
# Both read and write amplification therefore grow logarithmically with the number of versions.
MERGE_WIDTH = 4
COMMIT_MARK = "_COMMITTED"


def _get_snapshot_versions(version: int) -> list[int]:
    """Return the versions that make up the table snapshot as of ``version``, oldest first."""
    span = 1
    while version and version % (span * MERGE_WIDTH) == 0:
        span *= MERGE_WIDTH
    is_full_snapshot = version == 0 or version == span > 1
    return (
        [version]
        if is_full_snapshot
        else [*_get_snapshot_versions(version - span), version]
    )


class KeyedTable:
    """A versioned, single-writer table with one current row per key.

    Each upsert writes a new ``version=N`` directory and then adds a commit marker. Earlier versions
    are immutable, so a failed write leaves the table unchanged. With ``n_buckets``, which must never
    change, each version is partitioned by a hash of the key, so key lookups read only the matching
    buckets. In an ``additive`` table, an upsert increments a key's values instead of replacing them,
    so the writer never has to look up existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        n_buckets: int = 1,
        additive: bool = False,
    ):
        self._n_buckets = n_buckets
        self._additive = additive
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._schema = schema
        committed = (
            version
            for version in reversed(self._versions())
            if self._mark(version).exists()
        )
        self._n_committed = next(committed, -1) + 1

    def _folder(self, version: int) -> str:
        return join_path(self._path, f"version={version}")

    def _mark(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, join_path(self._folder(version), COMMIT_MARK))

    def _versions(self) -> list[int]:
        names = HadoopPath(self._spark, self._path).names()
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        )

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed upserts."""
        while self._mark(self._n_committed).exists():
            self._n_committed += 1
        return self._n_committed

    def _live_versions(self) -> list[int]:
        n_committed = self.next_version()
        return _get_snapshot_versions(n_committed - 1) if n_committed else []

    def _bucket(self) -> Column:
        struct_type = StructType.fromDDL(self._schema)
        key_columns = (
            F.col(name).cast(struct_type[name].dataType) for name in self._key
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(self._n_buckets)).alias("bucket")

    def _scan(self, versions: list[int], buckets: list[int] | None) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, version bigint, bucket bigint"
        )
        rows = reader.option("basePath", self._path).parquet(
            *map(self._folder, versions)
        )
        return (
            rows if buckets is None else rows.filter(rows["bucket"].isin(buckets))
        ).drop("bucket")

    def _per_key(self, rows: DataFrame) -> DataFrame:
        agg_template = (
            "sum({0}) AS {0}" if self._additive else "max_by({0}, version) AS {0}"
        )
        value_columns = rows.drop("version", *self._key).columns
        return rows.groupBy(*self._key).agg(
            *(F.expr(agg_template.format(name)) for name in value_columns)
        )

    def _merge(
        self, versions: list[int], buckets: list[int] | None = None
    ) -> DataFrame:
        base_rows = self._scan(versions[:1], buckets).drop("version")
        if len(versions) == 1:
            return base_rows
        return self._overlay(
            base_rows, self._per_key(self._scan(versions[1:], buckets))
        )

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the given buckets."""
        versions = self._live_versions()
        if not versions or buckets == []:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._merge(versions, buckets)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``rows``; a small key set needs no shuffle."""
        buckets = None
        if self._n_buckets > 1 and self.next_version():
            buckets = [
                row.bucket for row in rows.select(self._bucket()).distinct().collect()
            ]
        return self.read(buckets).join(rows, self._key, "left_semi")

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        if self._additive:
            return self._per_key(rows.unionByName(changes))
        return rows.join(changes, self._key, "left_anti").unionByName(changes)

    def upsert(self, changes: DataFrame) -> None:
        """Atomically insert or update rows; ``changes`` must have unique, non-null keys."""
        version = self.next_version()
        if versions_to_compact := sorted(
            set(self._live_versions()) - set(_get_snapshot_versions(version))
        ):
            changes = self._overlay(self._merge(versions_to_compact), changes)
        writer = changes.write
        if self._n_buckets > 1:
            bucketed = changes.select("*", self._bucket()).hint("rebalance", "bucket")
            writer = bucketed.write.partitionBy("bucket")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(version), mode="overwrite"
        )
        self._mark(version).touch()

    def superseded_folders(self) -> list[str]:
        """List the directories that a retention policy may delete; the table never deletes them itself."""
        live_versions = self._live_versions()
        older_versions = (
            version
            for version in self._versions()
            if version < max(live_versions, default=0)
        )
        return [
            self._folder(version)
            for version in older_versions
            if version not in live_versions
        ]
