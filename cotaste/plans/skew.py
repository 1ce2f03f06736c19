"""Skew-resistant joins and shuffles for data dominated by a few hot keys.

If one side of a join is small enough, Spark broadcasts it and skew is irrelevant. Otherwise a
single pass with a fixed-size sketch detects the hot keys, and only their rows are salted: each
hot key gets a number of salts proportional to its share of the rows.

Operators use these helpers wherever the key is a single id. Joins on a pair of ids are naturally
well distributed and are left to Spark's adaptive skew join.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.plans.sizing import (
    estimate_task_count,
    has_small_inputs,
    is_small,
    shuffle_partitions,
)

Key = str | tuple[str, ...]

# Keys beyond the hottest few hundred are left to Spark's adaptive skew join.
MAX_HOT_KEYS = 256
SKETCH_SIZE = 16_384
# One salt bucket of a hot key fills at most a quarter of an average shuffle partition.
SALTS_PER_PARTITION = 4
# A key with fewer rows than this is never worth salting.
MIN_ROWS_PER_SALT = 16

# Number of rows per group that a task buffers at a time during pairwise comparison.
BLOCK_ROWS = 512
MAX_BLOCKS = 4096

_SKETCH_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash_sql(columns: Sequence[str]) -> str:
    quoted = ", ".join(f"`{column}`" for column in columns)
    return f"xxhash64({quoted})"


def _find_heavy_hitters(
    rows: DataFrame, hash_exprs: Sequence[str]
) -> list[tuple[int, Sequence[tuple[int, int]]]]:
    """Return the row count and most frequent values for each hash expression, cached per DataFrame."""
    cache = _SKETCH_CACHE.setdefault(rows, {})
    if missing := [hash_expr for hash_expr in hash_exprs if hash_expr not in cache]:
        sketch_exprs = [
            f"approx_top_k({hash_expr}, {MAX_HOT_KEYS}, {SKETCH_SIZE})"
            for hash_expr in missing
        ]
        n_rows, *top_counts = rows.selectExpr("count(*)", *sketch_exprs).first()
        cache.update(
            {
                hash_expr: (n_rows, counts)
                for hash_expr, counts in zip(missing, top_counts, strict=True)
            }
        )
    return [cache[hash_expr] for hash_expr in hash_exprs]


def salt_counts_per_key(rows: DataFrame, *keys: Key) -> list[str | None]:
    """For each key, return a SQL expression for the salt count of its value, or None if no value is hot."""
    hash_exprs = [_hash_sql(_key_columns(key)) for key in keys]

    def build_salt_count_sql(
        hash_expr: str, n_rows: int, counts: Sequence[tuple[int, int]]
    ) -> str | None:
        rows_per_salt = max(
            n_rows // (SALTS_PER_PARTITION * shuffle_partitions(rows)),
            MIN_ROWS_PER_SALT,
        )
        hot_key_salts = {
            f"{value}L": n // rows_per_salt + 1
            for value, n in counts
            if n > rows_per_salt
        }
        if not hot_key_salts:
            return None
        entries = ", ".join(f"{value}, {n}" for value, n in hot_key_salts.items())
        return f"if({hash_expr} IN ({', '.join(hot_key_salts)}), map({entries})[{hash_expr}], 1)"

    return [
        build_salt_count_sql(hash_expr, *sketch)
        for hash_expr, sketch in zip(
            hash_exprs, _find_heavy_hitters(rows, hash_exprs), strict=True
        )
    ]


def _salt(rows: DataFrame, salt_count: str) -> str:
    """Return a SQL expression that assigns each row a salt that is stable across task retries.

    This rules out random numbers, and floating-point columns, whose last bits depend on summation
    order. The input partition id is included in the hash so that duplicate rows are spread too.
    """
    non_float_columns = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return f"int(pmod(xxhash64({_hash_sql(non_float_columns)}, spark_partition_id()), {salt_count}))"


def _split(rows: DataFrame, salt_count: str, salt_column: str) -> DataFrame:
    return rows.selectExpr("*", f"{_salt(rows, salt_count)} AS {salt_column}")


def _replicate_with_salt(
    rows: DataFrame, salt_count: str, salt_column: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS {salt_column}"
    )


def lookup_join(
    rows: DataFrame, tables: Mapping[Key, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to lookup tables that have few rows per key, each on its own join key.

    ``how`` is an inner or a left join type. ``rows`` is scanned one extra time if a table is too
    large to broadcast, so it should be materialised or cheap to compute.
    """
    shuffle_keys = [
        key for key, table in tables.items() if not (is_small(table) or is_small(rows))
    ]
    salt_counts = (
        dict(zip(shuffle_keys, salt_counts_per_key(rows, *shuffle_keys), strict=True))
        if shuffle_keys
        else {}
    )
    for key, table in tables.items():
        if salt_counts.get(key):
            rows = (
                _split(rows, salt_counts[key], "_salt")
                .join(
                    _replicate_with_salt(table, salt_counts[key], "_salt"),
                    [*_key_columns(key), "_salt"],
                    how,
                )
                .drop("_salt")
            )
        else:
            rows = rows.join(table, _key_columns(key), how)
    return rows


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: Key
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookup tables, shuffling only those tables.

    ``rows`` is partitioned and sorted by the key once, then cached. Partitions on a lost executor
    are recomputed.
    """
    if is_small(rows):
        yield lambda table: rows.join(table, _key_columns(key))
        return
    salt_count = salt_counts_per_key(rows, key)[0] or "1"
    salted_key = [*_key_columns(key), "_salt"]
    partitioned = _split(rows, salt_count, "_salt").repartition(
        shuffle_partitions(rows), *salted_key
    )
    cached = partitioned.sortWithinPartitions(*salted_key).persist()
    try:
        # The planner uses a cache's partitioning and sort order only once it is materialised.
        cached.count()
        yield lambda table: cached.join(
            _replicate_with_salt(table, salt_count, "_salt"), salted_key
        ).drop("_salt")
    finally:
        cached.unpersist()


def salted_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Inner-join two DataFrames, salting the hot keys on either or both sides."""
    if is_small(left) or is_small(right):
        return left.join(right, _key_columns(key))
    (left_salt_count,), (right_salt_count,) = salt_counts_per_key(
        left, key
    ), salt_counts_per_key(right, key)
    salt_columns = []
    if left_salt_count:
        left = _split(left, left_salt_count, "_left")
        right = _replicate_with_salt(right, left_salt_count, "_left")
        salt_columns.append("_left")
    if right_salt_count:
        left = _replicate_with_salt(left, right_salt_count, "_right")
        right = _split(right, right_salt_count, "_right")
        salt_columns.append("_right")
    return left.join(right, [*_key_columns(key), *salt_columns]).drop(*salt_columns)


def block_join(
    a: DataFrame, b: DataFrame, key: Key, size: str, condition: str
) -> DataFrame:
    """Inner-join ``a`` and ``b`` on ``key`` and an additional SQL ``condition``.

    The cost is quadratic in group size, so even a group with a small share of the rows has to be
    split. Column ``size`` is an upper bound on the rows of ``b`` in each group; the group is split
    into blocks that go to different tasks. The two sides keep the aliases ``a`` and ``b``.
    """
    block_count = f"int(least(ceil({size} / {BLOCK_ROWS}), {MAX_BLOCKS}))"
    key_condition = " AND ".join(
        f"a.{column} = b.{column}" for column in [*_key_columns(key), "_block"]
    )
    streamed = _replicate_with_salt(a, block_count, "_block").alias("a")
    buffered = _split(b, block_count, "_block").hint("merge").alias("b")
    return streamed.join(buffered, F.expr(f"{key_condition} AND ({condition})"))


def pairs_in_groups(
    rows: DataFrame, key: str, is_a: str = "true", is_b: str = "true"
) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, filtered by ``is_a`` and ``is_b``.

    No group may exceed ``BLOCK_ROWS``. Each row is shuffled once, whereas a self-join would shuffle it twice.
    """
    filtered = rows.filter(f"{key} IS NOT NULL AND (({is_a}) OR ({is_b}))")
    agg_exprs = (
        F.expr(f"collect_list(struct(*)) FILTER (WHERE {predicate})")
        for predicate in (is_a, is_b)
    )
    groups = (
        filtered.repartition(estimate_task_count(rows), key)
        .groupBy(key)
        .agg(*agg_exprs)
        .toDF(key, "a", "b")
    )
    return groups.selectExpr("explode(a) AS a", "b").selectExpr("a", "explode(b) AS b")


def block_self_join(
    rows: DataFrame,
    key: str,
    size: str,
    condition: str,
    columns: Sequence[str],
    is_a: str = "true",
    is_b: str = "true",
) -> DataFrame:
    """Block-join two subsets of one materialised DataFrame and select the SQL expressions in ``columns``."""

    def self_join(df: DataFrame) -> DataFrame:
        return block_join(
            df.filter(is_a), df.filter(is_b), key, size, condition
        ).selectExpr(*columns)

    if has_small_inputs(rows):
        return self_join(rows)
    single_block_pairs = pairs_in_groups(
        rows.filter(f"{size} <= {BLOCK_ROWS}").drop(size), key, is_a, is_b
    )
    multi_block_pairs = self_join(rows.filter(f"{size} > {BLOCK_ROWS}"))
    return (
        single_block_pairs.filter(condition)
        .selectExpr(*columns)
        .union(multi_block_pairs)
    )


def distinct_by(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and cluster them by ``key``, spreading hot keys over several partitions.

    This order compresses well and lets per-key aggregations do almost all their work before the shuffle.
    """
    if has_small_inputs(rows):
        return rows.distinct()
    salt_count, has_hot_duplicates = salt_counts_per_key(rows, key, tuple(rows.columns))
    salted = rows.selectExpr(
        "*", f"pmod({_hash_sql(rows.columns)}, {salt_count or 1}) AS _salt"
    )
    salted = salted.distinct() if has_hot_duplicates else salted
    partitioned = salted.repartition(estimate_task_count(rows), key, "_salt")
    return partitioned.distinct().drop("_salt").sortWithinPartitions(key)


def cluster_by(
    rows: DataFrame, key: Key, n_tasks: int, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys across several partitions.

    If ``rows`` is expensive to compute, pass the materialised ``source`` of its keys to detect hot keys there.
    """
    source = rows if source is None else source
    (salt_count,) = [None] if is_small(source) else salt_counts_per_key(source, key)
    salt_exprs = [F.expr(_salt(rows, salt_count))] if salt_count else []
    return rows.repartition(n_tasks, *_key_columns(key), *salt_exprs)
