"""Intersect given pairs of lists, shuffling each list only once.

Lists are collected into arrays of bounded length, and long lists are hash-partitioned by member into
chunks. The same arrays are used whether a list is on the probe side or the lookup side of a pair.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.plans.scratch import store
from cotaste.plans.sizing import estimate_task_count, is_small, store_if_large
from cotaste.plans.skew import BLOCK_ROWS, lookup_join, salt_counts_per_key

# Lists longer than BLOCK_ROWS are split into chunks of about this many rows.
ROWS_PER_CHUNK = 64

_N_CHUNKS_SQL = f"if({{n}} > {BLOCK_ROWS}, ceil({{n}} / {ROWS_PER_CHUNK}), 1)"


@dataclass(frozen=True)
class _Layout:
    """Partitioning scheme for list rows, as SQL expressions over a list's ``_key`` and length ``_n``.

    ``n_shares`` is the salt count: the number of tasks needed for a key's pairs. A list with fewer
    chunks than that is replicated.
    """

    long_lists: DataFrame
    n_shares: str

    @classmethod
    def of(cls, lengths: DataFrame, pairs: DataFrame, *keys: str) -> "_Layout":
        (n_salts,) = salt_counts_per_key(
            pairs.selectExpr(f"explode(array({', '.join(keys)})) AS _key"), "_key"
        )
        return cls(store_if_large(lengths.filter(f"_n > {BLOCK_ROWS}")), n_salts or "1")

    @property
    def n_pieces(self) -> str:
        return _N_CHUNKS_SQL.format(n="_n")

    @property
    def n_copies(self) -> str:
        return f"ceil({self.n_shares} / {self.n_pieces})"

    def piece_of(self, member: str) -> str:
        return f"pmod(xxhash64({member}), {self.n_pieces}) AS _piece"


class _ChunkedLists:
    """One side's lists, collected into a ``_rows`` array per ``_key``, chunk (``_piece``) and replica (``_copy``)."""

    def __init__(self, rows: DataFrame, key: str, member: str, layout: _Layout):
        self.key, self.layout = key, layout
        self.values = [name for name in rows.columns if name not in (key, member)]
        keyed = rows.dropna(subset=[key, member]).withColumnRenamed(key, "_key")
        keyed, long_lists = _align_column_type(keyed, layout.long_lists, "_key")
        replicas_expr = f"explode(sequence(0, {layout.n_copies} - 1)) AS _copy"
        self._pieces = (
            lookup_join(keyed, {"_key": long_lists}, "left")
            .selectExpr(*keyed.columns, layout.piece_of(member), replicas_expr)
            .repartition(estimate_task_count(rows), "_key", "_piece", "_copy")
            .groupBy("_key", "_piece", "_copy")
            .agg(F.collect_list(F.struct(member, *self.values)).alias("_rows"))
        )

    def meet(self, pairs: DataFrame, other_key: str, chunk_expr: str) -> DataFrame:
        """Join each pair to the ``_rows`` of its list's chunks selected by the SQL expression ``chunk_expr``."""
        replica_expr = f"pmod(xxhash64({other_key}), {self.layout.n_copies}) AS _copy"
        keyed = pairs.selectExpr("*", f"{self.key} AS _key", f"_n_{self.key} AS _n")
        return keyed.selectExpr("*", chunk_expr, replica_expr).join(
            self._pieces, ["_key", "_piece", "_copy"]
        )


def _probe_lists(
    pairs: DataFrame, probe: _ChunkedLists, lookup: _ChunkedLists, member: str
) -> DataFrame:
    """Match each pair's probe list against its lookup list: in bulk, or row by row if the latter is chunked."""
    batch_size = f"if({_N_CHUNKS_SQL.format(n=f'_n_{lookup.key}')} = 1, size(_rows), 1)"
    batches = (
        probe.meet(
            pairs,
            lookup.key,
            f"explode(sequence(0, {probe.layout.n_pieces} - 1)) AS _piece",
        )
        .selectExpr("*", f"explode(sequence(1, size(_rows), {batch_size})) AS _start")
        .selectExpr(*pairs.columns, f"slice(_rows, _start, {batch_size}) AS _parcel")
    )
    value_cols = [f"_a.{name}" for name in probe.values] + [
        f"_b.{name}" for name in lookup.values
    ]
    return (
        lookup.meet(batches, probe.key, lookup.layout.piece_of(f"_parcel[0].{member}"))
        .selectExpr(*pairs.columns, "_rows", "explode(_parcel) AS _a")
        .selectExpr(*pairs.columns, "_a", "explode(_rows) AS _b")
        .filter(f"_a.{member} = _b.{member}")
        .select(*pairs.columns, f"_a.{member}", *value_cols)
    )


def _align_column_type(
    left: DataFrame, right: DataFrame, column: str
) -> list[DataFrame]:
    """Cast a column to a common type in both DataFrames so that equal values have equal hashes."""
    common_type = left.select(column).union(right.select(column)).schema[0].dataType
    return [
        df.withColumn(column, F.col(column).cast(common_type)) for df in (left, right)
    ]


def _lengths(rows: DataFrame, key: str) -> DataFrame:
    return store_if_large(rows.groupBy(key).count().toDF("_key", "_n"))


def intersect_lists(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    member: str,
    *passthrough_cols: str,
) -> DataFrame:
    """For each pair, join the rows of its left and right lists on ``member``.

    ``keys`` are the columns of ``pairs`` that identify a list in ``left`` and a list in ``right``.
    Each pair scans its shorter list and looks up the members in the longer one, because a fixed
    join order would expand a hot list once for every pair that references it. Other columns of
    ``pairs`` are dropped unless listed in ``passthrough_cols``.
    """
    (left_key, right_key), (n_left, n_right) = keys, (f"_n_{key}" for key in keys)
    both_small = is_small(left) and is_small(right)
    is_self_join = left.select(left_key, member).sameSemantics(
        right.select(right_key, member)
    )
    left_lengths = _lengths(left, left_key)
    right_lengths = left_lengths if is_self_join else _lengths(right, right_key)
    lengths = {
        left_key: left_lengths.toDF(left_key, n_left),
        right_key: right_lengths.toDF(right_key, n_right),
    }
    sized_pairs = store(
        lookup_join(pairs, lengths).select(*keys, *passthrough_cols, n_left, n_right)
    )
    left_is_shorter = F.col(n_left) <= F.col(n_right)
    if both_small:
        from_left = (
            sized_pairs.filter(left_is_shorter)
            .join(left, left_key)
            .join(right, [right_key, member])
        )
        from_right = (
            sized_pairs.filter(~left_is_shorter)
            .join(right, right_key)
            .join(left, [left_key, member])
        )
    else:
        left, right = _align_column_type(left, right, member)
        sized_pairs, left = _align_column_type(sized_pairs, left, left_key)
        sized_pairs, right = _align_column_type(sized_pairs, right, right_key)
        if (
            is_self_join
            and sized_pairs.schema[left_key].dataType
            == sized_pairs.schema[right_key].dataType
        ):
            # Sharing a layout lets Spark reuse one shuffle of the table for both sides.
            layouts = [_Layout.of(left_lengths, sized_pairs, *keys)] * 2
        else:
            layouts = [
                _Layout.of(left_lengths, sized_pairs, left_key),
                _Layout.of(right_lengths, sized_pairs, right_key),
            ]
        a = _ChunkedLists(left, left_key, member, layouts[0])
        b = _ChunkedLists(right, right_key, member, layouts[1])
        from_left = _probe_lists(sized_pairs.filter(left_is_shorter), a, b, member)
        from_right = _probe_lists(sized_pairs.filter(~left_is_shorter), b, a, member)
    original_type_casts = {
        key: F.col(key).cast(pairs.schema[key].dataType) for key in keys
    }
    return (
        from_left.unionByName(from_right)
        .drop(n_left, n_right)
        .withColumns(original_type_casts)
    )
