"""Exact text deduplication by progressive refinement, using only built-in DataFrame functions.

Texts are grouped by length, and those that share a length by a hash of their prefix. Only the
candidates left after both steps are hashed in full; all other rows are known to be unique and pass
straight through. Every grouping is pre-aggregated and every join is salted to handle skew, so a text
may have any number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.llm.columns import text_or_empty
from cotaste.llm.sieve import BloomFilter
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.skew import lookup_join

PREFIX_CHARS = 256


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).count().filter("count > 1").drop("count")


def _flag_duplicates(docs: DataFrame, payload: Column) -> DataFrame:
    """Return ``carried, keep_id, group_size, kept`` for every row, where ``carried`` holds the ``payload``."""
    rows = docs.select(
        "doc_id", payload.alias("carried"), text_or_empty().alias("text")
    ).selectExpr(
        "*",
        "octet_length(text) AS length",
        f"xxhash64(left(text, {PREFIX_CHARS})) AS prefix",
    )
    blocking_keys = store(rows.select("length", "prefix"))
    same_length = lookup_join(
        blocking_keys, {"length": store(_shared(blocking_keys, "length"))}, "left_semi"
    )
    candidate_filter = BloomFilter(
        *store_with_count(_shared(same_length, "length", "prefix"))
    )
    candidates, unique_rows = candidate_filter.split(rows, "length", "prefix")

    precedence_sql = (
        "struct(doc_id, monotonically_increasing_id() AS row_no) AS precedence"
    )
    candidates = store(
        candidates.selectExpr(
            "carried", "unhex(sha2(text, 256)) AS digest", precedence_sql
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.expr("max(precedence) AS winner"), F.expr("count(*) AS size")
    )
    flagged = lookup_join(candidates, {"digest": store(groups)}).selectExpr(
        "carried",
        "winner.doc_id AS keep_id",
        "size AS group_size",
        "precedence.row_no = winner.row_no AS kept",
    )
    return flagged.union(unique_rows.selectExpr("carried", "doc_id", "1L", "true"))


def find_exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns for every document.

    Texts are duplicates if they have the same SHA-256; they are not normalized, but null equals empty.
    Exactly one row per text is kept: the one with the largest id, which the whole group references in
    ``keep_id``. A null id sorts lowest, and ties on the largest id are broken arbitrarily.
    Long texts are compared in full, other columns are dropped, and empty input yields empty output.
    """
    flagged = _flag_duplicates(docs, F.struct("doc_id", *carry))
    passthrough_cols = [F.col("carried")[name].alias(name) for name in carry]
    return flagged.select(
        "carried.doc_id", "keep_id", "group_size", "kept", *passthrough_cols
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    return _flag_duplicates(docs, F.struct("*")).filter("kept").select("carried.*")
