"""Column expressions for corpus DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with malformed UTF-8 replaced, so that Python code can decode it."""
    return F.make_valid_utf8(text_or_empty())


def word_count() -> Column:
    """Count the whitespace-delimited words in the full text."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def held_out() -> Column:
    """Return whether a row is in the 20% holdout excluded from training; false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, even inside a lambda."""
    return F.transform(F.array(value), func)[0]


def expand_struct_fields(df: DataFrame, key_col: str, struct_col: Column) -> DataFrame:
    """Select ``key_col`` and the fields of a struct that is expensive to compute.

    The struct passes through a generator, so downstream filters cannot make Spark recompute it.
    """
    return df.select(key_col, F.inline_outer(F.array(struct_col)))
