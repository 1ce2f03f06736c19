"""Helper for combining results that share a schema into one labelled DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame


def labelled_union(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a label column that identifies the source of each row."""
    labelled_dfs = (
        df.selectExpr(f"{label!r} AS {label_column}", "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
