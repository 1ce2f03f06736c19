"""Typed input readers. Each dataset can be read from a Parquet table or from its text format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.sources import rating_files
from cotaste.sources.lines import (
    is_parquet_path,
    read_lines_without_headers,
    read_numbered_lines,
)

RATING_COLUMNS = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
PAIR_COLUMNS = {"id_a": "bigint", "id_b": "bigint"}


def _cast_columns(
    df: DataFrame, column_types: dict[str, str], *extra_exprs: str
) -> DataFrame:
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return df.selectExpr(*casts, *extra_exprs)


def read_json_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read arbitrary JSON Lines files for exploration, dropping malformed records.

    If ``schema`` is omitted, it is inferred, which costs an extra pass over the files.
    """
    return spark.read.json(path, schema=schema, mode="DROPMALFORMED")


def read_ratings_csv(
    spark: SparkSession, path: str, has_timestamp: bool = True
) -> DataFrame:
    """Read CSV files with a header as ``line_id, user_id, item_id, rating``.

    Validation is eager: a malformed line raises ``MalformedLineError`` before any downstream work.
    """
    kind = "ratings" if has_timestamp else "holdout"

    def parse(lines: DataFrame) -> DataFrame:
        # A valid line's text is only ever compared with the header, so storing its hash is enough.
        line_or_hash = F.expr("if(status = 'good', hex(xxhash64(line)), line)")
        return rating_files.parse_lines(lines, kind).withColumn("line", line_or_hash)

    classified = rating_files.mark_headers(read_numbered_lines(spark, path, parse))
    rating_files.require_well_formed(classified)
    return rating_files.select_valid_rows(classified, kind)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rating log as ``line_id, user_id, item_id, rating``; a higher ``line_id`` is more recent."""
    if is_parquet_path(spark, path):
        return _cast_columns(
            spark.read.parquet(path), {"line_id": "bigint", **RATING_COLUMNS}
        )
    return read_ratings_csv(spark, path)


def read_holdout(spark: SparkSession, path: str) -> DataFrame:
    """Read holdout ratings as ``user_id, item_id, rating``."""
    if is_parquet_path(spark, path):
        return _cast_columns(spark.read.parquet(path), RATING_COLUMNS)
    return read_ratings_csv(spark, path, has_timestamp=False).drop("line_id")


def read_basket_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read purchases as ``user_id, item_id`` string pairs."""
    if is_parquet_path(spark, path):
        return _cast_columns(
            spark.read.parquet(path), {"user_id": "string", "item_id": "string"}
        )
    return rating_files.parse_basket_fields(read_lines_without_headers(spark, path))


def read_item_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id_a, id_b, score``. The text format has no header, and the score is optional.

    Validation is lazy: a line with a missing ID or a non-numeric score fails the query that reads it.
    """
    if is_parquet_path(spark, path):
        df = spark.read.parquet(path)
        score_expr = "score" if "score" in df.columns else "NULL"
        return _cast_columns(df, PAIR_COLUMNS, f"double({score_expr}) AS score")
    is_valid = """pair.id_a IS NOT NULL AND pair.id_b IS NOT NULL AND size(fields) <= 3
                  AND (pair.score IS NOT NULL OR coalesce(get(fields, 2), '') = '')"""
    error_expr = (
        "raise_error(concat('Malformed item pair in ', file_name, ': ', value))"
    )
    return (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "value",
            "_metadata.file_name",
            "split(value, ',') AS fields",
            "from_csv(value, 'id_a bigint, id_b bigint, score double') AS pair",
        )
        .selectExpr(f"inline(array(if({is_valid}, pair, {error_expr})))")
    )
