"""Parsing and validation of input CSV files, given as ``line_id, file_name, line`` rows.

A ratings file has user, item, rating and timestamp fields; a holdout file has no timestamp. Fields
are split on every comma, without quoting or trimming. Every file starts with a header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.text import parse_strict_decimal, parse_strict_integer
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import lookup_join

FIELD_COUNTS = {"ratings": 4, "holdout": 3}
IS_MALFORMED = "status IN ('bad_width', 'bad_number')"


class MalformedLineError(ValueError):
    """Raised when an input file contains a line that fails strict validation."""


def parse_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse each line independently, adding ``kind``, ``status`` and ``user_id, item_id, rating``.

    ``status`` is ``bad_width``, ``bad_number`` or ``good``. If ``kind`` is omitted, it is inferred:
    ``holdout`` if the file name starts with that prefix, and ``ratings`` otherwise.
    """
    if kind not in (None, *FIELD_COUNTS):
        raise ValueError(f"kind must be one of {sorted(FIELD_COUNTS)}, not {kind!r}")
    inferred_kind = "if(startswith(file_name, 'holdout'), 'holdout', 'ratings')"
    field_count_cases = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in FIELD_COUNTS.items()
    )
    return (
        lines.selectExpr("*", "split(line, ',') AS fields")
        .selectExpr(
            "*",
            f"{repr(kind) if kind else inferred_kind} AS kind",
            f"{parse_strict_integer('get(fields, 0)')} AS user_id",
            f"{parse_strict_integer('get(fields, 1)')} AS item_id",
            f"{parse_strict_decimal('get(fields, 2)')} AS rating",
        )
        .selectExpr(
            "* EXCEPT (fields)",
            f"""CASE WHEN size(fields) != CASE kind {field_count_cases} END THEN 'bad_width'
                     WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'bad_number'
                     ELSE 'good' END AS status""",
        )
    )


def mark_headers(parsed: DataFrame) -> DataFrame:
    """Set ``status`` to ``header`` for each file's first line and any repeats of it in that file."""
    headers = parsed.groupBy("file_name").agg(
        F.expr("min_by(line, line_id) AS line"), F.expr("true AS is_header")
    )
    # Including the line text in the join key spreads a very large file across all tasks, avoiding skew.
    flagged = lookup_join(
        parsed, {("file_name", "line"): store_if_large(headers)}, "left"
    )
    return flagged.withColumn("status", F.expr("if(is_header, 'header', status)")).drop(
        "is_header"
    )


def classify_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse every line and flag the headers."""
    return mark_headers(parse_lines(lines, kind))


def select_valid_rows(classified: DataFrame, kind: str) -> DataFrame:
    """Return ``line_id, user_id, item_id, rating`` for the valid lines in files of the given kind."""
    valid_rows = classified.filter(f"status = 'good' AND kind = '{kind}'")
    return valid_rows.select("line_id", "user_id", "item_id", "rating")


def summarize_files(classified: DataFrame) -> DataFrame:
    """Count each file's lines by status and report its first malformed line, if any."""
    statuses = ("header", "bad_width", "bad_number", "good")
    return (
        classified.groupBy("file_name")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') AS n_{status}")
                for status in statuses
            ),
            F.expr(f"min(if({IS_MALFORMED}, line_id, NULL)) AS first_bad_line"),
        )
        .selectExpr("*", "first_bad_line IS NULL AS accepted")
    )


def require_well_formed(classified: DataFrame) -> None:
    """Raise ``MalformedLineError`` with the file name and line number of the first malformed line."""
    bad_row = classified.filter(IS_MALFORMED).orderBy("line_id").first()
    if bad_row is None:
        return
    up_to_bad_row = (F.col("file_name") == bad_row.file_name) & (
        F.col("line_id") <= bad_row.line_id
    )
    raise MalformedLineError(
        f"{bad_row.file_name}, line {classified.filter(up_to_bad_row).count()} (line_id {bad_row.line_id}): "
        f"{bad_row.status}: {bad_row.line!r}"
    )


def parse_basket_fields(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the first two fields as ``user_id, item_id`` strings, dropping rows that lack either."""
    return (
        lines.selectExpr(*extra_columns, "split(line, ',', 3) AS fields")
        .selectExpr(
            *extra_columns, "get(fields, 0) AS user_id", "get(fields, 1) AS item_id"
        )
        .filter("user_id != '' AND item_id != ''")
    )


def parse_basket_rows(lines: DataFrame) -> DataFrame:
    """Apply ``parse_basket_fields`` to numbered lines, keeping ``line_id``.

    Only the first line of each file is treated as a header; later identical lines are data.
    """
    headers = lines.groupBy("file_name").agg(F.expr("min(line_id) AS line_id"))
    return parse_basket_fields(lines.join(headers, "line_id", "left_anti"), "line_id")
