"""Licence detection by matching digests of canonicalised text.

Documents and known licences are both normalised for case, punctuation, whitespace, list markers,
copyright lines and spelling variants. Each document's full text is then hash-joined to the known digests,
as is every candidate run of consecutive lines, since a licence is often embedded in a longer
document. There is no fuzzy matching: a text that differs by one word is a different licence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm.batches import map_values
from cotaste.llm.columns import valid_utf8_text, expand_struct_fields
from cotaste.llm.license_digests import LONG_LICENSE_DIGESTS
from cotaste.llm.license_texts import ALL_RIGHTS_RESERVED, iter_known_licenses
from cotaste.llm.line_runs import RUNS_SCHEMA, fingerprint_line_runs, filter_slot
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}(©\n]*+"
COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*+(?:\(c\)|[©\[<{]|\d{4})|©|\(c\)\h*+\d{4}).*?(?=all rights reserved|$)"
# Matches list markers anywhere in a line, so rewrapping has no effect. Version numbers are excluded.
LIST_MARKER_PATTERN = (
    r"(?<![\p{L}\p{N}.])(?:[a-z]|(?=\d)(?<!version[^\w.]{1,40})\d{1,2})[.)](?!\S)"
)
# The non-endorsement clause: the only place in a common licence, besides the copyright line, that names the holder.
ENDORSER_PATTERN = r"(?s)neither\W++the\W++names?\W++of\W.{1,200}?\Wnor\b"
# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "whilst": "while",
}

_DIGEST_COLUMNS = ["license", "length", "checksum", "digest"]


def canonicalize_lines() -> Column:
    """Normalise ``text`` to its significant lowercase letters and digits, preserving line breaks."""
    text = F.regexp_replace(
        F.lower(valid_utf8_text()), _LINE_START_PATTERN + COPYRIGHT_LINE_PATTERN, ""
    )
    text = F.regexp_replace(
        F.regexp_replace(text, ENDORSER_PATTERN, "neither nor"), LIST_MARKER_PATTERN, ""
    )
    for variant, canonical in {**EQUIVALENT_SPELLINGS, " ": ""}.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _fingerprint_rows(
    df: DataFrame, key_col: str, lengths: np.ndarray, slots: np.ndarray
) -> DataFrame:
    runs = map_values(
        canonicalize_lines(),
        lambda texts: fingerprint_line_runs(texts, lengths, slots),
        RUNS_SCHEMA,
    )
    return expand_struct_fields(df, key_col, runs)


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return ``license, length, checksum, digest`` for the canonical text of each ``license, text`` row."""
    empty = np.zeros(0, np.int64)
    return _fingerprint_rows(licenses, "license", empty, empty).select(_DIGEST_COLUMNS)


def standard_license_digests(spark: SparkSession) -> DataFrame:
    """Return digests for the full texts, headers and one-line notices of common licences."""

    def create_df(rows, columns: list[str]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), columns)
        ).coalesce(1)

    return compute_license_digests(
        create_df(iter_known_licenses(), ["license", "text"])
    ).union(create_df(LONG_LICENSE_DIGESTS, _DIGEST_COLUMNS))


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return ``doc_id, license, licenses, canonical_sha256``, given a table of ``license, text`` or of digests.

    ``license`` is the licence matching the full text, or null; if several names match, the first in sort
    order is used. ``licenses`` is the sorted list of licences matching any run of whole lines. It excludes
    matches nested in a longer match, and "All rights reserved" if the document has any other licence.

    A null or empty text has no matches, and texts are not truncated. Duplicate rows and null ids are
    preserved. Known licences with a null name, or with no letters or digits, are ignored.
    Other columns are dropped, and either input may be empty.
    """
    known_digests = (
        compute_license_digests(licenses)
        if "text" in licenses.columns
        else licenses.select(_DIGEST_COLUMNS)
    )
    known_digests = store(known_digests.dropna().filter("length > 0"))
    # Safe to collect: distinct lengths are bounded by the longest licence's byte size, and the slot count is fixed.
    prefilter = known_digests.agg(
        F.collect_set("length"),
        F.collect_set(filter_slot(F.col("length"), F.col("checksum"))),
    )
    fingerprints = _fingerprint_rows(
        docs, "doc_id", *(np.array(values, np.int64) for values in prefilter.first())
    )
    fingerprints = store(
        fingerprints.withColumn("row_no", F.monotonically_increasing_id())
    )

    doc_columns = "row_no", "doc_id", "digest AS canonical_sha256", "length"
    names_by_digest = known_digests.groupBy("digest").agg(
        F.expr("collect_set(license) AS names")
    )
    matches = lookup_join(
        fingerprints.selectExpr(*doc_columns, "inline(runs)"),
        {"digest": names_by_digest},
        "left",
    )
    preceding_window = "PARTITION BY row_no ORDER BY start, end DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_nested = f"max(if(names IS NULL, 0, end)) OVER ({preceding_window}) >= end"
    doc_matches = (
        matches.withColumn("names", F.expr(f"if({is_nested}, NULL, names)"))
        .groupBy("row_no", "doc_id", "canonical_sha256")
        .agg(
            F.expr(
                "min(array_min(names)) FILTER (WHERE end - start = length) AS license"
            ),
            F.expr("sort_array(array_distinct(flatten(collect_set(names)))) AS names"),
        )
    )
    licenses_expr = f"if(size(names) > 1, array_remove(names, '{ALL_RIGHTS_RESERVED[0]}'), names) AS licenses"
    docs_without_runs = fingerprints.filter("size(runs) = 0").selectExpr(
        "doc_id", "NULL", "array()", "digest"
    )
    return doc_matches.selectExpr(
        "doc_id", "license", licenses_expr, "canonical_sha256"
    ).union(docs_without_runs)
