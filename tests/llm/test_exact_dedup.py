"""Tests that exact duplicates are found regardless of which refinement stage rules out the other texts."""

import random

import pytest

from cotaste.llm import exact_dedup, sieve
from cotaste.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

LONG_TEXT = "é" * 2000 * PREFIX_CHARS
ROWS = [
    (1, "same"),
    (2, "same"),
    (2, "same"),
    (None, "same"),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
]
ROWS += [
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "a"),
    (None, "alone"),
    (1, "other text, same id"),
]


@pytest.mark.parametrize("max_words", [sieve.MAX_WORDS, 1])
def test_finds_duplicates_in_edge_case_rows(frame, monkeypatch, max_words):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    assert_rows_equal(
        find_exact_duplicates(with_clashing_columns(frame(DOCS_SCHEMA, ROWS))),
        [(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False)]
        + [(5, 6, 2, False), (6, 6, 2, True), (7, 9, 2, False), (9, 9, 2, True)]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 8, None, 1)],
    )


def test_deduplication_preserves_all_columns(frame):
    docs = with_clashing_columns(frame(DOCS_SCHEMA, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated,
        [(*ROWS[i], *CONFLICTING_COLUMN_NAMES) for i in (1, 4, 5, 7, 9, 10, 11, 12)],
    )


def test_handles_skewed_duplicates_and_hashes_few_unique_rows(
    spark, as_if_large, monkeypatch
):
    stored_dfs, original_store = [], exact_dedup.store
    monkeypatch.setattr(
        exact_dedup,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "md5(string(if(id % 3 = 0, 0, id))) AS text"
    )
    size_counts = find_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert_rows_equal(
        size_counts, [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)]
    )
    hashed_df = next(df for df in stored_dfs if "digest" in df.columns)
    assert hashed_df.count() < 10_100


def test_handles_empty_input(frame):
    assert_rows_equal(find_exact_duplicates(frame(DOCS_SCHEMA, [])), [])


def test_random_rows_match_brute_force_grouping(frame, as_if_large):
    rng = random.Random(1)
    fragments = ["", "a", "A", "é", "x" * PREFIX_CHARS]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=4)) or None)
        for doc_id in rng.sample(range(-500, 500), 600)
    ]
    groups = brute_force.group_by_key((text, doc_id) for doc_id, text in rows)
    expected = [
        (doc_id, max(groups[text]), len(groups[text]), doc_id == max(groups[text]))
        for doc_id, text in rows
    ]
    assert_rows_equal(find_exact_duplicates(frame(DOCS_SCHEMA, rows)), expected)
