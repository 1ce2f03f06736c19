"""Tests for BM25 search: correctness against brute force and pruning efficiency."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm import lexical_search
from cotaste.llm.dual_tree import FAN_OUT, DualTreeSearch, MaximaTree, Vectors
from cotaste.llm.lexical_search import Bm25Params, rank_documents
from cotaste.plans.scratch import store_with_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_ranking(docs, items, k=10, k1=8, b=75):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(text, counts):
        norm = 100 - b + b * counts.total() * len(doc_term_counts) // n_terms
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms(text)
            if term in counts
        )

    for item_id, text in items:
        scored = [
            (-score(text, counts), doc_id is None, doc_id or 0, doc_id)
            for doc_id, counts in doc_term_counts
        ]
        top_k = sorted(scored, key=lambda hit: hit[:3])[:k]
        yield from (
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(top_k, start=1)
            if hit[0]
        )


def to_sparse_vectors(matrix):
    return Vectors(
        np.append(0, (matrix > 0).sum(axis=1).cumsum()),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


def random_matrix(rng, n_rows, n_terms, density, max_value):
    matrix = rng.integers(1, max_value + 1, (n_rows, n_terms)) * (
        rng.random((n_rows, n_terms)) < density
    )
    matrix[:, -1] += ~matrix.any(axis=1)
    return matrix


@given(
    st.integers(0, 10**6),
    st.integers(1, 80),
    st.integers(1, 1500),
    st.integers(1, 12),
    st.integers(1, 9),
)
@settings(max_examples=60, deadline=None)
def test_dual_tree_search_matches_brute_force(
    seed, n_queries, n_documents, k, max_value
):
    rng = np.random.default_rng(seed)
    queries, documents = (
        random_matrix(rng, n, 90, 0.04, max_value) for n in (n_queries, n_documents)
    )
    queries[0, -1], tie_breakers = 1, rng.permutation(n_documents).tolist()
    search = DualTreeSearch(to_sparse_vectors(queries), k)
    for batch in (slice(n_documents // 4 + 1), slice(n_documents // 4 + 1, None)):
        if tie_breakers[batch]:
            search.add(to_sparse_vectors(documents[batch]), tie_breakers[batch])
    expected = [
        (query, *hit)
        for query, scores in enumerate((queries @ documents.T).tolist())
        for hit in sorted(zip(scores, tie_breakers, strict=True))[-k:]
        if hit[0]
    ]
    assert sorted(search.results()) == expected


def test_tree_nodes_store_elementwise_max_of_leaves():
    matrix = random_matrix(np.random.default_rng(1), 150, 100, 0.05, 9)
    tree = MaximaTree(to_sparse_vectors(matrix))
    for height, level in enumerate(tree.levels):
        maxima = to_sparse_vectors(
            np.maximum.reduceat(matrix[tree.order], np.arange(0, 150, FAN_OUT**height))
        )
        assert all(map(np.array_equal, vars(level).values(), vars(maxima).values()))


def test_prunes_documents_from_unrelated_topics():
    rng = np.random.default_rng(1)
    topics = np.arange(400) % 8

    def make_topic_matrix(n_rows):
        matrix = random_matrix(
            rng, n_rows, 400, np.where(np.arange(400) < 8, 1, 0.2), 99
        )
        return matrix * (topics == np.arange(n_rows)[:, None] % 8)

    queries = make_topic_matrix(256)
    documents = make_topic_matrix(8000)
    search = DualTreeSearch(to_sparse_vectors(queries), 10)
    search.add(to_sparse_vectors(documents), range(8000))
    assert search.n_scored < 1.01 * 256 * 8000 / 8


def test_score_thresholds_prune_without_dropping_qualifying_hits():
    rng = np.random.default_rng(1)
    queries, documents = (random_matrix(rng, n, 2000, 0.004, 99) for n in (64, 8000))
    queries[0, -1] = 1
    min_scores = np.maximum(
        np.sort(queries.astype(float) @ documents.T, axis=1)[:, -10], 1
    ).astype(np.int64)
    baseline = DualTreeSearch(to_sparse_vectors(queries), 10)
    bounded = DualTreeSearch(to_sparse_vectors(queries), 10, min_scores)
    for search in (baseline, bounded):
        search.add(to_sparse_vectors(documents[:500]), range(500))
    assert sorted(bounded.results()) == sorted(
        hit for hit in baseline.results() if hit[1] >= min_scores[hit[0]]
    )
    assert bounded.n_scored < baseline.n_scored / 4


def test_later_waves_emit_few_hits_and_preserve_tie_breaking(frame, monkeypatch):
    hit_counts = []
    original_search_wave = lexical_search._search_wave

    def spy_search_wave(*args):
        hits, n_rows = store_with_count(original_search_wave(*args))
        hit_counts.append(n_rows)
        return hits

    monkeypatch.setattr(lexical_search, "_search_wave", spy_search_wave)
    monkeypatch.setattr(lexical_search, "FIRST_WAVE_PARTS", 1)
    monkeypatch.setattr(lexical_search, "WAVE_GROWTH", 4)
    rng = random.Random(2)
    words = generate_text(1, 40).split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(800)]
    docs += [(i, "tied") for i in (None, *range(1000, 1060))] + [
        (i, "rare") for i in (7, 8, 9)
    ]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(20)] + [
        (20, "tied"),
        (21, "rare"),
    ]
    result_df = rank_documents(
        frame(DOCS_SCHEMA, docs).repartition(8), frame(ITEMS_SCHEMA, items), k=5
    )
    assert_rows_equal(result_df, list(reference_bm25_ranking(docs, items, k=5)))
    # The last wave is as large as the first two combined, so about k documents per item meet the score threshold.
    assert len(hit_counts) == 3 and hit_counts[-1] < 2 * 5 * len(items)


@pytest.mark.parametrize(
    ("options", "constants"),
    [
        ({}, {}),
        (
            {"k": 3, "constants": Bm25Params(12, 100), "block_bytes": 4000},
            {"k": 3, "k1": 12, "b": 100},
        ),
    ],
    ids=["defaults", "several blocks"],
)
def test_ranking_matches_brute_force_on_edge_cases(
    frame, as_if_large, options, constants
):
    rng = random.Random(1)
    words = [*generate_text(1, 40).split(), "É", "é", "A_b", "x²", "7up"]
    docs = [
        (i, " ".join(rng.choices(words, k=rng.randint(1, 30))))
        for i in range(-150, 150)
    ]
    docs += [(i, "Tied, tied.") for i in (None, None, 0, 5, 5, 2**63 - 1, -(2**63))]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, f"{generate_text(2, 100_000)} needle"),
    ]
    items = [(i, "-".join(rng.choices(words, k=i))) for i in range(12)]
    items += [
        (None, "TIED"),
        (20, "needle needle"),
        (20, "needle needle"),
        (21, "unheard"),
        (22, "?!"),
    ]
    items += enumerate(EDGE_CASE_TEXTS, start=30)
    input_dfs = map(
        with_clashing_columns,
        (frame(DOCS_SCHEMA, docs).repartition(5), frame(ITEMS_SCHEMA, items)),
    )
    assert_rows_equal(
        rank_documents(*input_dfs, **options),
        list(reference_bm25_ranking(docs, items, **constants)),
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_returns_empty_result_when_input_has_no_terms(frame, docs, items):
    result_df = rank_documents(frame(DOCS_SCHEMA, docs), frame(ITEMS_SCHEMA, items))
    assert (
        result_df.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert_rows_equal(result_df, [])


def test_term_in_every_document_of_large_corpus_scores_zero(spark, frame):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'the' AS text")
    assert_rows_equal(rank_documents(docs, frame(ITEMS_SCHEMA, [(1, "the")])), [])


def test_rejects_invalid_parameters(frame):
    with pytest.raises(ValueError, match="k must"):
        rank_documents(frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, []), k=0)
    with pytest.raises(ValueError, match="b must"):
        Bm25Params(b=101)
