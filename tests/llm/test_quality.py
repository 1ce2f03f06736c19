"""Tests for the quality rules and quality classifier: text statistics, training, and edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cotaste.llm import boosting, quality_rules
from cotaste.llm.boosting import fit_forest
from cotaste.llm.decision_list import Condition, learn_decision_list
from cotaste.llm.quality_classifier import (
    CHARACTER_CLASSES,
    extract_document_features,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from cotaste.llm.quality_rules import apply_rules, learn_rules, compute_text_statistics
from cotaste.llm.sampling import collect_labelled_sample
from tests.llm.definitions import TEXT_COUNT_COLUMNS, compute_text_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def marked(frame):
    """Return synthetic documents and labels. Every fourth text is corrupted; only the first 160 have valid labels."""
    corruptions = [lambda text: text.replace(" ", "## "), str.upper]
    texts = [
        (
            corruptions[i % 8 // 4](generate_text(i, 80))
            if i % 4 == 0
            else generate_text(i, 80)
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(160)] + [
        (None, 0),
        (161, None),
        (162, 7),
        (999, 0),
    ]
    return with_clashing_columns(
        frame(DOCS_SCHEMA, enumerate(texts))
    ), with_clashing_columns(frame(LABELS_SCHEMA, labels))


@pytest.mark.parametrize(
    "start_bits", [quality_rules.START_BITS, 62], ids=["usual", "colliding hashes"]
)
def test_text_statistics_match_reference(frame, monkeypatch, start_bits):
    monkeypatch.setattr(quality_rules, "START_BITS", start_bits)
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a b",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_text(0, 100_000) + " one two three" * 2,
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    result_df = compute_text_statistics(frame(DOCS_SCHEMA, rows)).select(
        "doc_id", *TEXT_COUNT_COLUMNS
    )
    assert_rows_equal(
        result_df, [(doc_id, *compute_text_counts(text or "")) for doc_id, text in rows]
    )


def test_applies_base_rules_first_then_learned_rules_in_order(frame):
    many_symbols = Condition("symbols_per_word", True, 0.5)
    many_capitals = Condition("capital_share", True, 0.5)
    rules = [
        (many_symbols, Condition("mean_word_length", False, 20.0)),
        (many_capitals,),
    ]
    expected = {
        generate_text(1, 50): (False, None, True),
        generate_text(1, 49): (True, None, False),
        "a " * 30 + generate_text(1, 30): (False, None, True),
        "a " * 31 + generate_text(1, 30): (True, None, False),
        generate_text(1, 50).upper(): (False, "capital_share > 0.5", False),
        generate_text(1, 50).upper()
        + "#" * 30: (False, f"{many_symbols} AND mean_word_length <= 20.0", False),
        None: (True, None, False),
    }
    result_df = apply_rules(frame(DOCS_SCHEMA, enumerate(expected)), rules)
    expected_rows = [(i, *outcome) for i, outcome in enumerate(expected.values())]
    assert_rows_equal(
        result_df.select("doc_id", "base_failed", "rule", "kept"), expected_rows
    )


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    examples = dict(zip("abcd", rng.random((4, 6000)), strict=True))
    true_labels = (examples["a"] > 0.6) & (examples["b"] <= 0.3) | (examples["c"] > 0.9)
    rules = learn_decision_list(examples, true_labels ^ (rng.random(6000) < 0.02))
    assert sorted(
        "".join(sorted({condition.statistic for condition in rule}))
        for rule in rules[:2]
    ) == ["ab", "c"]
    rule_masks = [
        np.all(
            [condition.holds(examples[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99


def test_learned_rules_reject_unseen_low_quality_documents(marked):
    docs, labels = marked
    result_df = apply_rules(docs, learn_rules(docs, labels))
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(i, i % 4 > 0) for i in range(200)]
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)
    forest = fit_forest(rows[:3000], labels[:3000])
    probabilities = forest.probabilities(rows[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    margin = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if rows[3000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_features_are_independent_of_batching():
    texts = pa.array(
        [*EDGE_CASE_TEXTS[1:], "a b a b a b\nc\nc", "a b", generate_text(1, 500)]
    )
    batch_features = extract_document_features(texts)
    assert np.array_equal(
        batch_features,
        np.vstack([extract_document_features(texts[i : i + 1]) for i in range(9)]),
    )
    assert np.isfinite(batch_features).all() and not batch_features[0].any()


def test_classifier_drops_unseen_low_quality_documents_and_scores_edge_cases(
    frame, marked
):
    docs, labels = marked
    model = fit_quality_model(docs, labels)
    filtered_df = drop_low_quality(docs, model).drop("text")
    assert_rows_equal(
        filtered_df, [(i, *CONFLICTING_COLUMN_NAMES) for i in range(200) if i % 4]
    )
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 300) * 2000]]
    scored_rows = collect_dicts(
        score_quality(with_clashing_columns(frame(DOCS_SCHEMA, rows)), model)
    )
    assert len(scored_rows) == len(rows) and scored_rows[0] == scored_rows[1]
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )


def test_keeps_all_documents_without_negative_examples(frame):
    docs = frame(DOCS_SCHEMA, [(1, generate_text(1, 60))])
    empty_df = frame(DOCS_SCHEMA, [])
    for labels in (frame(LABELS_SCHEMA, [(1, 1)]), frame(LABELS_SCHEMA, [])):
        assert learn_rules(docs, labels) == []
        assert drop_low_quality(docs, fit_quality_model(docs, labels)).count() == 1
    assert_rows_equal(
        score_quality(docs, fit_quality_model(empty_df, labels)), [(1, 0.5, 1)]
    )
    assert_rows_equal(score_quality(empty_df, fit_quality_model(empty_df, labels)), [])
    assert_rows_equal(apply_rules(empty_df, learn_rules(empty_df, labels)), [])


def test_sample_is_bounded_and_independent_of_partitioning(spark, as_if_large):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "array(double(id)) AS text"
    )
    labels = docs.selectExpr(
        "doc_id", "explode(if(doc_id % 2 = 1, array(0, 1), array(1, 1, 0))) AS quality"
    )
    features, sample_labels = collect_labelled_sample(
        docs, labels, docs["text"], sample_size=200
    )
    repartitioned_features, _ = collect_labelled_sample(
        docs.repartition(5), labels.repartition(3), docs["text"], sample_size=200
    )
    assert (
        len(sample_labels) == 200 and sample_labels.all() and not (features % 2).any()
    )
    assert np.array_equal(features, repartitioned_features)


def plain_features(text):
    encoded = text.encode()
    lines = list(filter(None, text.split("\n")))
    words = [word.decode() for word in encoded.split()]
    class_counts = [
        sum(map(text.count, characters)) for characters in CHARACTER_CLASSES
    ]
    features = [
        count / max(len(encoded), 1)
        for count in (len(encoded) - sum(class_counts), *class_counts)
    ]
    features += [math.log1p(len(words)), math.log1p(len(words) / max(len(lines), 1))]
    for word_metric in (len, lambda word: len(word) <= 3, lambda word: len(word) >= 15):
        features.append(sum(map(word_metric, words)) / max(len(words), 1))
    for units in (words, list(zip(words, words[1:], words[2:], strict=False)), lines):
        duplicate_counts = [count - 1 for count in Counter(units).values()]
        features += [
            sum(duplicate_counts) / max(len(units), 1),
            max(duplicate_counts, default=0) / max(len(units), 1),
        ]
    return features


def test_features_match_reference():
    rng, fragments = random.Random(1), [
        "a b c ",
        "Word ",
        "é",
        "12, ",
        "\n",
        "\n",
        "(#)!",
        "\t",
        "x" * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(80)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert extract_document_features(pa.array(texts)) == pytest.approx(
        np.array(list(map(plain_features, texts)))
    )


def reference_tree_updates(rows, gradients, hessians, depth):
    """Return each row's leaf update, using an exhaustive split search over all feature values at each node."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + boosting.L2_PENALTY)

    splits = [values <= value for values in rows.T for value in np.unique(values)]
    left_mask = max(splits, key=lambda mask: node_score(mask) + node_score(~mask))
    updates = np.full(
        len(rows), gradients.sum() / (hessians.sum() + boosting.L2_PENALTY)
    )
    for mask in (left_mask, ~left_mask) if depth and not left_mask.all() else ():
        updates[mask] = reference_tree_updates(
            rows[mask], gradients[mask], hessians[mask], depth - 1
        )
    return updates


def test_histogram_trees_match_exhaustive_split_search(monkeypatch):
    monkeypatch.setattr(boosting, "FEATURE_SHARE", 1)
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 40, (2000, 4)).astype(float)
    labels = rows[:, 0] * rows[:, 1] / 20 - rows[:, 2] + rng.normal(0, 12, 2000) > 0
    forest = fit_forest(rows, labels, n_trees=4, depth=3)
    margins = np.full(len(rows), forest.base)
    for _ in range(4):
        predicted = 1 / (1 + np.exp(-margins))
        updates = reference_tree_updates(
            rows, labels - predicted, predicted * (1 - predicted), depth=3
        )
        margins += boosting.LEARNING_RATE * updates
    assert forest.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-margins)))
