"""Tests for GRU gradients and for language identification on synthetic languages."""

import random

import numpy as np
import pytest

from cotaste.llm import gru
from cotaste.llm.language_id import (
    INFERENCE_WINDOW_BYTES,
    fit_language_model,
    identify_languages,
    sample_training_windows,
)
from cotaste.llm.sampling import balanced_sample
from tests.llm.support import DOCS_SCHEMA, by_id, with_clashing_columns
from tests.support import assert_rows_equal, collect_tuples

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# "up" and "down" use the same letters, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["κα", "λο", "μη"],
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(frame):
    rows = [
        (i, generate_language_text(language, 30, i), language)
        for language in SYLLABLES
        for i in range(40)
    ]
    rows += [
        (None, None, "silent"),
        (None, "123", "digits"),
        (None, "abc", None),
        *rows[:1] * 100,
    ]
    return with_clashing_columns(frame(LABELLED_DOCS_SCHEMA, rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, n_steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(np.float64) * 3 for weights in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 3, (7, 5))
    labels = rng.integers(0, 3, 5)
    symbols[4:, 0] = gru.PADDING

    def compute_loss():
        true_label_probs = gru.predict_position_probabilities(network, symbols)[
            :, labels, np.arange(5)
        ]
        return -np.log(true_label_probs[symbols != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels), strict=True
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(3, 4, np.random.default_rng(1))
    probs = gru.predict_position_probabilities(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )
    padded_probs = gru.predict_position_probabilities(
        network, np.array([[1, 2, 3, gru.PADDING, gru.PADDING]]).T
    )
    assert padded_probs[:3, :, 0] == pytest.approx(probs[:, :, 0], abs=1e-6)
    assert len(set(probs[1, 0].tolist())) == 3


def test_identifies_unseen_texts_from_byte_sequences(frame, model):
    assert model.languages == ("down", "greek", "up")
    languages = list(SYLLABLES) * 20
    texts = [
        generate_language_text(language, 3 + i, seed=-1 - i)
        for i, language in enumerate(languages)
    ]
    predictions = identify_languages(
        frame(DOCS_SCHEMA, enumerate(texts)), model
    ).filter("score BETWEEN 0.6 AND 1")
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), list(enumerate(languages))
    )


def test_scores_entire_long_text_and_reports_language_spans(frame, model):
    prefix = generate_language_text("up", 100 * INFERENCE_WINDOW_BYTES) + " "
    text = (
        prefix + generate_language_text("down", 2000 * INFERENCE_WINDOW_BYTES).upper()
    )
    predictions = by_id(
        identify_languages(frame(DOCS_SCHEMA, [(1, text), (2, None), (3, "κα")]), model)
    )
    assert predictions[1]["lang_pred"] == "down"
    assert predictions[1]["spans"] == [
        {"start": 0, "end": len(prefix), "lang": "up"},
        {"start": len(prefix), "end": len(text), "lang": "down"},
    ]
    assert predictions[3]["spans"] == [{"start": 0, "end": 4, "lang": "greek"}]


def test_texts_without_letters_are_undetermined(frame, model):
    docs = with_clashing_columns(
        frame(
            DOCS_SCHEMA, [(None, text) for text in (None, None, "", " \n", "12 — 😀")]
        )
    )
    assert_rows_equal(identify_languages(docs, model), [(None, "und", 0.0, [])] * 5)
    assert_rows_equal(identify_languages(frame(DOCS_SCHEMA, []), model), [])


def test_model_trained_on_empty_input_predicts_undetermined(frame):
    predictions = identify_languages(
        frame(DOCS_SCHEMA, [(1, "abc")]),
        fit_language_model(frame(LABELLED_DOCS_SCHEMA, [])),
    )
    assert_rows_equal(predictions.drop("spans"), [(1, "und", 0.0)])


def test_model_is_independent_of_partitioning(examples, as_if_large):
    first, second = (
        fit_language_model(docs, 30, n_steps=3)
        for docs in (examples, examples.repartition(7))
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_duplicate_training_texts_do_not_change_weights(spark, examples):
    docs = examples.select("doc_id", "text", "lang")
    duplicates = spark.range(1_000_000).selectExpr(
        "id", "'καλο μηκα' AS text", "'greek' AS lang"
    )
    baseline, skewed = (
        fit_language_model(docs.union(duplicates.filter(f"id < {n}")), 60, n_steps=3)
        for n in (1, 10**6)
    )
    assert skewed.languages == ("down", "greek", "up") and all(
        map(np.array_equal, baseline.network, skewed.network)
    )


def test_balanced_sample_keeps_small_groups_and_splits_remainder_evenly(spark):
    df = spark.range(50_000).selectExpr(
        "id AS key", "least(id DIV 5, 2) + int(id > 9000) AS lang"
    )
    sample = balanced_sample(df.union(df.filter("lang = 0")), "lang", "key", 100)
    assert_rows_equal(
        sample.groupBy("lang").count(), [(0, 5), (1, 5), (2, 45), (3, 45)]
    )


def test_training_windows_are_sampled_across_entire_text(frame):
    text = "".join(letter * 20_000 for letter in "abcdefghij")
    windows = [
        window
        for _, window in collect_tuples(
            sample_training_windows(
                frame(LABELLED_DOCS_SCHEMA, [(1, text, "x")]), 10, 1000
            )
        )
    ]
    assert len(windows) == 1000 and all(window in text.encode() for window in windows)
    assert (
        min(np.bincount([window[0] - ord("a") for window in windows], minlength=10))
        > 60
    )


def reference_probabilities(network, window):
    """Compute per-position probabilities with a naive byte-by-byte forward pass."""
    logits = np.tile(network.bias[:, 0].astype(float), (len(window), 1))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.readout.shape[2])
        for position in positions:
            input_proj = np.split(network.embedding[direction, window[position]], 3)
            hidden_proj = np.split(network.recurrent[direction] @ state, 3)
            reset, update = (
                0.5 + x / (2 + 2 * abs(x))
                for x in np.add(input_proj[:2], hidden_proj[:2])
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_reference_implementation(frame, model):
    texts = [
        f"{generate_language_text('up', n_words)} 404 {generate_language_text('greek', 20)} {generate_language_text('down', 30)}"
        for n_words in (9, 50)
    ]
    texts += ["a", "Abc, 12 fed!"]
    predictions = by_id(identify_languages(frame(DOCS_SCHEMA, enumerate(texts)), model))
    for doc_id, data in enumerate(text.encode().lower() for text in texts):
        windows = (
            data[start : start + INFERENCE_WINDOW_BYTES]
            for start in range(0, len(data), INFERENCE_WINDOW_BYTES)
        )
        probs = np.vstack(
            [reference_probabilities(model.network, window) for window in windows]
        )
        pooled = probs[[byte > 127 or chr(byte).isalpha() for byte in data]].mean(
            axis=0
        )
        assert predictions[doc_id]["lang_pred"] == model.languages[pooled.argmax()]
        assert predictions[doc_id]["score"] == pytest.approx(pooled.max(), abs=1e-4)
