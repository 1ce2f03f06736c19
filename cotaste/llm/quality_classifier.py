"""Score document quality with boosted trees over document-level text features.

The model is trained on a bounded sample and is only a few kilobytes, so scoring needs no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cotaste.llm.batches import (
    Words,
    count_codes_per_text,
    map_values,
    factorize_rows,
    segment_ids,
    unpack_bytes,
)
from cotaste.llm.boosting import Forest, fit_forest
from cotaste.llm.columns import valid_utf8_text
from cotaste.llm.sampling import collect_labelled_sample

SAMPLE_SIZE = 20_000
THRESHOLD = 0.3

# ASCII character classes whose ratios are used as features. All other bytes form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, dtype=np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = unpack_bytes(texts)
    sizes = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, sizes) + byte_to_class.take(
        data
    )
    return np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    ).T / np.maximum(sizes, 1)


def _repetition_ratios(codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return two fractions of each text's codes: all duplicates, and duplicates of its most frequent code."""
    text_ids, _, counts = count_codes_per_text(codes, offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    max_repeats = np.zeros(len(offsets) - 1, dtype=np.int64)
    np.maximum.at(max_repeats, text_ids, counts - 1)
    return [np.bincount(text_ids, counts - 1, len(sizes)) / sizes, max_repeats / sizes]


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return character class, word count, word length and repetition features, with one row per text."""
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    text_ids = segment_ids(n_words)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    trigrams, trigram_offsets = words.windows(3)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(n_words, 1)

    return np.column_stack(
        [
            *_character_class_ratios(texts),
            np.log1p(n_words),
            np.log1p(n_words / np.maximum(np.diff(lines.offsets), 1)),
            mean_over_words(word_lengths),
            mean_over_words(word_lengths <= 3),
            mean_over_words(word_lengths >= 15),
            *_repetition_ratios(words.codes, words.offsets),
            *_repetition_ratios(factorize_rows(trigrams), trigram_offsets),
            *_repetition_ratios(lines.codes, lines.offsets),
        ]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> Forest:
    """Train a model to predict ``labels.quality`` from the texts of at most ``sample_size`` labelled documents.

    If there are no valid labels, the model scores every text as 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_document_features(texts)))

    features = map_values(valid_utf8_text(), featurize, "array<double>")
    return fit_forest(*collect_labelled_sample(docs, labels, features, sample_size))


def _score_column(model: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_document_features(texts)))

    return map_values(valid_utf8_text(), score_batch, "double")


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every document.

    ``score`` is the probability that quality is 1, and ``predicted`` is 1 if ``score >= threshold``, else 0.
    Scores depend only on the text, which can be of any length. Null or empty texts are scored with all-zero
    features. Duplicate rows and rows with a null id are scored too, extra columns are dropped, and empty
    input produces empty output.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn("predicted", (scored["score"] >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving all columns regardless of their names.

    Scores match ``score_quality``, so duplicate rows are kept or dropped together. Empty input produces
    empty output.
    """
    return docs.filter(_score_column(model) >= threshold)
