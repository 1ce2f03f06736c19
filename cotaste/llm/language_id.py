"""Language identification with a byte-level bidirectional GRU.

The network labels every byte, and document probabilities are mean-pooled over the letters.
Texts are split into consecutive windows, so a long text parallelises as well as many short ones and
uses no more memory per byte. The weights take about 50 KB, and inference requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm import gru
from cotaste.llm.batches import (
    map_values,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    unpack_bytes,
)
from cotaste.llm.columns import valid_utf8_text, expand_struct_fields
from cotaste.llm.sampling import balanced_sample

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

SAMPLE_SIZE = 8_000
TRAINING_WINDOW_BYTES = 64
TRAINING_BATCH_SIZE = 128

INFERENCE_WINDOW_BYTES = 128
INFERENCE_BATCH_SIZE = 1024

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
# Lowercases ASCII letters only.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)
# Symbols included in pooling: ASCII letters and all non-ASCII bytes.
_LETTER_SYMBOL_MASK = np.isin(
    np.arange(gru.PADDING + 1), [*string.ascii_lowercase.encode(), *range(128, 256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language for each of its output labels."""

    languages: tuple[str, ...]
    network: gru.Network


def _encode_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends,
        _BYTE_TO_SYMBOL.take(data.take(positions, mode="clip")),
        gru.PADDING,
    )


def sample_training_windows(
    docs: DataFrame, sample_size: int, n_windows: int
) -> DataFrame:
    """Return ``lang, window`` for ``n_windows`` byte windows, plus at most one extra per sampled text.

    The sample holds at most ``sample_size`` distinct texts that contain a letter, balanced across
    languages as far as the data allows. Every language gets an equal share of the windows, and
    window offsets are uniformly distributed within each text.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna(subset="lang")
    labelled = labelled.filter(F.col("text").rlike(LETTER_PATTERN)).withColumn(
        "key", F.xxhash64("text")
    )
    sampled_keys = balanced_sample(labelled, "lang", "key", sample_size)
    windows_per_lang = -(
        -n_windows // max(sampled_keys.select("lang").distinct().count(), 1)
    )
    sampled_keys = sampled_keys.selectExpr(
        "*", f"ceil({windows_per_lang} / count(*) OVER (PARTITION BY lang)) AS share"
    )
    texts = labelled.join(F.broadcast(sampled_keys), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]
    )
    start_expr = f"pmod(xxhash64(key, no), greatest(octet_length(bytes) - {TRAINING_WINDOW_BYTES}, 0) + 1)"
    windows_expr = f"transform(sequence(1, share), no -> substring(bytes, int({start_expr}) + 1, {TRAINING_WINDOW_BYTES}))"
    # Wrapping the cast in explode stops Spark from re-encoding the text for every window.
    encoded = texts.withColumn(
        "bytes", F.explode(F.array(F.col("text").cast("binary")))
    )
    return encoded.selectExpr("lang", f"explode_outer({windows_expr}) AS window")


def fit_language_model(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    n_units: int = 8,
    n_steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on random windows of at most ``sample_size`` distinct texts.

    Rows with a null language or no letters are ignored, and duplicates count once. All remaining languages
    are trained on with equal frequency, provided the sample is large enough for one text of each.
    The default ``n_units`` suits a handful of languages; increase it for dozens.
    """
    n_windows = max(n_steps, 1) * TRAINING_BATCH_SIZE
    rng = np.random.default_rng(seed)
    sample = sample_training_windows(docs, sample_size, n_windows).toArrow()
    if not len(sample):
        return LanguageModel((UNDETERMINED,), gru.init_network(1, n_units, rng))
    sample = sample.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(sample["lang"], return_inverse=True)
    data, offsets = unpack_bytes(sample["window"].combine_chunks())
    # Interleave languages round-robin so every batch is balanced and no window is used twice.
    shuffled = (
        rng.permutation(np.flatnonzero(labels == label))
        for label in range(len(languages))
    )
    interleaved = np.ravel(list(zip(*shuffled, strict=False)))
    batches = iter(interleaved[:n_windows].reshape(-1, TRAINING_BATCH_SIZE))

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = next(batches)
        return (
            _encode_windows(
                data, offsets[indices], offsets[indices + 1], TRAINING_WINDOW_BYTES
            ),
            labels[indices],
        )

    network = gru.init_network(len(languages), n_units, rng)
    gru.train(network, next_batch, n_steps)
    return LanguageModel(tuple(languages.tolist()), network)


def _sum_window_probabilities(
    network: gru.Network, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum label probabilities over each window's letters, returning shape ``[window, label]``."""
    window_scores = np.zeros((len(starts), len(network.bias)))
    for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        symbols = _encode_windows(
            data, starts[batch], ends[batch], INFERENCE_WINDOW_BYTES
        )
        window_scores[batch] = (
            (
                gru.predict_position_probabilities(network, symbols)
                * _LETTER_SYMBOL_MASK.take(symbols)[:, None]
            )
            .sum(axis=0)
            .T
        )
    return window_scores


def _spans(
    languages: pa.Array, labels: np.ndarray, n_windows: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Merge adjacent windows with the same label into spans for each text."""
    starts = segment_positions(n_windows) * INFERENCE_WINDOW_BYTES
    text_indices = segment_ids(n_windows)
    is_span_start = (starts == 0) | (np.diff(labels, prepend=-1) != 0)
    ends = np.minimum(starts + INFERENCE_WINDOW_BYTES, sizes[text_indices])[
        np.roll(is_span_start, -1)
    ]
    fields = [starts[is_span_start], ends, languages.take(labels[is_span_start])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_span_start)[lengths_to_offsets(n_windows)], spans
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    sizes = np.diff(offsets) * pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    n_windows = -(-sizes // INFERENCE_WINDOW_BYTES)
    text_indices = segment_ids(n_windows)
    starts = (
        offsets[text_indices] + segment_positions(n_windows) * INFERENCE_WINDOW_BYTES
    )
    window_scores = _sum_window_probabilities(
        model.network, data, starts, offsets[text_indices + 1]
    )

    pooled = np.array(
        [
            np.bincount(text_indices, label_scores, len(texts))
            for label_scores in window_scores.T
        ]
    )
    languages = pa.array(model.languages)
    predicted = pc.if_else(
        sizes > 0, languages.take(pooled.argmax(axis=0)), UNDETERMINED
    )
    confidence = pooled.max(axis=0) / np.maximum(pooled.sum(axis=0), 1e-9)
    scores = pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, confidence)
    spans = _spans(languages, window_scores.argmax(axis=1), n_windows, sizes)
    return pa.StructArray.from_arrays(
        [predicted, scores, spans], ["lang_pred", "score", "spans"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for every document, based only on its text.

    ``score`` is the pooled probability of the predicted language; ties are broken alphabetically.
    ``spans`` segments the text by language, using byte offsets at window granularity.
    A text that is null or has no letters is ``und`` with score 0 and no spans. A model fitted on
    no usable data predicts ``und`` for every text. Long texts are not truncated. Duplicate rows and
    null ids are preserved, other columns are dropped, and empty input produces empty output.
    """
    predictions = map_values(
        valid_utf8_text(),
        lambda texts: _predict_languages(model, texts),
        _RESULT_SCHEMA,
    )
    return expand_struct_fields(docs, "doc_id", predictions)
