"""Helpers for vectorized processing of text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Spark sends Python batches of up to 64 MB, and both sides hold several copies. A smaller batch is sufficient.
BATCH_BYTES = 4 << 20
NO_WORD = -1

ArrayTransform = Callable[[pa.Array], pa.Array]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array of any dtype into binary values; ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_values(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary values at ``indices`` in groups delimited by ``offsets``."""
    data, byte_offsets = unpack_bytes(values.take(indices))
    return pack_bytes(data, byte_offsets[offsets])


def apply_by_condition(
    values: pa.Array,
    condition: pa.Array,
    if_true: ArrayTransform,
    if_false: ArrayTransform,
) -> pa.Array:
    """Apply ``if_true`` to values that satisfy ``condition`` and ``if_false`` to the rest, preserving order."""
    mask = condition.to_numpy(zero_copy_only=False)
    results = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    return results.take(
        np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _iter_slices(values: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    byte_offsets = unpack_bytes(values)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit to ``BATCH_BYTES``, unless one is already configured."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def map_values(
    values: Column,
    transform: ArrayTransform,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` as an Arrow UDF to a string or binary column that has no nulls.

    Each call receives up to ``slice_bytes`` plus the remainder of the last value, since values are never split.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(transform, _iter_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(transform_batches, return_type)(values)


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    The arguments are broadcast, so their size must not depend on the data.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` index ``distinct``, and ``offsets`` delimit the texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, codes[is_word], offsets)

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of codes per sliding window of ``n_words`` words, and each text's row offsets.

        A text shorter than the window produces a single row padded with ``NO_WORD``.
        """
        lengths = np.diff(self.offsets)
        pad_lengths = np.maximum(n_words - lengths, 0)
        padded = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_lengths), NO_WORD
        )
        window_counts = lengths + pad_lengths - (n_words - 1)
        starts = np.arange(window_counts.sum()) + segment_ids(window_counts) * (
            n_words - 1
        )
        return np.lib.stride_tricks.sliding_window_view(padded, n_words)[
            starts
        ], lengths_to_offsets(window_counts)


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return an integer code for each matrix row; two rows share a code if and only if they are equal."""
    values = pack_bytes(
        np.ascontiguousarray(rows), np.arange(len(rows) + 1) * rows.shape[1]
    )
    return values.dictionary_encode().indices.to_numpy()


def count_codes_per_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``text, code, count`` arrays for the distinct codes in each text, ordered by text."""
    keys, counts = np.unique(
        segment_ids(np.diff(offsets)) << 32 | codes, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts
