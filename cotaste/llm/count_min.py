"""A count-min sketch (Cormode and Muthukrishnan, 2005) for identifying unique keys.

Each key increments one counter per row, and its estimate is the minimum of those counters. The sketch
never underestimates, so an inserted key with an estimate of one occurs exactly once. As that is the only
query, counters saturate at two and are stored in two bit planes: "at least once" and "at least twice".
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import segment_ids, pack_bytes, segment_positions, unpack_bytes
from cotaste.plans.sizing import core_count

# With this many counters per key in each row, about 1% of unique keys are overestimated.
COUNTERS_PER_KEY = 4
# Cap each row at 2^27 counters, which limits the broadcast bit plane to 48 MB. Once the cap is
# reached, additional keys increase the overestimation rate.
MAX_WIDTH_BITS = 27
# Per-task sketches are merged in slices of 2^15 counters.
SLICE_BITS = 15

# Multiply-shift hashing: one odd multiplier per row; the high bits of the product select the counter.
_MULTIPLIERS = np.array(
    [[0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64
)
_SLICE_BYTES = 1 << SLICE_BITS - 3


def _counter_indices(keys: np.ndarray, width_bits: int) -> np.ndarray:
    """Return the flat counter indices of 64-bit keys, indexed as ``[row, key]``."""
    columns = (keys.view(np.uint64) * _MULTIPLIERS >> np.uint64(64 - width_bits)).view(
        np.int64
    )
    return columns + (np.arange(len(_MULTIPLIERS))[:, None] << width_bits)


def _test_bits(plane: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (plane.take(indices >> 3) >> (indices & 7) & 1).astype(bool)


def _set_bits(plane: np.ndarray, indices: np.ndarray) -> None:
    np.bitwise_or.at(plane.ravel(), indices >> 3, (1 << (indices & 7)).astype(np.uint8))


def _empty_bit_plane(width_bits: int) -> np.ndarray:
    return np.zeros(
        (len(_MULTIPLIERS) << width_bits - SLICE_BITS, _SLICE_BYTES), np.uint8
    )


def _as_slices(values: pa.Array) -> np.ndarray:
    return unpack_bytes(values)[0].reshape(-1, _SLICE_BYTES)


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], width_bits: int
) -> Iterator[pa.RecordBatch]:
    """Build a sketch of one partition's keys and yield its non-empty slices."""
    seen_once = _empty_bit_plane(width_bits)
    seen_twice = _empty_bit_plane(width_bits)
    for batch in batches:
        indices, counts = np.unique(
            _counter_indices(batch[0].to_numpy(), width_bits), return_counts=True
        )
        _set_bits(seen_twice, indices[(counts > 1) | _test_bits(seen_once, indices)])
        _set_bits(seen_once, indices)
    nonempty_slices = np.flatnonzero(seen_once.any(axis=1))
    for chunk in np.array_split(nonempty_slices, len(nonempty_slices) // 256 + 1):
        offsets = np.arange(len(chunk) + 1) * _SLICE_BYTES
        planes = [
            pack_bytes(plane[chunk], offsets).cast(pa.binary())
            for plane in (seen_once, seen_twice)
        ]
        yield pa.record_batch([chunk, *planes], ["slice", "once", "twice"])


def _merge_slices(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, _SLICE_BYTES), np.uint8)
    for batch in batches:
        for partial_once, partial_twice in zip(
            _as_slices(batch["once"]), _as_slices(batch["twice"]), strict=True
        ):
            seen_twice |= partial_twice | seen_once & partial_once
            seen_once |= partial_once
    yield pa.record_batch({"slice": [key[0].as_py()], "twice": [seen_twice.tobytes()]})


class CountMinSketch:
    """A sketch of a single-column DataFrame of uniformly distributed, non-null 64-bit keys."""

    def __init__(self, keys: DataFrame, n_keys: int):
        """Build and broadcast the sketch. ``n_keys`` is used only for sizing."""
        required_bits = (n_keys * COUNTERS_PER_KEY).bit_length()
        self._width_bits = width_bits = min(
            max(required_bits, SLICE_BITS), MAX_WIDTH_BITS
        )
        slices = keys.coalesce(core_count(keys)).mapInArrow(
            lambda batches: _sketch_partition(batches, width_bits),
            "slice bigint, once binary, twice binary",
        )
        merged = (
            slices.groupBy("slice")
            .applyInArrow(_merge_slices, "slice bigint, twice binary")
            .toArrow()
        )
        seen_twice = _empty_bit_plane(width_bits)
        seen_twice[merged["slice"].to_numpy()] = _as_slices(
            merged["twice"].combine_chunks()
        )
        self._twice = keys.sparkSession.sparkContext.broadcast(seen_twice)

    def first_unique(self, keys: Column) -> Column:
        """Return the index of the first key with an estimate of one, or the array length if there is none.

        ``keys`` is an array column whose elements were all inserted into the sketch.
        """
        seen_twice = self._twice
        width_bits = self._width_bits

        def find_first_unique(key_lists: pa.Array) -> pa.Array:
            lengths = key_lists.value_lengths().to_numpy().astype(np.int32)
            is_unique = ~_test_bits(
                seen_twice.value,
                _counter_indices(key_lists.flatten().to_numpy(), width_bits),
            ).all(axis=0)
            np.minimum.at(
                lengths,
                segment_ids(lengths)[is_unique],
                segment_positions(lengths)[is_unique],
            )
            return pa.array(lengths)

        return F.arrow_udf(find_first_unique, "int")(keys)
