"""MinHash sketches of word shingles, and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012).

Each MinHash value of two sets matches with probability equal to their Jaccard similarity. Signatures
are compared incrementally, and a pair is pruned once the posterior probability that it reaches the
threshold falls below a tolerance. The remaining pairs are verified exactly against the original words.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cotaste.llm.batches import (
    Words,
    to_python_list,
    count_codes_per_text,
    factorize_rows,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)

N_HASHES = 256
HASHES_PER_STEP = 32
MAX_BAND_HASHES = 4
# Values are truncated to 16 bits. Collisions (1 in 65,536) can only retain extra candidate pairs.
VALUE_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "set_key binary, signature binary"

# Chunk sizes for exact verification: shingles per text in a bitset, and 64-bit words per batch of pairs.
BITSET_SHINGLES = 1 << 12
BITSET_BATCH_WORDS = 1 << 16

_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(N_HASHES)], np.uint32
)


def _binomial_lower_bound(n_trials: int, p: float, tolerance: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) < tolerance`` for ``X ~ Binomial(n_trials, p)``."""
    pmf = (
        math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        for k in range(n_trials + 1)
    )
    return sum(cdf < tolerance for cdf in accumulate(pmf))


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard similarity of ``n_words``-word shingle sets must reach ``threshold``.

    ``tolerance`` is the probability below which a pair is pruned without exact verification.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "n_words must be positive, and threshold and tolerance between 0 and 1."
            )
        if not self._equal_bands(1):
            raise ValueError(
                f"{N_HASHES} hash values cannot meet this tolerance at so low a threshold."
            )

    def _equal_bands(self, band_size: int) -> int:
        return _binomial_lower_bound(
            N_HASHES // band_size, self.threshold**band_size, self.tolerance
        )

    def banding(self) -> tuple[int, int]:
        """Return the number of hashes per LSH band and the minimum number of matching bands for near-duplicates."""
        band_size = next(
            size for size in range(MAX_BAND_HASHES, 0, -1) if self._equal_bands(size)
        )
        return band_size, self._equal_bands(band_size)

    def agreements_needed(self) -> list[int]:
        """Return the minimum number of matching hashes required to keep a pair after each step.

        Under a uniform prior, the posterior probability of reaching threshold t after m of n hashes
        match equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        hash_counts = range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
        return [
            min(_binomial_lower_bound(n + 1, self.threshold, self.tolerance), n)
            for n in hash_counts
        ]


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets that delimit the texts."""
    words = Words.of(texts)
    windows, offsets = words.windows(n_words)
    # Append the empty string so that the NO_WORD padding code (-1) indexes it.
    vocabulary = [*to_python_list(words.distinct.cast(pa.large_binary())), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    shingles = np.zeros(len(windows), np.uint64)
    for codes in windows.T:
        shingles = (
            shingles ^ shingles >> np.uint64(29) ^ word_hashes[codes]
        ) * _HASH_MIX_CONSTANT
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_shingle_sets(texts: pa.Array, n_words: int) -> pa.Array:
    """Return each text's distinct shingles as a list of 64-bit hashes."""
    shingles, offsets = _hash_shingles(texts, n_words)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def sketch_texts(texts: pa.Array, n_words: int) -> pa.Array:
    """Return a ``SKETCH_SCHEMA`` struct per text: a 128-bit digest of its shingle set and its MinHash signature."""
    shingles, offsets = _hash_shingles(texts, n_words)
    set_keys = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
            for multiplier in _MULTIPLIERS
        ]
    )
    values = (min_hashes * _HASH_MIX_CONSTANT >> np.uint64(48)).astype(VALUE_TYPE)
    signatures = pack_bytes(values, np.arange(len(texts) + 1) * N_HASHES)
    return pa.StructArray.from_arrays(
        [pa.array(set_keys), signatures], ["set_key", "signature"]
    )


def prune_pairs(
    signatures: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    min_matches_per_step: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs with ``left < right`` that may still reach the similarity threshold."""
    values = (
        unpack_bytes(signatures)[0]
        .view(VALUE_TYPE)
        .reshape(len(signatures), -1, HASHES_PER_STEP)
    )
    is_candidate = left[:, None] < right
    match_counts = np.zeros(is_candidate.shape, np.uint16)
    for step_hashes, min_matches in zip(
        np.moveaxis(values, 0, 2), min_matches_per_step, strict=True
    ):
        is_match = (
            step_hashes.take(left, axis=1)[:, :, None]
            == step_hashes.take(right, axis=1)[:, None, :]
        )
        match_counts += is_match.view(np.uint8).sum(axis=0, dtype=np.uint8)
        is_candidate &= match_counts >= min_matches
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        if not (rows.all() and columns.all()):
            left, right = left[rows], right[columns]
            is_candidate = is_candidate[np.ix_(rows, columns)]
            match_counts = match_counts[np.ix_(rows, columns)]
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]


def compute_intersection_sizes(
    set_ids: np.ndarray, elements: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the intersection size for each pair of distinct sets; set ``set_ids[i]`` contains ``elements[i]``."""
    is_shared = np.bincount(elements) > 1
    for side_ids in (first, second):
        is_shared &= (
            np.bincount(
                elements[np.isin(set_ids, side_ids, kind="table")],
                minlength=len(is_shared),
            )
            > 0
        )
    set_ids, bit_indices = (
        set_ids[is_shared[elements]],
        (is_shared.cumsum() - 1)[elements[is_shared[elements]]],
    )

    intersection_sizes = np.zeros(len(first), np.int64)
    n_shared = int(is_shared.sum())
    n_sets = max(ids.max(initial=0) for ids in (set_ids, first, second)) + 1
    for bit_offset in range(0, n_shared, BITSET_SHINGLES):
        width = -(-min(n_shared - bit_offset, BITSET_SHINGLES) // 64)
        membership = np.zeros((n_sets, 64 * width), bool)
        in_chunk = (bit_indices >= bit_offset) & (bit_indices < bit_offset + 64 * width)
        membership[set_ids[in_chunk], bit_indices[in_chunk] - bit_offset] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(first), BITSET_BATCH_WORDS // width):
            batch = slice(start, start + BITSET_BATCH_WORDS // width)
            intersections = bitsets.take(first[batch], axis=0) & bitsets.take(
                second[batch], axis=0
            )
            intersection_sizes[batch] += np.bitwise_count(intersections).sum(
                axis=1, dtype=int
            )
    return intersection_sizes


def exact_similarities(
    texts: pa.Array, first: np.ndarray, second: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair of texts, computed from words rather than hashes."""
    windows, offsets = Words.of(texts).windows(n_words)
    text_ids, shingles, _ = count_codes_per_text(factorize_rows(windows), offsets)
    set_sizes = np.bincount(text_ids)
    intersection_sizes = compute_intersection_sizes(text_ids, shingles, first, second)
    return intersection_sizes / (
        set_sizes[first] + set_sizes[second] - intersection_sizes
    )
