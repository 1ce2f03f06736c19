"""Improve a bin packing by dominance-based replacement (Martello and Toth, 1990; Falkenauer, 1996).

If one or two unassigned items can replace up to two items in a bin and leave less free space, the new
bin dominates the old one. The items left unassigned get smaller and are therefore easier to place.
"""

import numpy as np

UNASSIGNED = -1
# Sentinel for an empty slot in a pair. Length arrays are padded with a trailing 0 for it to index.
_NO_ITEM = -1
# Each item is paired with this many following items in its bin, which covers all pairs in a bin of three.
_MAX_PARTNERS = 2


def _totals(lengths: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct sums of one or two of the lengths.

    Thousands of short items can be unassigned at once, so sums are kept in a bitset instead of listing pairs.
    """
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    seen_bitset, sums_bitset = 1, 0
    for length in np.repeat(unique_lengths, np.minimum(counts, 2)).tolist():
        sums_bitset |= seen_bitset << length
        seen_bitset |= 1 << length
    packed_bits = np.frombuffer(
        sums_bitset.to_bytes(sums_bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed_bits, bitorder="little").view(bool))


def _find_replacement_items(
    lengths: np.ndarray, unassigned: np.ndarray, total: int
) -> np.ndarray:
    """Return the first one or two unassigned items whose lengths sum to ``total``, one of their ``_totals``."""
    candidates = np.append(unassigned, _NO_ITEM)
    item_lengths = lengths[candidates]
    complements = total - lengths[candidates]
    n_partners = np.bincount(item_lengths, minlength=total + 1)[complements.clip(0)] - (
        complements == item_lengths
    )
    first = ((complements >= 0) & (n_partners > 0)).argmax()
    return candidates[
        [first, first + 1 + (item_lengths[first + 1 :] == complements[first]).argmax()]
    ]


def _enumerate_removals(bins: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate removals of zero, one or two items, with shape ``(2, n_removals)``, and the bin of each."""
    assigned = np.argsort(bins, kind="stable")[(bins == UNASSIGNED).sum() :]
    first_items = [assigned]
    second_items = [np.full(len(assigned), _NO_ITEM)]
    for offset in range(1, _MAX_PARTNERS + 1):
        same_bin = bins[assigned[:-offset]] == bins[assigned[offset:]]
        first_items.append(assigned[:-offset][same_bin])
        second_items.append(assigned[offset:][same_bin])
    removals = np.array([np.concatenate(first_items), np.concatenate(second_items)])
    return np.hstack([np.full((2, n_bins), _NO_ITEM), removals]), np.append(
        np.arange(n_bins), bins[removals[0]]
    )


def replace_dominated(
    lengths: np.ndarray, bins: np.ndarray, free_space: np.ndarray
) -> np.ndarray:
    """Greedily swap unassigned items into bins, largest gain first, until no bin can be improved.

    ``bins`` holds each item's bin or ``UNASSIGNED``, and ``free_space`` each bin's remaining capacity.
    Return the updated bin assignments.
    """
    lengths = np.append(lengths, 0)
    bins = bins.copy()
    free_space = free_space.copy()
    while len(free_space) and len(unassigned := np.flatnonzero(bins == UNASSIGNED)):
        totals, (removals, removal_bins) = _totals(
            lengths[unassigned]
        ), _enumerate_removals(bins, len(free_space))
        removed_lengths = lengths[removals].sum(axis=0)
        best_fit = (
            np.searchsorted(totals, removed_lengths + free_space[removal_bins], "right")
            - 1
        )
        gains = (totals[best_fit] - removed_lengths) * (best_fit >= 0)
        if gains[best := gains.argmax()] <= 0:
            break
        evicted = removals[:, best]
        inserted = _find_replacement_items(lengths, unassigned, totals[best_fit[best]])
        bins[evicted[evicted != _NO_ITEM]], bins[inserted[inserted != _NO_ITEM]] = (
            UNASSIGNED,
            removal_bins[best],
        )
        free_space[removal_bins[best]] -= gains[best]
    return bins
