"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin. Genes are whole bins: crossover injects some
well-filled bins from one parent into the other. Bins that then contain a duplicate item are
removed, along with a few underfilled ones. Their items first replace smaller items in other
underfilled bins, and any items still unassigned are reinserted by best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

from cotaste.llm.dominance import UNASSIGNED, replace_dominated

POPULATION_SIZE = 6
# Per-child limits on the number of bins injected from the donor, removed by mutation, and refilled.
INJECTED_BINS = 8
DISSOLVED_BINS = 12
REFILLED_BINS = 96
# Maximum relative noise added to lengths when sorting items, to keep the population diverse.
ORDER_NOISE = 0.2


class Island:
    """A population of packings for one set of items. Evolution is deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_possible = max(
            -(-self._lengths.sum() // capacity), (2 * self._lengths > capacity).sum()
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing != UNASSIGNED
        return np.bincount(packing[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost that favours fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -float(((loads / self._capacity) ** 2).sum())

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_possible

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item, longest first, in the fullest bin that can hold it."""
        packing = np.full_like(partial_packing, UNASSIGNED)
        unassigned = np.flatnonzero(partial_packing == UNASSIGNED)
        assigned_bins = partial_packing[partial_packing != UNASSIGNED]
        packing[partial_packing != UNASSIGNED] = (
            np.bincount(assigned_bins) > 0
        ).cumsum()[assigned_bins] - 1
        free_space = self._capacity - self._loads(packing)
        usable_bins = np.flatnonzero(
            free_space >= self._lengths[unassigned].min(initial=self._capacity)
        )
        open_bins = sorted(
            zip(free_space[usable_bins].tolist(), usable_bins.tolist(), strict=True)
        )
        n_bins = len(free_space)
        noisy_lengths = self._lengths[unassigned] * (
            1 + noise * self._random.uniform(-1, 1, len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        for item, length in zip(
            unassigned.tolist(), self._lengths[unassigned].tolist(), strict=True
        ):
            if (best_index := bisect_left(open_bins, (length,))) < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            insort(open_bins, (remaining - length, bin_id))
        return packing

    def _draw_bins(
        self, weights: np.ndarray, max_bins: int, min_bins: int = 1
    ) -> np.ndarray:
        """Draw a weighted sample, without replacement, of the bins with non-zero weight."""
        bins = np.flatnonzero(weights)
        sort_keys = self._random.exponential(size=len(bins)) / weights[bins]
        return bins[
            np.argsort(sort_keys)[
                : self._random.integers(min_bins, max_bins, endpoint=True)
            ]
        ]

    def _refilled(self, partial_packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items for smaller ones in a sample of bins weighted by free space."""
        loads = self._loads(partial_packing)
        free_space = (self._capacity - loads) * (loads > 0)
        sampled_bins = np.append(
            self._draw_bins(free_space, REFILLED_BINS, REFILLED_BINS), UNASSIGNED
        )
        items = np.flatnonzero(np.isin(partial_packing, sampled_bins))
        local_ids = np.full(len(loads) + 1, UNASSIGNED)
        local_ids[sampled_bins[:-1]] = np.arange(len(sampled_bins) - 1)
        bins = replace_dominated(
            self._lengths[items],
            local_ids[partial_packing[items]],
            free_space[sampled_bins[:-1]],
        )
        refilled = partial_packing.copy()
        refilled[items] = sampled_bins[bins]
        return refilled

    def _child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover to two packings, then mutate the result by removing some underfilled bins."""
        parent_loads = self._loads(parent)
        donor_fill_ratios = self._loads(donor) / self._capacity
        donor_weights = donor_fill_ratios * (
            donor_fill_ratios >= np.median(donor_fill_ratios)
        )
        is_injected = np.isin(donor, self._draw_bins(donor_weights, INJECTED_BINS))
        is_removed = np.zeros(len(parent_loads), dtype=bool)
        is_removed[parent[is_injected]] = True
        is_removed[self._draw_bins(self._capacity - parent_loads, DISSOLVED_BINS)] = (
            True
        )
        partial_packing = np.where(
            is_injected,
            donor + len(parent_loads),
            np.where(is_removed[parent], UNASSIGNED, parent),
        )
        return self._best_fit(
            self._refilled(partial_packing), ORDER_NOISE * self._random.random()
        )

    def _from_scratch(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self._lengths), UNASSIGNED, np.int32), noise)

    def evolve(
        self, packings: Sequence[np.ndarray], n_children: int
    ) -> list[np.ndarray]:
        """Evolve the given packings and return the survivors, best first. Input order does not matter.

        A new island is seeded with plain best-fit decreasing, so it never does worse than that baseline.
        Once a packing provably has the fewest bins, evolution stops and only that packing is returned.
        """
        population = sorted(packings, key=np.ndarray.tobytes) or [
            self._from_scratch(noise=0)
        ]
        while len(population) < POPULATION_SIZE and not any(
            map(self._is_optimal, population)
        ):
            population.append(self._from_scratch(ORDER_NOISE * self._random.random()))
        # Deduplicate by cost so the population does not fill up with copies.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            ranking = sorted(by_cost)[:POPULATION_SIZE]
            by_cost = {cost: by_cost[cost] for cost in ranking}
            if self._is_optimal(by_cost[ranking[0]]):
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(ranking), size=3)
            child = self._child(
                by_cost[ranking[min(rank_a, rank_b)]], by_cost[ranking[donor_rank]]
            )
            by_cost[self.cost(child)] = child
        survivors = [by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]]
        return survivors[:1] if self._is_optimal(survivors[0]) else survivors
