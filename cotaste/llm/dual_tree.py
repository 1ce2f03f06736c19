"""Exact top-k inner product search over sparse vectors using dual trees (Ram and Gray, 2012).

Each task runs this search on a block of queries and its partition of the documents. Both are indexed
in trees whose nodes store the element-wise maximum of their descendants. Values are non-negative, so
the inner product of two nodes is an upper bound on the score of every query-document pair below
them. A node pair is pruned if that bound is less than the lowest k-th best score among its queries.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cotaste.llm.batches import lengths_to_offsets, segment_ids, segment_positions

FAN_OUT = 4
# A query node's bound sums the terms of all its queries, so queries reach their leaves this many levels earlier.
QUERY_LEAD = 2

_ORDERING_TERMS = 63


@dataclass(frozen=True)
class Vectors:
    """Sparse non-negative integer vectors in CSR format. Rows are non-empty, and frequent terms have low ids."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the rows at the given indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = np.repeat(self.offsets[rows], lengths) + segment_positions(lengths)
        return Vectors(
            lengths_to_offsets(lengths), self.terms[entries], self.values[entries]
        )

    def parents(self) -> "Vectors":
        """Return the element-wise maximum of each group of ``FAN_OUT`` consecutive rows."""
        keys = segment_ids(np.diff(self.offsets)) // FAN_OUT << 32 | self.terms
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        maxima = np.maximum.reduceat(self.values[order], group_starts)
        return Vectors(
            lengths_to_offsets(np.bincount(keys >> 32)), keys & 0xFFFFFFFF, maxima
        )


class MaximaTree:
    """A tree of element-wise maxima: ``levels[0]`` holds the vectors in leaf ``order``, higher levels their parents.

    Vectors are sorted by whether they contain the most frequent term, then the next, and so on. This
    clusters vectors of the same language and similar length, which keeps the bounds tight.
    """

    def __init__(self, vectors: Vectors):
        term_bits = np.int64(1 << _ORDERING_TERMS - 1) >> np.minimum(
            vectors.terms, _ORDERING_TERMS
        )
        self.order = np.argsort(
            np.bitwise_or.reduceat(term_bits, vectors.offsets[:-1]), kind="stable"
        )
        self.levels = [vectors.take(self.order)]
        while len(self.levels[-1]) > FAN_OUT:
            self.levels.append(self.levels[-1].parents())

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes`` at ``level``; leaves are returned unchanged."""
        if not level:
            return nodes
        child_ids = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return child_ids[child_ids < len(self.levels[level - 1])]


class DualTreeSearch:
    """An incremental search that tracks the top ``k`` documents for each query.

    A score is kept only if it reaches its query's entry in ``min_scores``, all of which must be positive.
    ``n_scored`` counts the query-document pairs that were not pruned.
    """

    def __init__(self, queries: Vectors, k: int, min_scores: np.ndarray | int = 1):
        self._queries, self._k = MaximaTree(queries), k
        self._heaps: list[list[tuple]] = [[] for _ in range(len(queries))]
        # Minimum score to enter each leaf's heap. Padding leaves get the int64 maximum so they need no search.
        self._floors = np.full(
            FAN_OUT ** len(self._queries.levels), np.iinfo(np.int64).max
        )
        self._floors[: len(queries)] = np.broadcast_to(min_scores, len(queries))[
            self._queries.order
        ]
        self._spread = np.zeros((FAN_OUT, queries.terms.max() + 1), np.int64)
        self.n_scored = 0

    def add(self, documents: Vectors, precedence: Sequence) -> None:
        """Search more documents, whose terms must all occur in the queries. Higher ``precedence`` wins ties."""
        doc_tree = MaximaTree(documents)
        top_level = len(doc_tree.levels) - 1
        query_level = min(len(self._queries.levels) - 1, max(top_level - QUERY_LEAD, 0))
        query_nodes = np.arange(len(self._queries.levels[query_level]))
        for query, leaf, score in self._descend(
            doc_tree, top_level, 0, query_level, query_nodes
        ):
            heap = self._heaps[query]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, precedence[doc_tree.order[leaf]]))
            if len(heap) == self._k:
                self._floors[query] = heap[0][0]

    def results(self) -> Iterator[tuple]:
        """Yield ``query, score, precedence`` for the top documents of every query."""
        for query, heap in zip(self._queries.order.tolist(), self._heaps, strict=True):
            yield from ((query, *entry) for entry in heap)

    def _products(self, queries: Vectors, documents: Vectors, start: int) -> np.ndarray:
        """Return the inner products of the siblings at ``start`` with the queries, indexed as ``[sibling, query]``."""
        offsets = documents.offsets[start : start + FAN_OUT + 1]
        entries = slice(offsets[0], offsets[-1])
        dense_indices = segment_ids(np.diff(offsets)), documents.terms[entries]
        self._spread[dense_indices] = documents.values[entries]
        term_products = (
            self._spread[: len(offsets) - 1].take(queries.terms, axis=1)
            * queries.values
        )
        self._spread[dense_indices] = 0
        return np.add.reduceat(term_products, queries.offsets[:-1], axis=1)

    def _descend(
        self,
        doc_tree: MaximaTree,
        level: int,
        start: int,
        query_level: int,
        query_nodes: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each ``query, leaf, score`` that reaches its query's minimum score, which rises during iteration."""
        bounds = self._products(
            self._queries.levels[query_level].take(query_nodes),
            doc_tree.levels[level],
            start,
        )
        min_scores = self._floors.reshape(-1, FAN_OUT**query_level)
        if not level:
            self.n_scored += bounds.size
            siblings, columns = np.nonzero(bounds >= self._floors[query_nodes])
            matches = query_nodes[columns], start + siblings, bounds[siblings, columns]
            yield from zip(*(column.tolist() for column in matches), strict=True)
            return
        # Visit the most promising sibling first, so the others are pruned against higher minimum scores.
        for sibling in np.argsort(-bounds.sum(axis=1, dtype=float)).tolist():
            active_nodes = query_nodes[
                bounds[sibling] >= min_scores[query_nodes].min(axis=1)
            ]
            if len(active_nodes):
                child_args = max(query_level - 1, 0), self._queries.children(
                    query_level, active_nodes
                )
                yield from self._descend(
                    doc_tree, level - 1, (start + sibling) * FAN_OUT, *child_args
                )
