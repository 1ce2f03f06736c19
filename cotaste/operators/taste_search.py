"""Exact nearest-neighbour search by Pearson correlation within one tile of query and candidate users.

Candidates who rated the same items form a *cell*. Once mean-centred and normalized, their rating vectors
lie on the unit sphere, and large cells are partitioned into leaves of nearby vectors. Dropping the items
that a query user has not rated and re-centring is a projection, which never increases distances. A leaf's
centroid and radius therefore bound the correlation between any query and all candidates in that leaf. Only
leaves that can still beat a query's current worst neighbour are scored, using matrix products.

In high dimensions, all leaves are roughly equidistant from a query, so the bounds prune little. Each
remaining leaf is therefore prefiltered in float32 and scored exactly only for the queries that pass.

A pair's *strength* is its absolute correlation as a fixed-point integer with ``DECIMALS`` decimals. It is
packed into one sort key with the rank of the candidate's id, so that ties go to the higher id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.functions.numeric import DECIMALS
from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PERFECT = 10**DECIMALS
# Relative tolerance below which a variance is rounding error from constant ratings, such as all 3.7.
SPREAD_ERROR = 1e-15

LEAF_RATERS = 64
# Candidates with the highest ids are scored first. They win all ties, so the search can often stop early.
FIRST_RATERS = 256
# Maximum number of queries per batch, and maximum number of neighbours kept for a batch.
MAX_SEEKERS = 1024
MAX_CHOICES = 1 << 20

_ORDER_BITS = 32
_NOBODY = (1 << _ORDER_BITS) - 1
_ANGLE_ERROR = 1e-6
# Per-item upper bound on the float32 rounding error on either side of the prefilter's inequality.
_SCREEN_ERROR = 32 * float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class Tastes:
    """Dense ``[user, item]`` matrices: a mask of rated items, and ratings minus each user's minimum rating."""

    rated: np.ndarray
    stars: np.ndarray

    @classmethod
    def of(cls, profiles: pa.ListArray) -> "Tastes":
        """Build the matrices from non-empty lists of ``item_id, rating``."""
        items, ratings = profiles.flatten().flatten()
        items = items.dictionary_encode()
        ratings = ratings.to_numpy()
        lengths = profiles.value_lengths().to_numpy()
        coords = np.repeat(np.arange(len(profiles)), lengths), items.indices.to_numpy()
        rated, stars = np.zeros((2, len(profiles), len(items.dictionary)))
        rated[coords] = 1
        stars[coords] = (
            ratings
            - np.minimum.reduceat(ratings, lengths.cumsum() - lengths)[coords[0]]
        )
        return cls(rated, stars)

    def __getitem__(self, part) -> "Tastes":
        return Tastes(self.rated[part], self.stars[part])

    def directions(self) -> np.ndarray:
        """Return mean-centred unit vectors, with signs normalized because only absolute correlation matters."""
        means = self.stars.sum(axis=1, keepdims=True) / self.rated.sum(
            axis=1, keepdims=True
        )
        centred = (self.stars - means) * self.rated
        first_nonzero = np.take_along_axis(
            centred, (centred != 0).argmax(axis=1, keepdims=True), axis=1
        )
        return (
            centred
            * np.sign(first_nonzero)
            / np.linalg.norm(centred, axis=1, keepdims=True)
        )


def _sums_and_scaled_variances(
    a: Tastes, b: Tastes, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``a``'s ratings and n * n times their variance over each pair's ``n`` co-rated items."""
    sums = a.stars @ b.rated.T
    sum_squares = np.nan_to_num(a.stars**2) @ b.rated.T
    scaled_vars = n * sum_squares - sums * sums
    return sums, np.where(
        scaled_vars > SPREAD_ERROR * n * n * sum_squares, scaled_vars, 0
    )


def _correlate(a: Tastes, b: Tastes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's absolute correlation (0 if undefined), whether ``a`` varies, and ``b``'s sum of squares."""
    n = a.rated @ b.rated.T
    sums_a, scaled_vars_a = _sums_and_scaled_variances(a, b, n)
    sums_b, scaled_vars_b = (
        matrix.T for matrix in _sums_and_scaled_variances(b, a, n.T)
    )
    correlations = np.abs(n * (a.stars @ b.stars.T) - sums_a * sums_b) / np.sqrt(
        scaled_vars_a * scaled_vars_b
    )
    return (
        np.where(np.isfinite(correlations), np.minimum(correlations, 1), 0),
        scaled_vars_a > 0,
        scaled_vars_b / n,
    )


@dataclass(frozen=True)
class Screen:
    """A prefilter over float32 unit vectors. Their dot products never exceed one, which bounds the rounding error.

    If all users rated the same items, ``rated`` has one row, and only one of the six sums is computed pairwise.
    """

    rated: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, profiles: Tastes) -> "Screen":
        """Build a prefilter from the rating profiles of at least one user."""
        rated = (
            profiles.rated[:1]
            if (profiles.rated == profiles.rated[0]).all()
            else profiles.rated
        )
        return cls(rated.astype(np.float32), profiles.directions().astype(np.float32))

    def __getitem__(self, users: np.ndarray) -> "Screen":
        return Screen(
            self.rated if len(self.rated) == 1 else self.rated[users],
            self.directions[users],
        )

    def may_reach(self, candidates: "Screen", min_strengths: np.ndarray) -> np.ndarray:
        """Return a mask of users who may reach their minimum strength with any candidate; no false negatives."""
        n = np.maximum(candidates.rated @ self.rated.T, 1)
        query_sums = candidates.rated @ self.directions.T
        candidate_sums = candidates.directions @ self.rated.T
        candidate_means = candidate_sums / n
        shortfall = (
            candidates.rated @ np.square(self.directions).T
            - query_sums * query_sums / n
        )
        shortfall *= np.square(min_strengths / PERFECT).astype(np.float32)
        shortfall = shortfall * (
            np.square(candidates.directions) @ self.rated.T
            - candidate_sums * candidate_means
        )
        covariances = candidates.directions @ self.directions.T
        covariances -= query_sums * candidate_means
        shortfall -= np.square(covariances, out=covariances)
        # A profile that cannot be normalized yields NaN; negating the comparison lets it pass the filter.
        return ~(shortfall.min(axis=0) > _SCREEN_ERROR * self.rated.shape[1])


def _split_into_chunks(rows: np.ndarray, length: int) -> list[np.ndarray]:
    return [rows[start : start + length] for start in range(0, len(rows), length)]


def _partition_into_leaves(
    profiles: Tastes, candidates: np.ndarray, directions: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect large cells along their highest-variance axis; chunk the other candidates in id order."""
    masks = np.packbits(profiles.rated[candidates] > 0, axis=1)
    _, cell_ids, cell_sizes = np.unique(
        masks, axis=0, return_inverse=True, return_counts=True
    )
    yield from _split_into_chunks(
        candidates[cell_sizes[cell_ids] < LEAF_RATERS], LEAF_RATERS
    )
    stack = [
        candidates[cell_ids == cell_id]
        for cell_id in np.flatnonzero(cell_sizes >= LEAF_RATERS)
    ]
    while stack:
        if len(rows := stack.pop()) <= LEAF_RATERS:
            yield rows
        else:
            split_axis = directions[rows].var(axis=0).argmax()
            stack += np.array_split(
                rows[np.argsort(directions[rows, split_axis], kind="stable")], 2
            )


@dataclass(frozen=True)
class Cones:
    """Leaves of candidates, each with a bounding ball around its unit vectors; multi-cell leaves are unbounded."""

    leaves: list[np.ndarray]
    screens: list[Screen]
    centres: Tastes
    radii: np.ndarray

    @classmethod
    def around(cls, profiles: Tastes, candidates: np.ndarray) -> "Cones":
        """Build the leaves and bounding balls for the ``candidates`` rows of ``profiles``."""
        directions = profiles.directions()
        leaves = list(_partition_into_leaves(profiles, candidates, directions))
        rated, centres, radii = [], [], []
        for rows in leaves:
            rated.append(profiles.rated[rows].max(axis=0))
            centres.append(directions[rows].mean(axis=0))
            radius = np.linalg.norm(directions[rows] - centres[-1], axis=1).max()
            radii.append(
                radius if (profiles.rated[rows] == rated[-1]).all() else np.inf
            )
        screens = [Screen.of(profiles[rows]) for rows in leaves]
        return cls(
            leaves, screens, Tastes(np.array(rated), np.array(centres)), np.array(radii)
        )

    def bounds(self, queries: Tastes) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on strength as a ``[query, leaf]`` matrix, and each query's nearest leaf."""
        correlations, has_variance, squared_norms = _correlate(queries, self.centres)
        # A ball that contains the origin gives no angular bound: arcsin returns NaN, which fmax turns into 0.
        min_angles = (
            np.arccos(correlations)
            - np.arcsin(self.radii / np.sqrt(squared_norms))
            - _ANGLE_ERROR
        )
        upper_bounds = np.ceil(np.cos(np.fmax(min_angles, 0)) * PERFECT).astype(
            np.int64
        )
        return upper_bounds * has_variance, correlations.argmax(axis=1)


class TiledNeighbourSearch:
    """Top-k neighbour search over a table with columns ``user_id, taste, depth, floor, ceiling``.

    Rows with a ``depth`` are queries, and the rest are candidates. Each query gets its top ``depth`` candidates
    by strength and then by id. Strengths are capped at ``ceiling`` and must exceed ``floor``. Self-matches are
    excluded, as are lower ids if ``higher_only`` is set. ``n_scored`` counts the pairs not pruned by a bound,
    and ``n_weighed`` counts those that were not rejected by the prefilter either.
    """

    def __init__(self, tile: pa.Table, higher_only: bool):
        self._higher_only = higher_only
        self.n_scored = 0
        self.n_weighed = 0
        self._depths, self._floors, self._ceilings = (
            tile[name].fill_null(0).to_numpy().astype(np.int64)
            for name in ("depth", "floor", "ceiling")
        )
        self._orders = (
            pc.rank(tile["user_id"], tiebreaker="dense").to_numpy().astype(np.int64)
        )
        profiles = Tastes.of(tile["taste"].combine_chunks())
        is_query = self._depths > 0
        self._tastes = profiles = profiles[:, profiles.rated[is_query].any(axis=0)]
        min_ratings = profiles.stars.min(
            axis=1, where=profiles.rated > 0, initial=np.inf
        )
        candidates = np.flatnonzero(
            ~is_query & (min_ratings < profiles.stars.max(axis=1, initial=0))
        )
        self._raters = candidates[np.argsort(-self._orders[candidates])]
        self._cones: Cones | None = None

    def choices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of parallel arrays: query row indices, neighbour row indices and strengths."""
        row_by_id_rank = np.zeros(len(self._orders) + 1, np.int64)
        row_by_id_rank[self._orders[self._raters]] = self._raters
        depths = np.minimum(self._depths, len(self._raters))
        # Batch queries of similar depth together, so that one large depth does not slow down the rest.
        depth_buckets = np.frexp(depths)[1]
        for bucket in np.unique(depth_buckets[depths > 0]):
            batch_size = np.clip(MAX_CHOICES >> bucket, 1, MAX_SEEKERS)
            for queries in _split_into_chunks(
                np.flatnonzero(depth_buckets == bucket), batch_size
            ):
                with np.errstate(all="ignore"):
                    top_keys = -np.sort(
                        -self._search(queries, depths[queries].max()), axis=1
                    )
                is_selected = (top_keys & _NOBODY != _NOBODY) & (
                    np.arange(top_keys.shape[1]) < depths[queries, None]
                )
                keys = top_keys[is_selected]
                yield queries[is_selected.nonzero()[0]], row_by_id_rank[
                    keys & _NOBODY
                ], keys >> _ORDER_BITS

    def _keys(
        self, queries: np.ndarray, strengths: np.ndarray, id_ranks: np.ndarray
    ) -> np.ndarray:
        keys = (
            np.minimum(strengths, self._ceilings[queries, None]) << _ORDER_BITS
            | id_ranks
        )
        return (
            keys * (id_ranks > self._orders[queries, None])
            if self._higher_only
            else keys
        )

    def _search(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return the ``depth`` largest sort keys per query. The smallest of them is always kept in column 0."""
        top_keys = np.repeat(
            self._floors[queries, None] << _ORDER_BITS | _NOBODY, depth, axis=1
        )

        def update_top_keys(active: np.ndarray, candidates: np.ndarray) -> None:
            rows = queries[active]
            id_ranks = self._orders[candidates]
            if len(rows):
                correlations = _correlate(self._tastes[rows], self._tastes[candidates])[
                    0
                ]
                keys = self._keys(
                    rows, (correlations * PERFECT + 0.5).astype(np.int64), id_ranks
                )
                keys[self._orders[rows, None] == id_ranks] = 0
                top_keys[active] = np.partition(
                    np.hstack([top_keys[active], keys]), -depth, axis=1
                )[:, -depth:]
                self.n_weighed += keys.size

        def can_improve(candidates: np.ndarray) -> np.ndarray:
            return (
                self._keys(queries, PERFECT, self._orders[candidates[:1]])[:, 0]
                > top_keys[:, 0]
            )

        for candidates in _split_into_chunks(self._raters[:FIRST_RATERS], LEAF_RATERS):
            update_top_keys(active := can_improve(candidates), candidates)
            self.n_scored += np.count_nonzero(active) * len(candidates)
        if (
            len(remaining := self._raters[FIRST_RATERS:])
            and can_improve(remaining).any()
        ):
            self._cones = cones = self._cones or Cones.around(self._tastes, remaining)
            max_id_ranks = np.array([self._orders[leaf].max() for leaf in cones.leaves])
            bounds, nearest = cones.bounds(self._tastes[queries])
            bounds = self._keys(queries, bounds, max_id_ranks)
            prefilter = Screen.of(self._tastes[queries])
            for is_nearest in (True, False):
                for leaf_id in np.argsort(-max_id_ranks):
                    unpruned = np.flatnonzero(
                        ((nearest == leaf_id) == is_nearest)
                        & (bounds[:, leaf_id] > top_keys[:, 0])
                    )
                    if len(unpruned):
                        passed = prefilter[unpruned].may_reach(
                            cones.screens[leaf_id], top_keys[unpruned, 0] >> _ORDER_BITS
                        )
                        update_top_keys(unpruned[passed], cones.leaves[leaf_id])
                        self.n_scored += len(unpruned) * len(cones.leaves[leaf_id])
        return top_keys
