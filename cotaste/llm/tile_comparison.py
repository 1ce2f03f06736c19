"""Tile-wise candidate comparison: prune pairs by MinHash signature, then verify the remainder exactly.

Each tile emits one row per node rather than per pair, unless pairs are explicitly requested.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.bayes_minhash import SimilarityConfig, prune_pairs
from cotaste.llm.candidate_tiles import (
    build_candidate_tiles,
    build_adjacent_tiles,
    compute_pool_sizes,
)
from cotaste.operators.graph.components import (
    connected_components,
    label_local_components,
)
from cotaste.plans.scratch import store
from cotaste.plans.sizing import fan_out

# Up to this many blocks, comparing a pool exhaustively is cheaper than determining what can be skipped.
SMALL_POOL_BLOCKS = 4
PAIR_BATCH_SIZE = 1 << 20
# The ``side`` value of rows that a tile needs for verification but does not compare.
AUXILIARY_SIDE = 2

SimilarityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
LinkBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
ReportFn = Callable[[pa.Table, LinkBatches], pa.Table]


def _find_linked_pairs(
    tile: pa.Table,
    similarity_fn: SimilarityFn,
    min_agreements: list[int],
    threshold: float,
) -> LinkBatches:
    sides = tile["side"].to_numpy()
    signatures = tile["signature"].drop_null().combine_chunks()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero((sides >= 0) & (sides < AUXILIARY_SIDE))
    for left_batch in np.array_split(
        left, len(left) * len(right) // PAIR_BATCH_SIZE + 1
    ):
        src, dst = prune_pairs(signatures, left_batch, right, min_agreements)
        scores = similarity_fn(src, dst)
        is_linked = scores >= threshold
        yield src[is_linked], dst[is_linked], scores[is_linked]


def _report_links(tile: pa.Table, links: LinkBatches) -> pa.Table:
    nodes, weights = (tile[name].drop_null().to_numpy() for name in ("node", "n_rows"))
    n_links = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for src, dst, _ in links:
        n_links += np.bincount(
            np.append(src, dst), weights[np.append(dst, src)], len(nodes)
        )
        roots = label_local_components(len(nodes), roots[src], roots[dst])[roots]
    edges = pa.table(
        {"src": nodes, "dst": nodes[roots], "n_links": n_links.astype(np.int64)}
    )
    return edges.filter(n_links > 0)


def _report_pairs(tile: pa.Table, links: LinkBatches) -> pa.Table:
    src, dst, scores = map(np.concatenate, zip(*links, strict=True))
    return pa.table(
        {
            "src": tile["node"].take(src),
            "dst": tile["node"].take(dst),
            "similarity": scores,
        }
    )


@dataclass(frozen=True)
class TileComparison:
    """Strategy for comparing pool members, given as rows of ``node, row_key, n_bytes, pool, buckets``.

    ``fill`` maps rows of ``row_key, tile, side`` to ``tile, side, node, n_rows, signature`` plus any
    columns that ``verifier`` needs to compute exact similarities between a tile's rows.
    """

    similarity: SimilarityConfig
    block_size: int
    fill: Callable[[DataFrame], DataFrame]
    verifier: Callable[[pa.Table], SimilarityFn]

    def _compare(
        self, tiles: DataFrame, report_fn: ReportFn, value_schema: str
    ) -> DataFrame:
        verifier = self.verifier
        threshold = self.similarity.threshold
        min_agreements = self.similarity.agreements_needed()

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("side")
            return report_fn(
                tile,
                _find_linked_pairs(tile, verifier(tile), min_agreements, threshold),
            )

        populated_tiles = fan_out(self.fill(tiles), "tile")
        return populated_tiles.groupBy("tile").applyInArrow(
            compare_tile, f"src bigint, dst bigint, {value_schema}"
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        return store(self._compare(tiles, _report_links, "n_links bigint"))

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        return build_candidate_tiles(
            members, store(compute_pool_sizes(members, self.block_size))
        )

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return one ``src, dst, similarity`` row per pair of linked nodes."""
        return self._compare(
            self._all_tiles(members), _report_pairs, "similarity double"
        )

    def counted_links(self, members: DataFrame) -> DataFrame:
        """Return ``src, dst, n_links`` edges spanning each cluster; ``n_links`` sums to each node's linked row count."""
        return self._links(self._all_tiles(members))

    def spanning_links(self, members: DataFrame) -> DataFrame:
        """Like ``counted_links``, but with inexact counts and in time linear in the size of a connected pool.

        Comparing adjacent blocks connects most of a large pool. That component is then compared only
        against the remaining members.
        """
        pool_sizes = store(compute_pool_sizes(members, self.block_size))
        large_pools = pool_sizes.filter(f"n_blocks > {SMALL_POOL_BLOCKS} AND pool >= 0")
        if large_pools.isEmpty():
            return self._links(build_candidate_tiles(members, pool_sizes))
        adjacent_links = self._links(build_adjacent_tiles(members, large_pools))
        components = connected_components(adjacent_links).withColumnRenamed(
            "vertex", "node"
        )
        members = store(members.join(components, "node", "left"))
        members = members.withColumn(
            "pool", F.expr(f"if(n_members > {self.block_size}, -1 - component, pool)")
        )
        return adjacent_links.union(self.counted_links(members))
