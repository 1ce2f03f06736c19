"""Compare texts in dense LSH buckets by their differences from a consensus instead of their full text.

Revisions of one text, or pages from one template, produce buckets far larger than a tile. These texts
are read once, here, and are never sent to a tile. The texts clustered around one representative form a
*family*, and the shingles present in most of them are its *consensus*. Each text is reduced to a *profile*:
its size, its number of unique shingles (found in no other text), and its *difference*, the remaining
shingles in which it differs from the consensus. Profiles are enough to compute the exact Jaccard
similarity of any two texts, and they resolve most texts in linear time:

* A text with too many unique shingles cannot reach the threshold with any other text.
* Texts with the same profile are equally similar to all others and to each other, so one represents them all.
* Jaccard distance is a metric. The *core* of a family lies within half the maximum distance of its
  consensus, so by the triangle inequality every pair in the core is linked.

Only the remaining profiles are compared in tiles, where they are pruned and verified like other candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import map_values, segment_ids
from cotaste.llm.bayes_minhash import (
    SimilarityConfig,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from cotaste.llm.tile_comparison import AUXILIARY_SIDE, SimilarityFn, TileComparison
from cotaste.operators.graph.components import connected_components
from cotaste.plans.scratch import store
from cotaste.plans.skew import salted_join, lookup_join

# Profiles are much smaller than texts, so a block holds this many profiles in place of one text.
PROFILES_PER_TEXT = 4
SHINGLE_BYTES = 8


def assign_families(assignments: DataFrame) -> DataFrame:
    """Assign a ``family`` to nodes that are ``crowded`` or share a bucket with a crowded node.

    Each node links to the most representative text in its buckets: the one with the highest ``company``
    (total bucket size). Families are the connected components of those links.
    """
    members = assignments.selectExpr(
        "node", "crowded", "company", "explode(buckets) AS bucket"
    )
    representative = F.expr("max(struct(company, node)) AS best")
    bucket_stats = members.groupBy("bucket").agg(
        representative, F.expr("any(crowded) AS touched")
    )
    candidates = lookup_join(
        members, {"bucket": store(bucket_stats.filter("touched").drop("touched"))}
    )
    edges = store(
        candidates.groupBy(F.col("node").alias("src")).agg(
            F.expr("max(best).node AS dst")
        )
    )
    families = connected_components(edges).selectExpr(
        "vertex AS node", "component AS family"
    )
    return assignments.select("node", "row_key", "buckets", "crowded").join(
        families, "node"
    )


def _build_profiles(
    members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles of members that can reach the threshold, and the ``consensus`` of each family."""
    shingle_sets = map_values(
        F.col("text"),
        lambda texts: compute_shingle_sets(texts, similarity.n_words),
        "array<bigint>",
    )
    members = store(members.withColumn("shingles", shingle_sets).drop("text"))
    family_freqs = members.selectExpr(
        "family", "node", "explode(shingles) AS shingle"
    ).groupBy("family", "shingle")
    family_freqs = store(
        family_freqs.agg(F.expr("count(*) AS n_holders"), F.expr("min(node) AS node"))
    )

    shared_shingles = lookup_join(
        family_freqs.filter("n_holders > 1"),
        {"family": store(members.groupBy("family").count())},
    )
    majority_shingles = shared_shingles.filter("2 * n_holders > count").groupBy(
        "family"
    )
    consensus = store(
        majority_shingles.agg(F.expr("collect_list(shingle) AS consensus"))
    )
    doc_freqs = family_freqs.groupBy("shingle").agg(
        F.expr("sum(n_holders) AS n_holders"), F.expr("min(node) AS node")
    )
    unique_shingles = (
        doc_freqs.filter("n_holders = 1")
        .groupBy("node")
        .agg(F.expr("collect_list(shingle) AS own"))
    )

    diffs = lookup_join(members, {"family": consensus}, "left").selectExpr(
        "* EXCEPT (shingles, consensus)",
        "size(shingles) AS size",
        "array_except(shingles, nvl(consensus, array())) AS extra",
        "array_except(nvl(consensus, array()), shingles) AS missing",
    )
    profiles = diffs.join(unique_shingles, "node", "left").selectExpr(
        "* EXCEPT (extra, missing, own)",
        "size(nvl(own, array())) AS n_own",
        "sort_array(concat(array_except(extra, nvl(own, array())), missing)) AS difference",
        f"(size - size(extra)) / (size + size(missing)) > {(1 + similarity.threshold) / 2}d AS is_core",
    )
    return (
        profiles.filter(F.expr("(size - n_own) / size") >= similarity.threshold),
        consensus,
    )


def _make_profile_verifier(tile: pa.Table) -> SimilarityFn:
    """Return a function that computes Jaccard similarity from the symmetric difference of two profiles.

    Auxiliary rows hold the consensus of the tile's one or two families. A differing shingle reduces the
    distance to the other family where the two consensus sets disagree, and increases it everywhere else.
    """
    is_auxiliary = tile["side"].to_numpy() == AUXILIARY_SIDE
    consensus_sets = tile["difference"].filter(is_auxiliary).combine_chunks()
    tile = tile.filter(~is_auxiliary)
    consensus_diff = np.setxor1d(consensus_sets[0].values, consensus_sets[-1].values)
    differences = tile["difference"].combine_chunks()
    row_ids = segment_ids(differences.value_lengths().to_numpy())
    shingles = differences.flatten()
    codes = shingles.dictionary_encode().indices.to_numpy()
    is_closer = np.isin(shingles, consensus_diff)
    sizes = tile["size"].to_numpy().astype(np.int64)
    is_crowded = tile["crowded"].to_numpy()
    distance_deltas = tile["n_own"].to_numpy() + np.bincount(
        row_ids, np.where(is_closer, -1, 1), len(tile)
    )

    def compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared_further = compute_intersection_sizes(
            row_ids[~is_closer], codes[~is_closer], left, right
        )
        shared_closer = compute_intersection_sizes(
            row_ids[is_closer], codes[is_closer], left, right
        )
        distance = (
            len(consensus_diff)
            + distance_deltas[left]
            + distance_deltas[right]
            - 2 * (shared_further - shared_closer)
        )
        total_size = sizes[left] + sizes[right]
        return (
            (total_size - distance)
            / (total_size + distance)
            * (is_crowded[left] | is_crowded[right])
        )

    return compute_similarity


class DenseBucketLinker:
    """Find links with a ``crowded`` endpoint, given ``assign_families`` rows with ``n_rows, signature, text``."""

    def __init__(
        self, members: DataFrame, similarity: SimilarityConfig, texts_per_block: int
    ):
        node_profiles, self._consensus = _build_profiles(members, similarity)
        profile_key_sql = "unhex(sha2(string(struct(family, crowded, size, difference)), 256)) AS row_key"
        node_profiles = store(
            node_profiles.selectExpr("* EXCEPT (row_key)", profile_key_sql)
        )
        profile_cols = "node, family, crowded, is_core, size, n_own, difference, signature, buckets"
        profiles = node_profiles.groupBy("row_key").agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(f"min(struct({profile_cols})) AS first"),
        )
        self._profiles = store(profiles.select("row_key", "n_rows", "first.*"))
        within_similarity_sql = (
            "if(crowded, (size - n_own) / (size + n_own), 0) AS likeness"
        )
        members = node_profiles.selectExpr(
            "row_key", "node", "n_rows", "family", "is_core", within_similarity_sql
        )
        profile_ids = self._profiles.selectExpr("row_key", "node AS profile")
        self._members = store(
            lookup_join(members, {"row_key": profile_ids}).drop("row_key")
        )
        self._linked_alike = self._members.filter(
            F.col("likeness") >= similarity.threshold
        )
        self._tiles = TileComparison(
            similarity,
            PROFILES_PER_TEXT * texts_per_block,
            self._fill,
            _make_profile_verifier,
        )

    def _fill(self, tiles: DataFrame) -> DataFrame:
        rows = (
            store(tiles)
            .join(self._profiles, "row_key")
            .drop("row_key", "buckets", "is_core")
        )
        consensus = lookup_join(
            store(rows.select("tile", "family").distinct()),
            {"family": self._consensus},
            "left",
        )
        consensus = consensus.selectExpr(
            "tile", f"{AUXILIARY_SIDE} AS side", "nvl(consensus, array()) AS difference"
        )
        return rows.drop("family").unionByName(consensus, allowMissingColumns=True)

    def _seats(self, is_settled: str = "false") -> DataFrame:
        """Split each family into up to three pools; only the unsettled pool is compared with itself."""
        pool_key_sql = f"struct(family, crowded, NOT crowded OR {is_settled} AS is_settled) AS part"
        n_bytes_sql = (
            f"size(difference) * {SHINGLE_BYTES * PROFILES_PER_TEXT}L AS n_bytes"
        )
        assignments = self._profiles.selectExpr(
            "node", "row_key", "buckets", pool_key_sql, n_bytes_sql
        )
        pool_ids = assignments.groupBy("part").agg(
            F.expr("if(part.is_settled, -1 - min(node), min(node)) AS pool")
        )
        return store(lookup_join(assignments, {"part": store(pool_ids)}).drop("part"))

    def links(self, counted: bool) -> DataFrame:
        """Return ``src, dst, n_links`` like ``TileComparison.counted_links``, or ``spanning_links`` if not ``counted``."""
        if counted:
            profile_links = self._tiles.counted_links(self._seats(is_settled="is_core"))
        else:
            profile_links = self._tiles.spanning_links(self._seats())
        link_counts = profile_links.groupBy(F.col("src").alias("profile")).agg(
            F.expr("sum(n_links) AS n_links")
        )
        member_links = lookup_join(self._members, {"profile": link_counts}).select(
            "node", "profile", "n_links"
        )

        clique_members = self._linked_alike.withColumn(
            "clique", F.expr("if(is_core, -1 - family, profile)")
        )
        cliques = clique_members.groupBy("clique").agg(
            F.expr("min(node) AS first"), F.expr("sum(n_rows) AS total")
        )
        clique_links = lookup_join(clique_members, {"clique": cliques}).filter(
            "total > n_rows"
        )
        clique_links = clique_links.selectExpr("node", "first", "total - n_rows")
        return store(
            profile_links.withColumn("n_links", F.lit(0))
            .union(member_links)
            .union(clique_links)
        )

    def pairs(self) -> DataFrame:
        """Return one ``src, dst, similarity`` row for each pair of linked nodes."""
        self_pairs = self._linked_alike.filter("node = profile").select(
            "profile", "profile", "likeness"
        )
        pairs = (
            self._tiles.pairs(self._seats())
            .union(self_pairs)
            .withColumn("is_within", F.expr("src = dst"))
        )
        for endpoint in ("src", "dst"):
            members = self._members.selectExpr(f"profile AS {endpoint}", "node")
            pairs = (
                salted_join(store(pairs), members, endpoint)
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        return pairs.filter("src < dst OR NOT is_within").select(
            "src", "dst", "similarity"
        )
