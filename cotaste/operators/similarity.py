"""Item-item similarity search over each item's set of distinct raters, ignoring rating values.

Searches return pairs with ``id_a < id_b`` and their exact ``n_common`` and ``similarity``. Approximate
searches may have false negatives but never false positives. Every search also accepts the output of
``item_rater_sets`` in place of the ratings, so that it can be reused across searches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators import minhash
from cotaste.operators.minhash import LINEAR_HASHES, Banding
from cotaste.operators.overlap import (
    SimilarityMeasure,
    cosine,
    count_common_members,
    jaccard,
    overlap_join,
)
from cotaste.plans.scratch import store
from cotaste.plans.sizing import store_if_large
from cotaste.plans.skew import distinct_by, lookup_join

DEFAULT_THRESHOLD = 0.5


def item_rater_sets(ratings: DataFrame) -> DataFrame:
    """Materialize each item's distinct raters as ``set_id, member``; input with that schema is returned as is."""
    if ratings.columns == ["set_id", "member"]:
        return ratings
    return store(
        distinct_by(
            ratings.selectExpr("item_id AS set_id", "user_id AS member"), "set_id"
        )
    )


def _score_overlaps(overlaps: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    return overlaps.selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "n_common",
        f"{measure.score} AS similarity",
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair as ``id_a < id_b``, dropping self-pairs and duplicates."""
    ordered = pairs.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    )
    return ordered.filter("id_a < id_b").distinct()


def minhash_signatures(
    ratings: DataFrame,
    hashes: Sequence[tuple[int, int]] = LINEAR_HASHES,
    modulus: int | None = None,
) -> DataFrame:
    """Return MinHash signatures as ``item_id, signature``, using linear hashes of contiguous user indexes."""
    signatures = minhash.linear_signatures(item_rater_sets(ratings), hashes, modulus)
    return signatures.selectExpr("set_id AS item_id", "signature")


def lsh_candidates(signatures: DataFrame, bands: int = 2, rows: int = 1) -> DataFrame:
    """Return ``id_a, id_b, n_bands`` for all item pairs whose signatures match in at least one band."""
    set_signatures = signatures.withColumnRenamed("item_id", "set_id")
    return minhash.band_candidates(set_signatures, Banding(bands, rows))


def jaccard_similarity(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the given pairs, with no threshold; null if neither item has a rater."""
    rater_sets = item_rater_sets(ratings)
    set_sizes = rater_sets.groupBy("set_id").count()
    size_lookups = {
        f"id_{side}": set_sizes.toDF(f"id_{side}", f"size_{side}") for side in "ab"
    }
    pairs_with_sizes = lookup_join(
        store_if_large(canonicalize_pairs(pairs)), size_lookups, "left"
    )
    pairs_with_sizes = store(pairs_with_sizes.fillna(0, ["size_a", "size_b"]))
    overlaps = (
        count_common_members(pairs_with_sizes, rater_sets)
        .unionByName(pairs_with_sizes.selectExpr("*", "0L AS n_common"))
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.expr("max(n_common) AS n_common"))
    )
    return _score_overlaps(overlaps, jaccard(DEFAULT_THRESHOLD))


def exact_jaccard_pairs(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find all pairs whose Jaccard similarity is at least ``threshold``."""
    measure = jaccard(threshold)
    return _score_overlaps(overlap_join(item_rater_sets(ratings), measure), measure)


def exact_cosine_pairs(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find all pairs whose cosine similarity is at least ``threshold``."""
    measure = cosine(threshold)
    return _score_overlaps(overlap_join(item_rater_sets(ratings), measure), measure)


def similar_items_jaccard(
    ratings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    hashes: Sequence[tuple[int, int]] = LINEAR_HASHES,
) -> DataFrame:
    """Find the pairs that meet the Jaccard threshold and match on at least one linear MinHash value."""
    rater_sets = item_rater_sets(ratings)
    measure = jaccard(threshold)
    signatures = minhash.linear_signatures(rater_sets, hashes)
    overlaps = minhash.banded_search(
        rater_sets, signatures, Banding(len(hashes)), measure
    )
    return _score_overlaps(overlaps, measure)


def _random_minhash_search(
    ratings: DataFrame, measure: SimilarityMeasure, banding: Banding, seed: int
) -> DataFrame:
    rater_sets = item_rater_sets(ratings)
    signatures = minhash.random_signatures(rater_sets, banding, seed)
    return _score_overlaps(
        minhash.banded_search(rater_sets, signatures, banding, measure), measure
    )


def similar_items_high_recall(
    ratings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    miss_rate: float = 0.001,
    rows_per_band: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Search by Jaccard similarity, with false negative rate ``miss_rate`` for pairs exactly at the threshold.

    More similar pairs are missed less often, and pairs with identical rater sets are always found.
    """
    measure = jaccard(threshold)
    banding = Banding.for_miss_rate(threshold, miss_rate, rows_per_band)
    return _random_minhash_search(ratings, measure, banding, seed)


def similar_items_cosine(
    ratings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    miss_rate: float = 0.05,
    rows_per_band: int = 1,
    seed: int = 1,
) -> DataFrame:
    """Search by cosine similarity, missing any qualifying pair with probability at most ``miss_rate``.

    Binary vectors with cosine similarity t have a Jaccard similarity of at least t squared, and MinHash
    separates them far better than random hyperplanes do (Shrivastava and Li, 2014).
    """
    measure = cosine(threshold)
    banding = Banding.for_miss_rate(threshold**2, miss_rate, rows_per_band)
    return _random_minhash_search(ratings, measure, banding, seed)
