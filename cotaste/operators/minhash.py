"""MinHash signatures (Broder, 1997) and locality-sensitive hashing (LSH) to find similar sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.indexing import dense_id_index
from cotaste.operators.overlap import (
    SimilarityMeasure,
    count_common_members,
    overlap_join,
    summarize_sets,
)
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.sizing import is_small
from cotaste.plans.skew import BLOCK_ROWS, block_join, block_self_join, lookup_join

# Multiplier and offset (a, b) of the default hash functions (a * x + b) mod m.
LINEAR_HASHES = ((3, 13), (7, 11))

# Buckets with more sets than this use the exact overlap join instead of pairwise comparison.
CROWDED_BUCKET = 1024
# Looking up the bitmaps of one pair costs about as much as shuffling this many bitmaps to their buckets.
FETCH_COST = 2


@dataclass(frozen=True)
class Banding:
    """LSH banding of a ``bands * rows`` signature; two sets are candidates if any whole band matches."""

    bands: int
    rows: int = 1

    @classmethod
    def for_miss_rate(
        cls, min_jaccard: float, miss_rate: float, rows: int
    ) -> "Banding":
        """Choose enough bands to keep the false negative rate at ``min_jaccard`` within ``miss_rate``."""
        if not 0 < miss_rate < 1:
            raise ValueError(f"miss_rate must lie between 0 and 1, not {miss_rate}")
        band_miss_rate = 1 - min_jaccard**rows
        return cls(
            math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1,
            rows,
        )

    def places(self) -> list[range]:
        """Return the signature indices of each band."""
        return [
            range(band * self.rows, (band + 1) * self.rows)
            for band in range(self.bands)
        ]

    def agreements(self, first: str, second: str) -> list[str]:
        """Return one SQL predicate per band that checks whether two signatures match on it."""
        return [
            "(" + " AND ".join(f"{first}[{i}] = {second}[{i}]" for i in band) + ")"
            for band in self.places()
        ]


def linear_signatures(
    members: DataFrame,
    hash_params: Sequence[tuple[int, int]],
    modulus: int | None = None,
) -> DataFrame:
    """Summarize each set with a MinHash ``signature`` using the hash functions ``(a * x + b) mod m``.

    ``x`` is the member's index among all distinct members in ascending order, and ``m`` defaults to
    the number of distinct members.
    """
    index = dense_id_index(members, "member").toDF("member", "x")
    modulus = modulus or max(index.count(), 1)
    minhash_sql = ", ".join(
        f"min(pmod({a} * x + {b}, {modulus}))" for a, b in hash_params
    )
    return summarize_sets(
        lookup_join(members, {"member": index}), f"array({minhash_sql}) AS signature"
    )


def random_signatures(members: DataFrame, banding: Banding, seed: int) -> DataFrame:
    """Summarize each set with a MinHash ``signature`` of independent hashes; needs no member index."""
    n_hashes = banding.bands * banding.rows
    minhash_sql = ", ".join(
        f"min(xxhash64(member, {seed}, {i}))" for i in range(n_hashes)
    )
    return summarize_sets(members, f"array({minhash_sql}) AS signature")


def _band_hashes_sql(banding: Banding) -> str:
    band_hashes = ", ".join(
        f"xxhash64({band_idx}, {', '.join(f'signature[{i}]' for i in band)})"
        for band_idx, band in enumerate(banding.places())
    )
    return f"array({band_hashes})"


def _assign_buckets(
    signatures: DataFrame, banding: Banding
) -> tuple[DataFrame, DataFrame]:
    """Return one row per set and ``band`` with its ``bucket``, and each bucket's ``bucket_size``."""
    bucketed = signatures.selectExpr(
        "*", f"posexplode({_band_hashes_sql(banding)}) AS (band, bucket)"
    )
    return bucketed, bucketed.groupBy("bucket").agg(F.expr("count(*) AS bucket_size"))


def band_candidates(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Return all pairs ``id_a < id_b`` that match on a band, with the matching band count ``n_bands``.

    Each pair is emitted only for its first matching band, which avoids a shuffle to deduplicate.
    """
    bucketed, bucket_sizes = _assign_buckets(
        store(signatures.select("set_id", "signature")), banding
    )
    bucketed = lookup_join(bucketed, {"bucket": bucket_sizes.filter("bucket_size > 1")})
    band_matches = banding.agreements("a.signature", "b.signature")
    first_band_cases = " ".join(
        f"WHEN {is_match} THEN {i}" for i, is_match in enumerate(band_matches)
    )
    condition = f"a.set_id < b.set_id AND a.band = CASE {first_band_cases} END"
    return block_join(
        bucketed, bucketed, "bucket", "bucket_size", condition
    ).selectExpr(
        "a.set_id AS id_a",
        "b.set_id AS id_b",
        f"{' + '.join(f'int({is_match})' for is_match in band_matches)} AS n_bands",
    )


def _find_candidate_pairs(
    bucketed: DataFrame,
    summaries: DataFrame,
    measure: SimilarityMeasure,
    has_few_pairs: bool,
) -> DataFrame:
    """Return the distinct pairs that share a bucket and may reach the threshold.

    With ``has_few_pairs`` and large summaries, bitmaps are looked up per pair rather than shuffled
    once per band.
    """
    columns = (
        "a.set_id AS id_a",
        "b.set_id AS id_b",
        "a.size AS size_a",
        "b.size AS size_b",
    )
    if is_small(summaries) or not has_few_pairs:
        return block_self_join(
            bucketed, "bucket", "bucket_size", measure.is_promising, columns
        ).distinct()
    size_filter = measure.may_reach("a.size")
    pairs = block_self_join(
        bucketed.drop("bitmap"), "bucket", "bucket_size", size_filter, columns[:2]
    )
    summary_lookups = {
        f"id_{side}": summaries.selectExpr(
            f"set_id AS id_{side}", f"struct(set_id, size, bitmap) AS {side}"
        )
        for side in "ab"
    }
    return (
        lookup_join(store(pairs.distinct()), summary_lookups)
        .filter(measure.is_promising)
        .selectExpr(*columns)
    )


def banded_search(
    members: DataFrame,
    signatures: DataFrame,
    banding: Banding,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Find the pairs that match on a band and reach the threshold, with the schema of ``overlap_join``.

    No bucket is skipped or truncated: oversized buckets are searched exactly with the prefix filter.
    """
    if banding.rows > 1:
        signatures = signatures.withColumn(
            "signature", F.expr(_band_hashes_sql(banding))
        )
    signatures, banding = store(signatures), Banding(banding.bands)
    bucketed, bucket_sizes = _assign_buckets(signatures, banding)
    # Buckets up to this size are all handled the same way, so only the few larger ones need a lookup.
    default_size = min(BLOCK_ROWS, CROWDED_BUCKET)
    bucket_stats = bucket_sizes.groupBy(
        F.expr(f"if(bucket_size > {default_size}, bucket, NULL) AS bucket")
    ).agg(
        F.expr(
            f"sum(bucket_size * (1 - {FETCH_COST} * (bucket_size - 1) / 2)) AS saving"
        ),
        F.expr("max(bucket_size) AS bucket_size"),
    )
    bucket_stats, metrics = store_with_metrics(
        bucket_stats,
        f"count_if(bucket_size > {CROWDED_BUCKET}) AS n_crowded",
        "sum(saving) > 0 AS few_pairs",
    )
    size_lookup = {"bucket": bucket_stats.drop("saving")}
    bucketed = lookup_join(
        bucketed.drop("signature", "band"), size_lookup, "left"
    ).fillna(default_size, "bucket_size")
    regular_buckets = bucketed.filter(f"bucket_size <= {CROWDED_BUCKET}")
    candidates = _find_candidate_pairs(
        regular_buckets, signatures, measure, metrics["few_pairs"]
    )
    verified_pairs = count_common_members(store(candidates), members).filter(
        measure.is_reached
    )
    if not metrics["n_crowded"]:
        return verified_pairs

    oversized_bucket_sets = (
        bucketed.filter(f"bucket_size > {CROWDED_BUCKET}").select("set_id").distinct()
    )
    exact_pairs = overlap_join(
        store(lookup_join(members, {"set_id": oversized_bucket_sets}, "left_semi")),
        measure,
    )
    signature_lookups = {
        f"id_{side}": signatures.selectExpr(
            f"set_id AS id_{side}", f"signature AS signature_{side}"
        )
        for side in "ab"
    }
    any_band_matches = " OR ".join(banding.agreements("signature_a", "signature_b"))
    return verified_pairs.union(
        lookup_join(store(exact_pairs), signature_lookups)
        .filter(any_band_matches)
        .select(*verified_pairs.columns)
    ).distinct()
