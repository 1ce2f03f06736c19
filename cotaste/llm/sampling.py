"""Deterministic, bounded training samples that are independent of partitioning and row order."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.plans.ordering import top_k
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.skew import lookup_join

# Prefilter rows to this multiple of the sample size so that no task has to rank the full input.
OVERSAMPLING_FACTOR = 1.2
# Safety margin against the prefilter keeping too few rows by chance, even for a sample size of one.
EXTRA_SAMPLE_ROWS = 100


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def balanced_sample(
    df: DataFrame, group_col: str, key_col: str, sample_size: int
) -> DataFrame:
    """Materialise at most ``sample_size`` distinct (group, key) pairs, as balanced as group sizes allow.

    Keys are drawn round-robin across groups in ascending hash order, so key frequency has no effect
    and no group contributes a second key before every group has contributed one.
    """
    distinct_keys = store(df.select(group_col, key_col).distinct())
    hashed = lookup_join(
        distinct_keys, {group_col: store(distinct_keys.groupBy(group_col).count())}
    ).withColumn("lot", uniform_hash(key_col))
    candidates = hashed.filter(
        F.col("lot") * F.col("count")
        <= OVERSAMPLING_FACTOR * sample_size + EXTRA_SAMPLE_ROWS
    )
    ranked = top_k(candidates, [group_col], f"lot, {key_col}", sample_size, "turn")
    return store(
        ranked.orderBy("turn", group_col).limit(sample_size).select(group_col, key_col)
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, features: Column, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``features`` array and the label of at most ``sample_size`` documents.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1. Other values and null ids are ignored. Conflicting
    labels for an id are resolved by majority vote, and ties are dropped. Documents that share an id
    are deduplicated by keeping the smallest feature array.
    """
    votes = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
    )
    majority_labels = votes.filter("share != 0.5").selectExpr(
        "doc_id", "share > 0.5 AS good"
    )
    labelled, n_labelled = store_with_count(
        majority_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sort_keys = [uniform_hash("doc_id"), "doc_id"]
    candidates = labelled.filter(
        uniform_hash("doc_id") * n_labelled <= OVERSAMPLING_FACTOR * sample_size
    )
    sampled_labels = F.broadcast(candidates.orderBy(*sort_keys).limit(sample_size))
    with_features = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("features", features)
    )
    sample = with_features.groupBy("doc_id", "good").agg(
        F.min("features").alias("features")
    )
    rows = sorted(sample.select(*sort_keys, "good", "features").collect())
    return np.array([row.features for row in rows]), np.array(
        [row.good for row in rows], dtype=bool
    )
