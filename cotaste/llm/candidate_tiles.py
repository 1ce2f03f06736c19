"""Co-locate potentially similar texts in the same task without materializing candidate pairs.

Texts with the same MinHash values in an LSH band share a *bucket*. Each text is assigned to one *pool*,
identified by the smallest node id it shares a bucket with, so near duplicates mostly land in one pool.
A pool is split into *blocks* of bounded size, and a *tile* is a pair of blocks. Each text is replicated
to the tiles that pair its block with the blocks of every pool it shares a bucket with. Every
candidate pair therefore appears in exactly one tile, and a small group is shuffled only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.bayes_minhash import N_HASHES, VALUE_TYPE, SimilarityConfig
from cotaste.llm.sieve import BloomFilter
from cotaste.plans.scratch import store, store_with_count
from cotaste.plans.skew import lookup_join

# Target number of texts per block. A text longer than ``BYTES_PER_LOAD_UNIT`` is weighted by its size.
TEXTS_PER_BLOCK = 1024
BYTES_PER_LOAD_UNIT = 4096
TEXT_LOAD_SQL = f"greatest(n_bytes / {BYTES_PER_LOAD_UNIT}, 1)"

_NODE_COLUMNS = ("node", "row_key", "n_bytes")


def assign_candidate_pools(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, row_key, n_bytes, pool, buckets, crowd, company`` for nodes whose ``signature`` may match.

    Matching texts share at least k buckets, so they still share one after each drops its k - 1
    largest. This avoids comparing texts that have only a short passage in common. ``crowd`` is the
    size of a node's largest remaining bucket, and ``company`` is the total size of its remaining buckets.
    """
    hashes_per_band, min_shared_bands = similarity.banding()
    band_bytes = hashes_per_band * VALUE_TYPE.itemsize
    band_starts = range(1, N_HASHES // hashes_per_band * band_bytes, band_bytes)
    bands_sql = ", ".join(
        f"xxhash64({start}, substring(signature, {start}, {band_bytes}))"
        for start in band_starts
    )
    members = nodes.selectExpr(
        *_NODE_COLUMNS, f"explode_outer(array({bands_sql})) AS bucket"
    )
    buckets = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("min(node) AS lowest")
    )
    shared_buckets, n_shared = store_with_count(buckets.filter("size > 1"))
    candidates, _ = BloomFilter(shared_buckets.select("bucket"), n_shared).split(
        members, "bucket"
    )
    by_size = F.expr("sort_array(collect_list(struct(size, bucket, lowest))) AS shared")
    assignments = (
        lookup_join(store(candidates), {"bucket": shared_buckets})
        .groupBy(*_NODE_COLUMNS)
        .agg(by_size)
    )
    assignments = assignments.filter(f"size(shared) >= {min_shared_bands}")
    assignments = assignments.selectExpr(
        *_NODE_COLUMNS,
        f"slice(shared, 1, size(shared) - {min_shared_bands - 1}) AS shared",
    )
    return assignments.selectExpr(
        "* EXCEPT (shared)",
        "array_min(shared.lowest) AS pool",
        "shared.bucket AS buckets",
        "array_max(shared.size) AS crowd",
        "aggregate(shared.size, 0L, (total, size) -> total + size) AS company",
    )


def compute_pool_sizes(assignments: DataFrame, texts_per_block: int) -> DataFrame:
    """Return ``pool, n_blocks`` from pool assignments, weighting each text by its ``n_bytes``."""
    load_sql = f"sum({TEXT_LOAD_SQL}) / {texts_per_block}"
    return assignments.groupBy("pool").agg(
        F.expr(f"int(least(ceil({load_sql}), count(*))) AS n_blocks")
    )


def _assign_home_blocks(assignments: DataFrame, pool_sizes: DataFrame) -> DataFrame:
    joined = lookup_join(assignments, {"pool": pool_sizes})
    return joined.selectExpr(
        "*", "struct(pool, int(pmod(xxhash64(row_key), n_blocks)) AS block) AS home"
    )


def _tiles(block_pairs: DataFrame) -> DataFrame:
    """Map each ``home`` block and target ``pool, block`` to a tile; side 0 is a block paired with itself."""
    block_pairs = block_pairs.selectExpr(
        "row_key", "home", "struct(pool, block) AS away"
    )
    return block_pairs.selectExpr(
        "row_key",
        "string(array(least(home, away), greatest(home, away))) AS tile",
        "CASE WHEN home < away THEN -1 WHEN home > away THEN 1 ELSE 0 END AS side",
    )


def build_adjacent_tiles(assignments: DataFrame, pool_sizes: DataFrame) -> DataFrame:
    """Pair each block of the given pools with itself and the next, connecting most of a pool in linear time."""
    adjacent_sql = (
        "sequence(greatest(home.block - 1, 0), least(home.block + 1, n_blocks - 1))"
    )
    return _tiles(
        _assign_home_blocks(assignments, pool_sizes).selectExpr(
            "*", f"explode({adjacent_sql}) AS block"
        )
    )


def build_candidate_tiles(assignments: DataFrame, pool_sizes: DataFrame) -> DataFrame:
    """Return ``row_key, tile, side`` such that any two nodes sharing a bucket are compared exactly once.

    A negative pool id marks a pool known to be connected, whose members are not compared with each other.
    """
    home_blocks = store(_assign_home_blocks(assignments, pool_sizes))
    members = home_blocks.selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    bucket_pools = members.select("bucket", "pool", "n_blocks").distinct()
    # Pool ids in a bucket never exceed its smallest node id, so larger buckets tend to span fewer pools.
    multi_pool_buckets = store(
        bucket_pools.selectExpr("*", "count(*) OVER (PARTITION BY bucket) AS n").filter(
            "n > 1"
        )
    )
    cross_pool = lookup_join(
        members.drop("pool", "n_blocks"), {"bucket": multi_pool_buckets}
    ).filter("pool != home.pool")
    target_cols = ["row_key", "home", "pool", "n_blocks"]
    targets = (
        cross_pool.select(target_cols)
        .distinct()
        .union(home_blocks.filter("pool >= 0").select(target_cols))
    )
    return _tiles(
        targets.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    )
