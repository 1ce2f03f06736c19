"""A bounded-size Bloom filter for pruning most rows of a wide table before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.plans.scratch import store

KEYS_PER_WORD = 8
BITS_PER_KEY = 4
# Caps the row count of the broadcast filter. Beyond this size, more keys raise the false positive rate.
MAX_WORDS = 1 << 20


class BloomFilter:
    """Separates rows that may match a set of keys from rows that definitely do not.

    Each key sets a few bits in one 64-bit word. False positives are possible, so matches still need an exact join.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        """Build the filter using all columns of ``keys`` as a composite key; ``n_keys`` only affects sizing."""
        self._n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, bitmask = self._place(*keys.columns)
        self._words = store(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def _place(self, *key: Column | str) -> tuple[Column, Column]:
        key_hash, bitmask = F.xxhash64(*key), F.lit(0)
        for i in range(BITS_PER_KEY):
            bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )
        return (
            F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(self._n_words)),
            bitmask,
        )

    def split(self, rows: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``key``."""
        word_index, bitmask = self._place(*key)
        joined = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")
