"""Mix the sources of a corpus to target weights, in blocks with a fixed number of words.

Blocks are apportioned to sources with the Sainte-Laguë method and assigned to shards in quotient
order, so every shard has integer quotas and the first N shards are themselves an apportionment of
the mixture. Blocks are sampled only after that: each source's documents are shuffled with a seed into
a stream that wraps around when exhausted, and the quotas are filled with its consecutive blocks.
No document is therefore repeated until every other document from its source has been sampled.

Planning shuffles one narrow row per document and uses range partitioning, so sources can be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numeric import is_finite
from cotaste.llm.apportionment import (
    allocate_capped_shares,
    allocate_sainte_lague,
    seats_by_divisor,
    seats_by_round,
)
from cotaste.llm.columns import text_or_empty, word_count
from cotaste.plans.ordering import add_global_row_number, running_total
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.skew import lookup_join

# Wrap the source in a struct to make the join key null-safe.
_ORIGIN_SQL = "struct(string(source) AS source) AS origin"


@dataclass(frozen=True)
class MixtureConfig:
    """Size, block and shard settings for a mixture.

    The mixture has ``share`` times the corpus word count and samples each word at most ``max_repeats`` times.
    A block has ``block_words`` words, or fewer if the smallest target would get under ``min_blocks`` blocks.
    A shard has about ``shard_words`` words, and each source's per-shard quotas differ by at most one block.
    Shard sizes can then differ by up to one block per source, which is significant when sources are
    individual sites. With ``equal_shards``, shard sizes differ by at most one block, but a source's
    quotas may vary more.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    min_blocks: int = 256
    shard_words: int = 1 << 26
    seed: int = 0
    equal_shards: bool = False

    def __post_init__(self):
        sizes = self.max_repeats, self.block_words, self.shard_words
        if min(self.share, self.min_blocks) < 0 or min(sizes) < 1:
            raise ValueError(
                "share and min_blocks must not be negative, and all other sizes be positive."
            )

    def block_size(self, smallest_target: float | None) -> int:
        """Return the block size in words, given the smallest positive target, if any."""
        if not (smallest_target and self.min_blocks):
            return self.block_words
        return max(min(self.block_words, int(smallest_target / self.min_blocks)), 1)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = store(docs.selectExpr("string(source) AS source").distinct())
    pattern_index = F.col("place") % len(pattern)
    weight = F.get(F.lit(list(map(float, pattern))), pattern_index.cast("int")).alias(
        "weight"
    )
    return add_global_row_number(sources, "source NULLS LAST", "place").select(
        "source", weight
    )


def _compute_quotas(
    sources: DataFrame, n_words: int, config: MixtureConfig
) -> tuple[DataFrame, int, int]:
    """Add ``target, n_blocks, quota`` to ``origin, source_size, weight``; also return block size and shard count."""
    max_words = F.col("source_size") * config.max_repeats
    targets, metrics = store_with_metrics(
        sources.withColumn(
            "target",
            allocate_capped_shares(
                sources, F.col("weight"), max_words, config.share * n_words
            ),
        ),
        "coalesce(sum(target), 0) AS total",
        "min(nullif(target, 0)) AS smallest",
    )
    block_size = config.block_size(metrics["smallest"])
    allocations = allocate_sainte_lague(
        targets, "origin", "target", round(metrics["total"] / block_size)
    )
    quotas = allocations.withColumn(
        "n_blocks", F.least("seats", F.ceil(max_words / block_size))
    ).drop("seats")
    quotas = quotas.withColumn(
        "quota", F.least(F.col("n_blocks") * block_size, max_words)
    )
    return (
        store(quotas),
        block_size,
        max(round(metrics["total"] / config.shard_words), 1),
    )


class Mixture:
    """Sampling plan for mixing ``doc_id, text, source`` documents according to a ``source, weight`` table.

    A document's size is its word count. A source's target is its weighted share of the mixture, capped at
    ``max_repeats`` times its size; the excess is redistributed to the other sources by weight. Only
    the block that exhausts a source can be partial.

    A null source is treated like any other source. Missing, non-positive and non-finite weights count as 0,
    and multiple weights for one source are summed. Null or empty texts have size 0 and are never sampled;
    a long text may span many blocks. Every row is a separate document, including duplicates and rows with
    a null id. Extra columns are ignored, and empty input produces empty output. The plan is deterministic
    for a given input and seed, regardless of row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        config: MixtureConfig = MixtureConfig(),
    ):
        shuffle_key = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias(
            "lot"
        )
        self._docs = docs.select("doc_id", F.expr(_ORIGIN_SQL), shuffle_key, "text")
        self._max_repeats = config.max_repeats
        self._deal = seats_by_round if config.equal_shards else seats_by_divisor
        doc_sizes, metrics = store_with_metrics(
            self._docs.withColumn("size", word_count()).drop("text"),
            "coalesce(sum(size), 0) AS words",
        )
        # Rows that tie on this sort key are identical, so tie-breaking does not affect the result.
        stream = store(
            running_total(doc_sizes, "origin, lot, doc_id, size", "size", "before")
        )
        weights = weights.selectExpr(_ORIGIN_SQL, "double(weight) AS weight")
        valid_weights = weights.filter(f"weight > 0 AND {is_finite('weight')}")
        sources = (
            stream.groupBy("origin")
            .agg(
                F.expr("sum(size) AS source_size"),
                F.expr("min(before) AS source_start"),
            )
            .join(
                valid_weights.groupBy("origin").agg(F.expr("sum(weight) AS weight")),
                "origin",
                "left",
            )
        )
        self._sources, self.block_size, self.n_shards = _compute_quotas(
            store(sources.fillna(0.0, "weight")), metrics["words"], config
        )
        self._placed = lookup_join(stream, {"origin": self._sources})

    def _passes(self) -> Column:
        """Return the word ranges a document occupies in its source's stream, one per pass, clipped to the quota."""
        start_sql = "before - source_start + pass * source_size"
        range_sql = f"struct(pass, {start_sql} AS first, least({start_sql} + size, quota) AS stop)"
        passes_sql = (
            f"transform(sequence(0, {self._max_repeats - 1}), pass -> {range_sql})"
        )
        return F.expr(f"filter({passes_sql}, it -> it.first < it.stop)")

    @cached_property
    def _shard_quotas(self) -> DataFrame:
        allocations = self._deal(self._sources, "origin", "n_blocks", self.n_shards)
        return store(allocations.toDF("origin", "shard", "first_block", "in_shard"))

    def documents(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for every document.

        ``source_size`` and ``target`` are per source. ``taken`` is the number of words sampled from the
        document, including repeats.
        """
        lengths = F.transform(self._passes(), lambda span: span["stop"] - span["first"])
        sampled_words = F.aggregate(
            lengths, F.expr("0L"), lambda total, length: total + length
        ).alias("taken")
        return self._placed.select(
            "doc_id", "size", "source_size", "target", sampled_words, "origin.source"
        )

    def quotas(self) -> DataFrame:
        """Return ``shard, source, n_blocks`` for every shard and source with at least one block."""
        return self._shard_quotas.selectExpr(
            "shard", "origin.source", "in_shard AS n_blocks"
        )

    def _spans(self) -> DataFrame:
        """Intersect passes with shard quotas using a range join, bucketed by each source's average quota length."""
        bucket_width = f"(ceil(n_blocks / {self.n_shards}) * {self.block_size})"

        def explode_buckets(
            ranges: DataFrame, start_col: str, stop_col: str
        ) -> DataFrame:
            buckets_sql = f"sequence({start_col} DIV {bucket_width}, ({stop_col} - 1) DIV {bucket_width})"
            return ranges.selectExpr("*", f"explode({buckets_sql}) AS cell")

        quotas = lookup_join(self._shard_quotas, {"origin": self._sources}).selectExpr(
            "origin",
            "shard",
            "n_blocks",
            f"first_block * {self.block_size} AS low",
            f"low + in_shard * {self.block_size} AS high",
        )
        passes = explode_buckets(
            self._placed.select("*", F.inline(self._passes())), "first", "stop"
        )
        quotas = store(explode_buckets(quotas, "low", "high").drop("n_blocks"))
        overlaps = lookup_join(passes, {("origin", "cell"): quotas}).selectExpr(
            "*",
            "greatest(first, low) - first AS start",
            "least(stop, high) - first - start AS length",
        )
        spans = overlaps.filter(
            f"length > 0 AND (first + start) DIV {bucket_width} = cell"
        )
        return spans.select(
            "shard", "origin.source", "doc_id", "pass", "start", "length", "lot", "size"
        )

    def spans(self) -> DataFrame:
        """Return ``shard, source, doc_id, pass, start, length``: the zero-based word spans that fill the quotas.

        ``pass`` is the number of times these words were sampled before. Documents are split only at
        quota boundaries.
        """
        return self._spans().drop("lot", "size")

    def texts(self) -> DataFrame:
        """Return ``spans`` with each span's ``text`` added. Words keep their trailing whitespace."""
        texts = self._docs.selectExpr(
            "struct(doc_id, lot) AS row_key", "text"
        ).dropDuplicates(["row_key"])
        spans = store(
            self._spans().selectExpr("* EXCEPT (lot)", "struct(doc_id, lot) AS row_key")
        )
        words = F.regexp_extract_all("text", F.lit(r"\s*+\S+\s*"), 0)
        sliced_text = F.array_join(
            F.slice(words, F.col("start").cast("int") + 1, F.col("length").cast("int")),
            "",
        )
        text = F.when(F.col("length") < F.col("size"), sliced_text).otherwise(
            F.col("text")
        )
        return (
            lookup_join(spans, {"row_key": texts})
            .withColumn("text", text)
            .drop("row_key", "size")
        )
