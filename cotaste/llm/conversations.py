"""Compute a digest for every prefix of a conversation.

A prefix digest is the XOR of a 128-bit hash of each turn and its depth. It can be computed for each
segment of a conversation independently and combined later, so even a conversation that holds most
of the rows is spread across many tasks. Text is shuffled only when needed as a tiebreaker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.columns import text_or_empty, word_count
from cotaste.llm.sieve import BloomFilter
from cotaste.plans.ordering import rank_within_groups
from cotaste.plans.scratch import store, store_with_count, store_with_metrics

SEGMENT_TURNS = 16_384

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, turn, role, text`` for rows with a ``conv_id``; a null role or text becomes empty."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    return turns.select("conv_id", "turn", role, text_or_empty().alias("text")).dropna(
        subset="conv_id"
    )


def _aggregate_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, turn, content, n_words``, plus a ``wording`` tiebreaker for conflicting turn numbers."""
    turns = normalize_turns(turns)

    def hash_turns(
        df: DataFrame, tiebreaker_sql: str = "NULL::struct<role: string, text: string>"
    ) -> DataFrame:
        content_hash = F.expr(
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS content"
        )
        n_words = word_count().alias("n_words")
        return df.select(
            "conv_id",
            "turn",
            content_hash,
            n_words,
            F.expr(tiebreaker_sql).alias("wording"),
        )

    hashed_turns = store(hash_turns(turns))
    conflict_flags = hashed_turns.groupBy("conv_id", "turn").agg(
        F.expr("min(xxhash64(content)) < max(xxhash64(content)) AS differ")
    )
    conflicts, n_conflicts = store_with_count(
        conflict_flags.filter("differ").drop("differ")
    )
    if not n_conflicts:
        return hashed_turns
    candidates, non_conflicting = BloomFilter(conflicts, n_conflicts).split(
        turns, "conv_id", "turn"
    )
    return store(
        hash_turns(candidates, "struct(role, text)").union(hash_turns(non_conflicting))
    )


def _build_segments(hashed_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return ``conv_id, segment, prefixes``, with digests and word counts accumulated within each segment."""
    order_by = "content IS NOT NULL, turn NULLS FIRST, wording"
    ranked = rank_within_groups(hashed_turns, "conv_id", order_by, "place").selectExpr(
        "conv_id",
        "place - 1 AS depth",
        f"depth DIV {segment_turns} AS segment",
        "content",
        "n_words",
    )
    running_window = (
        f"OVER (PARTITION BY conv_id, segment ORDER BY depth {_CUMULATIVE_FRAME})"
    )
    prefixes = ranked.selectExpr(
        "*",
        f"bit_xor(xxhash64(depth, substring(content, 1, 16))) {running_window} AS high",
        f"bit_xor(xxhash64(depth, substring(content, 17, 16))) {running_window} AS low",
        f"sum(n_words) {running_window} AS all_words",
    )
    sorted_prefixes = F.expr(
        "sort_array(collect_list(struct(depth, high, low, n_words, all_words))) AS prefixes"
    )
    return prefixes.groupBy("conv_id", "segment").agg(sorted_prefixes)


def _add_segment_offsets(segments: DataFrame) -> DataFrame:
    """Add the totals of preceding segments to each prefix; the window sees only one summary per segment."""
    running_window = f"OVER (PARTITION BY conv_id ORDER BY segment {_CUMULATIVE_FRAME})"
    offsets = segments.selectExpr(
        "conv_id", "segment", "element_at(prefixes, -1) AS last"
    ).selectExpr(
        "conv_id",
        "segment",
        f"bit_xor(last.high) {running_window} ^ last.high AS high",
        f"bit_xor(last.low) {running_window} ^ last.low AS low",
        f"sum(last.all_words) {running_window} - last.all_words AS words",
        "max(last.depth) OVER (PARTITION BY conv_id) AS n_turns",
    )
    full_prefix_sql = """struct(
        it.depth, it.high ^ high AS high, it.low ^ low AS low, it.n_words, it.all_words + words AS all_words
    )"""
    joined = segments.join(offsets, ["conv_id", "segment"])
    return joined.selectExpr(
        "conv_id",
        "n_turns",
        f"transform(prefixes, it -> {full_prefix_sql}) AS prefixes",
    )


def compute_prefix_digests(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``conv_id, n_turns, prefixes`` and the total number of prefixes.

    Each row holds up to ``segment_turns`` consecutive prefixes of one conversation, whose first prefix
    is the empty one. A prefix has its ``depth``, the ``high`` and ``low`` halves of its digest, the
    ``n_words`` of its last turn and the running total ``all_words``. Any ``conv_ids`` without turns
    get only the empty prefix.
    """
    hashed_turns = _aggregate_turns(turns)
    all_conv_ids = hashed_turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select("conv_id").dropna())
    empty_prefixes = all_conv_ids.distinct().selectExpr("conv_id", "0L AS n_words")
    is_single_segment = f"segment = 0 AND size(prefixes) < {segment_turns}"
    segments, metrics = store_with_metrics(
        _build_segments(
            hashed_turns.unionByName(empty_prefixes, allowMissingColumns=True),
            segment_turns,
        ),
        "coalesce(sum(size(prefixes)), 0) AS prefixes",
        f"count_if(NOT ({is_single_segment})) AS parts",
    )
    prefix_digests = segments.filter(is_single_segment).selectExpr(
        "conv_id", "size(prefixes) - 1L AS n_turns", "prefixes"
    )
    if metrics["parts"]:
        prefix_digests = prefix_digests.union(
            store(_add_segment_offsets(segments.filter(f"NOT ({is_single_segment})")))
        )
    return prefix_digests, metrics["prefixes"]
