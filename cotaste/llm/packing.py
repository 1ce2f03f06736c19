"""Pack tokenized documents into as few training sequences as possible.

Pieces are ranked by length and assigned round-robin to bounded-size shards, so every shard has the
length distribution of the whole corpus, regardless of duplicates. Each shard is bin-packed by an
island-model genetic algorithm, with one task per island. After every epoch, a shuffle migrates each
island's best packing to the next island. Finally, the least-filled bins of all shards are repacked
together in the same way. The search uses only piece lengths and never shuffles token ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import (
    WorkerSingleton,
    map_values,
    lengths_to_offsets,
    pack_bytes,
    segment_positions,
    unpack_bytes,
)
from cotaste.llm.columns import valid_utf8_text
from cotaste.llm.grouping_ga import Island
from cotaste.llm.vocabularies import ID_TYPE, read_vocabulary
from cotaste.llm.word_tokenizer import BatchTokenizer
from cotaste.plans.ordering import add_global_row_number
from cotaste.plans.scratch import store_with_metrics
from cotaste.plans.sizing import fan_out

SEQUENCE_CAPACITY = 4096
# Bytes of text per tokenizer batch. Each distinct word is encoded once per batch.
ENCODE_BATCH_BYTES = 4 << 20

_POPULATION_SCHEMA = (
    "shard bigint, island int, n_bins int, lengths array<int>, packings array<binary>"
)
_PLACEMENT_SCHEMA = (
    "shard bigint, slot bigint, first_slot bigint, offset bigint, is_leftover boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings. The offspring budget is per shard, so smaller shards get more per piece."""

    shard_pieces: int = 8192
    n_islands: int = 4
    n_epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. A document is split only if it exceeds the capacity,
    and only its last piece can be shorter. ``piece`` is zero-based, ``start`` is the piece's token offset
    in the document, and ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    produces one piece containing only ``end_id``.
    """
    tokenizer = WorkerSingleton(
        docs.sparkSession, BatchTokenizer, read_vocabulary(tokenizer_file).decode()
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(tokenizer.get().encode(texts))
        offsets //= ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // capacity)
        starts = (
            np.repeat(offsets[:-1], n_pieces) + segment_positions(n_pieces) * capacity
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_pieces), pack_bytes(ids, np.append(starts, len(ids)))
        )

    pieces = map_values(
        valid_utf8_text(), tokenize_and_split, "array<binary>", ENCODE_BATCH_BYTES
    )
    return docs.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def _run_epoch(
    populations: DataFrame, epoch: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Evolve every island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(key: tuple, table: pa.Table) -> pa.Table:
        shard, island_id = (scalar.as_py() for scalar in key)
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, (config.seed, shard, island_id, epoch))
        population = [
            np.frombuffer(blob, np.int32)
            for row in table["packings"].to_pylist()
            for blob in row
        ]
        survivors = island.evolve(population, config.children_per_epoch)
        packings = [packing.tobytes() for packing in survivors]
        return pa.table(
            {
                "shard": [shard, shard],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.n_islands], pa.int32()
                ),
                "n_bins": pa.array([island.cost(survivors[0])[0]] * 2, pa.int32()),
                "lengths": [lengths, lengths],
                "packings": [packings, packings[:1]],
            }
        )

    islands = fan_out(populations, "shard", "island").groupBy("shard", "island")
    return islands.applyInArrow(evolve_island, _POPULATION_SCHEMA)


def _explode_placements(shard_packings: DataFrame) -> DataFrame:
    """Explode each shard's packing into one row per slot, with its bin's first slot and its offset in the bin."""

    def explode_batches(batches):
        for row in (row for batch in batches for row in batch.to_struct_array()):
            bins = np.frombuffer(row["packing"].as_py(), np.int32)
            lengths = row["lengths"].values.to_numpy()
            slots = np.argsort(bins, kind="stable")
            sizes = np.bincount(bins)
            bin_starts = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
            offsets = lengths_to_offsets(lengths[slots])
            yield pa.record_batch(
                {
                    "shard": np.full(len(slots), row["shard"].as_py()),
                    "slot": slots,
                    "first_slot": slots[bin_starts],
                    "offset": offsets[:-1] - offsets[bin_starts],
                    "is_leftover": bins[slots] == np.bincount(bins, lengths).argmin(),
                }
            )

    return shard_packings.mapInArrow(explode_batches, _PLACEMENT_SCHEMA)


def _pack_shards(slots: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Pack ``shard, length`` rows and return ``_PLACEMENT_SCHEMA`` rows. Slots are numbered longest first."""
    shards = slots.groupBy("shard").agg(
        F.expr("sort_array(collect_list(int(length)), false) AS lengths")
    )
    populations = shards.selectExpr(
        "*",
        f"explode(sequence(0, {config.n_islands - 1})) AS island",
        "array()::array<binary> AS packings",
    )
    for epoch in range(config.n_epochs):
        populations = _run_epoch(populations, epoch, capacity, config)
    best = F.expr("min(struct(n_bins, packings[0] AS packing, lengths)) AS best")
    return _explode_placements(
        populations.groupBy("shard").agg(best).select("shard", "best.*")
    )


def _place(
    ranked: DataFrame, n_ranks: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Add ``first_rank, offset, is_leftover`` to ``tag, length, rank``. Each negative rank gets its own bin."""
    n_shards = max(-(-n_ranks // config.shard_pieces), 1)
    slots = ranked.filter("rank >= 0").selectExpr(
        f"rank % {n_shards} AS shard", "length"
    )
    placements = _pack_shards(slots, capacity, config).withColumn(
        "rank", F.expr(f"slot * {n_shards} + shard")
    )
    return ranked.join(placements, "rank", "left").selectExpr(
        "tag",
        "length",
        "rank",
        f"coalesce(first_slot * {n_shards} + shard, rank) AS first_rank",
        "coalesce(offset, 0) AS offset",
        "coalesce(is_leftover, false) AS is_leftover",
    )


def _repack_leftovers(
    placements: DataFrame, n_ranks: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Repack the pieces from every shard's least-filled bin together, if that reduces the bin count."""
    placements, leftover_metrics = store_with_metrics(
        placements,
        "count_if(is_leftover) AS pieces",
        "count_if(is_leftover AND offset = 0) AS bins",
        "sum(if(is_leftover, length, 0)) AS tokens",
    )
    if leftover_metrics["tokens"] > (leftover_metrics["bins"] - 1) * capacity:
        return placements
    leftovers = placements.filter("is_leftover").selectExpr(
        "tag", "length", "rank AS old_rank"
    )
    repacked = _place(
        add_global_row_number(leftovers, "old_rank", "rank"),
        leftover_metrics["pieces"],
        capacity,
        config,
    )
    repacked, repacked_metrics = store_with_metrics(
        repacked, "count_if(offset = 0) AS bins"
    )
    if repacked_metrics["bins"] >= leftover_metrics["bins"]:
        return placements
    renumbered = repacked.withColumn("first_rank", F.col("first_rank") + n_ranks)
    return placements.filter("NOT is_leftover").union(renumbered)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns on rows with ``doc_id, piece, length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Every row is placed
    separately, including duplicates and rows with a null id. The result does not depend on input
    partitioning. Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows, counts = store_with_metrics(
        pieces.selectExpr("monotonically_increasing_id() AS tag", "struct(*) AS row"),
        "count(*) AS all",
        f"count_if(row.length = {capacity}) AS full",
        f"count_if(row.length BETWEEN 1 AND {capacity - 1}) AS short",
    )
    if counts["full"] + counts["short"] < counts["all"]:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    # Full-length pieces get negative ranks. A sequence's id is derived from the rank of its longest piece.
    sort_keys = rows.select("tag", "row.length", "row.doc_id", "row.piece")
    ranked = add_global_row_number(
        sort_keys, "length DESC, doc_id, piece, tag", "rank", start=-counts["full"]
    )
    placements = _place(ranked, counts["short"], capacity, config)
    if counts["short"] > config.shard_pieces:
        placements = _repack_leftovers(placements, counts["short"], capacity, config)
    assignments = placements.selectExpr(
        "tag", f"first_rank + {counts['full']} AS sequence_id", "offset"
    )
    return assignments.join(rows, "tag").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must include ``ids``, into ``sequence_id, ids, doc_ids, offsets`` rows.

    ``doc_ids`` has one entry per piece, including null and duplicate ids. Extra columns are dropped,
    and empty input produces empty output.
    """
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
