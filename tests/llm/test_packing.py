"""Tests for sequence packing: tokenizer parity, bin packing validity and efficiency, and lossless assembly."""

import random
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm.dominance import UNASSIGNED, replace_dominated
from cotaste.llm.grouping_ga import Island
from cotaste.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from cotaste.llm.queries import TOKENIZER_FILE
from cotaste.llm.vocabularies import read_vocabulary
from cotaste.llm.word_tokenizer import BatchTokenizer
from tests.llm.definitions import (
    count_valid_sequences,
    encode_with_reference,
    chunk_with_reference,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    collect_dicts,
    with_clashing_columns,
    measure_peak_memory,
)
from tests.support import assert_rows_equal, collect_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *map(chr, range(256)),
    *"İΣ́漢😀　",
    " ",
    " ",
    "'s",
    "the",
    "ING",
    "aaaa",
    "!!!",
    "<|endoftext|>",
]


@cache
def tokenizer(name=TOKENIZER_FILE):
    return BatchTokenizer(read_vocabulary(name).decode())


def generate_triplet_lengths(n_bins, seed=1):
    """Generate triplets of lengths that each fill a bin of 100 exactly. Best fit alone needs a sixth more bins."""
    rng, lengths = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=30
    )
)
@settings(max_examples=200, deadline=None)
def test_token_ids_match_reference_tokenizer(name, texts):
    token_ids = tokenizer(name).encode(pa.array(texts, pa.string())).to_pylist()
    assert token_ids == [encode_with_reference(name, text).tobytes() for text in texts]


def test_all_latin1_character_pairs_match_reference_tokenizer():
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    assert tokenizer().encode(pa.array([text])).to_pylist() == [
        encode_with_reference(TOKENIZER_FILE, text).tobytes()
    ]


def test_genetic_search_beats_best_fit_and_preserves_elites():
    lengths = np.array(generate_triplet_lengths(40))
    island = Island(lengths, 100, seed=[1])
    (initial, *_), (evolved, *_) = island.evolve([], n_children=0), island.evolve(
        [], n_children=1500
    )
    assert np.bincount(evolved, lengths).max() <= 100
    assert island.cost(evolved)[0] <= 42 < island.cost(initial)[0]
    assert island.cost(
        Island(lengths, 100, seed=[2]).evolve([initial, evolved], 5)[0]
    ) <= island.cost(evolved)


def compute_optimal_bin_count(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, load of the open bin) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def test_default_search_finds_optimum_for_small_inputs():
    rng = random.Random(1)
    config = SearchConfig()
    n_improved = 0
    cases = [generate_triplet_lengths(4, seed) for seed in range(25)] + [
        rng.choices(range(15, 60), k=12) for _ in range(50)
    ]
    for lengths in cases:
        island = Island(np.array(lengths), 100, seed=[config.seed])
        evolved = island.evolve([], config.n_epochs * config.children_per_epoch)[0]
        assert np.bincount(evolved, lengths).max() <= 100 and island.cost(evolved)[
            0
        ] == compute_optimal_bin_count(lengths, 100)
        n_improved += island.cost(island.evolve([], 0)[0])[0] > island.cost(evolved)[0]
    assert n_improved >= 15


@pytest.mark.parametrize(
    ("lengths", "before", "after"),
    [
        ([5, 3, 4], [0, 0, UNASSIGNED], [0, UNASSIGNED, 0]),
        ([4, 4, 9], [0, 0, UNASSIGNED], [UNASSIGNED, UNASSIGNED, 0]),
        ([8, 5, 5], [0, UNASSIGNED, UNASSIGNED], [UNASSIGNED, 0, 0]),
        ([9, 4, 4], [0, UNASSIGNED, UNASSIGNED], [0, UNASSIGNED, UNASSIGNED]),
    ],
    ids=["one for one", "one for two", "two for one", "no gain"],
)
def test_unassigned_items_replace_dominated_items(lengths, before, after):
    lengths = np.array(lengths)
    before = np.array(before)
    assert (
        replace_dominated(
            lengths, before, np.array([10 - lengths[before == 0].sum()])
        ).tolist()
        == after
    )


@pytest.mark.parametrize("seed", range(20))
def test_empty_bin_gets_best_fitting_unassigned_item_or_pair(seed):
    lengths = np.array(random.Random(seed).choices([3, 8, 21, 34, 50, 57, 90], k=6))
    candidate_loads = [sum(items) for n in (1, 2) for items in combinations(lengths, n)]
    bins = replace_dominated(
        lengths, np.full(len(lengths), UNASSIGNED), np.array([100])
    )
    assert (
        100
        >= lengths[bins == 0].sum()
        >= max(load for load in candidate_loads if load <= 100)
    )


def test_peak_memory_is_bounded_for_many_short_unassigned_items():
    """Materializing all item pairs would take half a gigabyte."""
    lengths = np.array([4000, *random.Random(1).choices(range(20, 60), k=8000)])
    initial_bins = np.array([0] + [UNASSIGNED] * 8000)
    bins, peak_bytes = measure_peak_memory(
        lambda: replace_dominated(lengths, initial_bins, np.array([96]))
    )
    assert lengths[bins == 0].sum() == 4096 and peak_bytes < 4 << 20


def test_default_search_saves_hundreds_of_sequences_over_best_fit(frame):
    """Best fit performs poorly on this input and needs about 6,680 sequences."""
    lengths = random.Random(1).choices(range(1025, 2049), k=16_000)
    packed_df = pack_pieces(
        frame(PIECES_SCHEMA, [(i, 0, length) for i, length in enumerate(lengths)])
    )
    assert count_valid_sequences(collect_dicts(packed_df), 4096) <= 6400


def test_leftover_bins_are_repacked_across_shards(frame):
    """Each of the ten shards fills two bins and 10% of a third."""
    packed_df = pack_pieces(
        frame(PIECES_SCHEMA, [(i, 0, 10) for i in range(210)]),
        100,
        SearchConfig(shard_pieces=21),
    )
    assert count_valid_sequences(collect_dicts(packed_df), 100) == 21


def test_island_search_beats_greedy_and_is_independent_of_partitioning(
    frame, as_if_large
):
    pieces = frame(
        PIECES_SCHEMA,
        [
            (i, 0, length)
            for i, length in enumerate(generate_triplet_lengths(120) + [100] * 3)
        ],
    )
    greedy_df = pack_pieces(
        pieces, 100, SearchConfig(shard_pieces=120, n_epochs=1, children_per_epoch=0)
    )
    config = SearchConfig(
        shard_pieces=120, n_islands=2, n_epochs=2, children_per_epoch=300
    )
    evolved = pack_pieces(pieces, 100, config).toArrow()
    assert (
        count_valid_sequences(evolved.to_pylist(), 100)
        <= count_valid_sequences(collect_dicts(greedy_df), 100) - 3
    )
    assert_rows_equal(
        pack_pieces(pieces.repartition(5), 100, config), collect_tuples(evolved)
    )


def test_edge_case_documents_round_trip_through_sequences(frame):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 20_000)])
    ] + [(None, "same")] * 50
    pieces = split_into_pieces(
        with_clashing_columns(frame(DOCS_SCHEMA, rows)),
        TOKENIZER_FILE,
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "0 AS offset", "0 AS tag", "0 AS rank"),
        64,
        SearchConfig(16),
    )
    packed_rows = collect_dicts(packed_df)
    expected = []
    for doc_id, text in rows:
        chunks = enumerate(chunk_with_reference(TOKENIZER_FILE, text, 64))
        expected += [
            (doc_id, i, 64 * i, len(chunk), chunk.tobytes()) for i, chunk in chunks
        ]
    assert_rows_equal(packed_df.select(*pieces.columns), expected)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_valid_sequences(packed_rows, 64)
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in packed_rows
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows_equal(
        pack_pieces(
            split_into_pieces(frame(DOCS_SCHEMA, []), TOKENIZER_FILE, end_id=1)
        ),
        [],
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(frame, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 0, length)]), 100)
