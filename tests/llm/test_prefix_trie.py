"""Tests for the prefix trie against brute force, and for its count-min sketch. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cotaste.llm import count_min, list_digests, prefix_trie
from cotaste.llm.count_min import CountMinSketch
from cotaste.llm.prefix_trie import PrefixTrie, restore_turns
from cotaste.llm.queries import build_trie_report
from cotaste.plans.scratch import store
from tests.llm.definitions import (
    group_conversation_turns,
    build_trie_nodes,
    with_digests,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, spy_materialized_row_counts, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_branching_conversations():
    """Build conversations that share prefixes, are prefixes of others, repeat or reorder turns, or are duplicates."""
    rng = random.Random(1)
    rows = [
        (conv_id, 10 * turn, "user", rng.choice(["yes", "yes", "yes", "no thanks"]))
        for conv_id in rng.sample(range(-100, 100), 120)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        (conv_id, turn, "bot", f"step {turn}")
        for conv_id in (200, 201)
        for turn in range(40)
    ]
    rows += [
        (202, turn, "bot", f"step {turn if turn < 22 else -turn}") for turn in range(35)
    ]
    rows += [
        (300 + i // 2, None, None, EDGE_CASE_TEXTS[i // 4])
        for i in range(4 * len(EDGE_CASE_TEXTS))
    ]
    rows += [
        (conv_id, 0, "user", generate_text(1, 100_000) + "!" * (conv_id == 402))
        for conv_id in (400, 401, 402)
    ]
    # Role and text must not collide when concatenated, and tied turns are ordered by role, then by full text.
    rows += [(500, 0, "a", "bc"), (501, 0, "ab", "c"), (None, 0, "user", "nobody's")]
    tied_turns = [("a", "z"), ("b", "x" * 5000 + "1"), ("b", "x" * 5000 + "2")]
    rows += [(600, 1, *turn) for turn in tied_turns] + [
        (601, i, *turn) for i, turn in enumerate(tied_turns)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("segment_turns", [4, 1000])
def test_nodes_ends_and_forks_match_brute_force(frame, as_if_large, segment_turns):
    rows = make_branching_conversations()
    paths = {**group_conversation_turns(rows), 700: (), -700: ()}
    extra_ids = frame("conv_id bigint", [(700,), (700,), (-700,), (200,), (None,)])
    trie = PrefixTrie(
        with_clashing_columns(frame(TURNS_SCHEMA, rows)), extra_ids, segment_turns
    )
    nodes = build_trie_nodes(paths)
    assert_rows_equal(
        trie.nodes(), [(*node[:-1], len(node[-1])) for node in nodes.values()]
    )
    assert_rows_equal(
        trie.ends(),
        [
            (conv_id, *nodes[path][:2], nodes[path][3])
            for conv_id, path in paths.items()
        ],
    )
    expected_forks = []
    for conv_id, path in sorted(paths.items())[1:]:
        shared_prefix = max(
            (path[:n] for n in range(len(path) + 1) if nodes[path[:n]][0] < conv_id),
            key=len,
        )
        expected_forks.append(
            (
                conv_id,
                *nodes[shared_prefix][:2],
                sum(len(text.encode().split()) for _, text in shared_prefix),
            )
        )
    assert_rows_equal(trie.forks(), expected_forks)


def test_shared_turns_are_deduplicated_and_restored_losslessly(frame):
    rows = make_branching_conversations()
    paths = group_conversation_turns(rows)
    trie = PrefixTrie(with_clashing_columns(frame(TURNS_SCHEMA, rows)))
    turns = store(trie.turns())
    assert_rows_equal(
        turns,
        [
            (*node[:2], *path[-1])
            for path, node in build_trie_nodes(paths).items()
            if path
        ],
    )
    expected = [
        (conv_id, depth, *turn)
        for conv_id, path in paths.items()
        for depth, turn in enumerate(path, start=1)
    ]
    assert_rows_equal(restore_turns(turns, trie.forks(), segment_turns=4), expected)


@pytest.mark.parametrize("n_convs", [0, 40])
def test_restores_long_fork_chain_in_few_passes(
    frame, as_if_large, monkeypatch, n_convs
):
    """Each conversation extends the previous one by a single turn."""
    row_counts = spy_materialized_row_counts(monkeypatch, prefix_trie)
    conv_ids = range(1, n_convs + 1)
    turns = frame(
        TURNS_SCHEMA, [(i, i, "user", f"step {i}") for i in conv_ids]
    ).withColumnRenamed("turn", "depth")
    forks = turns.selectExpr(
        "conv_id", "conv_id - 1 AS fork_owner", "depth - 1 AS fork_depth"
    )
    expected = [
        (i, depth, "user", f"step {depth}") for i in conv_ids for depth in conv_ids[:i]
    ]
    assert_rows_equal(restore_turns(turns, forks), expected)
    assert len(row_counts) < 10


def test_result_is_unchanged_when_sketch_finds_no_unique_keys(frame, monkeypatch):
    monkeypatch.setattr(CountMinSketch, "first_unique", lambda _, keys: F.size(keys))
    rows = make_branching_conversations()
    assert_rows_equal(
        build_trie_report(frame(TURNS_SCHEMA, rows)),
        with_digests(build_trie_nodes(group_conversation_turns(rows))),
    )


def test_unique_suffixes_skip_aggregation(spark, monkeypatch):
    row_counts = spy_materialized_row_counts(monkeypatch, prefix_trie)
    turns = spark.range(60_000).selectExpr(
        "id DIV 20 AS conv_id",
        "id % 20 AS turn",
        "'user' AS role",
        "string(if(turn < 2, turn, id)) AS text",
    )
    trie = PrefixTrie(turns)
    # Three of each conversation's 21 prefixes are shared.
    assert max(row_counts) < 1.02 * 3 * 3000
    assert trie.nodes().count() == 3 + 18 * 3000


@pytest.mark.parametrize(
    ("width_bits", "least_proved"), [(27, 0.98), (15, 0.3)], ids=["roomy", "overfull"]
)
def test_sketch_never_reports_duplicate_keys_as_unique(
    spark, monkeypatch, width_bits, least_proved
):
    monkeypatch.setattr(count_min, "MAX_WIDTH_BITS", width_bits)
    # Keys 0-999 are duplicated within a partition, and keys 1,000-1,999 across partitions.
    keys_df = spark.range(50_000).selectExpr(
        "explode(array_repeat(id, 1 + int(id < 1000))) AS id"
    )
    sketch = CountMinSketch(
        keys_df.union(spark.range(1000, 2000)).select(F.xxhash64("id")), 52_000
    )
    unique_df = spark.range(50_000).filter(
        sketch.first_unique(F.array(F.xxhash64("id"))) == 0
    )
    ((min_id, n_unique),) = collect_tuples(unique_df.selectExpr("min(id)", "count(*)"))
    assert min_id >= 2000 and n_unique > least_proved * 48_000


def test_long_lists_are_hashed_in_chunks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(list_digests, "STRETCH_VALUES", 100)
    df = spark.range(-500, 2500).selectExpr("id", "id = 7 AS alone")
    joined_ids = {
        True: "7",
        False: ",".join(str(i) for i in range(-500, 2500) if i != 7),
    }
    expected = [
        (key, hashlib.sha256(text.encode()).hexdigest())
        for key, text in joined_ids.items()
    ]
    assert_rows_equal(list_digests.compute_list_digests(df, ["alone"], "id"), expected)


def test_empty_input_has_no_root_node(frame):
    assert_rows_equal(build_trie_report(frame(TURNS_SCHEMA, [])), [])
