"""Tests for data mixing: targets and seat apportionment against brute force, and document sampling."""

import heapq
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from cotaste.llm.apportionment import (
    allocate_sainte_lague,
    seats_by_divisor,
    seats_by_round,
)
from cotaste.llm.mixing import Mixture, MixtureConfig, assign_cyclic_weights
from tests.llm.definitions import compute_capped_targets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_tuples

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def iter_seat_winners(votes, n_seats):
    """Allocate seats one at a time by the Sainte-Lague method, yielding the party that wins each."""
    seats = Counter()
    heap = sorted((-Fraction(count), party) for party, count in votes.items() if count)
    for _ in range(n_seats if heap else 0):
        seats[party := heap[0][1]] += 1
        heapq.heapreplace(
            heap, (-Fraction(votes[party]) / (2 * seats[party] + 1), party)
        )
        yield party


def reference_apportionment(votes, n_seats):
    return Counter(iter_seat_winners(votes, n_seats))


def size(text):
    return len((text or "").encode().split())


@pytest.mark.parametrize(
    ("votes", "n_seats"),
    [
        ([53_000, 24_000, 23_000], 7),
        ([1, 3, 3, 0, 5, 1], 5),
        ([10**6] + [70] * 300, 7000),
        (random.Random(1).choices(range(50), k=200), 3001),
        ([4, 2], 0),
        ([0, 0], 3),
    ],
    ids=["textbook", "ties", "one giant", "many", "no seats", "no votes"],
)
def test_sainte_lague_allocates_seats_by_highest_quotient(frame, votes, n_seats):
    expected_seats = reference_apportionment(dict(enumerate(votes)), n_seats)
    result_df = allocate_sainte_lague(
        frame("party int, votes bigint", enumerate(votes)), "party", "votes", n_seats
    )
    assert_rows_equal(
        result_df,
        [(party, count, expected_seats[party]) for party, count in enumerate(votes)],
    )


@pytest.mark.parametrize(
    ("seats", "n_rounds"),
    [
        ([5300, 2400, 2300, 0, 1], 7),
        ([9000] + [3] * 400, 12),
        (random.Random(2).choices(range(300), k=30), 400),
        ([2, 1], 5),
        ([0, 0], 2),
    ],
    ids=["few", "one giant and many ties", "short rounds", "empty rounds", "no seats"],
)
def test_seats_by_round_follows_quotient_order(frame, seats, n_rounds):
    seat_counts = Counter()
    seats_per_round = defaultdict(list)
    for rank, party in enumerate(iter_seat_winners(dict(enumerate(seats)), sum(seats))):
        seats_per_round[party, rank * n_rounds // sum(seats)].append(seat_counts[party])
        seat_counts[party] += 1
    result_df = seats_by_round(
        frame("name int, seats int", enumerate(seats)), "name", "seats", n_rounds
    )
    assert_rows_equal(
        result_df,
        [(*key, indices[0], len(indices)) for key, indices in seats_per_round.items()],
    )


def test_seats_by_divisor_matches_rounded_cumulative_share(frame):
    seats, expected = [0, 1, 2, 3, 7, 8, 9, 1001], []
    for party, count in enumerate(seats):
        cumulative_seats = [(count * i + 4) // 8 for i in range(9)]
        expected += [
            (party, i, low, high - low)
            for i, (low, high) in enumerate(pairwise(cumulative_seats))
        ]
    result_df = seats_by_divisor(
        frame("name int, seats int", enumerate(seats)), "name", "seats", 8
    )
    assert_rows_equal(result_df, [row for row in expected if row[-1]])


def test_seats_by_round_scales_to_trillions_of_seats(frame):
    parties = frame(
        "party int, seats bigint", [(share, share * 10**13) for share in (1, 2, 5)]
    )
    expected = [
        (share, i, i * share * 10**11, share * 10**11)
        for share in (1, 2, 5)
        for i in range(100)
    ]
    assert (
        sorted(collect_tuples(seats_by_round(parties, "party", "seats", 100)))
        == expected
    )


def test_small_sources_are_balanced_across_shards(frame):
    docs = frame(
        SOURCE_DOCS_SCHEMA, [(i, generate_text(i, 20), f"site {i}") for i in range(300)]
    )
    config = MixtureConfig(
        block_words=10, min_blocks=0, shard_words=200, equal_shards=True
    )
    mixture = Mixture(docs, assign_cyclic_weights(docs, [1]), config)
    assert_rows_equal(
        mixture.spans().groupBy("shard").sum("length"),
        [(shard, 200) for shard in range(30)],
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(frame):
    sources = ["", "Z", "a", "a10", "a2", "￿", "😀", None]
    docs = frame("source string", [(source,) for source in sources[::-1] * 2])
    assert_rows_equal(
        assign_cyclic_weights(docs, (5, 2, 1)),
        zip(sources, [5.0, 2.0, 1.0] * 3, strict=False),
    )


def test_mixture_fills_quotas_exactly_on_edge_cases(frame, as_if_large):
    rows = [(i, generate_text(i, i % 90), "hot") for i in range(300)] + [
        (1000, generate_text("long", 9000), "long")
    ]
    rows += [(2000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3000, None, "empty")
    ]
    rows += [
        (4000 + i, generate_text(-i, 40), source)
        for i, source in enumerate(["small"] * 25 + ["unwanted"])
    ]
    weights = {"hot": 1, "long": 2, None: 5, "empty": 3, "small": 0.7}
    weight_rows = [
        *weights.items(),
        ("hot", 0.5),
        ("hot", float("nan")),
        ("unwanted", -1),
        ("absent", 9),
    ]
    config = MixtureConfig(block_words=16, min_blocks=0, shard_words=3000)
    mixture = Mixture(
        with_clashing_columns(frame(SOURCE_DOCS_SCHEMA, rows)),
        frame(WEIGHTS_SCHEMA, weight_rows),
        config,
    )

    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += size(text)
    targets = compute_capped_targets(
        source_sizes, weights | {"hot": 1.5, "unwanted": 0}
    )
    assert targets["small"] == 3 * source_sizes["small"]
    seats = reference_apportionment(
        {name or "": targets[name] for name in targets},
        round(source_sizes.total() / 16),
    )

    spans = collect_dicts(mixture.texts())
    texts = {row[0]: row[1] for row in rows}
    shard_source_words = Counter()
    sampled_words = Counter()
    for span in spans:
        words = (
            texts[span["doc_id"]]
            .encode()
            .split()[span["start"] : span["start"] + span["length"]]
        )
        assert span["text"].encode().split() == words and len(words) == span["length"]
        shard_source_words[span["shard"], span["source"]] += span["length"]
        sampled_words[span["doc_id"]] += span["length"]
    assert_rows_equal(mixture.spans(), [tuple(span.values())[:-1] for span in spans])
    assert_rows_equal(
        mixture.quotas(),
        [(*key, -(-n_words // 16)) for key, n_words in shard_source_words.items()],
    )
    for source in ("hot", "long", "small", None):
        words_per_shard = [
            shard_source_words[shard, source] for shard in range(mixture.n_shards)
        ]
        assert sum(words_per_shard) == min(
            16 * seats[source or ""], 3 * source_sizes[source]
        )
        assert max(words_per_shard) - min(words_per_shard) < 2 * 16
    expected = [
        (i, size(text), source_sizes[name], targets[name], sampled_words[i], name)
        for i, text, name in rows
    ]
    assert_rows_equal(mixture.documents(), expected)

    repeats_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        repeats_by_source[source] += (
            [sampled_words[doc_id] / size(text)] if size(text) else []
        )
    for repeats in filter(None, repeats_by_source.values()):
        assert (
            max(repeats) <= min(min(repeats) + 1, 3)
            and sum(factor % 1 > 0 for factor in repeats) <= 1
        )


def test_mixture_depends_on_seed_but_not_partitioning(frame):
    rows = [
        (i % 50 or None, generate_text(i % 100, 30), "ab"[i % 10 == 0])
        for i in range(400)
    ]
    docs = frame(SOURCE_DOCS_SCHEMA, rows)
    weights = frame(WEIGHTS_SCHEMA, [("a", 4), ("b", 1)])
    baseline, repartitioned, reseeded = (
        collect_tuples(
            Mixture(df, weights, MixtureConfig(share=0.5, seed=seed)).documents()
        )
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert Counter(baseline) == Counter(repartitioned) != Counter(reseeded) and len(
        baseline
    ) == len(rows)
    for source, target in (("a", 4800), ("b", 1200)):
        assert sum(row[4] for row in baseline if row[5] == source) == pytest.approx(
            target, rel=1 / 256
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "a")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_no_spans(frame, rows):
    docs = frame(SOURCE_DOCS_SCHEMA, rows)
    mixture = Mixture(docs, assign_cyclic_weights(docs, [1]))
    assert_rows_equal(
        mixture.documents(),
        [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows],
    )
    assert_rows_equal(mixture.spans(), [])


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="positive"):
        MixtureConfig(max_repeats=0)
