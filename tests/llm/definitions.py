"""Reference implementations of the corpus operators, using plain Python or public tokenizer libraries."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cotaste.llm.text_pieces import SPLIT_PATTERN
from cotaste.llm.transducer import parse_ranks
from cotaste.llm.vocabularies import read_vocabulary
from tests import brute_force

TEXT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@cache
def _load_reference_encoder(file):
    if file.endswith(".tiktoken"):
        ranks = parse_ranks(read_vocabulary(file))
        encoding = tiktoken.Encoding(
            file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary
    tokenizer = Tokenizer.from_str(read_vocabulary(file).decode())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_with_reference(file, text):
    """Encode text with the reference library for the tokenizer file's format."""
    return np.array(_load_reference_encoder(file)(text or ""), "<u4")


def chunk_with_reference(file, text, capacity):
    """Encode text, append token ID 1, and split the result into chunks of at most ``capacity`` tokens."""
    ids = np.append(encode_with_reference(file, text), np.uint32(1))
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def compute_text_counts(text):
    """Return the values of ``TEXT_COUNT_COLUMNS`` for a text."""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def shingles(text, n_words=5):
    """Return the set of word n-grams in a text."""
    words = (text or "").encode().split()
    return frozenset(
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))
    )


def find_near_duplicate_clusters(documents):
    """Cluster documents by Jaccard similarity, comparing every pair that shares a shingle."""
    sets = {doc_id: shingles(row["text"]) for doc_id, row in documents.items()}
    postings = brute_force.group_by_key(
        (shingle, doc_id) for doc_id in sets for shingle in sets[doc_id]
    )
    pairs = {
        (a, b)
        for group in set(map(frozenset, postings.values()))
        for a in group
        for b in group
        if a < b
    }
    edges = [(a, b) for a, b in pairs if brute_force.jaccard(sets[a], sets[b]) >= 0.8]
    return brute_force.connected_components(sets, edges)


def count_valid_sequences(packed_rows, capacity):
    """Count packed sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def group_conversation_turns(rows):
    """Group ``conv_id, turn, role, text`` rows into an ordered tuple of turns per conversation ID."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for conv_id in turns
        if conv_id is not None
    }


def build_trie_nodes(paths):
    """Map each prefix to its trie node row, whose last field lists the IDs of the paths that end there."""
    members = brute_force.group_by_key(
        (path[:n], id_) for id_, path in paths.items() for n in range(len(path) + 1)
    )
    n_children = Counter(prefix[:-1] for prefix in members if prefix)
    n_leaves = Counter()
    words_saved = Counter()
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            words_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode().split()) if prefix else 0
            )
    return {
        prefix: (
            min(ids),
            len(prefix),
            min(members[prefix[:-1]]) if prefix else None,
            len(ids),
        )
        + (
            n_children[prefix],
            n_leaves[prefix],
            words_saved[prefix],
            sorted(n for n in ids if paths[n] == prefix),
        )
        for prefix, ids in members.items()
    }


def with_digests(nodes):
    """Replace the trailing ID list in each ``build_trie_nodes`` row with its SHA-256 digest."""
    serialized = [(row, ",".join(map(str, ids))) for *row, ids in nodes.values()]
    return [
        (*row, hashlib.sha256(text.encode()).hexdigest()) for row, text in serialized
    ]


def compute_capped_targets(sizes, weights):
    """Allocate the total size by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                name: 3.0 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= over_cap
