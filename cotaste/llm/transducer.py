"""Byte-pair encoding as a finite-state transducer (after Berglund, Martens and van der Merwe, 2024).

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation,
yields the same two tokens. A nondeterministic automaton can therefore guess the token boundaries and
validate each one. After determinisation, each state holds all remaining candidate tokenizations, and
their common prefix is emitted. The required lookahead is bounded by the vocabulary alone.
States and arcs are built lazily, when the input first reaches them.
"""

import base64
import math
from os.path import commonprefix

ID_BYTES = 4
# About 100 MB. At this limit, the arc cache is cleared and rebuilt on demand.
MAX_ARCS = 400_000

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file: one line per token, with its Base64-encoded bytes and its id."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Merges:
    """BPE merge rules, reconstructed from the token ranks alone."""

    def __init__(self, ranks: dict[bytes, int]):
        if not ranks.keys() >= set(_SINGLE_BYTES):
            raise ValueError("The vocabulary must have a token for every single byte.")
        self.tokens = {token: ranks[token] for token in _SINGLE_BYTES}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for token in sorted(ranks, key=ranks.get):
            if pair := self._split(token):
                self.tokens[token] = self._merged[pair] = ranks[token]
                self._halves[ranks[token]] = pair
        if any(map(self._split, ranks.keys() - self.tokens.keys())):
            raise ValueError(
                "Every token must rank after the two tokens that it is merged from."
            )

    def _split(self, token: bytes) -> tuple[int, int] | None:
        for split_pos in range(1, len(token)):
            pair = self.tokens.get(token[:split_pos]), self.tokens.get(
                token[split_pos:]
            )
            if None not in pair and self.can_follow(*pair):
                return pair
        return None

    def can_follow(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes the merges of both tokens in reverse order. The two subtokens at the boundary must never
        have a merge that ranks before the one that consumes either of them. Ties merge left to right.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class Transducer:
    """Single-pass, left-to-right BPE encoder that emits token ids as little-endian 32-bit integers.

    A state is identified by the bytes that have been read but not yet emitted.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS):
        self._merges = Merges(ranks)
        self._max_arcs = max_arcs
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._unfinished = {
            token[:end] for token in self._merges.tokens for end in range(len(token))
        }
        self.unmerged_tokens = list(ranks.keys() - self._merges.tokens.keys())
        self._forget()

    def _forget(self) -> None:
        self._arcs: dict[bytes, tuple[bytes, bytes]] = {}
        self._endings: dict[bytes, bytes] = {b"": b""}

    def flush(self, state: bytes) -> bytes:
        """Return the token ids to emit if the input ends in this state."""
        if state not in self._endings:
            for end in range(1, len(state) + 1):
                if state[:end] not in self._endings:
                    self._endings[state[:end]] = self._close(state[:end])
        return self._endings[state]

    def _close(self, pending: bytes) -> bytes:
        """Encode ``pending`` by finding the unique final token that can follow its encoded prefix."""
        for split_pos in range(len(pending)):
            if (last_id := self._merges.tokens.get(pending[split_pos:])) is not None:
                prefix_ids = self._endings[pending[:split_pos]]
                if not prefix_ids or self._merges.can_follow(
                    int.from_bytes(prefix_ids[-ID_BYTES:], "little"), last_id
                ):
                    return prefix_ids + self._ids[pending[split_pos:]]
        raise AssertionError("every byte string has an encoding")

    def _build_arc(self, pending: bytes) -> tuple[bytes, bytes]:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        boundaries = [
            pos for pos in range(len(pending) + 1) if pending[pos:] in self._unfinished
        ]
        common_ids = commonprefix([self.flush(pending[:pos]) for pos in boundaries])
        emit_end = max(
            end
            for end in range(boundaries[0] + 1)
            if common_ids.startswith(self._endings[pending[:end]])
        )
        arc = self._arcs[pending] = (
            pending[emit_end:],
            self._endings[pending[:emit_end]],
        )
        return arc

    def step(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Consume one byte and return the next state and the token ids that no later byte can change."""
        pending = state + _SINGLE_BYTES[byte]
        return self._arcs.get(pending) or self._build_arc(pending)

    def encode(self, piece: bytes) -> bytes:
        """Encode one non-empty piece of text. A piece found in the vocabulary maps directly to its id."""
        if piece in self._ids:
            return self._ids[piece]
        state, emitted = b"", bytearray()
        for byte in piece:
            state, ids = self.step(state, byte)
            emitted += ids
        return bytes(emitted + self.flush(state))
