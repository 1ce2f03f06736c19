"""Batch encoding of texts into the token ids defined by a ``tokenizers`` file.

The library spends most of its time tracking offsets. In lowercasing BPE with an end-of-word suffix,
tokens never span whitespace, so each distinct word is encoded once, and simple Latin-script words
use a vectorized fast path. All other words and tokenizers fall back to the library.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cotaste.llm.batches import (
    Words,
    to_python_list,
    apply_by_condition,
    concat_binary_values,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from cotaste.llm.vocabularies import ID_TYPE

END_OF_WORD_SUFFIX = "</w>"
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer configuration required for word-level encoding.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
MODEL = {"type": "BPE", "end_of_word_suffix": END_OF_WORD_SUFFIX}

# Visible ASCII characters and Latin-1 letters, except the apostrophe and "<", which starts added tokens.
SIMPLE_WORD_PATTERN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
MAX_SIMPLE_WORD_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max


def _supports_word_level_encoding(config: dict) -> bool:
    model = {name: value for name, value in config["model"].items() if value}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and {name: model[name] for name in model.keys() - {"vocab", "merges"}} == MODEL
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
        and all(
            char + suffix in model["vocab"]
            for char in _bytes_to_unicode()
            for suffix in ("", END_OF_WORD_SUFFIX)
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte, remapping non-printable bytes to code points from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class _VectorizedBpeEncoder:
    """Vectorized byte-pair encoder for batches of short words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        characters = _bytes_to_unicode()
        self._inner = np.array([vocabulary[char] for char in characters], np.int32)
        self._final = np.array(
            [vocabulary[char + END_OF_WORD_SUFFIX] for char in characters], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_best(
        self, rows: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the pair at ``merge_pos`` in each row and recompute ranks for the two adjacent pairs only."""
        row_idx = np.arange(len(rows))
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
        rows[row_idx, merge_pos] = self._merged[ranks[row_idx, merge_pos]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pos in (merge_pos - 1, merge_pos):
            valid_idx = np.flatnonzero((pos >= 0) & (pos < ranks.shape[1]))
            pos = pos[valid_idx]
            ranks[valid_idx, pos] = self._ranks(
                rows[valid_idx, pos], rows[valid_idx, pos + 1]
            )
        return rows, ranks

    def _merge_pieces(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each piece's tokens at its start offset, padded with -1 to its original length.

        Pieces of equal length are processed as one matrix. A merge shortens a piece by one, so
        unfinished pieces are batched with those of the next shorter length.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        max_length = lengths.max(initial=1)
        row_starts = starts[:0]
        rows = np.empty((0, max_length), np.int32)
        ranks = rows[:, 1:]
        for length in range(max_length, 1, -1):
            new_starts = starts[lengths == length]
            new_rows = symbols[new_starts[:, None] + np.arange(length)]
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )
            best_pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(ranks)), best_pos] == _NO_MERGE
            tokens[row_starts[is_done, None] + np.arange(length)] = rows[is_done]
            row_starts = row_starts[~is_done]
            rows, ranks = self._merge_best(
                rows[~is_done], ranks[~is_done], best_pos[~is_done]
            )
        tokens[row_starts] = rows[:, 0]
        tokens[starts[lengths == 1]] = symbols[starts[lengths == 1]]
        return tokens

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, pre-tokenizing into letter runs, single digits and symbol runs."""
        data, offsets = unpack_bytes(pc.utf8_lower(words))
        is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        is_piece_end = (
            (is_letter != np.roll(is_letter, -1)) | is_digit | np.roll(is_digit, -1)
        )
        is_piece_end[offsets[1:] - 1] = True
        ends = np.flatnonzero(is_piece_end) + 1
        lengths = np.diff(ends, prepend=0)
        symbols = np.where(is_piece_end, self._final[data], self._inner[data])
        tokens = self._merge_pieces(symbols, ends - lengths, lengths)
        return pack_bytes(
            tokens[tokens >= 0].astype(ID_TYPE),
            lengths_to_offsets(tokens >= 0)[offsets],
        )


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(self._library.to_str())
        model = config["model"]
        self._plain = (
            _VectorizedBpeEncoder(model["vocab"], model["merges"])
            if _supports_word_level_encoding(config)
            else None
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in to_python_list(texts)
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value."""
        if self._plain is None:
            return self._by_library(texts)
        words = Words.of(texts)
        is_short = pc.less_equal(
            pc.binary_length(words.distinct), MAX_SIMPLE_WORD_BYTES
        )
        is_simple = pc.and_(
            is_short, pc.match_substring_regex(words.distinct, SIMPLE_WORD_PATTERN)
        )
        ids = apply_by_condition(
            words.distinct, is_simple, self._plain.encode, self._by_library
        )
        return concat_binary_values(ids, words.codes, words.offsets)
