"""Pre-tokenisation of UTF-8 text into the pieces that byte-level BPE encodes separately."""

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

SIGN, LETTER, NUMBER, WHITE = range(4)

_UNICODE_PLANE_SIZE = 1 << 16


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Regex engines support different Unicode versions, so this uses the ``tokenizers`` library's engine.
    """
    char_classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for plane_start in range(0, len(char_classes), _UNICODE_PLANE_SIZE):
        plane = (
            np.arange(plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (WHITE, r"\S+"),
        ):
            char_classes[
                _code_points(
                    normalizers.Replace(Regex(negated_pattern), "").normalize_str(plane)
                )
            ] = char_class
    return char_classes


class PieceSplitter:
    """Vectorised matcher for ``SPLIT_PATTERN`` over a batch of texts, based on character classes."""

    def __init__(self, char_class_table: np.ndarray):
        self._kind_of = char_class_table

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kind_of[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = _code_points(data[non_ascii].tobytes().decode())
        char_classes[non_ascii] = self._kind_of[code_points][
            (data[non_ascii] >= 0xC0).cumsum() - 1
        ]
        return char_classes

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of every piece and the end of the last; ``offsets`` delimit the texts."""
        char_classes = self._kinds(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last whitespace character before non-whitespace starts a new piece; a space merges with what follows.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == WHITE)
            & (char_classes[1:] != WHITE)
            & ~is_text_boundary[1:-1]
        )
        is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(contraction[1:], start=1):
                matches = matches[~is_text_boundary[matches + i]]
                matches = matches[data[matches + i] == byte]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return np.flatnonzero(is_start)
