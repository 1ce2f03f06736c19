"""Tests that the BPE transducer matches tiktoken and that decoding round-trips for any chunking."""

import codecs
import random
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm.batches import pack_bytes, unpack_bytes
from cotaste.llm.byte_bpe import Decoder, Encoder, decode_token_ids, encode_documents
from cotaste.llm.queries import RANK_FILE
from cotaste.llm.text_pieces import (
    LETTER,
    NUMBER,
    SPLIT_PATTERN,
    WHITE,
    PieceSplitter,
    character_kinds,
)
from cotaste.llm.transducer import Transducer, parse_ranks
from cotaste.llm.utf8_stream import Utf8StreamDecoder
from cotaste.llm.vocabularies import read_vocabulary
from tests.llm.definitions import encode_with_reference
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" \n\t 　\x1c'stdml1٣.=é漢😀",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "ing",
    "aaaa",
    "----",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5
)
SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@cache
def ranks_of(name=RANK_FILE):
    return parse_ranks(read_vocabulary(name))


@cache
def encoder(name):
    return Encoder(ranks_of(name), character_kinds())


@pytest.fixture(scope="module")
def splitter():
    return PieceSplitter(character_kinds())


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_splitter_matches_regex_pattern(splitter, texts):
    data, offsets = unpack_bytes(pa.array(texts, pa.string()))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert pack_bytes(data, splitter.starts(data, offsets)).to_pylist() == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@given(texts=TEXTS)
@settings(max_examples=200, deadline=None)
def test_token_ids_match_tiktoken(name, texts):
    ids = encoder(name).encode(pa.array(texts, pa.string())).to_pylist()
    assert ids == [encode_with_reference(name, text).tobytes() for text in texts]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    matcher = tiktoken.Encoding(
        "kinds", pat_str=pattern, mergeable_ranks=SINGLE_BYTE_VOCAB, special_tokens={}
    )
    matches = bytes(matcher.encode_ordinary(characters)).decode()
    assert np.array_equal(
        np.flatnonzero(character_kinds() == kind), list(map(ord, matches))
    )


def test_recent_unicode_letters_split_like_tiktoken():
    texts = [f"{letter}'s" for letter in "\u1c89\u088f\U000105c0\U000323b0"]
    ids = encoder(RANK_FILE).encode(pa.array(texts)).to_pylist()
    assert ids == [encode_with_reference(RANK_FILE, text).tobytes() for text in texts]


def test_long_pieces_encode_correctly_with_frequent_arc_eviction():
    transducer = Transducer(ranks_of(), max_arcs=50)
    rng = random.Random(1)
    for alphabet in ("a", "ab", "-=", "01", "etaoinshr", "éß漢"):
        text = "".join(rng.choices(alphabet, k=700))
        assert (
            transducer.encode(text.encode())
            == encode_with_reference(RANK_FILE, text).tobytes()
        )


def test_tokens_are_emitted_with_bounded_lookahead():
    transducer = Transducer(ranks_of())
    state = b""
    max_lookahead = 0
    for byte in generate_text(0, 2000).replace(" ", "").encode():
        state, _ = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 20


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ids = Encoder(SINGLE_BYTE_VOCAB | {b"abc": 256}, character_kinds()).encode(
        pa.array(["abc", "abca"])
    )
    assert [np.frombuffer(packed, "<u4").tolist() for packed in ids.to_pylist()] == [
        [256],
        list(b"abca"),
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTE_VOCAB | {b"abc": 256, b"ab": 257}]
)
def test_rejects_uncompilable_vocabularies(ranks):
    with pytest.raises(ValueError):
        Transducer(ranks)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xee\xf0\xf4\xf5"
            )
        )
    )
)
@settings(max_examples=300)
def test_streaming_decode_of_malformed_utf8_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == codecs.decode(b"".join(chunks), errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    chunks = [np.array([byte]) for byte in "é😀".encode()] + [np.array([999, 0xE2])]
    assert list(Decoder(SINGLE_BYTE_VOCAB).stream(chunks)) == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "�",
        "�",
    ]


def test_edge_case_rows_round_trip(spark, frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 300) * 1000),
    ]
    encoded = encode_documents(
        with_clashing_columns(frame(DOCS_SCHEMA, rows)), RANK_FILE
    )
    result = encoded.withColumn("text", decode_token_ids(spark, "ids", RANK_FILE))
    expected = [
        (doc_id, encode_with_reference(RANK_FILE, text).tobytes(), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result, [(doc_id, ids, len(ids) // 4, text) for doc_id, ids, text in expected]
    )


def test_handles_empty_input_and_null_token_ids(spark, frame):
    assert_rows_equal(encode_documents(frame(DOCS_SCHEMA, []), RANK_FILE), [])
    assert_rows_equal(
        frame("ids binary", [(None,)]).select(
            decode_token_ids(spark, "ids", RANK_FILE)
        ),
        [("",)],
    )
