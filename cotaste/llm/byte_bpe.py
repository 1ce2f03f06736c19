"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

The token IDs of each text are packed into one binary value as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm.batches import (
    WorkerSingleton,
    to_python_list,
    apply_by_condition,
    concat_binary_values,
    map_values,
    pack_bytes,
    unpack_bytes,
)
from cotaste.llm.columns import valid_utf8_text, expand_struct_fields
from cotaste.llm.text_pieces import PieceSplitter, character_kinds
from cotaste.llm.transducer import Transducer, parse_ranks
from cotaste.llm.utf8_stream import Utf8StreamDecoder
from cotaste.llm.vocabularies import ID_TYPE, read_vocabulary

# Each distinct piece (pre-token) is encoded once per batch of this many bytes.
ENCODE_BATCH_BYTES = 4 << 20
# Pieces up to this length are common enough to benefit from a vectorized pass through the transducer.
LOCKSTEP_BYTES = 32
DECODE_BATCH_IDS = 1 << 16


class Encoder:
    """Encodes texts as token IDs. Special token strings are treated as ordinary text."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray):
        self._splitter = PieceSplitter(char_classes)
        self._transducer = Transducer(ranks)

    def _one_by_one(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(self._transducer.encode, to_python_list(pieces)), pa.large_binary()
        )

    def _in_lockstep(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces together, one byte per step, looking up each distinct transition once per step."""
        data, offsets = unpack_bytes(pieces)
        positions = offsets[:-1]
        ends = offsets[1:]
        state_codes = np.zeros(len(pieces), np.int64)
        states = [b""]
        outputs = []
        output_indices = np.empty(len(data), np.int32)
        step = self._transducer.step
        flush = self._transducer.flush
        while len(positions):
            is_last = positions + 1 == ends
            transition_codes, transitions = pd.factorize(
                state_codes << 9 | is_last * 256 | data[positions]
            )
            output_indices[positions], next_states = len(outputs) + transition_codes, []
            for transition in transitions.tolist():
                next_state, ids = step(states[transition >> 9], transition & 255)
                next_states.append(next_state)
                outputs.append(ids + flush(next_state) if transition & 256 else ids)
            next_state_codes, states = pd.factorize(np.array(next_states, dtype=object))
            positions = positions[~is_last] + 1
            ends = ends[~is_last]
            state_codes = next_state_codes[transition_codes[~is_last]]
        return concat_binary_values(
            pa.array(outputs, pa.large_binary()), output_indices, offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed into one binary value."""
        data, offsets = unpack_bytes(texts)
        piece_offsets = self._splitter.starts(data, offsets)
        pieces = pack_bytes(data, piece_offsets).dictionary_encode()
        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(pieces.dictionary), LOCKSTEP_BYTES),
            pc.is_in(
                pieces.dictionary,
                pa.array(self._transducer.unmerged_tokens, pa.large_binary()),
            ),
        )
        ids = apply_by_condition(
            pieces.dictionary, needs_fallback, self._one_by_one, self._in_lockstep
        )
        return concat_binary_values(
            ids, pieces.indices, np.searchsorted(piece_offsets, offsets)
        )


class Decoder:
    """Decodes token IDs to text. Unknown IDs and malformed UTF-8 are replaced with U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        token_bytes = [
            id_to_token.get(rank, "\ufffd".encode())
            for rank in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token IDs incrementally, yielding complete characters and then flushing the buffer."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            data, _ = unpack_bytes(self._spellings.take(np.minimum(ids, self._unknown)))
            yield utf8_decoder.feed(data.tobytes())
        yield utf8_decoder.finish()

    def decode(self, packed_ids: bytes) -> str:
        """Decode the packed token IDs of one text."""
        ids = np.frombuffer(packed_ids, ID_TYPE)
        batch_size = DECODE_BATCH_IDS
        return "".join(
            self.stream(
                ids[start : start + batch_size]
                for start in range(0, len(ids), batch_size)
            )
        )


def _create_worker_codec(
    spark: SparkSession, codec_cls: type, rank_file: str, *args
) -> WorkerSingleton:
    return WorkerSingleton(
        spark, codec_cls, parse_ranks(read_vocabulary(rank_file)), *args
    )


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` for each document; null or empty text produces no tokens.

    Text is never truncated, and merges of equal rank are applied left to right. Duplicate rows and rows
    with a null ``doc_id`` are encoded normally, extra columns are dropped, and empty input gives an empty result.
    """
    encoder = _create_worker_codec(
        docs.sparkSession, Encoder, rank_file, character_kinds()
    )
    ids = map_values(
        valid_utf8_text(),
        lambda texts: encoder.get().encode(texts),
        "binary",
        ENCODE_BATCH_BYTES,
    )
    encoded = expand_struct_fields(docs, "doc_id", F.struct(ids.alias("ids")))
    return encoded.selectExpr(
        "*", f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"
    )


def decode_token_ids(spark: SparkSession, ids: Column | str, rank_file: str) -> Column:
    """Decode a column of packed token IDs to text; nulls decode to the empty string."""
    decoder = _create_worker_codec(spark, Decoder, rank_file)

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(decoder.get().decode, to_python_list(values)), pa.string())

    return map_values(F.coalesce(ids, F.lit(b"")), decode_batch, "string")
