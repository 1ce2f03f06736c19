"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

# A state lists the valid range for each remaining byte of the current character.
State = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)
MAX_PENDING_BYTES = 3

# Well-formed sequences from the Unicode standard, as (lead byte range, next state).
_MULTIBYTE_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_STATE_BY_LEAD_BYTE: dict[int, State] = {
    byte: state for lead_bytes, state in _MULTIBYTE_SEQUENCES for byte in lead_bytes
}


class Utf8StreamDecoder:
    """Incremental decoder that emits each character once complete and replaces malformed bytes with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume a chunk and return the characters that it completes.

        A lead byte always resets the state machine, so the state depends only on the last three
        bytes, and everything before an incomplete character can be decoded in bulk.
        """
        data, state, n_pending = self._held + chunk, (), 0
        for byte in data[-MAX_PENDING_BYTES:]:
            if state and byte in state[0]:
                state, n_pending = state[1:], n_pending + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if state else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, treating an incomplete character as malformed."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
