"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

from __future__ import annotations

# Well-formed byte sequences from the Unicode Standard (table 3-7), as a valid range per byte.
_CONTINUATION_RANGE = (0x80, 0xBF)
_VALID_SEQUENCES = (
    ((0x00, 0x7F),),
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
# Maps each lead byte to a decoder state: the ranges of the continuation bytes still expected.
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: tuple(rest)
    for (low, high), *rest in _VALID_SEQUENCES
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives, and U+FFFD for invalid sequences."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data``, buffering any incomplete trailing sequence for the next call."""
        data = self._held + data
        expected = ()
        n_pending = 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for byte in data[-3:]:
            if expected and expected[0][0] <= byte <= expected[0][1]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - (n_pending if expected else 0)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush and reset the decoder. Return U+FFFD if the input ended in a truncated sequence."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
