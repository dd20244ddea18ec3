"""Incremental UTF-8 decoding of token bytes, where a token may end in the middle of a character."""

from __future__ import annotations

_COMPLETE_STATE = 0
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """An incremental decoder that buffers an incomplete character until its last byte arrives.

    Invalid bytes are replaced with U+FFFD. The output does not depend on how the stream is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return the characters it completes."""
        data = self._held + data
        # Any lead byte resets the state machine, so the state depends only on the last few bytes.
        state, char_start = _COMPLETE_STATE, 0
        for position in range(max(0, len(data) - _MAX_PENDING_BYTES), len(data)):
            state = _next_state(state, data[position])
            if data[position] >= 0xC0:
                char_start = position
        decode_end = len(data) if state == _COMPLETE_STATE else char_start
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, returning U+FFFD for a truncated character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def _next_state(state: int, byte: int) -> int:
    """Return the next decoder state, which is the number of continuation bytes still expected."""
    if 0x80 <= byte < 0xC0:
        return max(state - 1, _COMPLETE_STATE)
    return (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
