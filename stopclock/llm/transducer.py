"""Byte-pair encoding (BPE) as a finite-state transducer, which reads each byte once and runs no merges on the input.

The encoding of a string is its unique tokenization in which all adjacent tokens are *compatible*: running BPE on
their concatenated bytes returns the same two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). This gives a simple nondeterministic transducer over token boundaries. Its deterministic
form tracks all candidate tokenizations and emits a token once they agree on it, which takes a bounded lookahead.
That form is far too large to precompute, so states and arcs are built lazily.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

Tokens = tuple[int, ...]

_START_STATE = 0
_BYTES = [bytes([value]) for value in range(256)]


class Transducer:
    """BPE encoder for a rank table in which the lowest-ranked, leftmost pair always merges first.

    A state represents the bytes read but not yet emitted. State IDs are multiples of 256, so ``state + byte``
    identifies an arc. The state cache is cleared at ``max_arcs``, which bounds memory without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._prefixes = {
            token_bytes[:end]
            for token_bytes in ranks
            for end in range(1, len(token_bytes))
        }
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self._forget_states()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token IDs for one match of the split pattern. A piece in the vocabulary maps to a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        token_ids: list[int] = []
        state, arcs = _START_STATE, self._arcs
        for byte in piece:
            arc = arcs.get(state + byte)
            if arc is None:
                if len(arcs) >= self._max_arcs:
                    state = self._start_afresh(state)
                    arcs = self._arcs
                arc = self._add_arc(state, byte)
            emitted, state = arc
            token_ids += emitted
        token_ids += self._states[state][1]
        return token_ids

    def _forget_states(self) -> None:
        # Each state maps to its pending bytes, their encoding if the piece ends here, and the states where an
        # incomplete token may have started.
        self._states: dict[int, tuple[bytes, Tokens, tuple[int, ...]]] = {
            _START_STATE: (b"", (), (_START_STATE,))
        }
        self._arcs: dict[int, tuple[Tokens, int]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}

    def _start_afresh(self, state: int) -> int:
        pending = self._states[state][0]
        self._forget_states()
        return self._run((), pending)[1]

    def _run(self, emitted: Tokens, data: bytes) -> tuple[Tokens, int]:
        state = _START_STATE
        for byte in data:
            new_tokens, state = self._arcs.get(state + byte) or self._add_arc(
                state, byte
            )
            emitted += new_tokens
        return emitted, state

    def _add_arc(self, state: int, byte: int) -> tuple[Tokens, int]:
        """Run one subset construction step: extend every candidate by a byte and emit their common prefix."""
        pending, _, origins = self._states[state]
        pending += _BYTES[byte]
        encoding = ()
        active_origins = []
        first_tokens = set()
        for origin in origins:
            prefix_bytes, prefix_tokens, _ = self._states[origin]
            suffix = pending[len(prefix_bytes) :]
            if suffix in self._prefixes:
                active_origins.append(origin)
                first_tokens.add(prefix_tokens[:1])
            if (
                not encoding
                and suffix in self._ranks
                and self._may_follow(prefix_tokens, self._ranks[suffix])
            ):
                encoding = (*prefix_tokens, self._ranks[suffix])
        if first_tokens <= {encoding[:1]}:
            # Once a token is final, the remaining bytes are encoded independently of it.
            arc = self._run(encoding[:1], pending[len(self._spellings[encoding[0]]) :])
        else:
            next_state = 256 * len(self._states)
            self._states[next_state] = (
                pending,
                encoding,
                (*active_origins, next_state),
            )
            arc = ((), next_state)
        self._arcs[state + byte] = arc
        return arc

    def _may_follow(self, prefix_tokens: Tokens, token: int) -> bool:
        if not prefix_tokens:
            return self._history(token)[-1][1] == self._spellings[token]
        pair = (prefix_tokens[-1], token)
        if pair not in self._compatible:
            self._compatible[pair] = self._may_follow((), token) and self._stay_apart(
                *pair
            )
        return self._compatible[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay the merges of both tokens and check that no merge across their boundary takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_suffix = next(left_steps)
            else:
                right_rank, right_prefix, _ = next(right_steps)

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history: the rank of each merge, with the first and last parts just before it."""
        if token not in self._histories:
            parts = [_BYTES[byte] for byte in self._spellings[token]]
            steps = []
            while True:
                ranks = [
                    self._ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ]
                min_rank = min(ranks, default=math.inf)
                steps.append((min_rank, parts[0], parts[-1]))
                if min_rank == math.inf:
                    break
                merge_index = ranks.index(min_rank)
                parts[merge_index : merge_index + 2] = [self._spellings[min_rank]]
            self._histories[token] = steps
        return self._histories[token]
