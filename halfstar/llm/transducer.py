"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is
the encoding of that pair's bytes (Berglund and van der Merwe, 2023). This defines a
nondeterministic transducer that proposes token boundaries and validates each token against its
predecessor. Exactly one of its paths ends a token at any given byte.

The deterministic transducer tracks all paths at once. Its state is the bytes read but not yet
emitted, and a token is emitted as soon as every live path contains it. The required lookahead is
bounded by the merges, regardless of input length. The full transition table would be enormous, so
transitions are computed lazily on first use and cached.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

# Each entry takes about 300 bytes. A full cache is cleared, which affects speed but never results.
MAX_TRANSITIONS = 400_000

_SINGLE_BYTES = [bytes([value]) for value in range(256)]

# The pending bytes and, for each position, the length of the only token that can end there.
State = tuple[bytes, tuple[int, ...]]
START_STATE: State = (b"", ())


class BpeTransducer:
    """Streaming BPE encoder, equivalent to merging the lowest-ranked adjacent pair, leftmost first.

    Ids are emitted as little-endian unsigned 32-bit integers. ``ranks`` must cover all 256 bytes.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._histories: dict[bytes, list[tuple[float, bytes, bytes]]] = {}
        self._transitions: dict[bytes, tuple[bytes, bytes, tuple[int, ...]]] = {}
        self._shapes: dict[tuple[int, ...], tuple[int, ...]] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text. A piece that is itself in the vocabulary is never split."""
        if token_id := self._ids.get(piece):
            return token_id
        emitted, state = self.feed(START_STATE, piece)
        return emitted + self.flush(state)

    def feed(self, state: State, data: bytes) -> tuple[bytes, State]:
        """Consume ``data`` and return the ids that no further input can change, and the new state."""
        (pending, lengths), get_cached, emitted = (
            state,
            self._transitions.get,
            bytearray(),
        )
        for byte in data:
            buffer = pending + _SINGLE_BYTES[byte]
            output, pending, lengths = get_cached(buffer) or self._determinise(
                buffer, lengths
            )
            emitted += output
        return bytes(emitted), (pending, lengths)

    def flush(self, state: State) -> bytes:
        """Return the ids of the pending bytes, assuming the input ends in ``state``."""
        return self._path(*state, len(state[0]))

    def _determinise(self, buffer: bytes, lengths: tuple[int, ...]) -> tuple:
        """Compute and cache the transition that consumes the last byte of ``buffer``."""
        end = len(buffer)
        for start in range(end):
            if (token := buffer[start:]) in self._ranks:
                prev_token = (
                    buffer[start - lengths[start - 1] : start] if start else None
                )
                if self._may_follow(prev_token, token):
                    break
        lengths += (len(token),)

        # The paths form a tree. Everything up to the live paths' lowest common ancestor is final.
        commit_end = end
        for start in range(end):
            if buffer[start:] in self._unfinished:
                while start != commit_end:
                    if start < commit_end:
                        commit_end -= lengths[commit_end - 1]
                    else:
                        start -= lengths[start - 1]
                if not commit_end:
                    break

        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._shapes.clear()
        pending_lengths = lengths[commit_end:]
        output = self._path(buffer, lengths, commit_end)
        self._transitions[buffer] = transition = (
            output,
            buffer[commit_end:],
            self._shapes.setdefault(pending_lengths, pending_lengths),
        )
        return transition

    def _path(self, buffer: bytes, lengths: tuple[int, ...], end: int) -> bytes:
        """Backtrack from the token ending at ``end`` and return the ids along its path."""
        ids = b""
        while end:
            start = end - lengths[end - 1]
            ids = self._ids[buffer[start:end]] + ids
            end = start
        return ids

    def _may_follow(self, prev_token: bytes | None, token: bytes) -> bool:
        """Return whether merges produce ``token`` and none crosses its boundary with ``prev_token``."""
        right_history = self._histories.get(token) or self._compile(token)
        if right_history[-1][1] != token or prev_token is None:
            return right_history[-1][1] == token
        left_history = self._histories[prev_token]
        i = 0
        j = 0
        while True:
            (left_rank, _, last_part), (right_rank, first_part, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(last_part + first_part, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < inf:
                i += 1
            else:
                return True

    def _compile(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Compute and cache a token's merge history: each rank, with the first and last part before that merge."""
        parts = [_SINGLE_BYTES[byte] for byte in token]
        history = []
        while True:
            pairs = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
            ranks = [self._ranks.get(pair, inf) for pair in pairs]
            history.append((min_rank := min(ranks, default=inf), parts[0], parts[-1]))
            if min_rank == inf:
                self._histories[token] = history
                return history
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
