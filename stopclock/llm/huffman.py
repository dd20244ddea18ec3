"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stopclock.llm.arrays import sizes_to_offsets, run_starts

# A code must fit in a byte-aligned 32-bit window, which may start up to seven bits before the code.
MAX_CODE_BITS = 25

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from token counts. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_count]
    leaves_by_level, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaves_by_level.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman codec. Codes are ordered by length and then by id, so the code lengths fully define it.

    Ids are encoded in blocks of ``block_ids`` ids, concatenated without padding. Each block can be decoded
    independently from its starting bit offset, called its *checkpoint*.
    """

    def __init__(self, lengths: Sequence[int], block_ids: int):
        self._lengths = np.asarray(lengths, np.int64)
        self._block_ids = block_ids
        self._bits = int(self._lengths.max(initial=1))
        used_ids = np.flatnonzero(self._lengths)
        ids = used_ids[np.argsort(self._lengths[used_ids], kind="stable")]
        entry_counts = 1 << (self._bits - self._lengths[ids])
        self._left_aligned = np.zeros(len(self._lengths), np.uint64)
        self._left_aligned[ids] = sizes_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        # Decoding table: maps each possible lookahead value to the id and length of its leading code.
        entries = (ids << _LENGTH_BITS | self._lengths[ids]).astype(np.uint32)
        self._table = np.repeat(entries, entry_counts)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the payload (most significant bit first) and the block checkpoints."""
        ids = ids.astype(np.intp)
        bit_offsets = sizes_to_offsets(self._lengths[ids])
        starts = bit_offsets[:-1]
        # A code that starts in one 32-bit word extends at most into the next word.
        shifted_codes = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, run_starts(starts >> 5))
        words = np.zeros(len(word_pairs) + 1, np.uint64)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[:: self._block_ids].copy(),
        )

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks at ``checkpoints``, advancing all blocks one id per step."""
        windows = np.ndarray(
            len(payload), ">u4", payload + bytes(3), strides=(1,)
        ).astype(np.uint32)
        positions = np.array(checkpoints, np.int64)
        entries = np.empty((min(self._block_ids, count), len(positions)), np.uint32)
        for step_entries in entries:
            # A partial final block reads past the end of the payload; the extra values are truncated below.
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._bits), mode="clip", out=step_entries
            )
            positions += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:count] >> _LENGTH_BITS
