"""DivideSkip T-occurrence search over one shard of an inverted index.

A set that meets the similarity threshold appears in at least T of the query's posting lists. The lists are split by
length: the short ones are merged using a heap with skipping, and each candidate that appears in enough of them is
looked up in the long ones by binary search (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches", 2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Cost of a binary search relative to one merge step, as estimated in the paper.
_PROBE_COST = 0.0085
_SLOTS_PER_GROUP = 1 << 32


class Match(NamedTuple):
    """An indexed set that meets the similarity threshold for a query."""

    node: int
    group: int
    overlap: int


class InvertedIndex:
    """Inverted index of grouped sets, where a search returns only the first match in each group.

    Members of a group have contiguous slots in every posting list, so the merge can skip the rest of a group.
    Thousands of near-duplicates already known to be in the same group then cost no more to query than a single set.
    """

    def __init__(self, min_percent: int):
        self.postings = 0
        self._min_percent = min_percent
        self._lists: dict[int, list[int]] = defaultdict(list)
        self._members: dict[int, tuple[int, int, int]] = {}
        self._next_slots: dict[int, int] = {}
        self._least_sizes: dict[int, int] = {}

    def add(self, node: int, group: int, size: int, shingles: Sequence[int]) -> None:
        """Index a set of ``size`` shingles. Shingles that cannot appear in any query may be omitted."""
        slot = self._next_slots.get(group, len(self._next_slots) * _SLOTS_PER_GROUP)
        self._next_slots[group] = slot + 1
        self._least_sizes[group] = min(size, self._least_sizes.get(group, size))
        self._members[slot] = (node, group, size)
        self.postings += len(shingles)
        for shingle in shingles:
            insort(self._lists[shingle], slot)

    def search(
        self, query_group: int, size: int, shingles: Sequence[int]
    ) -> Iterator[Match]:
        """Yield the first set that meets the Jaccard threshold from each group other than ``query_group``."""
        posting_lists = sorted(filter(None, map(self._lists.get, shingles)), key=len)
        min_overlap = -(-self._min_percent * size // 100)
        if len(posting_lists) < min_overlap:
            return
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(len(posting_lists[-1])) + 1)),
        )
        short_lists = posting_lists[: len(posting_lists) - num_long]
        long_lists = posting_lists[len(posting_lists) - num_long :]
        min_short_hits = min_overlap - num_long
        heap = [(slots[0], list_idx) for list_idx, slots in enumerate(short_lists)]
        heapify(heap)
        while len(heap) >= min_short_hits:
            slot = heap[0][0]
            node, group, other_size = self._members[slot]
            next_slot = (slot // _SLOTS_PER_GROUP + 1) * _SLOTS_PER_GROUP
            popped = _pop_below(heap, slot + 1)
            if group != query_group and self._required(
                size, self._least_sizes[group]
            ) <= len(posting_lists):
                if len(popped) < min_short_hits:
                    # Skip to the min_short_hits-th smallest list head: no earlier slot can be in enough lists.
                    popped += [
                        heappop(heap)[1]
                        for _ in range(min_short_hits - 1 - len(popped))
                    ]
                    next_slot = heap[0][0]
                elif overlap := _probe_long_lists(
                    long_lists, slot, len(popped), self._required(size, other_size)
                ):
                    yield Match(node, group, overlap)
                else:
                    next_slot = slot + 1
            for list_idx in popped + _pop_below(heap, next_slot):
                if short_lists[list_idx][-1] >= next_slot:
                    heappush(
                        heap,
                        (
                            short_lists[list_idx][
                                bisect_left(short_lists[list_idx], next_slot)
                            ],
                            list_idx,
                        ),
                    )

    def _required(self, size: int, other_size: int) -> int:
        """Return the minimum overlap that two sets of the given sizes need to meet the Jaccard threshold."""
        return -(-self._min_percent * (size + other_size) // (100 + self._min_percent))


def _pop_below(heap: list[tuple[int, int]], limit: int) -> list[int]:
    popped = []
    while heap and heap[0][0] < limit:
        popped.append(heappop(heap)[1])
    return popped


def _probe_long_lists(
    long_lists: Sequence[list[int]], slot: int, short_hits: int, min_overlap: int
) -> int:
    """Return the slot's total overlap, or 0 as soon as it can no longer reach ``min_overlap``."""
    max_overlap = short_hits + len(long_lists)
    for slots in long_lists:
        if max_overlap < min_overlap:
            break
        if slots[-1] < slot or slots[bisect_left(slots, slot)] != slot:
            max_overlap -= 1
    return max_overlap if max_overlap >= min_overlap else 0
