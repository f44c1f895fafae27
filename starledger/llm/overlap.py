"""Which sets share enough elements: T-occurrence search by the DivideSkip method.

Every element has an inverted list of the sets that hold it.  A partner of a
set must stand in at least T of its lists.  The L longest lists are put aside;
the short ones are merged through a heap, and a set that occurs T - L times
there is then looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np

#: Weight of list length in choosing how many lists are long.
LONG_LIST_WEIGHT = 0.01


class InvertedLists:
    """Inverted lists over numbered sets, each an array of distinct integers."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        elements = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, elements))
        self._owners = owners[order].tolist()
        self._elements, first = np.unique(elements[order], return_index=True)
        self._bounds = np.append(first, len(elements))

    def lists(self, elements: np.ndarray) -> list[list[int]]:
        if not len(self._elements):
            return []
        at = np.minimum(np.searchsorted(self._elements, elements), len(self._elements) - 1)
        at = at[self._elements[at] == elements]
        return [self._owners[i:j] for i, j in zip(self._bounds[at].tolist(), self._bounds[at + 1].tolist())]


def needed_overlap(a: int, b: int, percent: int) -> int:
    """The least intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def partners(index: InvertedLists, elements: np.ndarray, percent: int, skip) -> Iterator[int]:
    """Indexed sets whose Jaccard similarity with elements is at least percent; skip(i) leaves out set i unseen."""
    n = len(elements)
    least = -(-percent * n // 100)  # a smaller partner has at least this many elements, all of them shared
    lists = sorted(index.lists(elements), key=len)
    if not least or len(lists) < least:
        return
    aside = min(least - 1, int(least / (LONG_LIST_WEIGHT * math.log(len(lists[-1]) + 1) + 1)))
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    for i, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        if count < least - aside or skip(i):
            continue
        need = needed_overlap(n, index.sizes[i], percent)
        for k, own in enumerate(long):
            if count >= need or count + len(long) - k < need:
                break
            at = bisect_left(own, i)
            count += at < len(own) and own[at] == i
        if count >= need:
            yield i
