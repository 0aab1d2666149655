"""Sorting suffixes of a byte string by comparing hashes instead of bytes.

Polynomial hashes of all prefixes give the hash of any substring in constant time, so a
binary search finds how far two suffixes agree in a few steps, whatever their length. A
mergesort built on that comparison treats all suffixes of a level at once.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class HashedText:
    """A byte string with the polynomial hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data]
        values *= _powers(BASE, len(data))
        np.cumsum(values, out=self.prefix[1:])
        del values
        self.shift = _powers(pow(BASE, -1, 2**64), len(data) + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the substrings at ``starts``; equal strings have equal ones."""
        return (self.prefix[starts + lengths] - self.prefix[starts]) * self.shift[starts]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``, by binary search."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (limit.bit_length() - 1)
        while step:
            longer = np.minimum(shared + step, limit)
            shared = np.where(self.hashes(a, longer) == self.hashes(b, longer), longer, shared)
            step >>= 1
        return shared

    def before(self, a: np.ndarray, b: np.ndarray, limit: int, ties: np.ndarray) -> np.ndarray:
        """Whether each suffix ``a`` sorts before ``b`` by its first ``limit`` bytes; ``ties`` where they agree."""
        shared = self.common(a, b, limit)
        last = np.minimum(shared, limit - 1)
        return np.where(shared == limit, ties, self.data[a + last] < self.data[b + last])


def sort_suffixes(text: HashedText, starts: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """The order that sorts suffixes inside each group by their first ``limit`` bytes.

    ``groups`` is ascending; every suffix has at least ``limit`` bytes. Sorted runs of one,
    two, four ... suffixes are merged: an item's new place is its place in its own run plus
    the number of items before it in the neighbouring run, found by binary search.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups)
    end = np.searchsorted(groups, groups, "right")
    width = 1
    while len(active := np.flatnonzero(end - first > width)):
        place = active - first[active]
        block = first[active] + place // (2 * width) * (2 * width)
        right = place % (2 * width) >= width
        low = np.minimum(np.where(right, block, block + width), end[active])
        other = low.copy()
        high = np.minimum(low + width, end[active])
        item = starts[order[active]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            # of equal suffixes those of the left run stay first
            ahead = text.before(starts[order[middle]], item[open_], limit, ties=right[open_])
            low[open_] = np.where(ahead, middle + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], middle)
        run = np.where(right, block + width, block)
        merged = order.copy()
        merged[block + (active - run) + (low - other)] = order[active]
        order, width = merged, 2 * width
    return order


def repeated_suffixes(text: HashedText, starts: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """Which suffixes share their first ``limit`` bytes with another one of their group.

    Neighbours in suffix order that agree by hash are compared byte by byte as well.
    """
    order = sort_suffixes(text, starts, groups, limit)
    a, b = order[:-1], order[1:]
    pairs = np.flatnonzero((groups[a] == groups[b]) & (text.hashes(starts[a], limit) == text.hashes(starts[b], limit)))
    repeated = np.zeros(len(starts), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text.data, limit) if len(pairs) else None
    for some in np.array_split(pairs, len(pairs) // 20_000 + 1) if len(pairs) else []:
        same = (windows[starts[a[some]]] == windows[starts[b[some]]]).all(axis=1)
        repeated[a[some[same]]] = repeated[b[some[same]]] = True
    return repeated
