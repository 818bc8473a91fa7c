"""Self-join of sets by a tree of signatures.

A set's signature is a bitmap with a bit for each element's hash. Sets are sorted
by size and packed into nodes, nodes into larger ones; a node has the OR of its
bitmaps and the range of its sizes. The tree is traversed against itself: a pair
of nodes is dropped when the greatest overlap that bitmaps and sizes allow is too
small for any two sets below. So no pair of sets above the similarity is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FAN = 16
#: Pairs of nodes whose sets are compared at once.
TOGETHER = 2000
#: Pairs of signatures in memory at once.
STEP = 8192
#: Sixty-four bits each. Signatures tell sets apart up to about twice as many elements as bits.
WORDS = 64


def signature(elements: np.ndarray) -> np.ndarray:
    """A bitmap from hashes of the elements."""
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[elements % np.uint64(WORDS * 64)] = 1
    return np.packbits(bits).view(np.uint64)


@dataclass(frozen=True)
class Similarity:
    """``percent`` of the union must be shared."""

    percent: int

    def shared(self, a, b):
        """The least overlap of linked sets of sizes a and b."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def prefix(self, n: int) -> int:
        """Linked sets have one of their first so many elements in common, in any order that both follow."""
        return n - -(-self.percent * n // 100) + 1

    def possible(self, sizes: np.ndarray, bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the sets a may be linked with b: each bit that only one has is an element not shared.

        An eighth of the bits is tried first, which settles most pairs.
        """
        left = np.arange(len(a))
        for words in (slice(0, WORDS // 8), slice(None)):
            part, kept = bits[:, words], []
            for k in range(0, len(left), STEP):
                at = left[k: k + STEP]
                x, y = a[at], b[at]
                only_x, only_y = _ones(part[x] & ~part[y]), _ones(part[y] & ~part[x])
                kept.append(at[np.minimum(sizes[x] - only_x, sizes[y] - only_y) >= self.shared(sizes[x], sizes[y])])
            left = np.concatenate([left[:0], *kept])
        return left


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


class SignatureTree:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray, similarity: Similarity):
        self.sizes, self.bits, self.similarity = sizes, bits, similarity
        #: A set of n elements with k bits has n - k elements beyond its bits.
        self.levels = [(sizes, sizes, bits, sizes - _ones(bits))]
        while len(self.levels[-1][0]) > 1 or len(self.levels) < 2:
            least, most, union, beyond = self.levels[-1]
            at = np.arange(0, len(least), FAN)
            self.levels.append((
                np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
                np.bitwise_or.reduceat(union, at, axis=0), np.maximum.reduceat(beyond, at),
            ))

    def _kept(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes a and b, b holding the larger ones, can overlap enough."""
        least, most, union, beyond = self.levels[level]
        needed = self.similarity.percent * least[b]
        common = [_ones(union[a[k: k + STEP]] & union[b[k: k + STEP]]) for k in range(0, len(a), STEP)]
        overlap = np.concatenate([a[:0], *common]) + np.minimum(beyond[a], beyond[b])
        return (100 * most[a] >= needed) & (100 * overlap >= needed)

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.levels[level - 1][0])
        i = (a[:, None, None] * FAN + np.arange(FAN)[None, :, None]) + np.zeros((1, 1, FAN), np.int64)
        j = (b[:, None, None] * FAN + np.arange(FAN)[None, None, :]) + np.zeros((1, FAN, 1), np.int64)
        ok = (i < n) & (j < n) & ((i < j) | ((i == j) & (level > 1)))
        return i[ok], j[ok]

    def groups(self, linked: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """For each set the first one that it is tied to, through links between any of them.

        ``linked`` decides on pairs that may be similar; without it, all of them
        count. Pairs already in one group are not looked at again.
        """
        label = np.arange(len(self.sizes))
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, 1, -1):
            a, b = self._children(level, a, b)
            kept = self._kept(level - 1, a, b)
            a, b = a[kept], b[kept]
        near_first = np.argsort(b - a, kind="stable")
        a, b = a[near_first], b[near_first]
        starts = np.arange(0, len(label), FAN)
        for k in range(0, len(a), TOGETHER):
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            x, y = a[k: k + TOGETHER], b[k: k + TOGETHER]
            open_ = (low[x] != high[x]) | (low[y] != high[y]) | (low[x] != low[y])
            i, j = self._children(1, x[open_], y[open_])
            apart = (label[i] != label[j]) & (100 * self.sizes[i] >= self.similarity.percent * self.sizes[j])
            i, j = i[apart], j[apart]
            may = self.similarity.possible(self.sizes, self.bits, i, j)
            i, j = i[may], j[may]
            step = len(i) if linked is None else 2000
            for s in range(0, len(i), max(1, step)):
                p, q = i[s: s + step], j[s: s + step]
                apart = label[p] != label[q]
                p, q = p[apart], q[apart]
                if linked is not None and len(p):
                    yes = linked(p, q)
                    p, q = p[yes], q[yes]
                label = _merged(label, p, q)
        return label


def _merged(label: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Labels after tying p to q pairwise; a label is the first member's place."""
    while len(p):
        x, y = label[p], label[q]
        apart = x != y
        p, q, x, y = p[apart], q[apart], x[apart], y[apart]
        to = np.arange(len(label))
        np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
        while (to[to] != to).any():
            to = to[to]
        label = to[label]
    return label


def overlaps(sets: list[np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts the elements which pairs of the given sets share."""
    ends = np.cumsum([0, *map(len, sets)])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    there = np.zeros(len(names), bool)

    def count(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        out = np.zeros(len(p), np.int64)
        order = np.argsort(p, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(p[order])) + 1):
            own = flat[ends[p[rows[0]]]: ends[p[rows[0]] + 1]]
            there[own] = True
            for r in rows:
                out[r] = np.count_nonzero(there[flat[ends[q[r]]: ends[q[r] + 1]]])
            there[own] = False
        return out

    return count
