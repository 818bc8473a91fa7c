"""Hashes of words and of word sequences for whole batches of texts, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_OF_BYTE = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_OF_BYTE[ord("A"): ord("Z") + 1] = _OF_BYTE[ord("a"): ord("z") + 1]
_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
_FACTORS = np.random.default_rng(21).integers(1, 1 << 64, 16, dtype=np.uint64) | np.uint64(1)
#: Texts are hashed together up to this many bytes, which bounds the working memory.
_TOGETHER = 2 << 20


def mixed_bits(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _TOGETHER, "right")) - 1)
        yield data[ends[at]: ends[to]], ends[at: to + 1] - ends[at]
        at = to


def word_hashes(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes of the words of consecutive texts, A-Z as a-z, and where each text's words begin and end.

    For each length in ``beginnings``, the hashes of so many first bytes of each word
    follow; a shorter word counts whole.
    """
    for data, ends in text_bytes(texts):
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = _SPACE[data]
        first = np.zeros(len(data) + 1, bool)
        first[ends] = True
        begins = np.flatnonzero(~gap[:-1] & (np.concatenate(([True], gap[:-2])) | first[:-1])) if len(data) else np.zeros(0, int)
        stops = np.flatnonzero(~gap[:-1] & (gap[1:] | first[1:])) + 1 if len(data) else begins
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_OF_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
        shift = _powers(_UNBASE, len(data) + 1)[begins]
        parts = [mixed_bits((sums[np.minimum(stops, begins + n)] - sums[begins]) * shift) for n in (len(data), *beginnings)]
        yield parts[0], np.searchsorted(begins, ends), *parts[1:]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its sequences of so many words; of all its words if it has fewer."""
    for hashes, ends in word_hashes(texts):
        n = max(0, len(hashes) - words + 1)
        runs = sum((hashes[k: k + n] * _FACTORS[k] for k in range(words)), np.zeros(n, np.uint64))
        runs = mixed_bits(runs)
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= words:
                own = np.sort(runs[a: b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                short = sum((hashes[a + k: a + k + 1] * _FACTORS[k] for k in range(b - a)), np.full(min(1, b - a), b - a, np.uint64))
                yield mixed_bits(short)
