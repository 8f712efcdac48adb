"""Texts as flat byte arrays, so that numpy handles a whole Arrow batch at once.

Tasks see texts as Arrow columns.  ``slices`` cuts incoming batches so that one
step never holds more than a few megabytes of text (a longer text comes alone),
``byte_view`` exposes the bytes without copying, and the rest hashes words and
fixed-length substrings.  Hashes do not depend on the process or the platform.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower case for A to Z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces that hold at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        offsets = byte_view(batch.column(column))[1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of each text in them.

    A null text has no bytes.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``; the longest run so far is kept for the next slice, with some room."""
    known = _POWERS.get(int(base))
    if known is None or len(known) <= n:
        known = np.full(n + n // 8 + 1, base, dtype=np.uint64)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[: n + 1]


class SubstringHash:
    """Hashes any substring of ``data`` in constant time from running sums."""

    def __init__(self, data: np.ndarray):
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
        self._sums, self._back = sums, _powers(_BASE_INVERSE, len(data))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (with the total last)."""
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sorted_distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``values`` within each segment of ``bounds``; returns values and new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    keep[first] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def word_shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes, and the bounds of each text.

    Words are lower-cased in A to Z.  A text with fewer than ``n`` words has its
    whole word sequence as its only shingle, a text without words has none.
    """
    data = LOWER[data]
    starts, ends, bounds = word_bounds(data, offsets)
    words = SubstringHash(data)(starts, ends)
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(bounds)
    grams = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        grams += words[k: k + len(grams)] * weights[k]
    text_of = np.repeat(np.arange(len(counts)), counts)
    whole = text_of[: len(grams)] == text_of[n - 1:] if len(grams) else np.zeros(0, dtype=bool)
    values, owner = grams[whole], text_of[: len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        extra = np.array([int((words[bounds[i]: bounds[i + 1]] * weights[: counts[i]]).sum(dtype=np.uint64)) ^ int(counts[i])
                          for i in short], dtype=np.uint64)
        at = np.searchsorted(owner, short)
        values, owner = np.insert(values, at, extra), np.insert(owner, at, short)
    return sorted_distinct(mix(values), np.searchsorted(owner, np.arange(len(counts) + 1)))
