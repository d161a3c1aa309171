"""Word hashes of whole Arrow string columns, computed without a Python object per word.

A word is a run of characters other than ASCII white space. Its hash depends on the word alone,
not on the batch, the task or the process, so hashes can be joined and counted across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory, not the length of a text.
CHUNK = 1 << 17
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables(fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """A value for each byte, and whether the byte separates words.

    With ``fold``, upper and lower case hash alike and ASCII punctuation separates words.
    """
    byte = np.arange(256)
    gap = (byte == 32) | ((byte >= 9) & (byte <= 13))
    if fold:
        text = np.array([chr(b).isalnum() for b in range(128)])
        gap[:128] |= ~text
        byte = np.where(((byte >= 65) & (byte <= 90)) | (byte >= 128) & (byte < 192), byte | 32, byte)
    return mix(byte.astype(np.uint64) * np.uint64(_ODD) + np.uint64(1)), gap


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row begins; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(
    column: pa.Array, fold: bool = False, tables: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the index of each row's first word.

    The last array has one entry more than the column has rows. Bytes count from the column's first.
    ``tables`` replaces the value of each byte and whether it separates words.
    """
    raw, bounds = text_bytes(column)
    value, gap = tables or _tables(fold)
    hashes, starts, ends = [], [], []
    inverse = pow(_ODD, -1, 1 << 64)
    at, size = 0, len(raw)
    while at < size:
        end = _word_break(raw, gap, bounds, min(at + CHUNK, size))
        part = raw[at:end]
        open_ = ~gap[part]
        first, last = open_.copy(), open_.copy()
        first[1:] &= ~open_[:-1]
        last[:-1] &= ~open_[1:]
        rows = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "left")] - at
        first[rows] = open_[rows]
        last[rows - 1] = open_[rows - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        span = _size(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * _powers(span, _ODD)[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * _powers(span, inverse)[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        ends.append(e + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, bounds, "left")


def _size(n: int) -> int:
    """The next power of two, so that few tables of powers are kept."""
    return max(CHUNK * 2, 1 << (n - 1).bit_length())


def _word_break(raw: np.ndarray, gap: np.ndarray, bounds: np.ndarray, end: int) -> int:
    """The first position from ``end`` on that no word spans."""
    row = bounds[min(np.searchsorted(bounds, end, "left"), len(bounds) - 1)]
    while end < row:
        found = np.flatnonzero(gap[raw[end - 1 : min(end + 4096, row)]])
        if len(found):
            return end + int(found[0])
        end = min(end + 4096, row)
    return end


def slices(column: pa.Array, limit: int = 1 << 22) -> Iterator[pa.Array]:
    """The column in consecutive slices of about ``limit`` bytes of text, one row at least."""
    group = text_bytes(column)[1][1:] // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield column.slice(a, b - a)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of every item, given the index of each row's first item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


#: Bits of an element; the rest of 64 bits holds the group while elements are sorted.
_ELEMENT_BITS = np.uint64(44)


def runs(hashes: np.ndarray, bounds: np.ndarray, words: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``words`` consecutive words in each group of words: group, element, occurrences.

    ``bounds`` has the index of each group's first word. Results are ordered by group and element.
    A group of fewer words is one run with ``whole_if_short``, else it has none.
    """
    size, group = np.diff(bounds), row_of(bounds)
    run = np.zeros(len(hashes), np.uint64)
    left = bounds[1:][group] - np.arange(len(hashes))
    for k in range(words):
        n = len(hashes) - k
        if n > 0:
            run[:n] = np.where(left[:n] > k, run[:n] * np.uint64(_ODD) + hashes[k:], run[:n])
    begins = left >= words
    if whole_if_short:
        begins |= (size[group] < words) & (left == size[group])
    group, element = group[begins], mix(run[begins]) >> np.uint64(64 - int(_ELEMENT_BITS))
    out = []
    for low in range(0, max(len(size), 1), 1 << 20):
        a, b = np.searchsorted(group, (low, low + (1 << 20)))
        key = np.sort(((group[a:b] - low).astype(np.uint64) << _ELEMENT_BITS) | element[a:b])
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        times = np.diff(first, append=len(key))
        out.append(((key[first] >> _ELEMENT_BITS).astype(np.int64) + low, key[first] & np.uint64((1 << int(_ELEMENT_BITS)) - 1), times))
    return tuple(np.concatenate(x) for x in zip(*out))


def group_keys(n: int, group: np.ndarray, element: np.ndarray) -> np.ndarray:
    """A 64-bit key for each of ``n`` groups, equal for groups with the same elements."""
    total = np.zeros(n, np.uint64)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    if len(starts):
        total[group[starts]] = np.add.reduceat(mix(element + np.uint64(_ODD)), starts)
    return mix(total).view(np.int64)
