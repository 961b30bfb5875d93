"""Hashed word shingles of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of characters other than ASCII white space; A-Z count as a-z. Every word gets
a 64-bit hash from prefix sums over the bytes, every run of ``words`` words a hash of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1_000_000  # their hashes and places take about twenty times that

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Random 64-bit weight of each byte, and an odd base with its inverse modulo 2**64.
_WEIGHT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


STRETCH = 1 << 18  # bytes hashed at once, whatever the length of a text
_UP, _DOWN = _powers(_BASE, STRETCH + 1), _powers(_INVERSE, STRETCH + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, rows)
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its first byte and the byte after it, and the words before each row
    (one more entry than rows)."""
    base = int(offsets[0])
    data = data[base:int(offsets[-1])]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    rows = (offsets - base)[:-1]
    rows = rows[(rows > 0) & (rows < len(data))]
    edges = []
    for at in range(0, len(data), STRETCH):
        inside = ~_SPACE[data[max(0, at - 1):at + STRETCH]]
        edges.append(np.flatnonzero(inside[1:] != inside[:-1]) + max(1, at))
    edges = [np.zeros(int(not _SPACE[data[0]]), np.int64), *edges, np.full(int(not _SPACE[data[-1]]), len(data))]
    glued = np.unique(rows[~_SPACE[data[rows]] & ~_SPACE[data[rows - 1]]])  # a row begins right behind a word
    edges = np.concatenate(edges)
    if len(glued):
        edges = np.sort(np.concatenate([edges, glued, glued]))
    start, end = edges[::2], edges[1::2]
    return mix(_sums(data, start, end)), start + base, end + base, np.searchsorted(start, offsets - base)


def _sums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The weighted sum of the bytes of each word, from prefix sums over one stretch at a time; a
    word that reaches over several stretches is put together from its parts."""
    out = np.zeros(len(start), np.uint64)
    for at in range(0, len(data), STRETCH):
        part = data[at:at + STRETCH]
        first, last = np.searchsorted(end, at, "right"), np.searchsorted(start, at + len(part))
        if first == last:
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_WEIGHT[part] * _UP[:len(part)], out=sums[1:])
        a, b = np.maximum(start[first:last] - at, 0), np.minimum(end[first:last] - at, len(part))
        found = (sums[b] - sums[a]) * _DOWN[a]
        if start[first] < at:
            found[:1] *= np.uint64(pow(_BASE, int(at - start[first]), 2**64))
        out[first:last] += found
    return out


def shingle_rows(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For every row its distinct shingle hashes, ascending. A row with fewer than ``words``
    words has one shingle, the whole sequence; one without words has none."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        hashes, _, _, before = word_hashes(data, offsets[first:last + 1])
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * np.uint64(_BASE) + hashes[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for x in hashes[a:b]:
                    short = short * np.uint64(_BASE) + x
                yield mix(short)
            else:
                yield np.zeros(0, np.uint64)
