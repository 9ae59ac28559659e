"""Words of many texts at once, as NumPy arrays over an Arrow text column.

A column's bytes are split into words at the six ASCII white-space characters
(space and tab to carriage return); every other byte, so every character beyond
ASCII, belongs to a word. Words get 64-bit polynomial hashes from one running
sum over the bytes, so no Python loop touches a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; grows by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= CHUNK_BYTES * 4:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """Bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]], a null text is empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """start, end: byte range of each word; text: index of its text; hash: 64 bits."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``size`` bytes (one text at least)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        to = min(to, len(column))
        yield Texts(at, raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])


def split_words(texts: Texts, lower: bool = False) -> Words:
    """All words of the texts, in order; ``lower`` lower-cases A-Z first."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[texts.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(start, end, text, range_hashes(data, start, end))


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of each run of ``n`` words within one text."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words.hash[i:i + count]
    at = np.flatnonzero(words.text[:count] == words.text[n - 1:])
    return at, mix(total[at])
