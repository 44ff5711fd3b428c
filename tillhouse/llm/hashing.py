"""Hashes of the words of many texts at once, on the bytes of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ np.uint64(salt) ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE)) if n else np.zeros(0, np.uint64)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins, with the end; null is empty."""
    import pyarrow as pa

    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: str) -> Iterator:
    """Parts of the batches with about ``SLICE_BYTES`` of text each, or one longer text."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word ``[^\\x20\\x09-\\x0D]+``: its hash, its first byte and the byte behind it.
    ``lower`` takes A-Z for a-z. Words end where their text ends."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~SPACE[data]
    begins, edge = inside.copy(), np.zeros(len(data), bool)
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins[1:] &= ~inside[:-1] | edge[1:]
    starts = np.flatnonzero(begins)
    place = np.flatnonzero(inside)
    first = np.searchsorted(place, starts)
    sizes = np.diff(np.append(first, len(place)))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    inner = np.arange(len(place)) - np.repeat(first, sizes)
    terms = (_LOWER if lower else _BYTES)[data[place]] * powers(int(sizes.max()))[inner]
    return mix(np.add.reduceat(terms, first)), starts, starts + sizes


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` values from each place on, for all places that have so many."""
    n = len(hashes) - length + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(length if n > 0 else 0):
        out = (out ^ hashes[k:k + n]) * (_BASE + np.uint64(2 * k))
        out ^= out >> np.uint64(29)
    return mix(out)
