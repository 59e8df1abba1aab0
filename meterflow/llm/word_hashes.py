"""64-bit hashes of the words of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so every power has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)


def powers(factor: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of successive rows with about BLOCK_BYTES of text; null texts are empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1, start + 1)
        end = min(end, len(column))
        yield start, offsets[start:end + 1] - offsets[start], data[offsets[start]:offsets[end]]
        start = end


def block_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the place of each text's first word (with the end last).

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z.
    """
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    # A text that ends in a word must not run into the next one.
    begins = inside[1:-1] & ~inside[:-2]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[1:-1][firsts]
    start = np.flatnonzero(begins)
    stops = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    stops[lasts] = inside[1:-1][lasts]
    end = np.flatnonzero(stops) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(FACTOR, len(data)), out=total[1:])
    hashes = mixed((total[end] - total[start]) * powers(INVERSE, len(data) + 1)[start])
    return hashes, np.searchsorted(start, offsets)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on (over the ends of texts too)."""
    count = max(len(hashes) - length + 1, 0)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = out * FACTOR + hashes[i:i + count]
    return mixed(out)
