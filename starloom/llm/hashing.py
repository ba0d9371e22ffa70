"""Vectorised hashing of the words in an Arrow text column.

Texts are handled as UTF-8 bytes, whole, in blocks that end between words, so memory stays
bounded for texts of any length.  A word is a maximal run of bytes that are not separators;
null and empty texts have no words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: ASCII white space: space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([32, *range(9, 14)])
BLOCK_BYTES = 1 << 20
_KEYS = 1 << 16
_rng = np.random.default_rng(20250301)
_BYTE_KEYS = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_KEYS = _rng.integers(1, 2**63, _KEYS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Hashes of all words, text by text; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    prefixes: list[np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them, without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """Keys of the 256 byte values; 0 marks a separator.  ``fold_case`` gives A-Z the keys of a-z."""
    keys = _BYTE_KEYS.copy()
    if fold_case:
        keys[65:91] = keys[97:123]
    keys[np.frombuffer(separators, np.uint8)] = 0
    return keys


def hash_words(
    column: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False, prefix_bytes: tuple[int, ...] = ()
) -> Words:
    """Hash every word of every text, and optionally the first ``n`` bytes of every word."""
    data, offsets = text_bytes(column)
    table = byte_table(separators, fold_case)
    breaks = np.unique(offsets)
    starts, hashes, prefixes = [], [], [[] for _ in prefix_bytes]
    begin = 0
    while begin < len(data):
        end = _block_end(data, table, breaks, begin)
        keys = table[data[begin:end]]
        inside = keys != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        inner = breaks[np.searchsorted(breaks, begin) : np.searchsorted(breaks, end)] - begin
        first[inner] = inside[inner]
        at = np.flatnonzero(first)
        if len(at):
            place = np.arange(len(keys)) - at[np.maximum(np.cumsum(first) - 1, 0)]
            values = keys * _PLACE_KEYS[place & (_KEYS - 1)] * (place // _KEYS * 2 + 1).astype(np.uint64)
            starts.append(at + begin)
            hashes.append(mix(np.add.reduceat(values, at)))
            for n, out in zip(prefix_bytes, prefixes, strict=True):
                out.append(mix(np.add.reduceat(np.where(place < n, values, np.uint64(0)), at) + np.uint64(n)))
        begin = end
    none = np.zeros(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        np.searchsorted(starts, offsets),
        np.concatenate(hashes) if hashes else none,
        [np.concatenate(x) if x else none for x in prefixes],
    )


def _block_end(data: np.ndarray, table: np.ndarray, breaks: np.ndarray, begin: int) -> int:
    """End of the block that starts at ``begin``: about ``BLOCK_BYTES`` on, and never inside a word."""
    size = BLOCK_BYTES
    while begin + size < len(data):
        text_end = breaks[np.searchsorted(breaks, begin + size, "right") - 1]
        if text_end > begin:
            return int(text_end)
        gaps = np.flatnonzero(table[data[begin + size // 2 : begin + size]] == 0)
        if len(gaps):
            return begin + size // 2 + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; a shorter, non-empty text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return np.unique(total)
