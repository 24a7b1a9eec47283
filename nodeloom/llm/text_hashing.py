"""Hashes of words, shingles and fixed-length byte strings, computed over whole Arrow
columns with NumPy.

A byte string is hashed by a polynomial over a table of random 64-bit values, so that the
hash of any stretch follows from running sums. Texts are worked through in blocks; memory
is a few dozen bytes per byte of one block, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_FACTOR = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_FACTOR, BLOCK + 4096)
_DOWN = _powers(pow(_FACTOR, -1, 2**64), BLOCK + 4096)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column, without a copy; a null counts as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets, data


def row_slices(offsets: np.ndarray, most: int = 2 * BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer text is alone in its range."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def _block_word_hashes(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a block that ends between two words."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _IS_SPACE[data]
    starts = np.flatnonzero(gap[:-2] & ~gap[1:-1])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    ends = np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _UP[:len(data)], out=total[1:])
    return starts, scramble((total[ends] - total[starts]) * _DOWN[starts])


def _long_word_hash(data: np.ndarray, values: np.ndarray) -> np.uint64:
    """The hash of a word that is longer than a block."""
    total, factor = 0, 1
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK]
        total += factor * int(np.sum(values[part] * _UP[:len(part)], dtype=np.uint64))
        factor = factor * pow(_FACTOR, len(part), 2**64) % 2**64
    return scramble(np.array([total % 2**64], dtype=np.uint64))[0]


def word_hashes(data: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word: the longest runs without blank, tab, line feed,
    vertical tab, form feed or carriage return. ``lower``: A to Z count as a to z."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        if end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:
                while end < len(data) and not _IS_SPACE[data[end]]:
                    end += 1
                starts.append(np.array([at]))
                hashes.append(np.array([_long_word_hash(data[at:end], values)]))
                at = end
                continue
        s, h = _block_word_hashes(data[at:end], values)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def words_of_rows(offsets: np.ndarray, data: np.ndarray, first: int, last: int,
                  lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of rows ``first`` to ``last`` and, per row and one more, where its words
    begin among them. Words do not run on from one row into the next."""
    begin, end = int(offsets[first]), int(offsets[last])
    rows = offsets[first:last + 1] - begin
    if last - first == 1:
        _, hashes = word_hashes(data[begin:end], lower)
        return hashes, np.array([0, len(hashes)])
    apart = np.full(end - begin + (last - first), 32, np.uint8)
    moved = rows + np.arange(last - first + 1)
    keep = np.ones(len(apart), dtype=bool)
    keep[moved[1:] - 1] = False
    apart[keep] = data[begin:end]
    starts, hashes = word_hashes(apart, lower)
    return hashes, np.searchsorted(starts, moved)


def window_hashes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the hash of the string of so many bytes at every position of a block
    of at most ``BLOCK + 4096`` bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[:len(data)], out=total[1:])
    return [scramble((total[n:] - total[:-n]) * _DOWN[:len(data) - n + 1])
            if len(data) >= n else np.zeros(0, np.uint64) for n in lengths]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` words in a row; fewer words give one hash of them all."""
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64) if size else words
    for at in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at:len(words) - size + 1 + at]
    return scramble(total)
