"""Hash the words of Arrow text columns in numpy, block by block.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Each word becomes a 64-bit hash, so shingles and counts need no Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes half the output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null counts as empty.

    A block holds up to ``block_bytes``, or one text if that is longer.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word."""
    if not len(data):
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    inside = ~_IS_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    closing = np.ones(len(data), dtype=bool)
    closing[:-1] = ~inside[1:]
    closing[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & closing) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and text index of every word, in order."""
    starts, ends, text = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), text
    up, down = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), text


def combine(hashes: np.ndarray, count: int, first: np.ndarray) -> np.ndarray:
    """Hash ``count`` consecutive words from each position in ``first``."""
    total = np.full(len(first), count, dtype=np.uint64)
    for step in range(count):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[first + step]
    return mix(total)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``size`` words, sorted by text index.

    A text with fewer words gives its whole word sequence as its only shingle;
    a text without words gives none.
    """
    hashes, text = hashed_words(data, offsets)
    n = len(hashes)
    if not n:
        return hashes, text
    whole = np.flatnonzero(text[: n - size + 1] == text[size - 1 :]) if n >= size else np.empty(0, np.int64)
    parts, owners = [combine(hashes, size, whole)], [text[whole]]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    for short in range(1, size):
        rows = np.flatnonzero(counts == short)
        parts.append(combine(hashes, short, begins[rows]))
        owners.append(rows)
    found, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


_LETTERS_AND_DIGITS = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)]), _LOWER, 32).astype(np.uint8)


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and all ASCII other than letters and digits turned into spaces."""
    return _LETTERS_AND_DIGITS[data]
