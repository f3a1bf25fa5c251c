"""Words and shingles of whole text columns as arrays of 64-bit hashes.

Arrow hands a column of texts over as one buffer of UTF-8 bytes. The functions here find the
words of many texts at once in that buffer and hash them without making a Python object for
each word. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time, so that the arrays stay small; a longer text is taken whole.
CHUNK_BYTES = 1 << 19
# Most texts in a chunk, so that a text's index fits into 12 bits.
CHUNK_TEXTS = 1 << 12

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
# ASCII letters and digits and every character outside ASCII.
LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Chunk(NamedTuple):
    """Consecutive texts: the first one's row, their bytes, and where each begins (and the last ends)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a chunk in order: hash, index of the text in the chunk, and byte range."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of texts into chunks of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    where = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(where, where[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + CHUNK_TEXTS, len(texts))
        yield Chunk(row, data[where[row]:where[end]], where[row:end + 1] - where[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def find_words(chunk: Chunk, is_word: np.ndarray, fold: np.ndarray | None = None, cuts: np.ndarray | None = None) -> Words:
    """The maximal runs of ``is_word`` bytes in each text, hashed after ``fold`` maps each byte.

    A run is also cut before each byte that ``cuts`` names.
    """
    data, offsets = chunk.data, chunk.offsets
    inside = is_word[data]
    edge = offsets[1:-1] if cuts is None else np.append(offsets[1:-1], cuts)
    edge = edge[(edge > 0) & (edge < len(data))]
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside
    after[edge] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[:-1] = inside
    before[edge] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), counts), starts, ends)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the index of each run's first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[width - 1:])
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += words.hashes[i:i + n] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    return mix(total[first]), first


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ``flags`` are set between each two neighbouring offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])
