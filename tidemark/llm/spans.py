"""Words and their hashes over the UTF-8 bytes of many texts at once.

Texts arrive as Arrow columns, whose bytes already lie one after another, so
words are found and hashed with a few numpy passes per chunk of texts instead
of a Python call per word.  Hashes are 64 bits wide and depend on the bytes
alone, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the SplitMix64 finalizer), so that any of their bits can be used."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(excluded: str) -> np.ndarray:
    """A table of 256 booleans: False for the bytes of the ASCII characters in ``excluded``."""
    letters = np.ones(256, dtype=bool)
    letters[list(excluded.encode("ascii"))] = False
    return letters


#: Words are runs of anything but white space.
NOT_SPACE = byte_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[_LOWER]


class Chunk(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a column: their bytes, and where each starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of whole texts of about ``max_bytes``; a NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


#: Bytes that are hashed at a time, so that long texts need no long arrays of powers.
PIECE_BYTES = 1 << 18
_POWERS, _INVERSES = (np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE_BYTES, base, np.uint64)))
                      for base in (_BASE, _BASE_INVERSE))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes from each ``start`` to its ``end``, both in rising order; the place does not matter.

    Every byte counts with a power of the base.  A word's sum is that up to its
    end less that up to its start, divided by the power at its start.
    """
    before, until, undo = (np.empty(len(start), np.uint64) for _ in range(3))
    total, power, inverse = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for first in range(0, len(data), PIECE_BYTES):
        codes = _BYTE_CODES[data[first:first + PIECE_BYTES]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _POWERS[:len(codes)], out=sums[1:])
        starts = slice(*np.searchsorted(start, [first, first + PIECE_BYTES]))
        ends = slice(*np.searchsorted(end, [first + 1, first + PIECE_BYTES + 1]))
        before[starts] = total + power * sums[start[starts] - first]
        undo[starts] = inverse * _INVERSES[start[starts] - first]
        until[ends] = total + power * sums[end[ends] - first]
        total, power, inverse = total + power * sums[-1:], power * _POWERS[-1:], inverse * _INVERSES[-1:]
    return mix((until - before) * undo)


class Words(NamedTuple):
    """Words of a chunk in order; ``bounds[i]:bounds[i + 1]`` are those of its text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, letters: np.ndarray) -> Words:
    """Find the maximal runs of ``letters`` bytes in each text; hashes ignore ASCII case."""
    data, offsets = chunk.data, chunk.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never goes on in the next text
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, _hashes(data, start, end), np.searchsorted(start, offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words; runs may cross texts and are then to be left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + n]
    return mix(total + np.uint64(size))
