"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Texts arrive in Spark's Arrow batches as one run of UTF-8 bytes plus offsets, so
words are found and hashed for many documents at once instead of one Python
string at a time.  A word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer document makes a chunk of its own.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_POSITION = np.random.default_rng(18).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a text column: their bytes, and where each begins and the last ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, first and end byte of every word; document ``d`` has those from ``bounds[d]`` to ``bounds[d + 1]``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose result bits each depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into runs of rows of at most ``limit`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes: any stretch's hash follows from two of its entries."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def find_words(chunk: Chunk) -> Words:
    """All words of a chunk, in order, with their hashes."""
    inside = np.zeros(len(chunk.data) + 1, bool)
    inside[:-1] = ~_SPACE[chunk.data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[chunk.offsets] = inside[chunk.offsets]
    end = np.zeros(len(inside), bool)
    end[1:] = inside[:-1] & (begin[1:] | ~inside[1:])
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end)
    sums = prefix_sums(chunk.data, _BYTE_VALUE)
    hashes = mix((sums[ends] - sums[begins]) * powers(len(sums))[1][begins])
    return Words(hashes, begins, ends, np.searchsorted(begins, chunk.offsets))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; runs over document ends, so callers cut there."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _POSITION[k]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each document, the sorted distinct hashes of its ``size``-word shingles.

    A document with fewer words has its whole word sequence as the only shingle;
    one without words has none.
    """
    grams = shingle_hashes(words.hashes, size)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - begin >= size:
            yield np.unique(grams[begin : end - size + 1])
        elif end > begin:
            own = (words.hashes[begin:end] * _POSITION[: end - begin]).sum(dtype=np.uint64)
            yield mix(np.array([own + np.uint64(end - begin)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
