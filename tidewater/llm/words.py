"""Word hashing over whole Arrow columns of text, without a Python loop over words.

The functions work on the UTF-8 bytes of a column. A word is a run of bytes that
a 256-entry table marks as word bytes; its 64-bit hash is a polynomial in those
bytes, mixed at the end. Texts are taken in chunks of half a megabyte, so memory
stays bounded whatever the batch holds; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, lower: bool = True) -> np.ndarray:
    """Hash value of every byte: 0 for separators, equal for A-Z and a-z if ``lower``."""
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: ASCII white space separates words; everything else belongs to them.
SPACE = b" \t\n\x0b\x0c\r"
SPACED = byte_values(SPACE)
#: Letters, digits and non-ASCII bytes make words; ASCII punctuation separates them too.
PLAIN = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


class Chunk(NamedTuple):
    """Some consecutive texts: their bytes, and where each begins (one entry more than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: hash and first byte of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's bytes in runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        begin, end = offsets[first], offsets[last]
        yield Chunk(first, data[begin:end], offsets[first : last + 1] - begin)
        first = last
    # Workers live on between tasks; what they hold idle is missing elsewhere.
    pa.default_memory_pool().release_unused()


def words(chunk: Chunk, values: np.ndarray = SPACED) -> Words:
    """Hash the words of a chunk."""
    size = len(chunk.data)
    if not size:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(chunk.offsets), np.int64))
    value = values[chunk.data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, chunk.offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, bounds)
    spans = np.diff(starts, append=size)
    place = np.arange(starts[0], size) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.add.reduceat(value[starts[0] :] * powers[place], starts - starts[0])
    return Words(mix(hashes), starts, bounds)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    full = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    out = full.copy()
    out[short] = 1
    begins = np.concatenate(([0], np.cumsum(out)))
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    place = np.arange(1, size + 1, dtype=np.uint64) * _STEP
    for k in range(size):
        rolled += mix(hashes[k : k + len(rolled)] + place[k : k + 1])
    result = np.empty(begins[-1], np.uint64)
    source = np.repeat(bounds[:-1] - begins[:-1], out) + np.arange(begins[-1])
    long_enough = np.repeat(full > 0, out)
    result[long_enough] = rolled[source[long_enough]]
    for i in short:
        own = hashes[bounds[i] : bounds[i + 1]]
        place = np.arange(1, len(own) + 1, dtype=np.uint64) * _STEP
        result[begins[i]] = mix(own + place).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(result), begins
