"""Word hashes of whole batches of texts with numpy, for operators on word windows.

Words are runs of bytes other than space, tab and line breaks. A word's hash
is a polynomial over its UTF-8 bytes modulo 2^64, taken from prefix sums, so
the cost is a few array operations for each byte whatever the words' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_FACTOR = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; equal values stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int, factor: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `size` bytes of text each, or of one row."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right"))
        yield at, (at := max(end, at + 1))


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, starts, ends, bounds): all bytes, each word's place in them, and the first word of every text, with the number of words last."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    ink = ~_WHITE[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = ink[inner]
    last[inner - 1] = ink[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; with `lower`, A-Z count as a-z."""
    table, out, at = _LOWER if lower else _BYTES, np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        end = max(int(np.searchsorted(ends, low + PIECE_BYTES, "right")), at + 1)
        size = int(ends[end - 1] - low)
        room = max(PIECE_BYTES, 1 << size.bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * _powers(room, int(_FACTOR))[:size], out=sums[1:])
        a, b = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[b] - sums[a]) * _powers(room, int(_INVERSE))[a]
        at = end
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of `size` words, in order; windows reach over the ends of texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out *= _FACTOR
        out += words[i : i + n]
    return mix(out)
