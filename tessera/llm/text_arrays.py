"""Work on the texts of an Arrow batch as one flat array of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes hashed at a time, few enough to stay in a processor's cache.
_STRETCH = 1 << 15
#: The bytes 0x20 and 0x09-0x0D part words.
IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z in lower case, every other byte as it is.
LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.empty(0, np.uint8)
    return held, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or a single longer text."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offset at which each text's words begin in that list."""
    inside = ~IS_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[:1], after[-1:] = False, False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: a polynomial over a stretch of the array, shifted back to the word's start."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        begin = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, begin + _STRETCH, "right")))
        size = int(ends[b - 1]) - begin
        # Longer words than a stretch are rare, so their powers are not kept.
        powers, inverse = (_powers(m, _STRETCH + 1) if size <= _STRETCH else _powers.__wrapped__(m, size + 1)
                           for m in (_MULTIPLIER, _INVERSE))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin:begin + size]] * powers[:size], out=sums[1:])
        first, last = starts[a:b] - begin, ends[a:b] - begin
        out[a:b] = mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        a = b
    return out


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows ``bounds[i]:bounds[i + 1]`` for each i; an empty range gives 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
