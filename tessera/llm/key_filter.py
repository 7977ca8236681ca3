"""A filter of bounded size by which tasks leave out keys that cannot matter.

It holds one bit for each range of hashes and may say yes for a key that was never
put in, so it only ever saves work: results must be the same if it always says yes,
as it nearly does once there are more keys than it has bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 32 MB.
MOST_BITS = 28
FEWEST_BITS = 12
#: Keys are counted by their first 44 bits: 12 name a part, 32 the key in it.
_DROPPED, _IN_PART = np.uint64(20), np.uint64(32)
#: Keys that a task holds before it hands them on.
MOST_KEYS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    words: np.ndarray
    bits: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each 64-bit hash may be among the keys; false only for those that are not."""
        slot = keys >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def build_filter(keys: DataFrame) -> KeyFilter:
    """A filter over the 64-bit hashes in the column ``key``, with about 16 bits for each of them."""
    bits = min(MOST_BITS, max(FEWEST_BITS, (16 * keys.count()).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").cast("int") % 64)
    held = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    words = np.zeros(1 << bits - 6, np.uint64)
    words[held.column("word").to_numpy()] = held.column("bits").to_numpy().view(np.uint64)
    return KeyFilter(words, bits)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[opens], np.add.reduceat(counts[order], opens) if len(opens) else counts


def _extremes(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key in order, once with its least value and, if there is another, once with its greatest."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(opens):
        return keys, values
    both = np.stack([np.minimum.reduceat(values, opens), np.maximum.reduceat(values, opens)], axis=1)
    kept = np.stack([np.ones(len(opens), bool), both[:, 0] != both[:, 1]], axis=1)
    return np.repeat(keys[opens], kept.sum(axis=1)), both[kept]


def _to_bytes(numbers: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Each part's numbers, first their lowest bytes, then the next ones: the highest are mostly zero and pack well."""
    sizes = np.diff(bounds)
    place, step = np.repeat((width - 1) * bounds[:-1], sizes) + np.arange(len(numbers)), np.repeat(sizes, sizes)
    held = np.empty(width * len(numbers), np.uint8)
    for k, column in enumerate(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T):
        held[place + k * step] = column
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(width * bounds), pa.py_buffer(held)]).cast(pa.binary())


def _from_bytes(held: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def _pack(keys: np.ndarray, values: np.ndarray, width: int) -> pa.RecordBatch:
    part = (keys >> _IN_PART).astype(np.int32)
    opens = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    gaps = np.diff(keys, prepend=np.uint64(0))
    gaps[opens] = keys[opens] & np.uint64(0xFFFFFFFF)
    bounds = np.append(opens, len(keys)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(part[opens]), _to_bytes(gaps, bounds, 4), _to_bytes(values, bounds, width)],
                                      ["part", "gaps", "values"])


PACKED = "part int, gaps binary, values binary"


def pack_counts(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` from 64-bit hashes and their counts: about four bytes for each hash of a task."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for more, times in found:
        keys, counts = _add_up(np.concatenate([keys, more >> _DROPPED]), np.concatenate([counts, times]))
        if len(keys) > MOST_KEYS:
            yield _pack(keys, counts, 4)
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield _pack(keys, counts, 4)


def pack_values(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` from 64-bit hashes and a 64-bit number for what was found under each."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for keys, values in found:
        pending.append((keys >> _DROPPED, values))
        if sum(len(k) for k, _ in pending) > MOST_KEYS:
            yield _pack(*_extremes(*map(np.concatenate, zip(*pending))), 8)
            pending = []
    if sum(len(k) for k, _ in pending):
        yield _pack(*_extremes(*map(np.concatenate, zip(*pending))), 8)


def _unpack(part: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.cumsum(_from_bytes(held, 4), dtype=np.uint64) for held in part.column("gaps").to_pylist()]),
            np.concatenate([_from_bytes(held, width) for held in part.column("values").to_pylist()]))


def _whole_keys(part: pa.Table, keys: np.ndarray) -> np.ndarray:
    return ((np.uint64(part.column("part")[0].as_py()) << _IN_PART | keys) << _DROPPED).view(np.int64)


def frequent_keys(packed: DataFrame, at_least: int) -> DataFrame:
    """(key, n) for the hashes counted ``at_least`` times, their last bits being zero.  Hashes that differ only there
    count as one, which a filter allows."""
    def count(part: pa.Table) -> pa.Table:
        keys, counts = _unpack(part, 4)
        keys, counts = _add_up(keys, counts.astype(np.int64))
        kept = counts >= at_least
        return pa.table({"key": _whole_keys(part, keys[kept]), "n": counts[kept]})
    return packed.groupBy("part").applyInArrow(count, "key long, n long")


def differing_keys(packed: DataFrame) -> DataFrame:
    """(key) for the hashes under which ``pack_values`` found different numbers, their last bits being zero."""
    def find(part: pa.Table) -> pa.Table:
        keys, _ = _extremes(*_unpack(part, 8))
        return pa.table({"key": _whole_keys(part, keys[1:][keys[1:] == keys[:-1]])})
    return packed.groupBy("part").applyInArrow(find, "key long")
