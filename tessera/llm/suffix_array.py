"""Suffix arrays of byte strings by induced sorting, and the common prefixes of neighbours in them.

A suffix is small (S) if it sorts before the next one and large (L) otherwise.  The
leftmost small suffixes of each run are sorted first; their order then induces that of
all large suffixes from left to right and that of all small ones from right to left.
Both scans take a bucket of equal first bytes at a time, and within it one step for
each repetition of the byte, so that numpy does the work.
"""

from __future__ import annotations

import numpy as np

#: Bytes read past the end of a text are zero.
PAD = np.zeros(8, np.uint8)


def _small(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is small; the last one is large, since nothing sorts before the end."""
    change = np.append(np.flatnonzero(data[:-1] != data[1:]), len(data) - 1)
    rises = np.append(data[change[:-1]] < data[change[:-1] + 1], False)
    return np.repeat(rises, np.diff(change, prepend=-1))


def _place(order: np.ndarray, at: np.ndarray, sorted_before: np.ndarray, data: np.ndarray, step: int) -> None:
    """Put suffixes into the buckets of their first bytes, one after the other from ``at`` on in the direction ``step``."""
    first = data[sorted_before]
    by_byte = np.argsort(first, kind="stable")
    sizes = np.bincount(first, minlength=256)
    begin = np.cumsum(sizes) - sizes
    held = first[by_byte]
    order[at[held] + step * (np.arange(len(held)) - begin[held])] = sorted_before[by_byte]
    at += step * sizes


def _induce(data: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""
    sizes = np.bincount(data, minlength=256)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.empty(len(data), np.int32)
    seeds = np.argsort(data[leftmost], kind="stable")
    seeds = leftmost[seeds]
    seed_ends = np.cumsum(np.bincount(data[leftmost], minlength=256))
    heads = begins.copy()
    _place(order, heads, np.array([len(data) - 1]), data, 1)
    for byte in np.flatnonzero(sizes).tolist():
        done = begins[byte]
        while done < heads[byte]:
            held = order[done:heads[byte]]
            done = int(heads[byte])
            before = held[held > 0] - 1
            _place(order, heads, before[data[before] >= byte], data, 1)
        held = seeds[seed_ends[byte - 1] if byte else 0:seed_ends[byte]]
        if len(held):
            _place(order, heads, held - 1, data, 1)
    tails = ends - 1
    for byte in np.flatnonzero(sizes)[::-1].tolist():
        done = ends[byte] - 1
        while done > tails[byte]:
            held = order[tails[byte] + 1:done + 1][::-1]
            done = int(tails[byte])
            before = held[held > 0] - 1
            _place(order, tails, before[data[before] <= byte], data, -1)
        held = order[begins[byte]:heads[byte]][::-1]
        before = held[held > 0] - 1
        _place(order, tails, before[data[before] < byte], data, -1)
    return order


def common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes ``a[i]`` and ``b[i]`` share, up to ``most``."""
    padded = np.concatenate([data, PAD])
    # The eight bytes from each place on, as one number.
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    limits = np.minimum(len(data) - np.maximum(a, b), most)
    shared, on = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(on):
        differ = words[a[on] + shared[on]] ^ words[b[on] + shared[on]]
        # The zero bits below the lowest difference.
        equal = np.bitwise_count(~differ & (differ - np.uint64(1))).astype(np.int64) >> 3
        shared[on] += equal
        on = on[(equal == 8) & (shared[on] < limits[on])]
    return np.minimum(shared, limits)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of a text of bytes in the order of at least their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int32)
    small = _small(data)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # Unsorted, they induce the order of the parts that reach from one to the next.
        induced = _induce(data, small, leftmost)
        is_leftmost = np.zeros(len(data), bool)
        is_leftmost[leftmost] = True
        parts = induced[is_leftmost[induced]]
        lengths = np.zeros(len(data), np.int64)
        lengths[leftmost] = np.append(np.diff(leftmost) + 1, len(data) - leftmost[-1])
        a, b = parts[:-1], parts[1:]
        same = (lengths[a] == lengths[b]) & (a != leftmost[-1]) & (b != leftmost[-1])
        same[same] = common_prefixes(data, a[same], b[same], len(data)) >= lengths[a[same]]
        names = np.zeros(len(data), np.int64)
        names[parts] = np.cumsum(np.append(True, ~same))
        leftmost = leftmost[_sort_names(names[leftmost], depth)]
    return _induce(data, small, leftmost)


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of a text of names, each for two bytes at least: sorted names give names to pairs, and so on."""
    reach = 1
    while 2 * reach < depth and names.max() < len(names):
        after = np.zeros_like(names)
        after[:-reach] = names[reach:]
        pairs = names * (len(names) + 1) + after
        order = np.argsort(pairs)
        held = pairs[order]
        names = np.empty_like(names)
        names[order] = np.cumsum(np.append(True, held[1:] != held[:-1]))
        reach *= 2
    return np.argsort(names)


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, how many bytes its suffix shares with the one sorted before it, up to ``most``.

    In the order of the text, neighbours in memory are compared one after the other.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    places = np.flatnonzero(before >= 0)
    shared[places] = common_prefixes(data, places, before[places], most)
    return shared
