"""Suffix arrays of byte blocks in NumPy."""

from __future__ import annotations

import numpy as np

#: Two ranks and a place share one 64-bit number, so that plain sorting orders suffixes.
BITS = 21
MAX_BLOCK = (1 << BITS) - 1
PLACE = np.uint64(MAX_BLOCK)
FIRST = 5
BYTE_STEPS = np.array([1 << 8 * i for i in range(8)], np.uint64)


def _prefixes(data: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` bytes at each place as one big-endian number; beyond the end come zeros."""
    out = np.zeros(len(data), np.uint64)
    for i in range(size):
        out <<= np.uint64(8)
        out[:len(data) - i] |= data[i:]
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of their suffixes, by at least the first ``depth`` bytes.

    Larsson and Sadakane's refinement: suffixes start in groups of equal first bytes; each round sorts
    those still in groups by the group of the suffix that begins where their known prefix ends, which
    doubles the prefix. Sorted suffixes are left alone.
    """
    n = len(data)
    order = np.sort(_prefixes(data, FIRST) << np.uint64(BITS) | np.arange(n, dtype=np.uint64))
    head = np.concatenate(([True], order[1:] >> np.uint64(BITS) != order[:-1] >> np.uint64(BITS)))
    array = (order & PLACE).astype(np.int32)
    rank = np.empty(n + 1, np.uint64)
    rank[n] = 0
    rank[array] = np.maximum.accumulate(np.where(head, np.arange(1, n + 1), 0))
    known = FIRST
    while known < depth:
        alone = head & np.append(head[1:], True)
        open_at = np.flatnonzero(~alone)
        if not len(open_at):
            break
        places = array[open_at]
        key = rank[places] << np.uint64(2 * BITS) | rank[np.minimum(places + known, n)] << np.uint64(BITS) | places.astype(np.uint64)
        key = np.sort(key)
        array[open_at] = (key & PLACE).astype(np.int32)
        head[open_at] = np.concatenate(([True], key[1:] >> np.uint64(BITS) != key[:-1] >> np.uint64(BITS)))
        first = np.maximum.accumulate(np.where(head[open_at], open_at + 1, 0))
        rank[array[open_at]] = first
        known *= 2
    return array


def common_prefixes(data: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For each place, the length it shares with the suffix before it in the array, up to ``most``.

    Kasai's observation, for whole arrays: where the two bytes before a pair are equal too, the length
    is one less than at the place before. So only the other places are compared byte by byte.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    padded = np.concatenate((data, np.zeros(most + 8, np.uint8)))
    words = _prefixes(padded, 8)
    i = np.arange(n)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[:-1] == before[1:] - 1) & (data[:-1] == data[np.maximum(before[1:] - 1, 0)])
    start = np.flatnonzero(~follows & (before >= 0))
    length = np.zeros(n, np.int64)
    going = start
    for shared in range(0, most, 8):
        if not len(going):
            break
        differ = words[going + shared] ^ words[before[going] + shared]
        length[going] = shared + 8 - np.searchsorted(BYTE_STEPS, differ, "right")
        going = going[differ == 0]
    origin = np.maximum.accumulate(np.where(follows, 0, i))
    return np.maximum(length[origin] - (i - origin), 0)


def search(data: np.ndarray, array: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which rows of ``wanted`` (equal-length byte strings) begin a suffix, by binary search."""
    size = wanted.shape[1]
    padded = np.concatenate((data, np.zeros(size, np.uint8)))
    at = np.lib.stride_tricks.sliding_window_view(padded, size)
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(array), np.int64)
    found = np.zeros(len(wanted), bool)
    while len(go := np.flatnonzero(low < high)):
        middle = (low[go] + high[go]) // 2
        here, mine = at[array[middle]], wanted[go]
        place = (here != mine).argmax(axis=1)
        a, b = here[np.arange(len(go)), place], mine[np.arange(len(go)), place]
        found[go] |= a == b
        low[go] = np.where(a < b, middle + 1, low[go])
        high[go] = np.where(a < b, high[go], middle)
    return found
