"""A cuckoo filter over 64-bit hashes that takes whole arrays at a time.

Each hash leaves a 16-bit tag in one of two buckets of four slots. Unlike a Bloom filter it can forget
a hash again. It never misses a member; a stranger passes with a chance of about 8 / 65536.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_ROUNDS = 400


class CuckooFilter:
    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter that holds these distinct hashes with room for half as many again."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, len(hashes)) * 1.5 / SLOTS))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(hashes):
                return made
            buckets *= 2

    @classmethod
    def load(cls, blob: bytes) -> CuckooFilter:
        return cls(np.frombuffer(blob, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ (tag.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tag = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return (hashes & np.uint64(len(self.table) - 1)).astype(np.int64), tag

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bucket, tag = self._place(hashes)
        return ((self.table[bucket] == tag[:, None]) | (self.table[self._other(bucket, tag)] == tag[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """False if they don't fit; the filter must then be made anew from the exact table."""
        bucket, tag = self._place(hashes)
        random = np.random.default_rng(len(hashes))
        for turn in range(MAX_ROUNDS):
            if not len(tag):
                return True
            if turn % 2 or turn < 2:
                bucket = self._other(bucket, tag) if turn else bucket
            # One newcomer for each bucket and round, so that no two take one slot.
            _, now = np.unique(bucket, return_index=True)
            free = self.table[bucket[now]] == 0
            fits = free.any(axis=1)
            self.table[bucket[now[fits]], free[fits].argmax(axis=1)] = tag[now[fits]]
            rest = np.ones(len(tag), bool)
            rest[now[fits]] = False
            if turn > 1:
                full, slot = now[~fits], random.integers(0, SLOTS, (~fits).sum())
                tag[full], self.table[bucket[full], slot] = self.table[bucket[full], slot], tag[full].copy()
            bucket, tag = bucket[rest], tag[rest]
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that were added before."""
        bucket, tag = self._place(hashes)
        for b, t in zip(bucket, tag, strict=True):
            for at in (b, int(self._other(b, t))):
                slots = np.flatnonzero(self.table[at] == t)
                if len(slots):
                    self.table[at, slots[0]] = 0
                    break
