"""Cuckoo filters: small sets of 128-bit keys that allow removal."""

from __future__ import annotations

import numpy as np

from pipecleaner.llm.words import mix

SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """May hold a key that was not added (about 1 in 8,000), never misses one that was.

    A key is a pair of 64-bit numbers; the filter stores 16 bits of the first
    in one of two buckets.  Prints that find no place go to ``spill``, which
    is searched as well, so a full filter stays right.
    """

    def __init__(self, capacity: int):
        buckets = 1 << int(max(capacity, 1) / (0.8 * SLOTS)).bit_length()
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.spill: list[tuple[int, int]] = []

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1))
        one = keys & np.uint64(len(self.table) - 1)
        return prints.astype(np.uint16), one.astype(np.int64), self._other(one, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return (bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1))).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(keys)
        found = (self.table[one] == prints[:, None]).any(axis=1) | (self.table[two] == prints[:, None]).any(axis=1)
        for mark, bucket in self.spill:
            found |= (prints == mark) & ((one == bucket) | (two == bucket))
        return found

    def add(self, keys: np.ndarray) -> None:
        for mark, one, two in zip(*self._places(keys), strict=True):
            bucket = int(one if (self.table[one] == 0).any() else two)
            for kick in range(_KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                bucket = int(self._other(np.uint64(bucket), np.uint64(mark)))
            else:
                self.spill.append((int(mark), bucket))

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, one, two in zip(*self._places(keys), strict=True):
            for bucket in (int(one), int(two)):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
                if (int(mark), bucket) in self.spill:
                    self.spill.remove((int(mark), bucket))
                    break
