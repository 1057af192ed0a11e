"""A cuckoo filter: a small table of fingerprints that answers "perhaps" or "certainly not"."""

from __future__ import annotations

import numpy as np

from slotwise.llm.words import mixed

SLOTS = 4
LOAD = 0.8
_ROUNDS = 500


class CuckooFilter:
    """Fingerprints of 64-bit keys in buckets of four, each in one of two possible buckets.

    Keys may be removed again, but only those that were inserted. The few fingerprints for which
    no room is found stand in an overflow list of bucket and fingerprint.
    """

    def __init__(self, cells: np.ndarray, overflow: np.ndarray):
        self.cells, self.overflow = cells, overflow

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for n keys."""
        buckets = 1 << max(int(n / LOAD / SLOTS), 1).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint32), np.zeros((0, 2), np.uint32))

    @classmethod
    def read(cls, cells: bytes, overflow: bytes) -> CuckooFilter:
        return cls(np.frombuffer(cells, np.uint32).reshape(-1, SLOTS).copy(), np.frombuffer(overflow, np.uint32).reshape(-1, 2).copy())

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of every key."""
        spread = mixed(keys.astype(np.int64).view(np.uint64))
        prints = np.maximum(spread >> np.uint64(32), np.uint64(1)).astype(np.uint32)
        return prints, (spread & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        step = mixed(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)
        return bucket ^ step.astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        prints, bucket = self._places(keys)
        draw = np.random.default_rng(len(keys))
        for _ in range(_ROUNDS):
            for slot in range(SLOTS):
                empty = np.flatnonzero(self.cells[bucket, slot] == 0)
                chosen = empty[np.unique(bucket[empty], return_index=True)[1]]
                self.cells[bucket[chosen], slot] = prints[chosen]
                prints, bucket = np.delete(prints, chosen), np.delete(bucket, chosen)
            if not len(prints):
                return
            # One fingerprint per full bucket takes the place of another; both then try elsewhere.
            chosen = np.unique(bucket, return_index=True)[1]
            slot = draw.integers(0, SLOTS, len(chosen))
            moved = self.cells[bucket[chosen], slot]
            self.cells[bucket[chosen], slot] = prints[chosen]
            prints[chosen] = moved
            bucket = self._other(prints, bucket)
        self.overflow = np.concatenate((self.overflow, np.stack((bucket.astype(np.uint32), prints), 1)))

    def remove(self, keys: np.ndarray) -> None:
        for one, first in zip(*self._places(keys)):
            both = first, self._other(one[None], first[None])[0]
            for bucket in both:
                found = np.flatnonzero(self.cells[bucket] == one)
                if len(found):
                    self.cells[bucket, found[0]] = 0
                    break
            else:
                found = np.flatnonzero(np.isin(self.overflow[:, 0], both) & (self.overflow[:, 1] == one))
                self.overflow = np.delete(self.overflow, found[:1], axis=0)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        second = self._other(prints, first)
        found = (self.cells[first] == prints[:, None]).any(1) | (self.cells[second] == prints[:, None]).any(1)
        for bucket, one in self.overflow:
            found |= (prints == one) & ((first == bucket) | (second == bucket))
        return found
