"""A minimal perfect hash of 64-bit keys, built with the hash-and-displace algorithm."""

import itertools

import numpy as np

from gridwear.llm.ragged import splitmix64


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1, so that a lookup takes a single probe.

    Keys are hashed into n buckets. A bucket with several keys stores a seed that maps all of them
    to free slots; a single-key bucket stores a remaining slot directly, as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        if not 0 < len(np.unique(keys)) == len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._seeds = self._find_seeds(keys)
        self._positions = np.argsort(self.slots(keys)).astype(np.int32)
        self._keys = keys[self._positions]

    def _scatter(self, keys: np.ndarray, seeds) -> np.ndarray:
        high_bits = splitmix64(keys + np.asarray(seeds).astype(np.uint64)) >> np.uint64(
            32
        )
        return ((high_bits * np.uint64(self._size)) >> np.uint64(32)).view(np.int64)

    def _find_seeds(self, keys: np.ndarray) -> np.ndarray:
        buckets = self._scatter(keys, 0)
        bucket_sizes = np.bincount(buckets)[buckets]
        by_bucket = np.argsort(buckets)
        seeds = np.zeros(self._size, np.int32)
        occupied = np.zeros(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = by_bucket[bucket_sizes[by_bucket] == size].reshape(-1, size)
            for seed in itertools.count(1):
                if not len(pending):
                    break
                slots = self._scatter(keys[pending], seed)
                first_occurrence = np.zeros(slots.shape, bool)
                first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
                collision_free = (first_occurrence & ~occupied[slots]).all(axis=1)
                occupied[slots[collision_free]] = True
                seeds[buckets[pending[collision_free, 0]]] = seed
                pending = pending[~collision_free]
        seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return seeds

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key; an unknown key maps to some other key's slot."""
        seeds = self._seeds[self._scatter(keys, 0)]
        return np.where(seeds < 0, ~seeds, self._scatter(keys, seeds))

    def find(self, keys: np.ndarray, missing: int = -1) -> np.ndarray:
        """Return each key's index in the array the hash was built from, or `missing` if absent."""
        slots = self.slots(keys)
        return np.where(
            self._keys[slots] == keys, self._positions[slots], np.int32(missing)
        )
