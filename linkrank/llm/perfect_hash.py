"""A minimal perfect hash function over byte strings, built with hash-and-displace.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import hash_combine, hash_strings


class PerfectHash:
    """Maps each of n distinct keys to a unique slot from 0 to n - 1.

    Keys are hashed into n buckets. A multi-key bucket stores a seed that maps all its keys to free
    slots. A single-key bucket stores the bitwise complement of one of the remaining slots.

    Attributes:
        keys: The keys, ordered by slot.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_strings(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("a perfect hash needs one or more keys, all distinct")
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int32)
        buckets = self._reduced(hashes)
        order = np.argsort(buckets)
        bucket_sizes = np.bincount(buckets)[buckets[order]]
        is_free = np.ones(self._size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._displace(
                hashes[order[bucket_sizes == bucket_size]].reshape(-1, bucket_size),
                is_free,
            )
        self._seeds[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(is_free)
        self.keys = keys.take(np.argsort(self._slots(hashes)))

    def _reduced(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._size)).astype(np.int64)

    def _displace(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Find a collision-free seed for each bucket (a row of hashes) and mark its slots used."""
        seed = 0
        while len(pending):
            seed += 1
            slots = self._reduced(hash_combine(pending, np.array(seed)))
            _, inverse, slot_counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            can_place = (
                is_free[slots] & (slot_counts[inverse] == 1).reshape(slots.shape)
            ).all(axis=1)
            is_free[slots[can_place]] = False
            self._seeds[self._reduced(pending[can_place, 0])] = seed
            pending = pending[~can_place]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._reduced(hashes)]
        return np.where(seeds < 0, ~seeds, self._reduced(hash_combine(hashes, seeds)))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        slots = self._slots(hash_strings(strings))
        is_key = pc.equal(self.keys.take(slots), strings.cast(self.keys.type))
        return np.where(is_key.to_numpy(zero_copy_only=False), slots, -1)
