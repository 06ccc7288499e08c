"""A minimal perfect hash over a fixed set of byte strings, built with the hash-and-displace algorithm."""

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.words import hash_strings, mix64, sizes_to_offsets

MISSING = -1
_TRIES_PER_BATCH = 32


class PerfectHash:
    """Maps n keys onto exactly n slots, so that a lookup takes one probe and one byte string comparison.

    Keys are hashed into n buckets. In descending order of size, each bucket is assigned the first displacement that
    maps all its keys to free slots. A single-key bucket stores a free slot directly, encoded as a negative number.
    """

    def __init__(self, values: Mapping[bytes, int]):
        if not values:
            raise ValueError("A perfect hash needs at least one key")
        keys = pa.array(list(values), pa.large_binary())
        self.size = len(keys)
        self._seed = next(
            seed
            for seed in itertools.count()
            if len(np.unique(hash_strings(keys, seed))) == self.size
        )
        self._displacements = self._displace(hash_strings(keys, self._seed))
        slot_order = np.argsort(self.slots(keys))
        self._keys = keys.take(slot_order)
        self._values = np.array(list(values.values()), np.int32)[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot each key hashes to, whether or not the key is present."""
        hashes = hash_strings(keys, self._seed)
        displacements = self._displacements[hashes % self.size]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or `MISSING` if the key is absent."""
        slots = self.slots(keys)
        found = pc.equal(self._keys.take(slots), keys.cast(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )
        return np.where(found, self._values[slots], MISSING)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (mix64(hashes + displacements.astype(np.uint64)) % self.size).astype(
            np.int64
        )

    def _displace(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes % self.size).astype(np.int64)
        sizes = np.bincount(buckets, minlength=self.size)
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        displacements = np.zeros(self.size, np.int32)
        occupied = np.zeros(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            for start in itertools.count(0, _TRIES_PER_BATCH):
                slots = np.sort(
                    self._displaced(
                        bucket_hashes,
                        np.arange(start, start + _TRIES_PER_BATCH)[:, None],
                    )
                )
                is_valid = ~occupied[slots].any(axis=1) & (
                    slots[:, 1:] != slots[:, :-1]
                ).all(axis=1)
                if is_valid.any():
                    displacements[bucket], occupied[slots[is_valid.argmax()]] = (
                        start + is_valid.argmax(),
                        True,
                    )
                    break
        displacements[sizes == 1] = ~np.flatnonzero(~occupied)
        return displacements
