"""Minimal perfect hashing: map n known keys to slots 0 to n - 1 without collisions.

Keys are hashed into buckets, and each bucket stores the first seed that displaces all its keys to
free slots. See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", ESA 2009.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from playstar.llm.arrays import mix64, sizes_to_offsets

_SEEDS_PER_BATCH = 16


@dataclass(frozen=True)
class PerfectHash:
    """One seed per bucket. Single-key buckets store their slot's bitwise complement instead."""

    seeds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from one or more distinct unsigned 64-bit keys."""
        table_size = len(keys)
        if table_size == 0 or len(np.unique(keys)) < table_size:
            raise ValueError("A perfect hash needs one or more keys, all different.")
        buckets = _bucket(keys, table_size)
        bucket_sizes = np.bincount(buckets, minlength=table_size)
        grouped_keys = keys[np.argsort(buckets)]
        offsets = sizes_to_offsets(bucket_sizes)
        seeds = np.zeros(table_size, np.int32)
        free_slots = set(range(table_size))
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            seeds[bucket] = _place(
                grouped_keys[offsets[bucket] : offsets[bucket + 1]],
                free_slots,
                table_size,
            )
        seeds[bucket_sizes == 1] = ~np.array(sorted(free_slots), np.int32)
        return cls(seeds)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys also get a slot, so verify the stored key."""
        table_size = len(self.seeds)
        seeds = self.seeds[_bucket(keys, table_size)]
        return np.where(seeds < 0, ~seeds, _displaced_slots(keys, seeds, table_size))


def _place(keys: np.ndarray, free_slots: set[int], table_size: int) -> int:
    """Return a collision-free seed for one bucket and remove its slots from ``free_slots``."""
    for batch_start in count(1, _SEEDS_PER_BATCH):
        seeds = np.arange(batch_start, batch_start + _SEEDS_PER_BATCH)
        for seed, slots in enumerate(
            _displaced_slots(keys, seeds[:, None], table_size).tolist(), batch_start
        ):
            if len(free_slots.intersection(slots)) == len(keys):
                free_slots.difference_update(slots)
                return seed


def _bucket(keys: np.ndarray, table_size: int) -> np.ndarray:
    return (mix64(keys) % table_size).astype(np.int64)


def _displaced_slots(
    keys: np.ndarray, seeds: np.ndarray, table_size: int
) -> np.ndarray:
    return _bucket(keys + seeds.astype(np.uint64), table_size)
