"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

Keys are hashed into small buckets. Each bucket, largest first, gets the smallest displacement that
maps all of its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

_KEYS_PER_BUCKET = 2
_TRIAL_BATCH_SIZE = 64
# Odd multipliers of the SplitMix64 generator.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys one-to-one to slots 0..n-1. Unknown keys map to an arbitrary slot.

    Single-key buckets skip the displacement search and store the bitwise complement of the slot.
    """

    size: int
    displacements: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> PerfectHash:
        hashes = _hash(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("A perfect hash needs at least one key, and none twice.")
        displacements = np.zeros(-(-len(keys) // _KEYS_PER_BUCKET), np.int32)
        bucket_ids = _bucket(hashes, len(displacements))
        sizes = np.bincount(bucket_ids, minlength=len(displacements))
        hashes_by_bucket = np.split(
            hashes[np.argsort(bucket_ids)], np.cumsum(sizes)[:-1]
        )
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            displacements[bucket], slots = _first_fit(hashes_by_bucket[bucket], is_free)
            is_free[slots] = False
        displacements[sizes == 1] = ~np.flatnonzero(is_free)
        return cls(len(keys), displacements)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash(keys)
        entries = self.displacements[_bucket(hashes, len(self.displacements))]
        return np.where(entries < 0, ~entries, _displace(hashes, entries, self.size))


def _hash(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _displace(hashes: np.ndarray, displacements: np.ndarray, size: int) -> np.ndarray:
    mixed = (hashes ^ (displacements.astype(np.uint64) * _STRIDE)) * _HASH_MULTIPLIER
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _first_fit(hashes: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the smallest displacement mapping `hashes` to distinct free slots, and those slots."""
    for batch_start in count(step=_TRIAL_BATCH_SIZE):
        candidates = np.arange(batch_start, batch_start + _TRIAL_BATCH_SIZE)
        slots = np.sort(_displace(hashes, candidates[:, None], len(is_free)))
        is_valid = is_free[slots].all(axis=1) & np.diff(slots).all(axis=1)
        if is_valid.any():
            return candidates[is_valid.argmax()], slots[is_valid.argmax()]
