"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n distinct 64-bit fingerprints one-to-one onto slots 0 to n - 1. Fingerprints are hashed into small
buckets, each with a pilot: a seed that hashes all of its keys to free slots. Buckets are placed largest
first. Singleton buckets fill the remaining slots, and their pilots encode the slot directly. A lookup
therefore costs one pilot read and two hashes, regardless of n.
"""

from itertools import count

import numpy as np

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def _hash_to_range(
    fingerprints: np.ndarray, seeds: np.ndarray | int, size: int
) -> np.ndarray:
    """Hash fingerprints into ``[0, size)`` using the SplitMix64 increment and multipliers."""
    bits = fingerprints.astype(np.uint64) + np.atleast_1d(seeds).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ bits >> 31) % np.uint64(size)).astype(np.int64)


def bucket_count(size: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``size`` fingerprints."""
    return size // _KEYS_PER_BUCKET + 1


def buckets_of(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is also the index of its pilot."""
    return _hash_to_range(fingerprints, 0, bucket_count(size))


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    """Compute each fingerprint's slot from its pilot. An unknown fingerprint collides with a known one."""
    return np.where(pilots < 0, ~pilots, _hash_to_range(fingerprints, pilots, size))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find the pilots of a perfect hash of ``fingerprints``, trying each seed on all same-sized buckets at once."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("A perfect hash needs distinct fingerprints.")
    buckets = buckets_of(fingerprints, size)
    sorted_by_bucket = fingerprints[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(size))
    offsets = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        seeds = count(1)
        while len(pending):
            pilots[pending] = seed = next(seeds)
            slots = _hash_to_range(
                sorted_by_bucket[offsets[pending, None] + np.arange(bucket_size)],
                seed,
                size,
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            first_indices = np.unique(slots[candidates], return_index=True)[1]
            placed = candidates[
                np.bincount(first_indices // bucket_size, minlength=len(candidates))
                == bucket_size
            ]
            is_free[slots[placed]] = False
            pending = np.delete(pending, placed)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
