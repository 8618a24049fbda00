"""Weighted MinHash sampling and Jaccard comparison, run in the tasks of :mod:`reelwright.llm.near_dedup`."""

from collections.abc import Iterator

import numpy as np

_BLOCK_SHINGLES = 128


def generate_sample_seeds(num_samples: int, seed: int) -> np.ndarray:
    """Generate five hash seeds for each of ``num_samples`` samples."""
    return np.random.default_rng(seed).integers(
        2**32, size=(5, num_samples, 1), dtype=np.uint32
    )


def _hash_to_uniform(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash each shingle and seed to a deterministic uniform value in the open interval (0, 1)."""
    bits = seeds ^ shingles.astype(np.uint32)
    bits *= np.uint32(0x85EBCA6B)
    bits ^= bits >> 15
    bits += (shingles >> 32).astype(np.uint32)
    bits *= np.uint32(0xC2B2AE35)
    bits ^= bits >> 16
    bits *= np.uint32(0x9E3779B1)
    return (bits >> 8 | 1).astype(np.float32) * np.float32(2**-24)


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample a weighted set using improved consistent weighted sampling (Ioffe, 2010).

    A sample is a hash of the chosen shingle and its quantized weight t. Two sets give the same sample
    with a probability equal to their weighted Jaccard similarity. Variables follow the paper's notation.
    """
    sample_idx = np.arange(seeds.shape[1])
    min_log_a = np.full(len(sample_idx), np.inf)
    samples = np.zeros(len(sample_idx), np.int64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(shingles), _BLOCK_SHINGLES):
        block = slice(start, start + _BLOCK_SHINGLES)
        u = _hash_to_uniform(shingles[block], seeds)
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        t = np.floor(log_weights[block] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        block_samples = (
            shingles[block][min_idx]
            + t[sample_idx, min_idx].astype(np.int64) * 0x2545F4914F6CDD1D
        )
        samples = np.where(
            log_a[sample_idx, min_idx] < min_log_a, block_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return samples


def find_spanning_edges(
    shingles: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    num_probes: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Compare each of the first ``num_probes`` sets with all later ones and yield edges between matching groups.

    The sets are concatenated in ``shingles`` and ``weights``. Two sets match if their weighted Jaccard
    similarity is at least ``threshold``. Groups are merged as edges are emitted, so there are fewer
    edges than groups.
    """
    vocabulary, vocab_idx = np.unique(shingles, return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    totals = np.add.reduceat(weights, starts)
    groups = groups.copy()
    probe_weights = np.zeros(len(vocabulary))
    for probe in range(num_probes):
        span = slice(starts[probe], ends[probe])
        tail_span = slice(ends[probe], None)
        tail = slice(probe + 1, None)
        in_other_group = groups[tail] != groups[probe]
        if not in_other_group.any():
            continue
        probe_weights[vocab_idx[span]] = weights[span]
        min_weights = np.minimum(
            probe_weights[vocab_idx[tail_span]], weights[tail_span]
        )
        probe_weights[vocab_idx[span]] = 0
        intersections = np.add.reduceat(min_weights, starts[tail] - ends[probe])
        is_similar = intersections >= threshold * (
            totals[probe] + totals[tail] - intersections
        )
        for group in np.unique(groups[tail][is_similar & in_other_group]):
            yield groups[probe], group
            groups[groups == group] = groups[probe]
