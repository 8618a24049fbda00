"""Bounded knapsack solvers that choose how many documents of each length to take to meet a token budget."""

from collections.abc import Iterator

import numpy as np

EXACT_TOKENS = 2**16


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of every length within ``budget``, carrying rounding remainders to shorter lengths."""
    total = int(lengths @ counts)
    quotas = np.zeros_like(counts)
    cumulative_tokens = allocated_tokens = 0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        cumulative_tokens += length * count
        quotas[i] = quota = min(
            count, (cumulative_tokens * budget // total - allocated_tokens) // length
        )
        allocated_tokens += length * quota
    return quotas


def _bundles(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... plus a remainder, whose subset sums cover every smaller count."""
    for i, count in enumerate(counts.tolist()):
        size = 1
        while count:
            yield i, (size := min(size, count))
            count, size = count - size, 2 * size


def _binary_bundles(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into one or two bundles per power of two, whose subset sums cover every smaller count."""
    for i, count in enumerate(counts.tolist()):
        size = 1
        while count:
            yield from [(i, size)] * (2 - count % 2)
            count, size = (count - 1) // 2, 2 * size


def _find_nearest_sum(sums: np.ndarray, target: int, over: bool) -> int:
    """Return the value in sorted ``sums`` nearest to ``target``. Ties go to the larger value if ``over``."""
    sums = sums[::-1] if over else sums
    return int(sums[np.argmin(np.abs(sums - target))])


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, seed: int, over: bool = False
) -> np.ndarray:
    """Return quotas within ``counts`` whose total length is nearest to ``target``. Ties go under unless ``over``.

    Solves the bounded knapsack by dynamic programming. Each sum records the bundle that first reached it,
    which is enough for backtracking. Bundles are visited in seeded random order to avoid length bias.
    """
    limit = 2 * target
    bundles = list(_bundles(np.minimum(counts, limit // lengths)))
    reached = np.zeros(limit + 1, bool)
    reached_by = np.zeros(limit + 1, np.int32)
    reached[0] = True
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reached[target]:
            break
        i, size = bundles[bundle_index]
        tokens = lengths[i] * size
        new_sums = tokens + np.flatnonzero(reached[:-tokens] & ~reached[tokens:])
        reached[new_sums], reached_by[new_sums] = True, bundle_index

    remaining = _find_nearest_sum(np.flatnonzero(reached), target, over)
    quotas = np.zeros_like(counts)
    while remaining:
        i, size = bundles[reached_by[remaining]]
        quotas[i] += size
        remaining -= lengths[i] * size
    return quotas


def _solve_coarse_to_fine(
    lengths: np.ndarray, counts: np.ndarray, target: int, over: bool
) -> np.ndarray:
    """Return quotas as close as those of ``nearest_subset_sum``, without a DP table that grows with the target.

    The largest bundles are processed first. Sums that exceed the target, or are too low to reach it with the
    remaining bundles, are pruned except for the nearest. Those in between are multiples of the current bundle
    size, so their number is at most a few times the sum of the distinct lengths, regardless of the counts.
    """
    bundles = sorted(
        _binary_bundles(counts), key=lambda bundle: (-bundle[1], -lengths[bundle[0]])
    )
    unprocessed_tokens = int(lengths @ counts)
    sums, steps = np.zeros(1, np.int64), []
    for i, size in bundles:
        tokens = int(lengths[i]) * size
        unprocessed_tokens -= tokens
        new_sums = np.setdiff1d(sums + tokens, sums, assume_unique=True)
        sums = np.sort(np.concatenate([sums, new_sums]), kind="stable")
        low, high = np.searchsorted(sums, [target - unprocessed_tokens, target])
        sums = sums[max(low - 1, 0) : high + 1]
        steps.append(
            (i, size, new_sums[(sums[0] <= new_sums) & (new_sums <= sums[-1])])
        )

    remaining = _find_nearest_sum(sums, target, over)
    quotas = np.zeros_like(counts)
    for i, size, new_sums in reversed(steps):
        if remaining in new_sums:
            quotas[i] += size
            remaining -= lengths[i] * size
    return quotas


def _nearest_by_exchange(
    lengths: np.ndarray, counts: np.ndarray, budget: int, over: bool
) -> np.ndarray:
    """Find the nearest achievable sum, then widen the bounds around the proportional quotas until it is reached."""
    best_sum = int(lengths @ _solve_coarse_to_fine(lengths, counts, budget, over))
    base_quotas = _allocate_proportionally(lengths, counts, best_sum)
    slack = 1
    while True:
        lower = np.maximum(base_quotas - slack, 0)
        upper = np.minimum(base_quotas + slack, counts)
        quotas = lower + _solve_coarse_to_fine(
            lengths, upper - lower, best_sum - int(lengths @ lower), over
        )
        if lengths @ quotas == best_sum:
            return quotas
        slack *= 2


def _find_reachable_residues(
    lengths: np.ndarray, counts: np.ndarray, modulus: int
) -> np.ndarray:
    """Return a mask of the residues that subset sums can reach, by solving the knapsack modulo ``modulus``."""
    reached = np.arange(modulus) == 0
    for i, size in _bundles(
        np.where(lengths % modulus, np.minimum(counts, modulus), 0)
    ):
        if reached.all():
            break
        reached |= np.roll(reached, lengths[i] * size)
    return reached


def _nearest_sum_by_residues(
    lengths: np.ndarray, counts: np.ndarray, target: int, over: bool
) -> int:
    """Return the nearest sum not ruled out by its residues. Any selection that reaches it is optimal.

    When all but a few document lengths share a divisor, as with padded documents, most sums are unreachable
    regardless of the number of documents. Candidate divisors are taken from the most frequent lengths.
    """
    divisors = np.gcd.accumulate(lengths[np.lexsort((-lengths, -counts))])
    sums = np.arange(max(target - lengths.max(), 0), target + lengths.max() + 1)
    for modulus in np.unique(divisors[divisors <= EXACT_TOKENS]):
        sums = sums[_find_reachable_residues(lengths, counts, modulus)[sums % modulus]]
    return _find_nearest_sum(sums, target, over)


def _fit(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int, over: bool
) -> np.ndarray:
    """Double the exact-search window until the fit is optimal, it spans the budget, or an exchange needs less memory.

    Retries also give the solver all documents of the rarest lengths, since a single outlier may decide the fit.
    """
    window = EXACT_TOKENS
    by_tokens = np.argsort(lengths * counts, kind="stable")
    while True:
        quotas = _allocate_proportionally(lengths, counts, max(budget - window, 0))
        quotas[
            by_tokens[np.cumsum((lengths * counts)[by_tokens]) <= window - EXACT_TOKENS]
        ] = 0
        quotas += nearest_subset_sum(
            lengths, counts - quotas, budget - int(lengths @ quotas), seed, over
        )
        if lengths @ quotas == budget or window >= budget:
            return quotas
        if lengths @ quotas == _nearest_sum_by_residues(lengths, counts, budget, over):
            return quotas
        if window >= lengths.sum():
            return _nearest_by_exchange(lengths, counts, budget, over)
        window *= 2


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to take from the available ``counts``.

    The total length is as near to ``budget`` as possible, with ties going under it. Initially all but the last
    ``EXACT_TOKENS`` are allocated proportionally, which preserves the source's length distribution and keeps
    the DP table small. If that misses the budget, the search widens until no nearer sum can exist.
    """
    gcd = int(np.gcd.reduce(lengths)) or 1
    lengths = lengths // gcd
    target = (budget + (gcd - 1) // 2) // gcd
    rounded_down = target * gcd < budget
    excess = max(int(lengths @ counts) - target, 0)
    # Choosing which documents to exclude is an equivalent problem, and the smaller target is cheaper to solve.
    if excess < target:
        return counts - _fit(lengths, counts, excess, seed, over=not rounded_down)
    return _fit(lengths, counts, target, seed, over=rounded_down)
