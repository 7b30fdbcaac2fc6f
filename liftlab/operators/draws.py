"""Executor-side resampling helpers that draw from one block of a sample."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this mean count per distinct value, sampling individual values is faster than sampling counts.
_COPY_COUNT_THRESHOLD = 12
# NumPy's hypergeometric sampler rejects populations of this size or larger.
_HYPERGEOMETRIC_LIMIT = 10**9


def hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: np.ndarray
) -> np.ndarray:
    """Sample exactly from the hypergeometric distribution for a population of any size.

    Sampling without replacement is equivalent to taking the items with the smallest random keys.
    Large populations are halved repeatedly: a binomial draw gives the number of good and bad keys
    in the lower half, and the sample either lies within that half or includes all of it.
    """
    population = np.tile([[n_good], [n_bad]], len(n_draws))
    good_drawn = 0
    while population.sum(axis=0).max(initial=0) >= _HYPERGEOMETRIC_LIMIT:
        lower_half = rng.binomial(population, 0.5)
        covers_lower = lower_half.sum(axis=0) <= n_draws
        good_drawn = good_drawn + covers_lower * lower_half[0]
        n_draws = n_draws - covers_lower * lower_half.sum(axis=0)
        population = np.where(covers_lower, population - lower_half, lower_half)
    return good_drawn + rng.hypergeometric(*population, n_draws)


def allocate_draws(
    rng: np.random.Generator,
    group_sizes: np.ndarray,
    n_draws: np.ndarray,
    replace: bool,
) -> Iterator[np.ndarray]:
    """Randomly allocate each resample's ``n_draws`` across groups, yielding the counts per group."""
    remaining_draws = n_draws.copy()
    remaining_size = int(group_sizes.sum())
    for size in group_sizes.tolist():
        if replace:
            allocated = rng.binomial(remaining_draws, size / remaining_size)
        elif size == 1:
            allocated = (
                rng.random(len(remaining_draws)) * remaining_size < remaining_draws
            )
        else:
            allocated = hypergeometric(
                rng, size, remaining_size - size, remaining_draws
            )
        yield allocated
        remaining_draws -= allocated
        remaining_size -= size


def resample_block_sums(
    values: np.ndarray,
    counts: np.ndarray,
    block_sizes: np.ndarray,
    block_index: int,
    n_draws: int,
    seed: int,
    n_resamples: int,
    replace: bool,
) -> np.ndarray:
    """Return one block's partial sum for each resample of ``n_draws`` values from a population.

    All blocks of a population use the same ``seed``, so they compute the same allocation of draws
    to blocks without any coordination between tasks.
    """
    shared_rng = np.random.default_rng(seed)
    allocations = allocate_draws(
        shared_rng, block_sizes, np.full(n_resamples, n_draws), replace
    )
    block_draws = next(islice(allocations, block_index, None)).astype(np.int64)
    block_rng = np.random.default_rng(
        np.random.SeedSequence(seed, spawn_key=(block_index,))
    )
    if counts.sum() < _COPY_COUNT_THRESHOLD * len(counts):
        values = np.repeat(values, counts)
        counts = np.ones(len(values), dtype=np.int64)
        if replace:
            return np.array(
                [
                    values[block_rng.integers(len(values), size=n)].sum()
                    for n in block_draws
                ]
            )
    return sum(
        value * n
        for value, n in zip(
            values, allocate_draws(block_rng, counts, block_draws, replace)
        )
    )
