"""Per-task computation for a distributed permutation test.

A uniform permutation of all rows can be sampled in two steps without collecting them. First, sample
how many labels of each group every *block* of rows receives, which is a multivariate hypergeometric
draw. Then each block shuffles its own values and assigns them to groups according to those counts.
Blocks derive their label counts from shared seeds, so they stay consistent without coordination
and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

_QUOTA_STREAM, _SHUFFLE_STREAM = 0, 1


@dataclass(frozen=True)
class Margins:
    """A dimension's row counts by group and by block, with ``repeats`` groups of each size."""

    group_sizes: np.ndarray
    block_sizes: np.ndarray
    repeats: np.ndarray | int = 1


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of ``sample_size`` items per row of ``counts``.

    Items are added or removed independently and with equal probability until the sample has exactly
    ``sample_size`` items. By symmetry, every subset is equally likely. Unlike NumPy's
    hypergeometric sampler, this supports more than a billion items.
    """
    sampled = np.zeros_like(counts)
    while (remaining := sample_size - sampled.sum(axis=1)).any():
        pending_rows = np.flatnonzero(remaining)
        delta = remaining[pending_rows, None]
        candidates = np.where(
            delta > 0,
            counts[pending_rows] - sampled[pending_rows],
            sampled[pending_rows],
        )
        probability = np.abs(delta) / candidates.sum(axis=1, keepdims=True)
        sampled[pending_rows] += np.sign(delta) * rng.binomial(candidates, probability)
    return sampled


def sample_block_label_counts(
    margins: Margins, block_id: int, num_resamples: int, seed: Iterable[int]
) -> np.ndarray:
    """Sample the per-group label counts for ``block_id``, one row per resample.

    The block range is bisected repeatedly, splitting the labels between its halves and continuing
    with the half that contains ``block_id``. All blocks in a range use the same seed for its split.
    """
    label_counts = np.tile(
        margins.group_sizes.repeat(margins.repeats), (num_resamples, 1)
    )
    low, high = 0, len(margins.block_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([_QUOTA_STREAM, *seed, low, high])
        lower_counts = draw_without_replacement(
            rng, label_counts, margins.block_sizes[low:middle].sum()
        )
        if block_id < middle:
            label_counts, high = lower_counts, middle
        else:
            label_counts = label_counts - lower_counts
            low = middle
    return label_counts


def compute_permuted_sums(
    values: np.ndarray,
    excluded_indices: list[np.ndarray],
    margins: list[Margins],
    block_id: int,
    num_resamples: int,
    seed: tuple[int, ...],
) -> list[np.ndarray]:
    """Compute one block's partial group sums for each of ``num_resamples`` permutations.

    All dimensions reuse one permutation, since it is also uniform over any subset of the rows.

    Args:
        values: the block's data with shape (rows, measures), in a deterministic row order.
        excluded_indices: for each dimension, the indices of the rows excluded from its test.

    Returns:
        One array per dimension with shape (resamples, groups, measures). An entry is NaN if the
        group was assigned no rows.
    """
    counts_by_dimension = [
        sample_block_label_counts(
            dimension_margins, block_id, num_resamples, (*seed, index)
        )
        for index, dimension_margins in enumerate(margins)
    ]
    sums = [
        np.full((*label_counts.shape, values.shape[1]), np.nan)
        for label_counts in counts_by_dimension
    ]
    rng = np.random.default_rng([_SHUFFLE_STREAM, *seed, block_id])
    positions = np.arange(len(values))
    permutation = positions.copy()
    inverse_permutation = positions.copy()
    has_excluded_rows = any(len(excluded) for excluded in excluded_indices)
    for resample in range(num_resamples):
        rng.shuffle(permutation)
        shuffled = values.take(permutation, axis=0)
        if has_excluded_rows:
            inverse_permutation[permutation] = positions
        for group_sums, label_counts, excluded in zip(
            sums, counts_by_dimension, excluded_indices
        ):
            nonempty_groups = label_counts[resample].nonzero()[0]
            skip_indices = np.sort(inverse_permutation[excluded])
            group_sums[resample, nonempty_groups] = _sum_segments(
                shuffled, label_counts[resample, nonempty_groups], skip_indices
            )
    return sums


def _sum_segments(
    values: np.ndarray, lengths: np.ndarray, skip_indices: np.ndarray
) -> np.ndarray:
    """Sum consecutive segments of the given lengths, skipping the rows at ``skip_indices``."""
    starts = lengths.cumsum() - lengths
    starts += (skip_indices - np.arange(len(skip_indices))).searchsorted(starts)
    skipped_values = values[skip_indices]
    values[skip_indices] = 0
    sums = np.add.reduceat(values, starts)
    values[skip_indices] = skipped_values
    return sums
