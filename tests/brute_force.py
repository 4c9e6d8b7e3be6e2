"""Unoptimized, in-memory reference implementations of the statistics under test."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def spearman(x: pd.Series, y: pd.Series) -> float:
    return float(np.corrcoef(x.astype(float).rank(), y.astype(float).rank())[0, 1])


def kruskal_wallis(values: pd.Series, groups: pd.Series) -> float:
    n = len(values)
    ranks = values.astype(float).rank().groupby(groups)
    tie_counts = values.value_counts().to_numpy(dtype=float)
    uncorrected_h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (
        n + 1
    )
    return float(uncorrected_h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n)))


def chi_square(rows: pd.Series, columns: pd.Series) -> tuple[int, float]:
    """Return the degrees of freedom and chi-square statistic, Yates-corrected for 2x2 tables."""
    observed = pd.crosstab(rows, columns).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviations = np.maximum(np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    return dof, float((deviations**2 / expected).sum())


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square p-value using the finite series for integer degrees of freedom."""
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.5)
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return math.fsum(terms) + (math.erfc(math.sqrt(half)) if dof % 2 else 0)


def correlation_tail(correlation: float, dof: int) -> float:
    """Integrate the null density of the angle between centred samples for a two-sided p-value."""
    nodes, weights = np.polynomial.legendre.leggauss(600)

    def integrate_density(limit: float) -> float:
        return limit * (weights * np.sin((nodes + 1) / 2 * limit) ** (dof - 1)).sum()

    return float(
        integrate_density(math.acos(abs(correlation))) / integrate_density(math.pi / 2)
    )


def mean_range(values: np.ndarray, group_ids: np.ndarray) -> float:
    return float(np.ptp(np.bincount(group_ids, values) / np.bincount(group_ids)))


def permuted_ranges(
    values: np.ndarray, group_ids: np.ndarray, num_resamples: int = 20_000
) -> np.ndarray:
    rng = np.random.default_rng(7)
    return np.array(
        [mean_range(rng.permutation(values), group_ids) for _ in range(num_resamples)]
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_inertia(points: np.ndarray, k: int, num_restarts: int = 20) -> float:
    """Return the lowest inertia over several randomly initialized runs of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(num_restarts):
        labels = nearest(points, rng.choice(points, k, replace=False))
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                nearest(points, cluster_means(points, labels)),
                labels,
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    scores = scores.astype(float).to_numpy()
    margins = scores[is_positive, None] - scores[~is_positive]
    return float((np.sign(margins).mean() + 1) / 2)
