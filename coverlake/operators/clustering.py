"""Feature scaling and multi-start k-means for low-dimensional data.

MLlib's k-means has no restarts, and its result depends on how the rows are partitioned. Ten fits
would also scan the data hundreds of times. Here each run is initialised on a fixed-size histogram,
and then all runs are refined together on the full dataset in a few aggregations.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns
from coverlake.functions.quoting import quoted

# Approximate number of histogram cells, regardless of the number of rows and features.
_GRID_CELLS = 65_536

_SEED_CANDIDATES = 3

# A run has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 300

# Statistics are rounded to this many decimals so that summation order does not affect them.
_DECIMALS = 11


@dataclass(frozen=True)
class LogScale:
    """The mean and the population standard deviation of ``ln(1 + x)``."""

    mean: float
    deviation: float

    def z_score(self, column: str) -> Column:
        """Return the z-score of the log-transformed column, or 0 if the feature was constant."""
        centred = F.log1p(column) - self.mean
        return centred / self.deviation if self.deviation else F.abs(centred) * 0.0


def fit_log_scales(df: DataFrame, columns: Sequence[str]) -> list[LogScale]:
    """Fit a :class:`LogScale` to each column."""

    def compute_moments(column: str) -> Column:
        log_value = F.log1p(column)
        stddev = F.when(F.min(log_value) < F.max(log_value), F.stddev_pop(log_value))
        return F.array(F.zeroifnull(F.avg(log_value)), F.zeroifnull(stddev))

    def build_scale(mean: float, stddev: float) -> LogScale:
        decimals = _DECIMALS - math.ceil(math.log10(stddev or 1))
        return LogScale(round(mean, decimals), round(stddev, decimals))

    return [
        build_scale(*moments)
        for moments in df.agg(*map(compute_moments, columns)).first()
    ]


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centroids, one per row, and the sum of squared distances to them."""

    centres: np.ndarray
    inertia: float

    def nearest(self, features: Sequence[str]) -> Column:
        """Return the index of the nearest centroid; null for a null feature or an empty model."""
        if not len(self.centres):
            return F.lit(None).cast("int")
        return _nearest_centroid(features, self._literals())

    def distance(self, features: Sequence[str]) -> Column:
        """Return the squared distance to the nearest centroid."""
        return F.expr(_least_sql(_squared_distances_sql(features, self._literals())))

    def _literals(self) -> list[list[str]]:
        return [[f"({x!r}D)" for x in centroid] for centroid in self.centres.tolist()]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    starts: int = 10,
    seed: int = 42,
    max_passes: int = _MAX_ITERATIONS,
) -> KMeansModel:
    """Return the best of ``starts`` runs of Lloyd's algorithm with k-means++ initialisation.

    Each distinct initialisation is run to convergence on all rows. The features must be
    standardised and non-null. ``df`` is scanned once per pass, so it should be materialized. The
    model has fewer than ``k`` centroids only if there are fewer than ``k`` distinct points.

    Raises:
        RuntimeError: if a run has not converged after ``max_passes``.
    """
    points, weights = _build_histogram(df, features)
    if not len(points):
        return KMeansModel(points, 0.0)
    rng = np.random.default_rng(seed)
    active_runs = [
        _run_lloyd(points, weights, _init_centroids(points, weights, k, rng))
        for _ in range(starts)
    ]

    converged_models: list[KMeansModel] = []
    for _ in range(max_passes):
        distinct_runs, active_runs = (
            list({run.tobytes(): run for run in active_runs}.values()),
            [],
        )
        for old_centroids, model in zip(
            distinct_runs, _lloyd_pass(df, features, distinct_runs)
        ):
            new_centroids = model.centres
            if len(new_centroids) < k:
                new_centroids = np.vstack(
                    [new_centroids, *_farthest_point(df, features, model)]
                )
            if _has_moved(old_centroids, new_centroids):
                active_runs.append(new_centroids)
            else:
                converged_models.append(model)
        if not active_runs:
            return min(
                converged_models,
                key=lambda model: float(f"{model.inertia:.{_DECIMALS}g}"),
            )
    raise RuntimeError(
        f"{len(active_runs)} k-means starts did not converge in {max_passes} passes."
    )


def _build_histogram(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and row count of each non-empty cell. Cells widen towards the tails."""
    num_bins = int(_GRID_CELLS ** (1 / len(features)))
    bin_cols = [
        F.expr(f"width_bucket(asinh({quoted(name)}), -4, 4, {num_bins})")
        for name in features
    ]
    cells = df.groupBy(*bin_cols).agg(*map(F.avg, features), F.count("*")).collect()
    histogram = np.array(sorted(cells), dtype=float).reshape(-1, 2 * len(features) + 1)
    return histogram[:, len(features) : -1].round(_DECIMALS), histogram[:, -1]


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centroid after the first is the best of a few sampled candidates.
    """
    centroids = rng.choice(points, 1, p=weights / weights.sum())
    min_distances = _squared_distances(points, centroids)[0]
    while len(centroids) < k and min_distances.any():
        candidates = rng.choice(
            points,
            _SEED_CANDIDATES,
            p=weights * min_distances / (weights @ min_distances),
        )
        candidate_distances = np.minimum(
            min_distances, _squared_distances(points, candidates)
        )
        best = (candidate_distances @ weights).argmin()
        centroids = np.vstack([centroids, candidates[best]])
        min_distances = candidate_distances[best]
    return centroids


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the histogram and return the centroids in a canonical order."""
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=0)
        cluster_weights = (
            labels == np.flatnonzero(np.bincount(labels))[:, None]
        ) * weights
        old_centroids = centroids
        centroids = (
            cluster_weights @ points / cluster_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(old_centroids, centroids):
            break
    return np.unique(centroids.round(_DECIMALS), axis=0)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (point_coords - centroid_coords[:, None]) ** 2
        for point_coords, centroid_coords in zip(points.T, centroids.T)
    )


def _lloyd_pass(
    df: DataFrame, features: Sequence[str], runs: list[np.ndarray]
) -> list[KMeansModel]:
    """Update every run's centroids to the mean of their assigned rows in a single aggregation."""
    k = max(map(len, runs))
    num_features = len(features)
    # Pad short runs with duplicate centroids, which get no rows because ties go to the first one.
    # Pass the centroids as data so that every iteration reuses the same generated code.
    runs_json = json.dumps([np.resize(run, k * num_features).tolist() for run in runs])
    exploded_runs = F.posexplode(F.from_json(F.lit(runs_json), "array<array<double>>"))
    centroids = [
        [f"_centres[{i * num_features + j}]" for j in range(num_features)]
        for i in range(k)
    ]
    clusters = sorted(
        df.select(*features, exploded_runs.alias("run", "_centres"))
        .groupBy("run", _nearest_centroid(features, centroids))
        .agg(
            *alias_columns(
                mean=F.array(*map(F.avg, features)),
                inertia=F.sum(
                    F.expr(_least_sql(_squared_distances_sql(features, centroids)))
                ),
            )
        )
        .collect()
    )
    clusters_by_run = (list(rows) for _, rows in groupby(clusters, lambda row: row.run))
    return [
        KMeansModel(
            np.round([row.mean for row in rows], _DECIMALS),
            sum(r.inertia for r in rows),
        )
        for rows in clusters_by_run
    ]


def _farthest_point(
    df: DataFrame, features: Sequence[str], model: KMeansModel
) -> list[Row]:
    """Return the point farthest from its nearest centroid, or no rows if all lie on centroids."""
    distance = model.distance(features)
    candidates_df = df.filter(F.sqrt(distance) > 10.0 ** (1 - _DECIMALS)).select(
        *features
    )
    return candidates_df.orderBy(distance.desc(), *features).take(1)


def _has_moved(before: np.ndarray, after: np.ndarray) -> bool:
    return (
        before.shape != after.shape
        or np.abs(before - after).max() > _CONVERGENCE_TOLERANCE
    )


def _squared_distances_sql(
    features: Sequence[str], centroids: list[list[str]]
) -> list[str]:
    """Build SQL for the squared distance to each centroid, given its coordinates as SQL."""
    differences = [
        [f"({quoted(f)} - {x})" for f, x in zip(features, centroid)]
        for centroid in centroids
    ]
    return [
        " + ".join(f"{delta} * {delta}" for delta in deltas) for deltas in differences
    ]


def _least_sql(values: list[str]) -> str:
    return f"least({', '.join(values)})" if len(values) > 1 else values[0]


def _nearest_centroid(features: Sequence[str], centroids: list[list[str]]) -> Column:
    distances = _squared_distances_sql(features, centroids)
    branches = " ".join(
        f"WHEN {distance} THEN {i}" for i, distance in enumerate(distances)
    )
    return F.expr(f"CASE {_least_sql(distances)} {branches} END")
