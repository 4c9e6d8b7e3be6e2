"""Test feature scaling and k-means on synthetic clusters and degenerate inputs."""

from __future__ import annotations

import numpy as np
import pytest

from coverlake.operators import clustering
from coverlake.operators.clustering import fit_kmeans, fit_log_scales
from tests import brute_force
from tests.support import create_df

FEATURES = ["x", "y"]


def cluster(spark, points, k=4):
    df = create_df(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )
    model = fit_kmeans(df, FEATURES, k)
    return model, np.array(
        [label for (label,) in df.select(model.nearest(FEATURES)).collect()]
    )


def test_kmeans_recovers_ground_truth_clusters(spark):
    true_labels = np.repeat(range(4), [900, 300, 60, 6])
    centroids = np.array([(-0.5, -0.5), (1.5, 0), (0, 2.5), (6, 6)])
    points = centroids[true_labels] + np.random.default_rng(2).normal(
        0, 0.15, (len(true_labels), 2)
    )
    model, labels = cluster(spark, points)
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 4
    assert model.inertia == pytest.approx(
        brute_force.inertia(points, true_labels), rel=1e-4
    )


def test_kmeans_converges_on_gaussian_noise_regardless_of_row_order(
    spark, spread_spark
):
    points = np.random.default_rng(3).normal(size=(3000, 2))
    model, labels = cluster(spark, points)
    centroids = brute_force.cluster_means(points, labels)
    assert (brute_force.nearest(points, centroids) == labels).mean() > 0.995
    assert brute_force.inertia(points, labels) < 1.01 * brute_force.best_inertia(
        points, 4
    )
    assert np.allclose(
        cluster(spread_spark, points[::-1])[0].centres, model.centres, atol=1e-10
    )


def test_kmeans_runs_each_initialization_to_convergence_and_raises_at_max_passes(
    spark, monkeypatch
):
    # Scale points beyond the histogram's outer bins so the initial centroids are far from converged.
    points = np.random.default_rng(4).normal(size=(300, 2)) * 60
    points_df = create_df(spark, points.tolist(), "x double, y double")
    with pytest.raises(RuntimeError, match="did not converge in 1 passes"):
        fit_kmeans(points_df, FEATURES, 5, max_passes=1)

    centroid_updates = {}
    original_lloyd_pass = clustering._lloyd_pass

    def record_lloyd_pass(df, features, runs):
        models = original_lloyd_pass(df, features, runs)
        centroid_updates.update(
            {run.tobytes(): (run, model.centres) for run, model in zip(runs, models)}
        )
        return models

    monkeypatch.setattr(clustering, "_lloyd_pass", record_lloyd_pass)
    fit_kmeans(points_df, FEATURES, 5)
    for before, after in centroid_updates.values():
        assert (
            np.allclose(before, after, atol=1e-3) or after.tobytes() in centroid_updates
        )


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], 0),
        ([(0, 0)] * 5, 1),
        ([(0.1, 0), (0.1, 0), (0.1, 0), (1, 1), (2, -1)], 3),
        ([(1e-5, 0), (2e-5, 0), (4e-5, 0), (5e-5, 0), (30, 30)], 4),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, points, clusters):
    model, labels = cluster(spark, points)
    assert len(model.centres) == len(set(labels)) == clusters


def test_scaling_uses_population_stddev_and_maps_constants_to_zero(spark):
    df = create_df(spark, [(0.0, 0.1), (3.0, 0.1), (90.0, 0.1)], "x double, y double")
    scales = fit_log_scales(df, FEATURES)
    z_scores = np.array(
        df.select(*(s.z_score(f) for s, f in zip(scales, FEATURES))).collect()
    )
    assert z_scores.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert z_scores.std(axis=0) == pytest.approx([1, 0], abs=1e-9)
