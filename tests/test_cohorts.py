"""Tests for cohort clustering quality and the reports derived from the clusters."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from coverlake import reports
from coverlake.functions.classify import AGE_BANDS
from coverlake.plans.entities import CLAIMS, MEMBERS
from coverlake.reports.cohorts import (
    COHORTS,
    DEFAULT_COHORT_SETTINGS,
    TESTED_DIMENSIONS,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    query_sql_definitions,
    raw_row,
    write_extracts,
)


@pytest.fixture(scope="module", params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def members(spark, folder):
    """Return the members eligible for clustering per the SQL, joined to their Spark clusters."""
    expected = query_sql_definitions(
        """SELECT f.*, z_claims, z_ticket
        FROM standardized_usage JOIN member_features f USING (beneficiario_id)""",
        folder,
    )
    actual = reports.kmeans_cohorts(spark, folder).toPandas()
    assert sorted(actual.beneficiario_id) == sorted(expected.beneficiario_id)
    return expected.merge(actual, on="beneficiario_id", suffixes=("", "_found"))


def assert_well_clustered(points, labels):
    centroids = brute_force.cluster_means(points, labels)
    assert sorted(set(labels)) == [1, 2, 3, 4]
    assert (brute_force.nearest(points, centroids) + 1 == labels).mean() >= 0.99
    assert brute_force.inertia(points, labels) <= 1.05 * brute_force.best_inertia(
        points, 4
    )


def test_clusters_are_compact_ordered_by_cost_and_labeled_by_means(members):
    assert_well_clustered(
        members[["z_claims", "z_ticket"]].to_numpy(), members.cluster.to_numpy()
    )
    for measure in ("claims", "ticket", "cost"):
        assert np.allclose(members[measure], members[f"{measure}_found"].astype(float))
    assert members.groupby("cluster").cost.mean().is_monotonic_decreasing
    for _, rows in members.groupby("cluster"):
        assert set(rows.cohort) == {
            DEFAULT_COHORT_SETTINGS.name(rows.cost.mean(), rows.claims.mean())
        }


@pytest.mark.parametrize(
    ("cost", "claims", "name"),
    [
        (150_001, 1, "chronic_recurrent"),
        (150_000, 9, "isolated_acute"),
        (50_000, 3.1, "frequent_outpatient"),
        (50_000, 3, "minimal_use"),
    ],
)
def test_cohort_name_thresholds_are_exclusive(cost, claims, name):
    assert DEFAULT_COHORT_SETTINGS.name(cost, claims) == name


def test_cohort_profile(spread_spark, folder, members):
    expected = [
        (
            cohort,
            COHORTS.index(cohort) + 1,
            len(rows),
            *rows[["claims", "ticket", "cost", "idade", "avoidable_er"]].mean(),
            100 * len(rows) / len(members),
            100 * rows.cost.sum() / members.cost.sum(),
        )
        for cohort, rows in members.groupby("cohort")
    ]
    assert_same_rows(reports.cohort_profile(spread_spark, folder), expected)


def test_cohort_age_mix(spark, folder, members):
    expected = []
    for cohort, bands in members.groupby("cohort").faixa_etaria:
        for order, band in enumerate(AGE_BANDS, start=1):
            cell_count = (bands == band).sum()
            band_count = (members.faixa_etaria == band).sum()
            expected.append(
                (
                    cohort,
                    band,
                    order,
                    cell_count,
                    100 * cell_count / bands.count(),
                    band_count,
                )
            )
    assert_same_rows(reports.cohort_age_mix(spark, folder), expected)


def test_cohort_chi_square(spark, folder, members):
    expected = []
    for dimension in TESTED_DIMENSIONS:
        values = members[dimension]
        dof, statistic = brute_force.chi_square(values, members.cohort)
        p_value = brute_force.chi_square_tail(statistic, dof)
        expected.append(
            (dimension, values.count(), values.nunique(), dof, statistic, p_value)
        )
    assert_same_rows(reports.cohort_chi_square(spark, folder), expected)


def test_cohort_stability_applies_baseline_clusters_to_later_period(spark, folder):
    actual = (
        reports.cohort_stability(spark, folder).toPandas().set_index("beneficiario_id")
    )
    log_features, labels = {}, {}
    for period, year in (("before", 2023), ("after", 2024)):
        expected = query_sql_definitions(
            f"""SELECT beneficiario_id, count(valor_sinistro), avg(valor_sinistro)
            FROM silver_claims SEMI JOIN members USING (beneficiario_id)
            WHERE data_evento BETWEEN '{year}-07-01' AND '{year + 1}-06-30'
            GROUP BY ALL HAVING sum(valor_sinistro) >= 0 ORDER BY ALL""",
            folder,
        ).set_index("beneficiario_id")
        rows = actual.filter(like=f"_{period}").dropna(how="all").sort_index()
        assert list(rows.index) == list(expected.index)
        assert np.allclose(rows.iloc[:, :2], expected)
        log_features[period], labels[period] = (
            np.log1p(expected.to_numpy()),
            rows.iloc[:, 2].to_numpy(),
        )

    mean = log_features["before"].mean(axis=0)
    std = log_features["before"].std(axis=0)
    before, after = ((features - mean) / std for features in log_features.values())
    assert_well_clustered(before, labels["before"])
    centroids = brute_force.cluster_means(before, labels["before"])
    assert (brute_force.nearest(after, centroids) + 1 == labels["after"]).mean() >= 0.99
    in_both = actual.dropna(subset=["cluster_before", "cluster_after"])
    assert list(actual.stayed.dropna()) == list(
        in_both.cluster_before == in_both.cluster_after
    )


def test_cohort_transitions_count_every_member_once(spark, odd_folder):
    members = reports.cohort_stability(spark, odd_folder).collect()
    transitions = Counter(
        (member.cluster_before, member.cluster_after) for member in members
    )
    origin_counts = Counter(member.cluster_before for member in members)
    assert_same_rows(
        reports.cohort_transitions(spark, odd_folder),
        [
            (*pair, count, 100 * count / origin_counts[pair[0]])
            for pair, count in transitions.items()
        ],
    )


def test_no_clusters_are_assigned_without_baseline_claims(spark, tmp_path):
    rows = {
        MEMBERS: [raw_row(MEMBERS, beneficiario_id=1)],
        CLAIMS: [
            raw_row(
                CLAIMS, beneficiario_id=1, data_evento="2024-07-01", valor_sinistro=5
            )
        ],
    }
    actual = reports.cohort_stability(spark, write_extracts(tmp_path, rows))
    assert_same_rows(actual, [(1, None, None, 1, 5.0, None, None, None)])


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.kmeans_cohorts, []),
        (reports.cohort_profile, []),
        (reports.cohort_age_mix, []),
        (reports.cohort_stability, []),
        (
            reports.cohort_chi_square,
            [(name, 0, 0, 0, 0.0, 1.0) for name in TESTED_DIMENSIONS],
        ),
    ],
)
def test_empty_portfolio_has_no_cohorts(spark, empty_folder, report, expected):
    assert_same_rows(report(spark, empty_folder), expected)
