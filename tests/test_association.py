"""Test Spearman, Kruskal-Wallis and chi-square against their textbook formulas."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from coverlake.operators.association import chi_square, kruskal_wallis, spearman
from tests import brute_force
from tests.support import assert_same_rows, create_df

SCHEMA = "test string, x int, y int"


def make_samples_df(spark, **rows_by_test):
    return create_df(
        spark,
        [(name, *row) for name, rows in rows_by_test.items() for row in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def samples():
    """Generate two samples with many ties and nulls, one of which has a null grouping key."""
    rng = random.Random(8)
    x_values = [None, *range(12), *[4] * 6]
    pairs = [
        (x, rng.choice([None, 0, 1, (x or 0) // 3]))
        for x in rng.choices(x_values, k=600)
    ]
    return [(rng.choice(["a", None]), *pair) for pair in pairs]


def complete_rows(samples):
    for label in ("a", None):
        rows = [row[1:] for row in samples if row[0] == label]
        yield label, pd.DataFrame(rows, columns=["x", "y"]).dropna()


def test_spearman_matches_correlation_of_average_ranks(spread_spark, samples):
    expected = []
    for label, rows in complete_rows(samples):
        rho = brute_force.spearman(rows.x, rows.y)
        expected.append(
            (label, len(rows), rho, brute_force.correlation_tail(rho, len(rows) - 2))
        )
    assert_same_rows(
        spearman(create_df(spread_spark, samples, SCHEMA), "x", "y", ["test"]), expected
    )


def test_spearman_handles_edge_cases(spark):
    df = make_samples_df(
        spark,
        single=[(1, 1)],
        constant=[(1, 5), (2, 5), (3, 5)],
        pair=[(1, 1), (2, 2)],
        mirrored=[(1, 9), (2, 4), (2, 4), (7, 0)],
    )
    assert set(spearman(df, "x", "y", ["test"]).collect()) == {
        ("single", 1, None, None),
        ("constant", 3, None, None),
        ("pair", 2, 1.0, None),
        ("mirrored", 4, -1.0, 0.0),
    }


def test_kruskal_wallis_matches_tie_corrected_formula(spread_spark, samples):
    expected = []
    for label, rows in complete_rows(samples):
        h = brute_force.kruskal_wallis(rows.x, rows.y)
        dof = rows.y.nunique() - 1
        expected.append(
            (label, len(rows), dof + 1, h, dof, brute_force.chi_square_tail(h, dof))
        )
    actual = kruskal_wallis(
        create_df(spread_spark, samples, SCHEMA), "x", "y", ["test"]
    )
    assert_same_rows(actual, expected)


def test_kruskal_wallis_is_null_for_single_group_or_constant_values(spark):
    df = make_samples_df(spark, one_group=[(1, 0), (2, 0)], one_value=[(3, 0), (3, 1)])
    assert_same_rows(
        kruskal_wallis(df, "x", "y", ["test"]),
        [("one_group", 2, 1, None, None, None), ("one_value", 2, 2, None, None, None)],
    )


def test_chi_square_includes_empty_cells(spread_spark, samples):
    expected = []
    for label, rows in complete_rows(samples):
        assert (pd.crosstab(rows.x, rows.y) == 0).any(axis=None)
        dof, statistic = brute_force.chi_square(rows.x, rows.y)
        p_value = brute_force.chi_square_tail(statistic, dof)
        expected.append((label, len(rows), rows.x.nunique(), dof, statistic, p_value))
    actual = chi_square(create_df(spread_spark, samples, SCHEMA), "x", "y", ["test"])
    assert_same_rows(actual, expected)


def test_chi_square_handles_small_contingency_tables(spark):
    df = make_samples_df(
        spark,
        corrected=[(0, 0), (1, 1)] * 10 + [(0, 1), (1, 0)] * 20,
        nearly_even=[(0, 0), (0, 0), (0, 1), (1, 0), (1, 1)],
        one_outcome=[(0, 0), (1, 0), (2, 0)],
    )
    assert_same_rows(
        chi_square(df, "x", "y", ["test"]),
        [
            ("corrected", 60, 2, 1, 5.4, brute_force.chi_square_tail(5.4, 1)),
            ("nearly_even", 5, 2, 1, 0.0, 1.0),
            ("one_outcome", 3, 3, 0, 0.0, 1.0),
        ],
    )
