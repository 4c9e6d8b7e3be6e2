"""Tests for ranks, running totals, quantiles and concentration across multiple partitions."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.operators import concentration, ranking
from coverlake.operators.summaries import histogram
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def rows():
    """Skewed (id, group, value) rows. One group and one value each cover about half of them."""
    rng = random.Random(3)
    values = [None, -(10**25), 10**25, *range(-20, 60), *[7] * 80]
    sample = [
        (i, rng.choice(["a", "a", "b", None]), rng.choice(values)) for i in range(900)
    ]
    return [
        (i, g, v if v is None else Decimal(v) / 100)
        for i, g, v in [*sample, (900, "lone", 1)]
    ]


@pytest.fixture(scope="module")
def table(spread_spark, rows):
    return create_df(spread_spark, rows, "id int, group string, value decimal(28,2)")


def test_ranks_and_running_totals_match_in_memory_sort(table, rows):
    result = ranking.rank_rows(
        table, [F.desc_nulls_last("value"), "id"], accumulating="value"
    )
    ordered = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    cum_sums = list(accumulate(row[2] or 0 for row in ordered))
    assert (result.count, result.total) == (len(rows), cum_sums[-1])
    assert_same_rows(
        result.rows, [(*row, i + 1, cum_sums[i]) for i, row in enumerate(ordered)]
    )


def test_tied_values_do_not_skew_partitions(table, rows):
    numbered_df = ranking.with_row_number(table, ["value", "id"], "number")
    partition_sizes = numbered_df.groupBy(F.input_file_name()).count().collect()
    assert max(size for _, size in partition_sizes) < len(rows) / 3


def test_rank_rows_handles_empty_input(table):
    result = ranking.rank_rows(table.limit(0), ["id"], accumulating="value")
    assert (result.count, result.total, result.rows.count()) == (0, 0, 0)


def test_top_rows(table):
    top_df = ranking.top_rows(table.select("id"), [F.desc("id")], 2, "place")
    assert_same_rows(top_df, [(1, 900), (2, 899)])


def test_quantiles_per_group_match_numpy(table, rows):
    probs = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    values = {
        g: [float(v) for _, h, v in rows if h == g and v is not None]
        for _, g, _ in rows
    }
    assert_same_rows(
        ranking.exact_quantiles(table, "value", ["group"], probs),
        [
            (group, *np.quantile(sample, list(probs.values())))
            for group, sample in values.items()
        ],
    )


def test_tied_values_get_average_rank(spread_spark):
    df = create_df(spread_spark, [(10,), (20,), (20,), (40,), (None,)], "value int")
    positions = ranking.value_positions(df, "value")
    actual = positions.select("value", ranking.midrank(), ranking.rank_balance())
    assert_same_rows(actual, [(10, 1.0, -3), (20, 2.5, 0), (40, 4.0, 3)])


@pytest.mark.parametrize(
    ("count", "percent", "expected"),
    [
        (1424, 1, 15),
        (1424, 5, 72),
        (1424, 50, 712),
        (100, 7, 7),
        (1000, 0.1, 1),
        (0, 5, 0),
    ],
)
def test_top_count_is_exact(table, count, percent, expected):
    assert ranking.Ranking(table, count).top_count(percent) == expected


def test_concentration_metrics_match_known_values(spread_spark):
    costs = create_df(spread_spark, [(1,), (2,), (3,), (4,)], "cost int")
    ranked = concentration.rank_descending(costs, "cost")
    curve = concentration.lorenz_points(ranked).select(
        "rank", "cum_rows_pct", "cum_value_pct"
    )
    shares = [0.0, 40.0, 70.0, 90.0, 100.0]
    assert_same_rows(
        curve, [(rank, 25.0 * rank, share) for rank, share in enumerate(shares)]
    )
    agg_exprs = concentration.gini(ranked, "cost"), concentration.rows_within_share(
        ranked, 50
    )
    assert_same_rows(ranked.rows.agg(*agg_exprs), [(0.25, 25.0)])
    assert_same_rows(concentration.top_shares(ranked, "cost", [26]), [(26, 2, 7, 70.0)])


def test_histogram_matches_numpy(spark):
    values = [-1, 0, 1, 4, 5, 20, 20, 21]
    edges = [0, 5, 6, 10, 20]
    counts, densities = (
        np.histogram(values, edges, density=d)[0].tolist() for d in (False, True)
    )
    actual = histogram(
        create_df(spark, [(v,) for v in [*values, None]], "age int"), "age", edges
    )
    assert_same_rows(actual, zip(edges, counts, densities))
