"""Tests for the block-wise permutation test against exhaustive enumeration."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from coverlake.operators import permutation, resampling
from coverlake.operators.permutation import permutation_test
from tests import brute_force
from tests.support import create_df

SCHEMA = (
    "id int, cost decimal(18,2), visits int, side int, gappy int, same int, absent int"
)
ROWS = [
    (1, Decimal("0.10"), 0, 0, 0, 0, None),
    (2, Decimal("0.20"), 0, 0, None, 0, None),
    (3, Decimal("0.30"), 1, 0, 0, 0, None),
    (4, Decimal("0.30"), 0, 1, 1, 0, None),
    (5, Decimal("-0.70"), 1, 0, 1, 0, None),
    (6, Decimal("0.00"), 1, 1, None, 0, None),
    (7, Decimal("1.10"), 2, 1, 2, 0, None),
    (8, Decimal("0.40"), 1, 1, 1, 0, None),
]


def run(rows, **options):
    result_df = permutation_test(
        rows,
        key="id",
        measures=["cost", "visits"],
        dimensions=["side", "gappy", "same", "absent"],
        **options,
    )
    return {(row.dimension, row.measure): row for row in result_df.collect()}


@pytest.fixture(scope="module", params=[3, 100], ids=["three blocks", "one block"])
def results(spark, request):
    return run(create_df(spark, ROWS, SCHEMA), block_rows=request.param)


@pytest.mark.parametrize(("measure", "value_at"), [("cost", 1), ("visits", 2)])
@pytest.mark.parametrize(("dimension", "label_at"), [("side", 3), ("gappy", 4)])
def test_matches_exact_permutation_test(
    results, dimension, label_at, measure, value_at
):
    rows = [row for row in ROWS if row[label_at] is not None]
    values = [float(row[value_at]) for row in rows]
    labels = [row[label_at] for row in rows]
    ranges = np.array(
        [brute_force.mean_range(permuted, labels) for permuted in permutations(values)]
    )
    actual = results[dimension, measure]
    assert (actual.observations, actual.group_count) == (len(rows), len(set(labels)))
    assert actual.observed_range == pytest.approx(ranges[0])
    assert actual.p_value == pytest.approx(
        (ranges > ranges[0] - 1e-9).mean(), abs=0.025
    )
    low, high = np.quantile(ranges, [0.93, 0.97])
    assert low - 1e-9 <= actual.chance_p95 <= high + 1e-9


def test_handles_constant_and_all_null_dimensions(results):
    assert results["same", "cost"][2:] == (8, 1, 0.0, 1.0, 0.0)
    assert results["absent", "cost"][2:] == (0, 0, None, None, None)


def test_result_depends_on_seed_but_not_row_order_or_partitioning(spark, spread_spark):
    options = {"block_rows": 3, "resamples": 600}
    baseline = run(create_df(spark, ROWS, SCHEMA), **options)
    assert baseline == run(
        create_df(spread_spark, ROWS[::-1], SCHEMA).repartition(3), **options
    )
    assert baseline != run(create_df(spark, ROWS, SCHEMA), seed=1, **options)


def test_block_emits_rare_labels_only_when_sampled(spark, monkeypatch):
    captured_dfs = []
    original_block_sums = permutation._permuted_block_sums

    def capture_block_sums(*args):
        captured_dfs.append(original_block_sums(*args))
        return captured_dfs[0]

    monkeypatch.setattr(permutation, "_permuted_block_sums", capture_block_sums)
    df = spark.range(3000).selectExpr("id", "id AS cost", "id AS label")
    actual = permutation_test(
        df,
        key="id",
        measures=["cost"],
        dimensions=["label"],
        resamples=20,
        block_rows=300,
    )
    # Labels are unique, so every permutation has the observed range and each label is in one block.
    assert actual.first()[2:] == (3000, 3000, 2999.0, 1.0, 2999.0)
    assert captured_dfs[0].count() == 3000 * 20


def test_draws_follow_hypergeometric_distribution():
    counts = (5, 0, 3, 2)
    sample_size = 4
    num_draws = 100_000
    rng = np.random.default_rng(1)
    samples = resampling.draw_without_replacement(
        rng, np.tile(counts, (num_draws, 1)), sample_size
    )
    assert (samples.sum(axis=1) == sample_size).all()
    for outcome, frequency in Counter(map(tuple, samples.tolist())).items():
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            sum(counts), sample_size
        )
        assert frequency / num_draws == pytest.approx(probability, abs=0.005)


def test_block_label_counts_preserve_margins_for_billions_of_rows():
    margins = resampling.Margins(
        group_sizes=np.array([1, 40 * 10**9 - 1, 20 * 10**9]),
        block_sizes=np.array([10, 0, 30, 15, 5]) * 10**9,
    )
    counts = np.array(
        [
            resampling.sample_block_label_counts(margins, block, 50, [42])
            for block in range(5)
        ]
    )
    assert (counts.sum(axis=0) == margins.group_sizes).all()
    assert (counts.sum(axis=2).T == margins.block_sizes).all()
