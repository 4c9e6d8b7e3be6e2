"""Test source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import CLASHING_NAMES, make_documents_df
from tests.support import assert_same_rows


def make_sized_documents_df(spark, sizes):
    rows = [
        ("w\n" * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return make_documents_df(
        spark, [(i, *row) for i, row in enumerate(rows)], "source string"
    )


def compute_totals(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights: Z=1, a=2, é=3, null=1. Source é is capped first, at 30, then source a at 450.
    sizes = {"Z": [20] * 37, "a": [15] * 10, "é": [1, 9], None: [10] * 10}
    plan = plan_mix(make_sized_documents_df(spark, sizes), (1, 2, 3)).collect()
    targets = {"Z": 260, "a": 450, "é": 30, None: 260}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert compute_totals(plan, lambda row: row.copies * row.size) == targets


def test_sampling_rates_are_exponential_in_size_and_meet_targets(spread_spark):
    rng = random.Random(1)
    sizes = {name: [rng.randrange(1, 128) for _ in range(300)] for name in "abc"}
    sizes["hot"] = [5] * 10_000
    docs_df = make_sized_documents_df(spread_spark, sizes)
    weights = {"a": 0.1, "b": 5, "c": 3, "hot": 2}
    plan = plan_mix(docs_df, weights).collect()
    targets = {row.source: row.target for row in plan}
    assert compute_totals(plan, lambda row: row.rate * row.size) == pytest.approx(
        targets, rel=1e-8
    )
    assert compute_totals(plan, lambda row: row.copies * row.size) == pytest.approx(
        targets, abs=20
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    for source in sizes:
        tilts = [
            math.log(r.rate) / r.size for r in plan if r.source == source and r.rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert_same_rows(plan_mix(docs_df.repartition(3), weights), plan)


def test_low_sampling_rate_over_equal_sized_documents_does_not_round_to_zero(spark):
    docs_df = make_sized_documents_df(spark, {"thin": [1] * 50_000, "rest": [50_000]})
    plan = plan_mix(docs_df, {"thin": 50, "rest": 99_950}).collect()
    assert compute_totals(plan, lambda row: row.copies)["thin"] == pytest.approx(
        50, abs=5
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_cutoff_within_duplicate_rows_rounds_up_only_a_subset(spread_spark, doc_id):
    rows = [
        *[(doc_id, "same", None)] * 600,
        *((i, "other", "b") for i in range(10, 410)),
    ]
    docs_df = make_documents_df(spread_spark, rows, "source string")
    mixed_rows = mix_sources(docs_df, {None: 737, "b": 263}).collect()
    assert Counter((row.source, row.copy_index) for row in mixed_rows) == {
        (None, 0): 600,
        (None, 1): 137,
        ("b", 0): 263,
    }


def test_mixing_does_not_shuffle_document_text(spark, medium_folder):
    docs_df = read_table(spark, medium_folder, "documents")
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    planned_copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs_df, (1, 2, 3)).collect()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_mixing_preserves_all_columns_of_edge_case_rows(spark):
    long_row = (4, "word " * 100_000, "a")
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        long_row,
        long_row,
        (5, "", "unweighted"),
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows, "source string"), {"a": 1, "absent": 5}
    )
    assert mixed_df.columns[-1] == "copy_index"
    assert_same_rows(mixed_df, [(*row, *CLASHING_NAMES, 0) for row in rows[:-1]])


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_corpus_without_words_returns_no_rows(spark, sizes):
    assert mix_sources(make_sized_documents_df(spark, sizes), (1, 2)).collect() == []


def test_source_mix_query_meets_targets_within_tolerance(spark, medium_folder):
    plan = queries.source_mix(spark, medium_folder).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    assert compute_totals(plan, lambda row: row.taken) == pytest.approx(
        targets, rel=0.03
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
