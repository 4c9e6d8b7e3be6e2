"""Tests that every result with a SQL definition matches DuckDB's output for that definition."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from coverlake import reports
from coverlake.definitions import list_definitions, get_definition
from coverlake.jobs import lakehouse, results
from coverlake.plans import tables
from coverlake.sources.storage import materialize
from tests.support import assert_matches_sql, physical_plan

RESULTS = {
    name: getattr(module, name)
    for module in (lakehouse, results, tables, reports)
    for name in list_definitions()
    if hasattr(module, name)
}

# Definitions that are intermediate steps of other definitions or are used by the streaming tests.
SHARED_STEPS = """
    broker_contracts claim_cost_shares claim_totals classified_claims contracts covered_months
    dim_date loss_ratio_alerts members placed_claims product_sales ranked_members
    recent_contract_months term_months
""".split()

# Cross joins, row-at-a-time Python UDFs, and sorts or windows after a single-partition shuffle.
UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|(Sort|Window) \[.*\n.*Exchange SinglePartition"
)

# Session fixture for each dataset. The edge-case dataset also exercises the large-data code paths.
SESSIONS = {
    "small_folder": "spark",
    "odd_folder": "spread_spark",
    "empty_folder": "spark",
}


def assert_scalable(df):
    assert not re.search(UNSCALABLE_OPERATORS, physical_plan(df, "simple"))


@pytest.fixture(scope="module")
def stored_steps_are_checked():
    """Patch Parquet writes to also check intermediate plans for unscalable operators."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, stored_steps_are_checked):
    """Yield futures for the selected comparisons, run in parallel as one leaves most cores idle."""

    def compare(spark, folder, name):
        result = RESULTS[name](spark, folder)
        assert_scalable(result)
        assert_matches_sql(result, get_definition(name), folder)

    selected_cases = (
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (dataset, name): pool.submit(
            compare, get_fixture(SESSIONS[dataset]), get_fixture(dataset), name
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESULTS)
@pytest.mark.parametrize("dataset", SESSIONS)
def test_result_matches_sql_definition(comparisons, dataset, name):
    comparisons[dataset, name].result()


def test_every_definition_has_result_except_shared_steps():
    assert sorted(set(list_definitions()) - set(RESULTS)) == SHARED_STEPS


def test_plan_check_detects_global_window_in_materialized_step(
    spark, stored_steps_are_checked
):
    with pytest.raises(AssertionError):
        materialize(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id) AS number")
        )
