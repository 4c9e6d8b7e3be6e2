"""Tests for RawPortfolio when the extracts are treated as large."""

from __future__ import annotations

from coverlake import RawPortfolio, reports, scratch_scope
from coverlake.plans.entities import CLAIMS
from tests.support import assert_same_rows, physical_plan, raw_rows, write_extracts


def test_deduplicates_claims_without_aggregating_full_rows(spread_spark, tmp_path):
    claims = [(i % 40, i % 4, "2025-01-09") for i in range(50)]
    rows = {CLAIMS: raw_rows(CLAIMS, "evento_id beneficiario_id data_evento", claims)}
    portfolio = RawPortfolio(spread_spark, write_extracts(tmp_path, rows))
    for _ in range(2):
        with scratch_scope():
            assert "Aggregate" not in physical_plan(portfolio.claims)
            actual = reports.approx_distinct_claimants(spread_spark, portfolio)
            assert_same_rows(
                actual.drop("grupo_evento"), [("2025-01", 40, 4), ("all", 40, 4)]
            )
