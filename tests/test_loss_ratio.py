"""Tests for earned premium and loss ratio on a portfolio small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from coverlake import RawPortfolio, reports
from coverlake.functions.classify import RiskThresholds
from coverlake.plans import tables
from coverlake.plans.entities import CLAIMS, COMPANIES, CONTRACTS, MEMBERS
from coverlake.reports import loss_ratio
from tests.support import assert_same_rows, physical_plan, raw_rows, write_extracts


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Company 1 renewed contract 10 as 11 but left its member on 10. Company 2 has no claims."""
    contracts = [
        (10, 1, "2024-01-15", "2025-01-14", "R$ 1.000,00", "Renovado"),
        (11, 1, "2025-04-04", "2026-04-04", "R$ 3.000,00", "Ativo"),
        (20, 2, "2025-06-30", "2025-06-30", "500", "Cancelado"),
    ]
    members = [
        (100, 10, 1, "2024-03-31", "2024-09-01"),
        (101, 10, 1, "2024-05-20", "2024-05-10"),
        (300, 99, 3, None, None),
    ]
    claims = [
        (100, "2024-06-30", 1),
        (100, "2024-07-01", 11_000),
        (100, "2025-01-31", 200),
        (100, "2025-02-01", 30),
        (100, "2025-04-04", 4),
        (300, "2025-05-05", 50),
    ]
    contract_columns = (
        "contrato_id empresa_id vigencia_inicio vigencia_fim valor_mensal status"
    )
    member_columns = (
        "beneficiario_id contrato_id empresa_id data_adesao data_cancelamento"
    )
    return write_extracts(
        tmp_path_factory.mktemp("by_hand"),
        {
            COMPANIES: raw_rows(COMPANIES, "empresa_id", [(1,), (2,), (3,)]),
            CONTRACTS: raw_rows(CONTRACTS, contract_columns, contracts),
            MEMBERS: raw_rows(MEMBERS, member_columns, members),
            CLAIMS: raw_rows(
                CLAIMS, "beneficiario_id data_evento valor_sinistro", claims
            ),
        },
    )


def test_counts_premium_and_claims_in_months_overlapping_contract_term(spark, folder):
    assert_same_rows(
        reports.loss_ratio_by_company(spark, folder).drop("empresa_nome"),
        [(1, 11_200, 7 * 1000 + 3 * 3000, 0.7, 1), (2, 0, 500, 0.0, 2)],
    )


def test_as_of_date_period_and_thresholds_are_configurable(spark, folder):
    july_portfolio = RawPortfolio(spark, folder, as_of=date(2024, 7, 10))
    thresholds = RiskThresholds(alert=500, critical=600)
    bands_df = reports.company_risk_bands(
        spark, july_portfolio, months=2, thresholds=thresholds
    )
    assert_same_rows(
        bands_df.select("empresa_id", "loss_pct", "risk_band"), [(1, 550.05, "alert")]
    )


def test_reconciliation_accounts_for_every_claim(spark, folder):
    components_df = reports.claim_reconciliation(spark, folder)
    assert dict(components_df.select("component", "cost").collect()) == {
        "window_edge": 1,
        "no_term": 50,
        "before_term": 0,
        "after_term": 34,
        "allocated": 11_200,
    }


def test_post_term_claims_are_reassigned_to_contract_in_force(spark, folder):
    actual = reports.reassign_post_term_claims(spark, folder)
    assert_same_rows(
        actual.select("valor_sinistro", "new_contrato_id"), [(30, None), (4, 11)]
    )


def test_company_without_exposure_is_reported(spark, folder):
    assert_same_rows(
        reports.claims_without_exposure(spark, folder), [(3, None, 1, 1, 50)]
    )


def test_one_day_of_coverage_counts_as_active_month(spark, folder):
    active_df = tables.active_lives_monthly(spark, folder).filter("vidas_ativas > 0")
    lives = {3: 1, 4: 1, 5: 2, 6: 1, 7: 1, 8: 1, 9: 1}
    assert_same_rows(
        active_df, [(10, f"2024-{month:02}", count) for month, count in lives.items()]
    )


def test_only_first_and_last_months_are_prorated(spark, folder):
    prorated_df = reports.prorated_premium(spark, folder).filter(
        "prorated_premium < full_premium"
    )
    assert_same_rows(
        prorated_df.select("ano_mes", "days_in_force", "prorated_premium"),
        [
            ("2025-01", 14, Decimal("451.61")),
            ("2025-04", 27, Decimal("2700.00")),
            ("2025-06", 1, Decimal("16.67")),
        ],
    )


def test_summarizes_post_term_claims_and_adds_covered_claims_to_loss_ratio(
    spark, folder
):
    # The claims occur 18 and 80 days after the term ends; only the second is in the renewed term.
    expected_metrics = (2, 34, 49.0, 1, 4, 400 / 34)
    assert_same_rows(
        reports.post_term_claims(spark, folder),
        [("all", None, *expected_metrics), ("status", "RENOVADO", *expected_metrics)],
    )
    assert_same_rows(
        reports.repaired_loss_ratio(spark, folder),
        [
            (1, 16_000, 11_200, 4, 0.7, 0.70025, "alert"),
            (2, 500, 0, 0, 0.0, 0.0, "acceptable"),
        ],
    )


def test_employer_ranking_includes_companies_without_premium(spark, folder):
    assert_same_rows(
        reports.employer_risk_ranking(spark, folder).drop(
            "empresa_nome", "setor", "porte"
        ),
        [
            (1, 11_234, 16_000, 0.702125, "alert", 1, -4766, 3, "alert"),
            (2, 0, 500, 0.0, "acceptable", 2, -500, 2, "acceptable"),
            (3, 50, 0, None, None, 3, 50, 1, None),
        ],
    )


def test_open_ended_term_is_clipped_before_expanding_to_months(
    spark, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        loss_ratio, "materialize", lambda df: plans.append(physical_plan(df)) or df
    )
    columns = "contrato_id vigencia_inicio vigencia_fim valor_mensal"
    contracts = raw_rows(CONTRACTS, columns, [(1, "2024-01-01", "9999-12-31", 10)])
    actual = reports.monthly_portfolio_trend(
        spark, write_extracts(tmp_path, {CONTRACTS: contracts})
    )
    months = [f"{2024 + index // 12}-{index % 12 + 1:02}" for index in range(18)]
    assert_same_rows(
        actual.select("ano_mes", "earned_premium"), [(month, 10) for month in months]
    )
    assert f", {2025 * 12 + 5}) AS last_month" in plans[0]
