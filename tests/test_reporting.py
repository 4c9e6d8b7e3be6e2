"""Tests that reports served from the gold layer match those computed from raw extracts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from coverlake import Lakehouse, reports, scratch_scope
from coverlake.jobs.reporting import GOLD_REPORTS, control_totals, publish_reports
from coverlake.plans.entities import CLAIMS, COMPANIES, CONTRACTS, MEMBERS
from coverlake.plans.usage import member_usage
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    raw_rows,
    write_extracts,
)


def refreshed(spark, extracts):
    lakehouse = Lakehouse(spark)
    lakehouse.ingest_parquet(extracts)
    lakehouse.rebuild()
    return lakehouse


@pytest.fixture(scope="module")
def gold_only(spark, spread_spark, odd_folder):
    """A refreshed lakehouse with no access to its bronze and silver layers."""
    lakehouse = refreshed(spark, odd_folder)
    layers = {"bronze": "absent", "silver": "absent", "gold": lakehouse.gold.namespace}
    return Lakehouse(spread_spark, lakehouse.root, **layers)


@pytest.fixture(scope="module")
def published(gold_only):
    """Publish all gold reports, overwriting an earlier result, and return their tables."""
    publish_reports(
        gold_only, chosen={"technical_loss": lambda spark, source: spark.range(3)}
    )
    return publish_reports(gold_only, chosen=GOLD_REPORTS).tables()


def test_loss_ratio_pushes_down_twelve_month_filter_and_skips_claims(gold_only):
    report = reports.company_risk_bands(gold_only.spark, gold_only.gold_portfolio())
    assert "GreaterThanOrEqual(sk_mes_competencia,20240701)" in physical_plan(report)
    assert not any("utilizacao" in file for file in report.inputFiles())


def test_portfolio_is_reusable_across_scratch_scopes(gold_only):
    gold = gold_only.gold_portfolio()
    for _ in range(2):
        with scratch_scope():
            assert reports.expiring_contracts(gold_only.spark, gold).count() > 0


def test_member_aggregates_are_reused_within_scratch_scope(gold_only):
    gold = gold_only.gold_portfolio()
    for _ in range(2):
        with scratch_scope():
            first, second = member_usage(gold), member_usage(gold, "idade")
            assert set(first.inputFiles()) == set(second.inputFiles())
            assert not any("fct_utilizacao" in file for file in second.inputFiles())
            assert second.count() > 0


def test_gold_portfolio_rejects_report_requiring_silver(gold_only):
    with pytest.raises(TypeError, match="silver_"):
        reports.exposure_adjusted_usage(gold_only.spark, gold_only.gold_portfolio())


def test_claim_cost_is_complete_despite_snapshot_decimal_overflow(spark, tmp_path):
    contract_cols = "contrato_id empresa_id vigencia_inicio vigencia_fim valor_mensal"
    claims = [(event_id, 3, "2025-01-09", 9 * 10**15) for event_id in range(2)]
    rows = {
        COMPANIES: raw_rows(COMPANIES, "empresa_id", [(1,)]),
        CONTRACTS: raw_rows(
            CONTRACTS, contract_cols, [(2, 1, "2025-01-01", "2025-02-28", 100)]
        ),
        MEMBERS: raw_rows(MEMBERS, "beneficiario_id contrato_id", [(3, 2)]),
        CLAIMS: raw_rows(
            CLAIMS, "evento_id beneficiario_id data_evento valor_sinistro", claims
        ),
    }
    gold = refreshed(spark, write_extracts(tmp_path, rows)).gold_portfolio()
    snapshot = gold.tables["fct_mensal_contrato"].select(
        "ano_mes", "valor_sinistros_mes"
    )
    assert_same_rows(snapshot, [("2025-01", None), ("2025-02", 0)])
    assert reports.loss_ratio_by_company(spark, gold).first().claim_cost == 18 * 10**15


def test_control_totals_convert_strings_dates_and_booleans_to_numbers(spark):
    rows = [
        ("ação", date(1970, 1, 11), True, Decimal("-0.25")),
        ("", None, False, None),
    ]
    df = create_df(
        spark, rows, "name string, day date, flag boolean, amount decimal(18,2)"
    )
    expected = [("name", 2, 2, 4.0), ("day", 2, 1, 10.0)]
    expected += [("flag", 2, 2, 1.0), ("amount", 2, 1, -0.25)]
    assert_same_rows(
        control_totals({"full": df, "empty": df.select("name").limit(0)}),
        [("empty", "name", 0, 0, 0.0), *(("full", *row) for row in expected)],
    )
