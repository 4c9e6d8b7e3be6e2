"""Out-of-time validation of the high-cost prediction model."""

from __future__ import annotations

from datetime import date

import pytest

from coverlake import RawPortfolio, reports
from coverlake.functions.cleaning import clean_date
from coverlake.plans.entities import CLAIMS, ENTITIES, MEMBERS
from tests.brute_force import area_under_roc
from tests.odd_portfolio import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    query_sql_definitions,
    raw_row,
    write_extracts,
)


def collect_scores(spark, folder):
    predictions = reports.high_cost_prediction(spark, folder)
    return dict(predictions.select("beneficiario_id", "score").collect())


def test_model_auc_exceeds_prior_cost_baseline(spark, medium_folder):
    predictions = reports.high_cost_prediction(spark, medium_folder).toPandas()
    assert predictions.score.between(0, 1).all()
    assert 0.5 < predictions.score.mean() / predictions.high_cost.mean() < 2
    baseline_auc = area_under_roc(predictions.prior_cost, predictions.high_cost)
    assert area_under_roc(predictions.score, predictions.high_cost) > baseline_auc


def test_prior_costs_and_labels_match_sql(spark, odd_folder):
    expected = query_sql_definitions(
        """SELECT beneficiario_id, coalesce(sum(valor_sinistro) FILTER (period = 2024), 0)::DOUBLE,
            coalesce(sum(valor_sinistro) FILTER (period = 2025), 0) > 150000
        FROM (SELECT *, year(data_evento + INTERVAL 6 MONTH) AS period FROM silver_claims)
        SEMI JOIN members USING (beneficiario_id)
        GROUP BY ALL HAVING bool_or(period = 2024)""",
        odd_folder,
    )
    actual = reports.high_cost_prediction(spark, odd_folder).where(
        "score BETWEEN 0 AND 1"
    )
    actual = actual.selectExpr("beneficiario_id", "double(prior_cost)", "high_cost")
    assert_same_rows(actual, expected.itertuples(index=False))


def test_outcome_period_data_does_not_leak_into_scores(spark, spread_spark, tmp_path):
    def write_portfolio(name, cancel_date, outcome_claims):
        rows = generate_edge_case_rows(seed=2)
        rows[MEMBERS].append(
            raw_row(MEMBERS, beneficiario_id=900, data_cancelamento=cancel_date)
        )
        rows[CLAIMS].append(
            raw_row(CLAIMS, beneficiario_id=900, data_evento="2024-06-30")
        )
        rows[CLAIMS] += outcome_claims
        return write_extracts(tmp_path / name, rows)

    large_claims = [
        raw_row(
            CLAIMS,
            beneficiario_id=member,
            data_evento="2024-07-01",
            valor_sinistro=10**6,
        )
        for member in (900, *range(0, 200, 3))
    ]
    baseline = collect_scores(spark, write_portfolio("quiet", None, []))
    assert len(set(baseline.values())) > 10
    assert (
        collect_scores(
            spread_spark, write_portfolio("eventful", "2024-07-01", large_claims)
        )
        == baseline
    )


def test_scores_are_calibrated_with_one_year_of_history(spark, medium_folder):
    full_portfolio = RawPortfolio(spark, medium_folder)
    extracts = {entity.raw_table: full_portfolio.raw(entity) for entity in ENTITIES}
    is_recent = clean_date("data_evento") >= date(2023, 7, 1)
    extracts[CLAIMS.raw_table] = extracts[CLAIMS.raw_table].where(is_recent)
    predictions = reports.high_cost_prediction(
        spark, RawPortfolio(spark, extracts)
    ).toPandas()
    assert 0.7 < predictions.score.mean() / predictions.high_cost.mean() < 1.5
    baseline_auc = area_under_roc(predictions.prior_cost, predictions.high_cost)
    assert (
        area_under_roc(predictions.score, predictions.high_cost) > baseline_auc - 0.03
    )


def test_falls_back_to_smoothed_base_rate_without_training_examples(
    spark, tmp_path, empty_folder
):
    rows = {
        MEMBERS: [raw_row(MEMBERS, beneficiario_id=member) for member in range(4)],
        CLAIMS: [
            raw_row(
                CLAIMS,
                beneficiario_id=m,
                data_evento="2024-01-01",
                valor_sinistro=100**m,
            )
            for m in range(4)
        ],
    }
    base_rate = pytest.approx((1 + 1) / (4 + 2), abs=1e-4)
    assert collect_scores(spark, write_extracts(tmp_path, rows)) == dict.fromkeys(
        range(4), base_rate
    )
    assert collect_scores(spark, empty_folder) == {}


def test_all_negative_labels_give_low_nonzero_scores(spark, tmp_path):
    rows = {
        MEMBERS: [raw_row(MEMBERS, beneficiario_id=member) for member in range(8)],
        CLAIMS: [
            raw_row(CLAIMS, beneficiario_id=m, data_evento="2023-08-01")
            for m in range(8)
        ],
    }
    assert all(
        0 < score < 0.1
        for score in collect_scores(spark, write_extracts(tmp_path, rows)).values()
    )
