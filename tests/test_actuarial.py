"""Test cost drivers against hand-computed values and the projection against a least squares fit."""

from __future__ import annotations

import numpy as np
import pytest

from coverlake import reports
from coverlake.plans.entities import CLAIMS, CONTRACTS, INSURERS, MEMBERS, PLANS
from tests.support import (
    assert_same_rows,
    query_sql_definitions,
    raw_rows,
    write_extracts,
)


def test_cost_drivers_separate_age_utilization_and_price(spark, tmp_path):
    # The mean claim is 200. At that price, the younger age band costs 200 over 4 member-months
    # and the older band costs 600 over 2.
    young_dob, old_dob = "2010-01-01", "1950-01-01"
    members = [
        (1, 1, young_dob, "2025-05-01"),
        (2, 2, young_dob, "2025-05-01"),
        (3, 2, old_dob, "2025-05-31"),
    ]
    claims = [(1, "2025-05-01", 50), (1, "2025-04-30", 999), (2, "2025-06-01", None)]
    claims += [(3, f"2025-05-0{day}", 250) for day in (1, 2, 3)]
    member_columns = "beneficiario_id contrato_id data_nascimento data_adesao"
    rows = {
        INSURERS: raw_rows(
            INSURERS, "operadora_id operadora_nome", [(1, "A"), (2, "B")]
        ),
        PLANS: raw_rows(PLANS, "plano_id operadora_id", [(1, 1), (2, 2)]),
        CONTRACTS: raw_rows(CONTRACTS, "contrato_id plano_id", [(1, 1), (2, 2)]),
        MEMBERS: raw_rows(MEMBERS, member_columns, members),
        CLAIMS: raw_rows(CLAIMS, "beneficiario_id data_evento valor_sinistro", claims),
    }
    assert_same_rows(
        reports.insurer_cost_drivers(spark, write_extracts(tmp_path, rows)),
        [
            ("A", 2, 1, 50, 200.0, 100.0, 0.375, 2.0, 0.25),
            ("B", 4, 3, 750, 600.0, 700.0, 1.3125, 6 / 7, 1.25),
        ],
    )


def test_projection_matches_least_squares_fit_of_history(spark, small_folder):
    history = query_sql_definitions(
        """SELECT ano_mes, count(DISTINCT m.beneficiario_id) AS lives,
            coalesce(sum(valor_sinistro) FILTER (grupo_evento = 'HOSPITALAR'), 0) AS cost
        FROM covered_months m LEFT JOIN classified_claims c
            ON c.beneficiario_id = m.beneficiario_id AND strftime(data_evento, '%Y-%m') = ano_mes
        WHERE ano_mes BETWEEN '2022-07' AND '2025-06' GROUP BY ano_mes ORDER BY ano_mes""",
        small_folder,
    )
    actual = reports.claim_cost_projection(spark, small_folder).toPandas()
    assert len(actual) == 192
    actual = actual[actual.grupo_evento == "HOSPITALAR"].sort_values("ano_mes")
    assert actual.lives[:36].tolist() == history.lives.tolist()
    assert actual[36:][["lives", "cost", "pmpm"]].isna().all(axis=None)

    months = np.arange(48)
    trend_terms = np.column_stack([months**0, months])
    month_dummies = np.eye(12)[months % 12]
    seasonal_terms = month_dummies[:, 1:] - month_dummies[:, :1]
    coefs = np.linalg.lstsq(
        np.hstack([trend_terms, seasonal_terms])[:36], history.cost / history.lives
    )[0]
    assert actual.trend.tolist() == pytest.approx(trend_terms @ coefs[:2])
    assert actual.seasonal.tolist() == pytest.approx(seasonal_terms @ coefs[2:])
    assert actual.expected_pmpm.tolist() == pytest.approx(
        trend_terms @ coefs[:2] + seasonal_terms @ coefs[2:]
    )


def test_projection_is_null_when_a_month_has_no_exposure(spark, tmp_path):
    members = raw_rows(MEMBERS, "beneficiario_id data_adesao", [(1, "2022-08-01")])
    actual = reports.claim_cost_projection(
        spark, write_extracts(tmp_path, {MEMBERS: members})
    )
    assert_same_rows(
        actual.groupBy(
            "lives", "cost", "pmpm", "trend", "seasonal", "expected_pmpm"
        ).count(),
        [(0, 0, *[None] * 4, 4), (1, 0, 0.0, *[None] * 3, 140), (*[None] * 6, 48)],
    )
