"""Compare the statistical reports with in-memory reference results over SQL-defined inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from coverlake import reports
from coverlake.reports import segments
from tests import brute_force
from tests.support import assert_same_rows, query_sql_definitions

MEMBER_MEASURES_SQL = """
SELECT * FROM member_features JOIN (
    SELECT beneficiario_id, count(*) FILTER (tipo_evento = 'INTERNACAO') AS admissions,
        count(*) FILTER (grupo_evento = 'URGENCIA') AS urgent,
        count(*) FILTER (grupo_evento = 'ELETIVO') AS elective,
        count(*) FILTER (grupo_evento = 'DIAGNOSTICO') AS diagnostic
    FROM classified_claims GROUP BY ALL
) USING (beneficiario_id)
"""


@pytest.fixture(scope="module", params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def members(folder):
    return query_sql_definitions(MEMBER_MEASURES_SQL, folder)


@pytest.fixture(scope="module")
def claims(folder):
    return query_sql_definitions("SELECT * FROM classified_claims", folder)


def run_reference_permutation_test(values, labels):
    """Return the observed range of group means, its p-value and its null distribution."""
    values = values.to_numpy(dtype=float)
    codes = pd.factorize(labels)[0]
    observed = brute_force.mean_range(values, codes)
    ranges = brute_force.permuted_ranges(values, codes)
    return observed, (ranges > observed - 1e-9).mean(), ranges


def test_segment_screen(spark, folder, members):
    actual = reports.segment_screen(spark, folder).collect()
    assert sorted(row.dimension for row in actual) == sorted(
        segments.SCREENED_DIMENSIONS
    )
    for row in actual:
        non_null = members.dropna(subset=row.dimension)
        observed, p_value, ranges = run_reference_permutation_test(
            non_null.cost, non_null[row.dimension]
        )
        assert (row.members, row.group_count) == (
            len(non_null),
            non_null[row.dimension].nunique(),
        )
        assert row.observed_range == pytest.approx(observed)
        assert row.p_value == pytest.approx(p_value, abs=0.04)
        assert (
            np.quantile(ranges, 0.93) - 1e-6
            < row.chance_p95
            < np.quantile(ranges, 0.97) + 1e-6
        )
        assert row.significant == (row.p_value < 0.05)


def test_copay_effect(spark, folder, members):
    non_null = members.dropna(subset="flag_coparticipacao")
    has_copay = non_null.flag_coparticipacao.astype(bool)
    actual = reports.copay_effect(spark, folder).collect()
    assert sorted(row.metric for row in actual) == sorted(segments.COPAY_METRICS)
    for metric, *group_stats, p_value in actual:
        with_copay = non_null[metric][has_copay]
        without_copay = non_null[metric][~has_copay]
        expected = [
            len(with_copay),
            len(without_copay),
            with_copay.mean(),
            without_copay.mean(),
        ]
        assert group_stats == pytest.approx(expected)
        assert p_value == pytest.approx(
            run_reference_permutation_test(non_null[metric], has_copay)[1], abs=0.04
        )


def test_usage_spearman(spark, folder, members):
    expected = []
    for x, y in segments.CORRELATED_PAIRS:
        non_null = members.dropna(subset=[x, y])
        rho = brute_force.spearman(non_null[x], non_null[y])
        expected.append(
            (
                x,
                y,
                len(non_null),
                rho,
                brute_force.correlation_tail(rho, len(non_null) - 2),
            )
        )
    assert_same_rows(reports.usage_spearman(spark, folder), expected)


def test_surgery_kruskal_wallis(spark, folder, claims):
    rows = claims[claims.tipo_evento == "CIRURGIA"][
        ["valor_sinistro", "especialidade"]
    ].dropna()
    h = brute_force.kruskal_wallis(rows.valor_sinistro, rows.especialidade)
    dof = rows.especialidade.nunique() - 1
    expected = (len(rows), dof + 1, h, dof, brute_force.chi_square_tail(h, dof))
    assert_same_rows(reports.surgery_kruskal_wallis(spark, folder), [expected])


def test_insurer_tests(spark, folder, members):
    insurers = query_sql_definitions(
        "SELECT mean_price, mean_cost FROM insurer_profile", folder
    ).dropna()
    correlation = insurers.mean_price.corr(insurers.mean_cost)
    expected = [("price_cost", len(insurers), len(insurers), correlation, None)]
    for metric in segments.INSURER_METRICS:
        non_null = members.dropna(subset=[metric, "operadora_nome"])
        h = brute_force.kruskal_wallis(non_null[metric], non_null.operadora_nome)
        dof = non_null.operadora_nome.nunique() - 1
        expected.append(
            (metric, len(non_null), dof + 1, h, brute_force.chi_square_tail(h, dof))
        )
    assert_same_rows(reports.insurer_tests(spark, folder), expected)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder, claims):
    non_null = claims.dropna(subset="valor_sinistro").fillna({"tipo_evento": "no type"})
    actual = reports.approx_claim_quantiles(spark, folder).fillna("no type").collect()
    assert len(actual) == 4 * non_null.tipo_evento.nunique()
    for event_type, percentile, size, estimate in actual:
        amounts = non_null.valor_sinistro[non_null.tipo_evento == event_type]
        assert size == len(amounts)
        assert (amounts < estimate - 1e-6).sum() <= (
            percentile / 100 + 0.005
        ) * size + 1
        assert (amounts < estimate + 1e-6).sum() >= (
            percentile / 100 - 0.005
        ) * size - 1


@pytest.mark.parametrize("dataset", ["medium_folder", "odd_folder"])
def test_approx_distinct_claimants_are_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    exact_counts = query_sql_definitions(
        """SELECT grupo_evento, coalesce(ano_mes, 'all') AS period, count(*) AS claims,
            count(DISTINCT beneficiario_id) AS claimants
        FROM classified_claims JOIN dim_date ON data = data_evento
        WHERE ano_mes BETWEEN '2024-07' AND '2025-06' AND beneficiario_id IS NOT NULL
        GROUP BY grupo_evento, ROLLUP (ano_mes) ORDER BY ALL""",
        folder,
    )
    actual = sorted(reports.approx_distinct_claimants(spark, folder).collect())
    for row, expected in zip(actual, exact_counts.itertuples(index=False), strict=True):
        assert row[:3] == expected[:3]
        assert row.claimants == pytest.approx(expected.claimants, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            reports.segment_screen,
            [(d, 0, 0, *[None] * 4) for d in segments.SCREENED_DIMENSIONS],
        ),
        (
            reports.copay_effect,
            [(m, 0, 0, None, None, None) for m in segments.COPAY_METRICS],
        ),
        (
            reports.usage_spearman,
            [(*pair, 0, None, None) for pair in segments.CORRELATED_PAIRS],
        ),
        (reports.surgery_kruskal_wallis, [(0, 0, None, None, None)]),
        (
            reports.insurer_tests,
            [
                (test, 0, 0, None, None)
                for test in (*segments.INSURER_METRICS, "price_cost")
            ],
        ),
        (reports.approx_claim_quantiles, []),
        (reports.approx_distinct_claimants, []),
    ],
)
def test_empty_portfolio_returns_row_per_statistical_test(
    spark, empty_folder, report, expected
):
    assert_same_rows(report(spark, empty_folder), expected)
