"""Test tables and reports built from :mod:`tests.worked_portfolio` against hand-computed values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from coverlake import reports
from coverlake.jobs import lakehouse, results
from coverlake.plans import tables
from tests.support import assert_same_rows, write_extracts
from tests.worked_portfolio import ROWS

ALFA = "ALFA SAUDE"
VISIT = "PRONTO-SOCORRO"
GENERAL = "CLINICA GERAL"
HEART = "CARDIOLOGIA"


class ExpectedResult(NamedTuple):
    """Expected rows of a query after an optional column selection and row filter."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


SILVER = {
    tables.silver_insurers: ExpectedResult([(1, ALFA), (1, "ZETA"), (2, "BETA")]),
    tables.silver_plans: ExpectedResult(
        [("BASICO", "SIM", 100), ("PLENO", "S", 300), ("ORFAO", None, None)],
        "plano_nome coparticipacao preco_vida_mes",
    ),
    tables.silver_companies: ExpectedResult(
        [(1, "PA"), (2, "SP"), (3, "S. PAULO"), (4, None)], "empresa_id uf"
    ),
    tables.silver_brokers: ExpectedResult(
        [(2, "NUÑEZ", "SUL", "SENIOR", date(2023, 6, 1))], where="corretor_id = 2"
    ),
    tables.silver_contracts: ExpectedResult(
        [
            (100, 1000, 10, "RENOVADO"),
            (101, None, 0, "ATIVO"),
            (200, 4000, 40, "CANCELADO"),
        ],
        "contrato_id valor_mensal num_vidas status",
        "contrato_id < 300",
    ),
    tables.silver_members: ExpectedResult(
        [(1, "F", date(1995, 6, 30)), (3, "M", date(1960, 1, 1)), (5, "F", None)],
        "beneficiario_id sexo data_nascimento",
        "beneficiario_id % 2 = 1",
    ),
    tables.silver_claims: ExpectedResult(
        [
            (1, 1, date(2025, 5, 10), VISIT, GENERAL, 100),
            (2, 1, date(2025, 6, 9), "INTERNACAO", HEART, 1700),
        ],
        where="evento_id < 3",
    ),
    lakehouse.silver_refresh: ExpectedResult(
        [
            ("silver_utilizacao", 8, 7, 5, 0),
            ("silver_beneficiarios", 5, 5, 7, 1),
            ("silver_contratos", 5, 5, 1, 0),
            ("silver_empresas", 4, 4, 4, 0),
            ("silver_corretores", 5, 5, 3, 0),
            ("silver_planos", 3, 3, 3, 1),
            ("silver_operadoras", 3, 3, 0, 0),
        ]
    ),
}

GOLD = {
    tables.dim_company: ExpectedResult(
        [(1, 1, "AA", "VAREJO", "PEQUENA", "PA", date(2020, 2, 1))],
        where="sk_empresa < 2",
    ),
    tables.dim_plan: ExpectedResult(
        [
            (1, 10, "BASICO", 1, ALFA, "AMBULATORIAL", "ENFERMARIA", True, 100),
            (2, 20, "PLENO", 2, "BETA", "HOSPITALAR", "APARTAMENTO", False, 300),
            (3, 30, "ORFAO", 9, None, "HOSPITALAR", None, False, None),
        ]
    ),
    tables.dim_broker: ExpectedResult(
        [(1, 12), (2, 24), (3, 12), (4, 6), (5, -1)], "sk_corretor meses_de_casa"
    ),
    tables.dim_member: ExpectedResult(
        [(1, 30, "29-33", True), (2, 18, "0-18", False), (3, 65, "59+", True)]
        + [(4, None, None, True), (5, None, None, True)],
        "sk_beneficiario idade faixa_etaria flag_ativo",
    ),
    tables.dim_event_kind: ExpectedResult(
        [
            (1, None, None, "ELETIVO", False),
            (2, "CIRURGIA", HEART, "HOSPITALAR", False),
            (3, "EXAME", None, "DIAGNOSTICO", False),
            (4, "INTERNACAO", HEART, "HOSPITALAR", False),
            (5, VISIT, HEART, "URGENCIA", False),
            (6, VISIT, GENERAL, "URGENCIA", True),
        ]
    ),
    tables.dim_date_activity: ExpectedResult(
        [
            (20250601, date(2025, 6, 1), 2025, 6, 2, "2025-06", 0, 2, 1, 0),
            (20250620, date(2025, 6, 20), 2025, 6, 2, "2025-06", 0, 0, 0, 3),
            (20250630, date(2025, 6, 30), 2025, 6, 2, "2025-06", 1, 1, 1, 0),
        ],
        where="sk_data IN (20250601, 20250620, 20250630)",
    ),
    tables.fact_contracts: ExpectedResult(
        [
            (
                20250420,
                20250501,
                20250630,
                1,
                1,
                1,
                100,
                "RENOVADO",
                10,
                1000,
                12_000,
                100,
            ),
            (20250630, 20250630, 20250701, 1, 3, 5, 101, "ATIVO", 0, None, None, None),
        ],
        where="sk_empresa = 1",
    ),
    tables.fact_claims: ExpectedResult(
        [
            (20250510, 1, 1, 1, 6, 1, 100, 100),
            (20250609, 1, 1, 1, 4, 2, 100, 1700),
            (20250512, 2, 2, 1, 5, 3, 100, 200),
            (20250620, 3, 2, 1, 2, 4, 200, 2800),
            (20250620, 4, 3, 2, 3, 5, 300, 1300),
            (None, 1, 1, 1, 6, 6, 100, None),
            (20250620, None, None, None, 1, 7, None, -100),
        ]
    ),
    tables.fact_contract_month: ExpectedResult(
        [
            (20250501, 1, 1, 1, 100, "2025-05", 1000, 2, 300, 2),
            (20250601, 1, 1, 1, 100, "2025-06", 1000, 1, 1700, 1),
            (20250601, 1, 3, 5, 101, "2025-06", None, 0, 0, 0),
            (20250701, 1, 3, 5, 101, "2025-07", None, 0, 0, 0),
            (20250601, 2, 1, 2, 200, "2025-06", 4000, 1, 2800, 1),
            (20250601, 3, 2, 3, 300, "2025-06", 2000, 1, 1300, 1),
            (20250701, 3, 2, 3, 300, "2025-07", 2000, 1, 0, 0),
            (20250601, 4, 2, 4, 400, "2025-06", 2000, 0, 0, 0),
            (20250701, 4, 2, 4, 400, "2025-07", 2000, 0, 0, 0),
        ]
    ),
    tables.claims_monthly: ExpectedResult(
        [(100, "2025-05", 300, 2), (100, "2025-06", 1700, 1)], where="contrato_id = 100"
    ),
    tables.claims_with_member: ExpectedResult(
        [(3, "URGENCIA", 18, False), (7, "ELETIVO", None, None)],
        "evento_id grupo_evento idade flag_ativo",
        "evento_id IN (3, 7)",
    ),
    tables.claims_wide: ExpectedResult(
        [(3, "BB", ALFA, True), (5, "CC", "BETA", False), (7, None, None, None)],
        "evento_id empresa_nome operadora_nome flag_coparticipacao",
        "evento_id IN (3, 5, 7)",
    ),
    lakehouse.gold_refresh: ExpectedResult(
        [
            ("dim_data", 2556, 0, None),
            ("dim_empresa", 4, 0, None),
            ("dim_plano", 3, 0, None),
            ("dim_corretor", 5, 0, None),
            ("dim_beneficiario", 5, 0, None),
            ("dim_evento_saude", 6, 0, None),
            ("fct_contratos", 5, 0, 9000),
            ("fct_utilizacao", 7, 2, 6000),
            ("fct_mensal_contrato", 9, 0, 14_000),
        ]
    ),
    results.sql_over_gold: ExpectedResult(
        [
            (2024, 2, "BETA", 1, 0, 0, 0),
            (2024, 3, "BETA", 1, 0, 0, 0),
            (2025, 2, ALFA, 2, 6000, 4, 4800),
            (2025, 2, "BETA", 0, 4000, 1, 1300),
            (2025, 2, None, 1, 0, 0, 0),
            (2025, 3, "BETA", 0, 4000, 0, 0),
            (2025, 3, None, 0, 0, 0, 0),
        ]
    ),
    results.result_csv_roundtrip: ExpectedResult(
        [
            ("AA", "VAREJO", "PEQUENA", 3, 1800, 2, date(2025, 5, 31)),
            ("BB", "VAREJO", "GRANDE", 2, 3000, 0, date(2025, 5, 1)),
            ("CC", "INDUSTRIA", "GRANDE", 1, 1300, 0, date(2025, 6, 15)),
        ]
    ),
}

DATA_QUALITY = {
    reports.bronze_schema_inference: ExpectedResult(
        [("evento_id", 8, 8, "bigint"), ("valor_sinistro", 7, 6, "string")],
        "column_name filled_count integer_count inferred_type",
        "column_name IN ('evento_id', 'valor_sinistro')",
    ),
    reports.orphan_audit: ExpectedResult(
        [
            ("silver_utilizacao", "beneficiario_id", 7, 0, 1, 1, -100),
            ("silver_beneficiarios", "contrato_id", 5, 0, 1, 1, None),
            ("silver_beneficiarios", "empresa_id", 5, 0, 1, 1, None),
            ("silver_contratos", "empresa_id", 5, 0, 0, 0, 0),
            ("silver_contratos", "plano_id", 5, 0, 0, 0, 0),
            ("silver_contratos", "corretor_id", 5, 0, 0, 0, 0),
            ("silver_planos", "operadora_id", 3, 0, 1, 1, None),
        ]
    ),
    reports.missingness_audit: ExpectedResult(
        [
            ("valor_sinistro", 1, 100 / 6, 1, 0, False),
            ("sexo", 1, 100 / 6, 1, 1, True),
            ("data_cancelamento", 4, 400 / 6, 2, 2, True),
        ],
        where="column_name IN ('valor_sinistro', 'sexo', 'data_cancelamento')",
    ),
    reports.dependency_check: ExpectedResult(
        [
            ("er", "especialidade", "flag_ps_evitavel", 2, 0, True),
            ("all", "especialidade", "flag_ps_evitavel", 2, 0, True),
            ("all", "contrato_id", "sk_empresa", 3, 1, False),
            ("all", "empresa_nome", "porte", 3, 0, True),
        ]
    ),
}

SALES = {
    reports.best_selling_plans: ExpectedResult(
        [
            (1, "BASICO", ALFA, "AMBULATORIAL", 2, 50),
            (2, "ORFAO", None, "HOSPITALAR", 1, 0),
            (3, "PLENO", "BETA", "HOSPITALAR", 1, 20),
        ]
    ),
    reports.sales_mix: ExpectedResult(
        [
            ("operadora_nome", ALFA, 1, 2, 50.0, 2.0, 2.0, 0),
            ("operadora_nome", "BETA", 1, 1, 25.0, 1.0, 1.0, 1),
            ("operadora_nome", None, 1, 1, 25.0, 1.0, 1.0, 1),
            ("segmentacao", "AMBULATORIAL", 1, 2, 50.0, 2.0, 2.0, 0),
            ("segmentacao", "HOSPITALAR", 2, 2, 50.0, 1.0, 1.0, 2),
            ("all", None, 3, 4, 100.0, 4 / 3, 1.0, 2),
        ]
    ),
    reports.premium_by_company: ExpectedResult(
        [(1, "BB", 4000), (2, "CC", 2000), (3, "AA", 1000)],
        "premium_rank empresa_nome monthly_premium",
    ),
    reports.revenue_concentration: ExpectedResult(
        [(3, 7000, 100.0, 100.0, 7000 / 3, 2000.0, 4.0)]
    ),
    reports.revenue_mix: ExpectedResult(
        [
            ("porte", "GRANDE", 2, 6000, 600 / 7, 3000.0),
            ("porte", "PEQUENA", 1, 1000, 100 / 7, 1000.0),
            ("setor", "VAREJO", 2, 5000, 500 / 7, 2500.0),
            ("setor", "INDUSTRIA", 1, 2000, 200 / 7, 2000.0),
        ]
    ),
}

BROKERAGE = {
    reports.contracts_in_force: ExpectedResult(
        [
            (100, 1, 3000),
            (101, 5, None),
            (200, 2, 12_000),
            (300, 3, 6000),
            (400, 4, 6000),
        ],
        "contrato_id corretor_id valor_trimestral",
    ),
    reports.broker_totals: ExpectedResult(
        [
            (2, "NUÑEZ", "SENIOR", 24, 4000, 1, 40, 1),
            (5, "EVA", "JUNIOR", -1, 0, 1, 0, 0),
        ],
        where="corretor_id IN (2, 5)",
    ),
    # Percentiles are 25, 62.5, 62.5, 100 for premium and lives; 62.5, 25, 62.5, 100 for contracts.
    reports.broker_performance_index: ExpectedResult(
        [
            (1, 1000.0, 1.0, 10.0, 37.5),
            (2, 2000.0, 0.5, 20.0, 50.0),
            (3, 2000.0, 1.0, 20.0, 62.5),
            (4, 4000.0, 2.0, 40.0, 100.0),
            (5, None, None, None, None),
        ],
        "corretor_id premium_rate contract_rate lives_rate performance_index",
    ),
    reports.broker_diagnostics: ExpectedResult(
        [
            ("SENIOR", 2, 43.75, 50.0, 1.0, 1.0),
            ("JUNIOR", 2, 81.25, 0.0, None, -1.0),
            (None, 4, 62.5, 25.0, 15 / 19, -9 / 19),
        ]
    ),
    reports.expiring_contracts: ExpectedResult(
        [(100, "past"), (200, "past"), (101, "next"), (300, "next")],
        "contrato_id direction",
    ),
    reports.expiring_contract_labels: ExpectedResult(
        [
            (
                "Zule De Nor-Bra  ·  fim 30/06",
                "R$ 1.000/mês   ·   10 vidas",
                "Renovado (retido)",
            ),
            (
                "Nuñez  ·  fim 01/06",
                "R$ 4.000/mês   ·   40 vidas",
                "Cancelado (perdido)",
            ),
            ("Caio  ·  fim 30/07", "R$ 2.000/mês   ·   20 vidas", "ATIVO"),
            ("Eva  ·  fim 01/07", None, "ATIVO"),
        ],
        "contract_label value_label status_label",
    ),
    reports.value_at_risk: ExpectedResult(
        [
            ("past", 2, 50, 5000, 4000, 1000, 80.0, 15_000),
            ("next", 2, 20, 2000, 0, 0, 0.0, 6000),
        ]
    ),
}

LOSS_RATIOS = {
    reports.technical_loss: ExpectedResult(
        [
            (1, "AA", 2000, 2000, 100.0, "critical", 0, 1),
            (2, "BB", 2800, 4000, 70.0, "alert", -1200, 3),
            (3, "CC", 1300, 2000, 65.0, "watch", -700, 2),
        ]
    ),
    reports.portfolio_risk_summary: ExpectedResult(
        [
            ("all", None, 4, 2, 1, 1, 2, 61.0, 58.75, 67.5),
            ("setor", "VAREJO", 2, 0, 1, 1, 2, 80.0, 85.0, 85.0),
            ("setor", "INDUSTRIA", 2, 2, 0, 0, 0, 32.5, 32.5, 32.5),
            ("porte", "PEQUENA", 1, 0, 0, 1, 1, 100.0, 100.0, 100.0),
            ("porte", "GRANDE", 3, 2, 1, 0, 1, 51.25, 45.0, 65.0),
        ]
    ),
    reports.loss_ratio_without_top_claimant: ExpectedResult(
        [
            (1, 1.0, "critical", 1, 1800, 0.1, "acceptable"),
            (2, 0.7, "alert", 3, 2800, 0.0, "acceptable"),
        ]
    ),
    reports.loss_ratio_by_plan: ExpectedResult(
        [
            (10, "BASICO", ALFA, 100, 2, 4800, 6000, 0.8),
            (20, "PLENO", "BETA", 300, 2, 1300, 4000, 0.325),
            (30, "ORFAO", None, None, 1, 0, 0, None),
        ]
    ),
    reports.earned_vs_annualized: ExpectedResult(
        [(5, 1.2, 1.0, 10_000, 108_000, 6100, 10.8, 0.61, 61 / 1080)]
    ),
    reports.loss_ratio_company_month: ExpectedResult(
        [
            (1, "2025-05", 1000, 100, 0.1, 0.9),
            (1, "2025-06", 1000, 1700, 1.7, 0.9),
            (2, "2025-05", 0, 200, None, 0.75),
            (2, "2025-06", 4000, 2800, 0.7, 0.75),
            (3, "2025-06", 2000, 1300, 0.65, 0.65),
            (4, "2025-06", 2000, 0, 0.0, 0.0),
        ]
    ),
    reports.monthly_portfolio_trend: ExpectedResult(
        [
            ("2025-05", 1, 2, 1000, 300, 2, 150.0, 0.3, None),
            ("2025-06", 5, 3, 9000, 5800, 3, 5800 / 3, 58 / 90, 1),
        ]
    ),
}

# Claims for matched members total 6,100: 2,800 for the one high-cost claimant, 3,300 for the rest.
MEMBER_COSTS = {
    reports.member_features: ExpectedResult(
        [
            (1, 1800, 2, 900.0, 2, "PA", ALFA),
            (2, 200, 1, 200.0, 0, "SP", ALFA),
            (3, 2800, 1, 2800.0, 0, "SP", ALFA),
            (4, 1300, 1, 1300.0, 0, "S. PAULO", "BETA"),
        ],
        "beneficiario_id cost claims ticket avoidable_er uf operadora_nome",
    ),
    reports.lorenz_curve: ExpectedResult(
        [
            (0, None, None, 0.0, 0.0),
            (1, 3, 2800, 25.0, 2800 / 61),
            (2, 1, 1800, 50.0, 4600 / 61),
            (3, 4, 1300, 75.0, 5900 / 61),
            (4, 2, 200, 100.0, 100.0),
        ]
    ),
    reports.top_share: ExpectedResult(
        [
            *((pct, 1, 2800, 2800 / 61) for pct in (1, 2, 5, 10, 20)),
            (50, 2, 4600, 4600 / 61),
        ]
    ),
    reports.hcc_event_mix: ExpectedResult(
        [
            ("CIRURGIA", 100.0, None),
            (VISIT, None, 300 / 33),
            ("INTERNACAO", None, 1700 / 33),
            ("EXAME", None, 1300 / 33),
        ]
    ),
    reports.hcc_specialty_gap: ExpectedResult(
        [(HEART, 100.0, 1900 / 33, 1400 / 33), (GENERAL, None, 100 / 33, None)]
    ),
    reports.hcc_demographics: ExpectedResult(
        [
            ("cancelled", "yes", "HCC", 1, 2800, 100.0, 100.0),
            ("cancelled", "yes", "Demais", 1, 200, 100 / 3, 200 / 33),
            ("cancelled", "no", "Demais", 2, 3100, 200 / 3, 3100 / 33),
        ],
        where="dimension = 'cancelled'",
    ),
    reports.insurer_profile: ExpectedResult(
        [
            (ALFA, 3, 1600.0, 1800.0, 4 / 3, 100.0),
            ("BETA", 1, 1300.0, 1300.0, 1.0, 300.0),
        ]
    ),
    reports.standardized_usage: ExpectedResult(
        [(1, 3**0.5), *((member_id, -(3**-0.5)) for member_id in (2, 3, 4))],
        "beneficiario_id z_claims",
    ),
}

# There are seven claims totaling 6,000, including the orphan claim.
CARE = {
    reports.cost_by_event_type: ExpectedResult(
        [
            (VISIT, 2, 300, 150.0, 200 / 7, 5.0),
            ("INTERNACAO", 1, 1700, 1700.0, 100 / 7, 1700 / 60),
            ("CIRURGIA", 1, 2800, 2800.0, 100 / 7, 2800 / 60),
            ("EXAME", 1, 1300, 1300.0, 100 / 7, 1300 / 60),
        ]
    ),
    reports.cost_by_specialty: ExpectedResult(
        [
            (HEART, 3, 4700, 4700 / 3, 4700 / 60, 40.0),
            (GENERAL, 1, 100, 100.0, 100 / 60, 40.0),
        ]
    ),
    reports.cost_by_event_group: ExpectedResult(
        [
            ("URGENCIA", 2, 300, 150.0, 200 / 7, 5.0, 30),
            ("HOSPITALAR", 2, 4500, 2250.0, 200 / 7, 75.0, 450),
            ("DIAGNOSTICO", 1, 1300, 1300.0, 100 / 7, 1300 / 60, 130),
            ("ELETIVO", 1, -100, -100.0, 100 / 7, -100 / 60, -10),
        ]
    ),
    reports.claim_report_labels: ExpectedResult(
        [
            (2, "Internação", "Cardiologia", "09/06", "1.700,00"),
            (6, "Pronto-socorro", "Clínica geral", None, None),
            (7, None, None, "20/06", "-100,00"),
        ],
        where="evento_id IN (2, 6, 7)",
    ),
    reports.er_usage_summary: ExpectedResult(
        [
            ("er", 3, 300, 150.0, 300 / 7, 5.0, 100.0),
            ("avoidable", 2, 100, 100.0, 200 / 7, 100 / 60, 200 / 3),
            ("not_avoidable", 1, 200, 200.0, 100 / 7, 200 / 60, 100 / 3),
        ]
    ),
    reports.er_flag_by_specialty: ExpectedResult(
        [(GENERAL, 2, 0, 2, 1), (HEART, 0, 1, 1, 2)]
    ),
    reports.er_recurrence: ExpectedResult([(2, 1, 1, 25.0, 100.0, False)]),
}

EXPECTED_RESULTS = (
    SILVER | GOLD | DATA_QUALITY | SALES | BROKERAGE | LOSS_RATIOS | MEMBER_COSTS | CARE
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected query.

    Queries run concurrently because a single query leaves most cores idle.
    """
    folder = write_extracts(tmp_path_factory.mktemp("worked"), ROWS)

    def run_query(query):
        _, columns, predicate = EXPECTED_RESULTS[query]
        return query(spark, folder).filter(predicate).select(*columns.split()).collect()

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query := item.callspec.params["query"]): pool.submit(run_query, query)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(outcomes, query):
    assert_same_rows(outcomes[query].result(), EXPECTED_RESULTS[query].rows)
