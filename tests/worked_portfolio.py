"""A synthetic portfolio small enough to calculate every expected result by hand.

Companies 1, 2 and 3 have loss ratios of exactly 100%, 70% and 65%. Member 2 works for company 2
but is covered by a contract of company 1. Member 5 and the last claim are orphan records.
"""

from __future__ import annotations

from coverlake.plans.entities import (
    BROKERS,
    CLAIMS,
    COMPANIES,
    CONTRACTS,
    INSURERS,
    MEMBERS,
    PLANS,
)
from tests.support import raw_rows

_VALUES = {
    INSURERS: [(1, "Alfa Saúde"), (1, "Zeta"), (2, " Beta ")],
    PLANS: [
        (10, 1, "Básico", "Ambulatorial", "Enfermaria", "Sim", "R$ 100,00"),
        (20, 2, "Pleno", "Hospitalar", "Apartamento", "S", 300),
        (30, 9, "Órfão", "Hospitalar", None, None, "caro"),
    ],
    COMPANIES: [
        ("EMP-1", "aa", "Varejo", "Pequena", "Pará", "01/02/2020"),
        (2, "bb", "Varejo", "Grande", "sp", None),
        (3, "cc", "Indústria", "Grande", "S. Paulo", None),
        (4, "dd", "Indústria", "Grande", None, None),
    ],
    BROKERS: [
        (1, "Zule de Nor-Bra", "Sul", "Sênior", "2024-06-30"),
        (2, "Nuñez", "Sul", "Sênior", "2023-06-01"),
        (3, "Caio", None, "Júnior", "01-06-2024"),
        (4, "Dora", None, "Júnior", "2024-12-31"),
        (5, "Eva", None, "Júnior", "2025-07-15"),
    ],
    CONTRACTS: [
        (
            100,
            1,
            10,
            1,
            "2025-04-20",
            "2025-05-01",
            "2025-06-30",
            "R$ 1.000,00",
            10,
            "Renovado",
        ),
        (101, 1, 30, 5, "2025-06-30", "2025-06-30", "2025-07-01", None, 0, "Ativo"),
        (
            200,
            2,
            10,
            2,
            "2025-05-20",
            "2025-06-01",
            "2025-06-01",
            4000,
            " 40 ",
            "Cancelado",
        ),
        (300, 3, 20, 3, "2024-07-01", "2025-06-15", "2025-07-30", 2000, 20, "Ativo"),
        (400, 4, 20, 4, "2024-06-30", "2025-06-01", "2025-07-31", 2000, 20, "Ativo"),
    ],
    MEMBERS: [
        (1, 100, 1, "feminino", "titular", "1995-06-30", "2025-05-31", None),
        (2, 100, 2, "M", "dependente", "2006-07-01", "2025-05-01", "2025-05-15"),
        (3, 200, 2, "Masculino", "titular", "1960-01-01", "2025-06-01", "2025-07-01"),
        (4, 300, 3, None, "titular", None, "2025-06-15", None),
        (5, 999, 8, "F", "titular", "30/02/1990", None, None),
    ],
    CLAIMS: [
        (1, 1, "2025-05-10", "Pronto-socorro", "Clínica geral", 100),
        (1, 1, "2025-05-10", "Pronto-socorro", "Clínica geral", 100),
        (2, 1, "09/06/2025", "Internação", "Cardiologia", "R$ 1.700,00"),
        (3, 2, "2025-05-12", "Pronto-socorro", "Cardiologia", 200),
        (4, 3, "2025-06-20", "Cirurgia", "Cardiologia", 2800),
        (5, 4, "2025-06-20", "Exame", None, 1300),
        (6, 1, None, "Pronto-socorro", "Clínica geral", None),
        (7, 77, "2025-06-20", None, None, -100),
    ],
}

ROWS = {
    entity: raw_rows(entity, " ".join(entity.columns), _VALUES[entity])
    for entity in _VALUES
}
