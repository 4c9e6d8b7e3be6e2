"""A small synthetic portfolio covering most data quality issues the extracts can have.

All names, IDs and malformed values are fictitious. Values are sampled from short lists, so
ties, duplicate IDs and the boundary dates of every reporting period occur often.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import cycle

from coverlake.plans.entities import (
    BROKERS,
    CLAIMS,
    COMPANIES,
    CONTRACTS,
    INSURERS,
    MEMBERS,
    PLANS,
    Entity,
)

INVALID_VALUES = (
    None,
    None,
    "",
    " ",
    "N/D",
    "9" * 24,
    "30/02/2024",
    "5/3/2024",
    "2.450.300",
)
BOUNDARY_DATES = tuple(
    map(
        date.fromisoformat,
        (
            *(
                "2020-12-31",
                "2021-01-01",
                "2023-06-30",
                "2023-07-01",
                "2024-02-29",
                "2024-06-30",
            ),
            *(
                "2024-07-01",
                "2025-03-31",
                "2025-04-01",
                "2025-05-31",
                "2025-06-01",
                "2025-06-30",
            ),
            *("2025-07-01", "2025-07-30", "2025-07-31", "2027-12-31", "2028-01-01"),
        ),
    )
)
EVENT_TYPES = (
    *("Pronto-Socorro", "pronto-socorro ", "PRONTO-SOCORRO", "Pronto-Socorro\t"),
    *("Internação", "INTERNACAO", "Cirurgia", "cirurgia", "Exame", "Exame de Imagem"),
    *("Exame  de  Imagem", "Consulta", "Terapia ", "do Remoção"),
)
SPECIALTIES = (
    "Clínica Geral",
    "pediatria",
    "Nutrição",
    "Oncologia",
    "Ortopedia",
    'a, "b"\\\nc da',
)
AMOUNTS = (
    *(
        "100.00",
        "R$ 100,00",
        "0",
        "0,005",
        "-100,00",
        "R$ -1.234,565",
        "R$ 1.234",
        "1,234.56",
    ),
    *(" R$  700,00 ", "650", "1e3", "R$ 64.000,10", "R$ 180.000,00"),
)
PREMIUMS = ("1000", "R$ 1.000,00", "100.01", "0", "-50,00", "3333.33", "R$ 16.782,14")
COMPANY_NAMES = (
    *(
        "Empresa A1 Ltda",
        "empresa  a1\tltda",
        "Empresa B_2 Ltda - Filial",
        "Empresa Ñ Ltda",
    ),
    *(
        'Grupo "X", Comércio\\\r\nS.A.',
        "Empresa C3 Ltda",
        "Empresa D4 Ltda",
        "\U0001f3e5",
        "Ａ",
    ),
)


def generate_edge_case_rows(seed: int) -> dict[Entity, list[tuple]]:
    """Generate rows for all seven extracts, skewed so one member has a third of the claims."""
    rng = random.Random(seed)

    def one_of(*values: str | None) -> Callable[[], str | None]:
        return lambda: rng.choice(values)

    def format_id(number: int) -> str:
        return rng.choice(("{}", "{}", "ID-{}", " {} ", "00{}")).format(number)

    def primary_key(max_id: int) -> Callable[[], str]:
        ids = cycle(range(max_id, 0, -1))
        return lambda: format_id(next(ids))

    def foreign_key(max_id: int, hot_key_rate: float = 0) -> Callable[[], str]:
        return lambda: format_id(
            1 if rng.random() < hot_key_rate else rng.randint(1, max_id)
        )

    def random_date(
        start: date, end: date, boundary_rate: float = 0.2
    ) -> Callable[[], str]:
        def generate() -> str:
            sampled = start + timedelta(days=rng.randint(0, (end - start).days))
            sampled = (
                rng.choice(BOUNDARY_DATES) if rng.random() < boundary_rate else sampled
            )
            return sampled.strftime(rng.choice(("%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y")))

        return generate

    def generate_rows(
        num_rows: int, *generators: Callable[[], str | None]
    ) -> list[tuple]:
        rows = [
            tuple(
                rng.choice(INVALID_VALUES) if rng.random() < 0.05 else generate()
                for generate in generators
            )
            for _ in range(num_rows)
        ]
        return [
            *rows,
            *rng.choices(rows, k=num_rows // 10),
            *[(None,) * len(generators)] * 2,
        ]

    generate_cancellation_date = random_date(date(2023, 1, 1), date(2025, 12, 31))
    table_specs: dict[Entity, tuple[int, Sequence[Callable[[], str | None]]]] = {
        INSURERS: (
            10,
            [
                primary_key(6),
                one_of("Vida Saúde", "VIDA SAUDE", "Sol", "Aurora", "Lume"),
            ],
        ),
        PLANS: (
            30,
            [
                primary_key(20),
                foreign_key(7),
                one_of("Básico", "Pleno", "Ouro", "Prata"),
                one_of("Hospitalar", "Ambulatorial", "Hospitalar + Obstetrícia"),
                one_of("Enfermaria", "apartamento"),
                one_of("Sim", " sim ", "Não", "S"),
                one_of("100", "R$ 250,50", "99.99"),
            ],
        ),
        BROKERS: (
            30,
            [
                primary_key(22),
                one_of("Ana Peña", "João", "Zé da Silva"),
                one_of("Sul", "norte"),
                one_of("Júnior", "Pleno", "sênior"),
                random_date(date(2024, 10, 1), date(2025, 7, 20)),
            ],
        ),
        COMPANIES: (
            50,
            [
                primary_key(36),
                one_of(*COMPANY_NAMES),
                one_of("Saúde", "Indústria", "Varejo"),
                one_of("Média", "Pequena ", "GRANDE"),
                one_of("sp", "São Paulo", "Pará", "paraná", "S. Paulo"),
                random_date(date(2015, 1, 1), date(2024, 1, 1)),
            ],
        ),
        CONTRACTS: (
            150,
            [
                primary_key(120),
                foreign_key(38, hot_key_rate=0.3),
                foreign_key(21),
                foreign_key(23),
                random_date(date(2024, 3, 1), date(2025, 7, 10)),
                random_date(date(2023, 6, 1), date(2025, 5, 1)),
                random_date(date(2024, 5, 1), date(2025, 12, 1), boundary_rate=0.4),
                one_of(*PREMIUMS),
                one_of("1", "2", "3", " 8 ", "+6", "0", "-1", "12 vidas", "12.0"),
                one_of("Ativo", "Renovado", "RENOVADO ", "cancelado", "Em revisão"),
            ],
        ),
        MEMBERS: (
            400,
            [
                primary_key(320),
                foreign_key(125, hot_key_rate=0.2),
                foreign_key(38),
                one_of("F", "m", " feminino", "Masculino", "não informado"),
                one_of("Titular", "dependente"),
                random_date(date(1945, 1, 1), date(2024, 1, 1), boundary_rate=0.1),
                random_date(date(2022, 1, 1), date(2025, 7, 10)),
                lambda: generate_cancellation_date() if rng.random() < 0.4 else None,
            ],
        ),
        CLAIMS: (
            2500,
            [
                primary_key(2400),
                foreign_key(340, hot_key_rate=1 / 3),
                random_date(date(2022, 7, 1), date(2025, 7, 10)),
                one_of(*EVENT_TYPES),
                one_of(*SPECIALTIES),
                one_of(*AMOUNTS),
            ],
        ),
    }
    return {
        entity: generate_rows(num_rows, *generators)
        for entity, (num_rows, generators) in table_specs.items()
    }
