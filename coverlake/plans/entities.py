"""Definitions of the seven source extracts and their per-column cleaning rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.cleaning import (
    clean_code,
    clean_count,
    clean_date,
    clean_id,
    clean_label,
    clean_money,
    clean_sex,
    clean_state,
)
from coverlake.operators.dedup import count_duplicates
from coverlake.operators.joins import fits_broadcast


@dataclass(frozen=True)
class Conventions:
    """Cleaning options that vary between teams. The defaults modify the data the least.

    Attributes:
        collapse_spaces: whether to collapse repeated spaces within labels.
        merge_cleaned_copies: whether to deduplicate rows that are identical only after cleaning.
        unknown_age_band: the age band for members without a birth date.
    """

    collapse_spaces: bool = False
    merge_cleaned_copies: bool = False
    unknown_age_band: str | None = None


STANDARD_CONVENTIONS = Conventions()


@dataclass(frozen=True)
class Entity:
    """A source extract and its cleaning rules.

    The order of ``rules`` matters. The first column is the entity's id, and deduplication by id
    keeps the row that sorts first by the remaining columns.
    """

    name: str
    rules: Mapping[str, Callable[[str], Column]] = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        """The columns required in every extract of this entity."""
        return list(self.rules)

    @property
    def id_column(self) -> str:
        """The entity's natural key column."""
        return self.columns[0]

    @property
    def raw_table(self) -> str:
        """The name of the entity's bronze table."""
        return f"raw_{self.name}"

    @property
    def silver_table(self) -> str:
        """The name of the entity's silver table."""
        return f"silver_{self.name}"

    def clean(
        self, raw_df: DataFrame, conventions: Conventions = STANDARD_CONVENTIONS
    ) -> DataFrame:
        """Clean and cast the known columns, passing any others through unchanged."""
        if conventions.collapse_spaces:
            label_cols = [
                c
                for c, rule in self.rules.items()
                if rule in (clean_label, clean_state)
            ]
            raw_df = raw_df.withColumns(
                {c: F.regexp_replace(c, " +", " ") for c in label_cols}
            )
        return raw_df.withColumns(
            {column: rule(column) for column, rule in self.rules.items()}
        )

    def silver(
        self, raw_df: DataFrame, conventions: Conventions = STANDARD_CONVENTIONS
    ) -> DataFrame:
        """Drop exact duplicates and clean. By default, duplicates created by cleaning are kept."""
        if conventions.merge_cleaned_copies:
            return self._distinct(self.clean(raw_df, conventions))
        return self.clean(self._distinct(raw_df), conventions)

    def _distinct(self, df: DataFrame) -> DataFrame:
        if df.isStreaming or fits_broadcast(df):
            return df.dropDuplicates()
        return count_duplicates(df, "_copies", self.columns).drop("_copies")


CLAIMS = Entity(
    "utilizacao",
    {
        "evento_id": clean_id,
        "beneficiario_id": clean_id,
        "data_evento": clean_date,
        "tipo_evento": clean_label,
        "especialidade": clean_label,
        "valor_sinistro": clean_money,
    },
)
MEMBERS = Entity(
    "beneficiarios",
    {
        "beneficiario_id": clean_id,
        "contrato_id": clean_id,
        "empresa_id": clean_id,
        "sexo": clean_sex,
        "tipo_beneficiario": clean_code,
        "data_nascimento": clean_date,
        "data_adesao": clean_date,
        "data_cancelamento": clean_date,
    },
)
CONTRACTS = Entity(
    "contratos",
    {
        "contrato_id": clean_id,
        "empresa_id": clean_id,
        "plano_id": clean_id,
        "corretor_id": clean_id,
        "data_venda": clean_date,
        "vigencia_inicio": clean_date,
        "vigencia_fim": clean_date,
        "valor_mensal": clean_money,
        "num_vidas": clean_count,
        "status": clean_code,
    },
)
COMPANIES = Entity(
    "empresas",
    {
        "empresa_id": clean_id,
        "empresa_nome": clean_label,
        "setor": clean_label,
        "porte": clean_label,
        "uf": clean_state,
        "data_inicio_relacionamento": clean_date,
    },
)
BROKERS = Entity(
    "corretores",
    {
        "corretor_id": clean_id,
        "corretor_nome": clean_label,
        "regiao": clean_label,
        "senioridade": clean_label,
        "data_admissao": clean_date,
    },
)
PLANS = Entity(
    "planos",
    {
        "plano_id": clean_id,
        "operadora_id": clean_id,
        "plano_nome": clean_label,
        "segmentacao": clean_label,
        "acomodacao": clean_label,
        "coparticipacao": clean_label,
        "preco_vida_mes": clean_money,
    },
)
INSURERS = Entity(
    "operadoras", {"operadora_id": clean_id, "operadora_nome": clean_label}
)

ENTITIES = (CLAIMS, MEMBERS, CONTRACTS, COMPANIES, BROKERS, PLANS, INSURERS)
