"""The gold model: six conformed dimensions and three facts.

No lookup adds or drops a fact row. A link that is null or names no row leaves a null key, so that
orphans stay visible.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.dates import date_key, date_from_key, month_key, month_label
from coverlake.functions.measures import MONEY, alias_columns
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import with_row_number
from coverlake.plans.entities import CLAIMS, CONTRACTS, MEMBERS
from coverlake.plans.exposure import (
    monthly_claims,
    aggregate_monthly_claims_from_fact,
    premium_per_life,
    build_contract_months,
)
from coverlake.plans.portfolio import EVENT_LABELS, Portfolio, with_event_classes
from coverlake.session import run_concurrently
from coverlake.sources.layer import TableWriter
from coverlake.sources.storage import materialize

EVENT_ATTRIBUTES = (*EVENT_LABELS, "grupo_evento", "flag_ps_evitavel")
MEMBER_ATTRIBUTES = (
    "sexo",
    "data_nascimento",
    "idade",
    "faixa_etaria",
    "tipo_beneficiario",
    "data_adesao",
    "data_cancelamento",
    "flag_ativo",
)
COMPANY_ATTRIBUTES = ("empresa_nome", "setor", "porte", "uf")
PLAN_ATTRIBUTES = (
    "plano_nome",
    "operadora_nome",
    "segmentacao",
    "acomodacao",
    "flag_coparticipacao",
    "preco_vida_mes",
)
CLAIM_FACT_COLUMNS = (
    "sk_data_evento",
    "sk_beneficiario",
    "sk_empresa",
    "sk_plano",
    "sk_evento_saude",
    "evento_id",
    "contrato_id",
    "valor_sinistro",
)


class GoldModel:
    """Builds the gold tables of one portfolio. Each dimension is numbered once and then shared."""

    def __init__(self, portfolio: Portfolio) -> None:
        self.portfolio = portfolio

    def tables(self, write: TableWriter | None = None) -> dict[str, DataFrame]:
        """All nine tables by their catalog name, each as ``write`` stored it.

        The snapshot is built from the two other facts once those are stored, so claims and
        contracts are each joined once. Without ``write``, these two go to scratch space.
        """
        sources = ("fct_contratos", "fct_utilizacao")
        write = write or (
            lambda name, table: materialize(table) if name in sources else table
        )
        *names, snapshot = GOLD_TABLES
        self._number_together(
            "_members", "_event_kinds", "_companies", "_plans", "_brokers"
        )
        built = run_concurrently(
            self.portfolio.spark, lambda n: write(n, GOLD_TABLES[n](self)), names
        )
        tables = dict(zip(names, built))

        term = {
            day: date_from_key(f"sk_{day}")
            for day in ("vigencia_inicio", "vigencia_fim")
        }
        terms = tables["fct_contratos"].withColumns(term)
        months = build_contract_months(
            terms,
            self._members,
            aggregate_monthly_claims_from_fact(tables["fct_utilizacao"]),
        )
        return {**tables, snapshot: write(snapshot, _select_snapshot_columns(months))}

    def dim_date(self) -> DataFrame:
        """One row per day of the calendar, keyed ``yyyyMMdd``."""
        calendar = self.portfolio.calendar
        days = self.portfolio.spark.range(
            0, (calendar.end - calendar.start).days + 1, 1, 1
        )
        day = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
        return days.select(
            *alias_columns(
                sk_data=date_key(day),
                data=day,
                ano=F.year(day),
                mes=F.month(day),
                trimestre=F.quarter(day),
                ano_mes=F.date_format(day, "yyyy-MM"),
            )
        )

    def dim_company(self) -> DataFrame:
        """One row per company."""
        return self._companies.select(
            "sk_empresa",
            "empresa_id",
            *COMPANY_ATTRIBUTES,
            "data_inicio_relacionamento",
        )

    def dim_plan(self) -> DataFrame:
        """One row per plan, with its insurer folded in."""
        name, *others = PLAN_ATTRIBUTES
        return self._plans.select("sk_plano", "plano_id", name, "operadora_id", *others)

    def dim_broker(self) -> DataFrame:
        """One row per broker."""
        return self._brokers.select(
            "sk_corretor",
            "corretor_id",
            "corretor_nome",
            "regiao",
            "senioridade",
            "data_admissao",
            "meses_de_casa",
        )

    def dim_member(self) -> DataFrame:
        """One row per member."""
        return self._members.select(
            "sk_beneficiario", "beneficiario_id", *MEMBER_ATTRIBUTES
        )

    def dim_event_kind(self) -> DataFrame:
        """One row per pair of event type and specialty that occurs."""
        return self._event_kinds.select("sk_evento_saude", *EVENT_ATTRIBUTES)

    def fact_contracts(self) -> DataFrame:
        """One row per contract sold."""
        return self._keyed_contracts().select(
            *alias_columns(
                sk_data_venda=date_key("data_venda"),
                sk_vigencia_inicio=date_key("vigencia_inicio"),
                sk_vigencia_fim=date_key("vigencia_fim"),
            ),
            "sk_empresa",
            "sk_plano",
            "sk_corretor",
            "contrato_id",
            "status",
            "num_vidas",
            "valor_mensal",
            *alias_columns(
                valor_anualizado=(F.col("valor_mensal") * 12).try_cast(MONEY),
                ticket_por_vida=premium_per_life(),
            ),
        )

    def fact_claims(self) -> DataFrame:
        """One row per silver claim."""
        return self.claims_wide().select(*CLAIM_FACT_COLUMNS)

    def fact_contract_month(self) -> DataFrame:
        """One row per contract and calendar month that its term touches."""
        members = self.portfolio.members
        claims = monthly_claims(self.portfolio)
        return _select_snapshot_columns(
            build_contract_months(self._keyed_contracts(), members, claims)
        )

    def claims_wide(self) -> DataFrame:
        """The claim fact with the attributes of its four dimensions.

        The company is the member's own, and the plan is that of the member's contract. Both are
        resolved per member, so the claims themselves go through a single large join.
        """
        self._number_together("_members", "_event_kinds", "_companies", "_plans")
        link = self.portfolio.link
        plans = self.portfolio.contract_plans(self._plans)
        members = link(self._members, MEMBERS, plans, "contrato_id")
        members = link(members, MEMBERS, self._companies, "empresa_id")
        claims = self._with_event_key(self.portfolio.claims)
        return (
            with_event_classes(link(claims, CLAIMS, members, "beneficiario_id"))
            .withColumn("sk_data_evento", date_key("data_evento"))
            .select(
                *CLAIM_FACT_COLUMNS,
                *EVENT_ATTRIBUTES,
                *MEMBER_ATTRIBUTES,
                *COMPANY_ATTRIBUTES,
                *PLAN_ATTRIBUTES,
            )
        )

    @cached_property
    def _members(self) -> DataFrame:
        registry = self.portfolio.registry(MEMBERS)
        numbered = self._with_key(registry, "beneficiario_id", "sk_beneficiario")
        return self.portfolio.with_member_status(numbered)

    @cached_property
    def _companies(self) -> DataFrame:
        return self._with_key(self.portfolio.companies, "empresa_id", "sk_empresa")

    @cached_property
    def _plans(self) -> DataFrame:
        return self._with_key(self.portfolio.plans, "plano_id", "sk_plano")

    @cached_property
    def _brokers(self) -> DataFrame:
        return self._with_key(self.portfolio.brokers, "corretor_id", "sk_corretor")

    @cached_property
    def _event_kinds(self) -> DataFrame:
        kinds = self.portfolio.event_kinds()
        return with_event_classes(
            with_row_number(kinds, EVENT_LABELS, "sk_evento_saude")
        )

    def _with_key(self, registry: DataFrame, natural_id: str, key: str) -> DataFrame:
        return with_row_number(registry, [natural_id], key)

    def _with_event_key(self, claims: DataFrame) -> DataFrame:
        keys = self._event_kinds.select("sk_evento_saude", *EVENT_LABELS)
        return lookup_join(
            claims,
            keys,
            EVENT_LABELS,
            null_safe=True,
            probe=self.portfolio.scan(CLAIMS),
        )

    def _keyed_contracts(self) -> DataFrame:
        self._number_together("_companies", "_plans", "_brokers")
        contracts = self.portfolio.contracts
        for keys in (
            self._companies.select("empresa_id", "sk_empresa"),
            self._plans.select("plano_id", "sk_plano"),
            self._brokers.select("corretor_id", "sk_corretor"),
        ):
            contracts = self.portfolio.link(contracts, CONTRACTS, keys, keys.columns[0])
        return contracts

    def _number_together(self, *dimensions: str) -> None:
        run_concurrently(
            self.portfolio.spark, lambda name: getattr(self, name), dimensions
        )


class NaturalKeyGoldModel(GoldModel):
    """The gold model with natural ids in place of dense keys, which saves sorting the dimensions.

    It suits audits, which only ask whether a key is null and whether two keys are equal.
    """

    def _with_key(self, registry: DataFrame, natural_id: str, key: str) -> DataFrame:
        return registry.withColumn(key, F.col(natural_id))

    def _with_event_key(self, claims: DataFrame) -> DataFrame:
        return claims.withColumn("sk_evento_saude", F.struct(*EVENT_LABELS))

    def _number_together(self, *dimensions: str) -> None:
        """There is nothing to number."""


def _select_snapshot_columns(months: DataFrame) -> DataFrame:
    return months.select(
        month_key("month").alias("sk_mes_competencia"),
        "sk_empresa",
        "sk_plano",
        "sk_corretor",
        "contrato_id",
        *alias_columns(
            ano_mes=month_label("month"),
            premio_competencia="valor_mensal",
            vidas_ativas="lives",
            valor_sinistros_mes=F.col("claim_cost").try_cast(MONEY),
            qtd_eventos_mes="events",
        ),
    )


GOLD_TABLES = {
    "dim_data": GoldModel.dim_date,
    "dim_empresa": GoldModel.dim_company,
    "dim_plano": GoldModel.dim_plan,
    "dim_corretor": GoldModel.dim_broker,
    "dim_beneficiario": GoldModel.dim_member,
    "dim_evento_saude": GoldModel.dim_event_kind,
    "fct_contratos": GoldModel.fact_contracts,
    "fct_utilizacao": GoldModel.fact_claims,
    "fct_mensal_contrato": GoldModel.fact_contract_month,
}
