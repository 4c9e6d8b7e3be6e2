"""Per-member healthcare usage metrics for the concentration, cohort and segment analyses."""

from __future__ import annotations

from functools import singledispatch

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.classify import ADMISSION, DIAGNOSTIC, ELECTIVE, URGENT
from coverlake.functions.measures import money_ratio, money_sum, alias_columns
from coverlake.operators.ranking import rank_rows
from coverlake.plans.entities import MEMBERS
from coverlake.plans.gold import COMPANY_ATTRIBUTES, MEMBER_ATTRIBUTES, PLAN_ATTRIBUTES
from coverlake.plans.portfolio import Portfolio
from coverlake.plans.stored_gold import GoldPortfolio
from coverlake.sources.storage import materialize

# Labels for high-cost claimants and all other members, and the conventional top-percent cutoff.
HIGH_COST, OTHERS = "HCC", "Demais"
HIGH_COST_PERCENT = 5


@singledispatch
def member_usage(portfolio: Portfolio, *attributes: str) -> DataFrame:
    """Return one row per known member with a claim on any date, with the requested ``attributes``.

    ``cost``, ``claims`` and ``ticket`` are the sum, count and mean of non-null amounts. ``rows``,
    ``avoidable_er``, ``admissions``, ``urgent``, ``elective`` and ``diagnostic`` also count claims
    with a null amount. Spark prunes measures that the caller does not use, except on stored gold,
    where all measures are materialized once and shared across reports.
    """
    usage = _aggregate_usage(portfolio.claims, "beneficiario_id")
    return with_member_attributes(portfolio, usage, *attributes)


@member_usage.register
def _read_stored_usage(portfolio: GoldPortfolio, *attributes: str) -> DataFrame:
    keys = ("sk_beneficiario", "sk_empresa", "sk_plano")
    usage = portfolio.steps.get(
        "usage", lambda: materialize(_aggregate_usage(portfolio.care, *keys))
    )
    enriched = usage.join(
        portfolio.with_member_status(portfolio.tables["dim_beneficiario"]), keys[0]
    )
    for dimension, dim_attributes in (
        ("dim_empresa", COMPANY_ATTRIBUTES),
        ("dim_plano", PLAN_ATTRIBUTES),
    ):
        if set(attributes) & set(dim_attributes):
            enriched = portfolio.with_dimension(enriched, dimension)
    return enriched.select("beneficiario_id", *usage.drop(*keys).columns, *attributes)


def with_member_attributes(
    portfolio: Portfolio, per_member: DataFrame, *attributes: str
) -> DataFrame:
    """Filter to known members and add the requested member, company or plan attributes.

    ``per_member`` has one row per member. Only the required registries are read.
    """
    if not attributes:
        return per_member.join(portfolio.ids(MEMBERS), "beneficiario_id")
    if set(attributes) & set(MEMBER_ATTRIBUTES):
        members = portfolio.members
    else:
        members = portfolio.registry(MEMBERS, "contrato_id", "empresa_id")
    enriched = per_member.join(members, "beneficiario_id")
    if set(attributes) & set(COMPANY_ATTRIBUTES):
        enriched = portfolio.link(enriched, MEMBERS, portfolio.companies, "empresa_id")
    if set(attributes) & set(PLAN_ATTRIBUTES):
        plans = portfolio.contract_plans(portfolio.plans)
        enriched = portfolio.link(enriched, MEMBERS, plans, "contrato_id")
    return enriched.select(*per_member.columns, *attributes)


def with_claimant_group(
    usage: DataFrame, top_percent: float = HIGH_COST_PERCENT
) -> DataFrame:
    """Add ``claimant_group``, labelling the top ``top_percent`` percent by cost as high-cost."""
    ranking = rank_rows(usage, [F.desc("cost"), "beneficiario_id"])
    is_high_cost = F.col("rank") <= ranking.top_count(top_percent)
    group = F.when(is_high_cost, HIGH_COST).otherwise(OTHERS)
    return ranking.rows.withColumn("claimant_group", group).drop("rank")


def _aggregate_usage(claims: DataFrame, *member_keys: str) -> DataFrame:
    group = F.col("grupo_evento")
    per_member = claims.groupBy(*member_keys).agg(
        *alias_columns(
            cost=money_sum("valor_sinistro"),
            claims=F.count("valor_sinistro"),
            rows=F.count("*"),
            avoidable_er=F.count_if("flag_ps_evitavel"),
            admissions=F.count_if(F.col("tipo_evento") == ADMISSION),
            urgent=F.count_if(group == URGENT),
            elective=F.count_if(group == ELECTIVE),
            diagnostic=F.count_if(group == DIAGNOSTIC),
        )
    )
    return per_member.withColumn("ticket", money_ratio("cost", "claims"))
