"""Premium, lives and claims over the months of each contract's term.

A contract earns its full monthly premium in every calendar month that its term touches, whatever
its status. A claim belongs to its member's contract and to the month of care.
"""

from __future__ import annotations

from functools import singledispatch

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.dates import Period, date_from_key, month_index
from coverlake.functions.measures import (
    MONEY,
    MONEY_TOTAL,
    money_ratio,
    money_sum,
    alias_columns,
)
from coverlake.operators.intervals import (
    expand_months,
    in_month_range,
    with_month_range,
)
from coverlake.operators.summaries import union_by_name
from coverlake.plans.entities import CLAIMS, COMPANIES, MEMBERS
from coverlake.plans.portfolio import Portfolio
from coverlake.plans.stored_gold import GoldPortfolio


def premium_per_life() -> Column:
    """A contract's monthly premium per life sold, to the cent; null unless it has lives."""
    per_life = F.when(F.col("num_vidas") > 0, F.try_divide("valor_mensal", "num_vidas"))
    return per_life.try_cast(MONEY)


def with_term_months(contracts: DataFrame, within: Period | None = None) -> DataFrame:
    """The contracts that earn premium, each with its ``first_month`` and ``last_month``."""
    return with_month_range(contracts, "vigencia_inicio", "vigencia_fim", within)


def with_earned_premium(contracts: DataFrame, period: Period) -> DataFrame:
    """The contracts that earn in a period, with their ``months`` and ``earned_premium`` in it."""
    return (
        with_term_months(contracts, period)
        .withColumn("months", F.expr("last_month - first_month + 1"))
        .withColumn("earned_premium", F.expr("valor_mensal * months"))
    )


def company_premiums(portfolio: Portfolio, period: Period) -> DataFrame:
    """Known companies that earn in a period, each with its ``earned_premium``."""
    return (
        with_earned_premium(portfolio.contracts, period)
        .groupBy("empresa_id")
        .agg(money_sum("earned_premium").alias("earned_premium"))
        .join(portfolio.ids(COMPANIES), "empresa_id")
    )


def get_member_contract_terms(
    portfolio: Portfolio, within: Period | None = None
) -> DataFrame:
    """Each ``beneficiario_id`` whose contract earns premium, with that contract and its months."""
    members = portfolio.registry(MEMBERS, "contrato_id")
    terms = with_term_months(portfolio.contracts, within)
    return portfolio.link(members, MEMBERS, terms, "contrato_id", "inner")


def claims_with_term(portfolio: Portfolio, period: Period) -> DataFrame:
    """The claims of a period with their ``month`` and, if there is one, their member's term."""
    claims = portfolio.claims.filter(period.contains("data_evento"))
    dated = claims.withColumn("month", month_index("data_evento"))
    return portfolio.link(
        dated, CLAIMS, get_member_contract_terms(portfolio), "beneficiario_id"
    )


def monthly_claims(portfolio: Portfolio, within: Period | None = None) -> DataFrame:
    """Per ``contrato_id`` and ``month``: ``claim_cost``, and ``events`` (claims with an id).

    The contract need not exist or be in force in that month.
    """
    is_dated = within.contains("data_evento") if within else F.isnotnull("data_evento")
    contract_of_member = portfolio.registry(MEMBERS, "contrato_id").dropna()
    claims = portfolio.claims.filter(is_dated)
    linked = portfolio.link(
        claims, CLAIMS, contract_of_member, "beneficiario_id", "inner"
    )
    return _aggregate_by_contract_month(linked, F.col("data_evento"))


def aggregate_monthly_claims_from_fact(fact: DataFrame) -> DataFrame:
    """:func:`monthly_claims` from the claim fact, in which each claim already has its contract."""
    linked = fact.dropna(subset=["contrato_id", "sk_data_evento"])
    return _aggregate_by_contract_month(linked, date_from_key("sk_data_evento"))


def build_contract_months(
    contracts: DataFrame,
    members: DataFrame,
    claims: DataFrame,
    within: Period | None = None,
) -> DataFrame:
    """One row per contract and ``month`` of its term, with ``lives``, ``claim_cost``, ``events``.

    Members are never paired with months. Each adds one life in the month of enrolment and takes it
    away in the month after cancellation, so even millions of members come down to one list of net
    changes per contract. The claims join a term before it is expanded as well, so its months are
    never shuffled. Spark skips the members or the claims if their columns go unused.

    Args:
        claims: as from :func:`monthly_claims`.
        within: the months wanted. Terms are clipped to them before they are expanded.
    """
    terms = with_term_months(contracts, within).join(
        _compute_enrollment_deltas(members), "contrato_id", "left"
    )
    lives = F.expr(
        "aggregate(changes, 0L, (n, step) -> n + if(step.month <= month, step.net, 0))"
    )
    entries = F.collect_list(F.struct("month", F.struct("claim_cost", "events")))
    care = claims.groupBy("contrato_id").agg(F.map_from_entries(entries).alias("care"))
    claimed = F.try_element_at("care", "month")
    return (
        expand_months(terms.join(care, "contrato_id", "left"))
        .withColumns(
            {"lives": lives, "claim_cost": claimed.claim_cost, "events": claimed.events}
        )
        .drop("changes", "care")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("lives", "claim_cost", "events")}
        )
    )


@singledispatch
def contract_months(portfolio: Portfolio, within: Period | None = None) -> DataFrame:
    """The :func:`term_months` of a whole portfolio."""
    claims = monthly_claims(portfolio, within)
    return build_contract_months(portfolio.contracts, portfolio.members, claims, within)


@contract_months.register
def _read_stored_contract_months(
    portfolio: GoldPortfolio, within: Period | None = None
) -> DataFrame:
    snapshot = portfolio.tables["fct_mensal_contrato"]
    if within:
        snapshot = snapshot.filter(within.contains_key("sk_mes_competencia"))
    months = snapshot.select(
        "contrato_id",
        *alias_columns(
            month=month_index(date_from_key("sk_mes_competencia")),
            valor_mensal="premio_competencia",
            lives="vidas_ativas",
            claim_cost=F.col("valor_sinistros_mes").cast(MONEY_TOTAL),
            events="qtd_eventos_mes",
        ),
    )
    if snapshot.filter("valor_sinistros_mes IS NULL").isEmpty():
        return months
    # A cost too large for the snapshot's column is null there, but must still count in full.
    claims = aggregate_monthly_claims_from_fact(
        portfolio.tables["fct_utilizacao"]
    ).drop("events")
    summed = months.drop("claim_cost").join(claims, ["contrato_id", "month"], "left")
    return summed.withColumn("claim_cost", F.zeroifnull("claim_cost"))


@singledispatch
def contract_ledger(portfolio: Portfolio, period: Period) -> DataFrame:
    """What contracts earned and cost in a period, as entries that are meant to be added up.

    Each earning contract has one entry with ``months``, ``valor_mensal`` and ``earned_premium``,
    and one with ``claim_cost`` for each of those months that has claims. All carry the contract's
    ``empresa_id`` and ``plano_id``. The sums equal those of the monthly snapshot, but no term is
    expanded into months.
    """
    earning = with_earned_premium(portfolio.contracts, period)
    keys = ["empresa_id", "plano_id"]
    allocated = monthly_claims(portfolio, period).join(earning, "contrato_id")
    return union_by_name(
        earning.select(*keys, "months", "valor_mensal", "earned_premium"),
        allocated.filter(in_month_range()).select(*keys, "claim_cost"),
    )


@contract_ledger.register
def _read_stored_ledger(portfolio: GoldPortfolio, period: Period) -> DataFrame:
    months = contract_months(portfolio, period)
    costs = months.groupBy("contrato_id").agg(
        money_sum("claim_cost").alias("claim_cost")
    )
    return with_earned_premium(portfolio.contracts, period).join(costs, "contrato_id")


def covered_members(portfolio: Portfolio, period: Period) -> DataFrame:
    """The members with cover in a period, each with their ``first_month`` and ``last_month``."""
    cover_ends = F.coalesce("data_cancelamento", F.lit(period.end))
    return with_month_range(portfolio.members, "data_adesao", cover_ends, period)


def covered_claims(
    portfolio: Portfolio, members: DataFrame, period: Period
) -> DataFrame:
    """The claims of some :func:`covered_members` in a ``month`` of their cover, with the member."""
    claims = portfolio.claims.filter(period.contains("data_evento"))
    linked = portfolio.link(claims, CLAIMS, members, "beneficiario_id", "inner")
    return linked.withColumn("month", month_index("data_evento")).filter(
        in_month_range()
    )


def compute_company_loss_ratios(portfolio: Portfolio, period: Period) -> DataFrame:
    """Known companies that earn in a period: ``claim_cost``, ``earned_premium``, ``loss_ratio``."""
    return (
        contract_ledger(portfolio, period)
        .groupBy("empresa_id")
        .agg(
            *alias_columns(
                claim_cost=money_sum("claim_cost"),
                earned_premium=F.sum("earned_premium").cast(MONEY_TOTAL),
            )
        )
        .join(portfolio.companies, "empresa_id")
        .withColumn("loss_ratio", money_ratio("claim_cost", "earned_premium"))
    )


def _aggregate_by_contract_month(claims: DataFrame, day: Column) -> DataFrame:
    return claims.groupBy("contrato_id", month_index(day).alias("month")).agg(
        *alias_columns(
            claim_cost=money_sum("valor_sinistro"), events=F.count("evento_id")
        )
    )


def _compute_enrollment_deltas(members: DataFrame) -> DataFrame:
    """Per contract, ``changes``: one entry for each month in which lives come or go."""
    joined = month_index("data_adesao")
    gone = month_index("data_cancelamento") + 1
    return (
        members.select("contrato_id", *alias_columns(joined=joined, gone=gone))
        .filter("joined IS NOT NULL AND (gone IS NULL OR gone > joined)")
        .selectExpr("contrato_id", "stack(2, joined, 1, gone, -1) AS (month, change)")
        .dropna()
        .groupBy("contrato_id", "month")
        .agg(F.sum("change").alias("net"))
        .groupBy("contrato_id")
        .agg(F.collect_list(F.struct("month", "net")).alias("changes"))
    )
