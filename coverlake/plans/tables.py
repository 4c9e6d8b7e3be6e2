"""Build individual silver and gold tables directly from a source, without a lakehouse refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import month_label
from coverlake.functions.measures import MONEY, alias_columns
from coverlake.operators.summaries import union_by_name
from coverlake.plans import entities
from coverlake.plans.exposure import contract_months, monthly_claims
from coverlake.plans.gold import COMPANY_ATTRIBUTES, PLAN_ATTRIBUTES, GoldModel
from coverlake.plans.portfolio import Source, open_portfolio


def silver_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct claim rows with typed ids, dates and amounts and normalised labels."""
    return open_portfolio(spark, source).silver(entities.CLAIMS)


def silver_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct member rows with typed ids and dates and one-letter sex codes."""
    return open_portfolio(spark, source).silver(entities.MEMBERS)


def silver_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct contract rows with typed ids, dates, premium and covered lives."""
    return open_portfolio(spark, source).silver(entities.CONTRACTS)


def silver_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct company rows with normalised labels and two-letter state codes."""
    return open_portfolio(spark, source).silver(entities.COMPANIES)


def silver_brokers(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct broker rows with normalised labels and a typed hire date."""
    return open_portfolio(spark, source).silver(entities.BROKERS)


def silver_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct plan rows with normalised labels and a typed price per life."""
    return open_portfolio(spark, source).silver(entities.PLANS)


def silver_insurers(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct insurer rows with normalised names."""
    return open_portfolio(spark, source).silver(entities.INSURERS)


def dim_company(spark: SparkSession, source: Source) -> DataFrame:
    """Build the company dimension shared by all three facts, with surrogate keys in id order."""
    return GoldModel(open_portfolio(spark, source)).dim_company()


def dim_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Build the plan dimension with insurer and copay flag, keeping plans with unknown insurers."""
    return GoldModel(open_portfolio(spark, source)).dim_plan()


def dim_broker(spark: SparkSession, source: Source) -> DataFrame:
    """Build the broker dimension, including tenure for normalising broker comparisons."""
    return GoldModel(open_portfolio(spark, source)).dim_broker()


def dim_member(spark: SparkSession, source: Source) -> DataFrame:
    """Build the member dimension with age, regulatory age band and active flag."""
    return GoldModel(open_portfolio(spark, source)).dim_member()


def dim_event_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Return observed (event type, specialty) pairs, including nulls, with their classification."""
    return GoldModel(open_portfolio(spark, source)).dim_event_kind()


def fact_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sales fact with three role-playing dates, annual premium and premium per life."""
    return GoldModel(open_portfolio(spark, source)).fact_contracts()


def fact_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Build the claim fact, preserving the silver row count and total cost, including orphans."""
    return GoldModel(open_portfolio(spark, source)).fact_claims()


def fact_contract_month(spark: SparkSession, source: Source) -> DataFrame:
    """Build the monthly snapshot of premium, covered lives and claims over each contract's term."""
    return GoldModel(open_portfolio(spark, source)).fact_contract_month()


def claims_with_member(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalise the claim fact with event and member attributes only."""
    return claims_wide(spark, source).drop(*COMPANY_ATTRIBUTES, *PLAN_ATTRIBUTES)


def claims_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalise the claim fact with event, member, company and plan attributes."""
    return GoldModel(open_portfolio(spark, source)).claims_wide()


def dim_date_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension with daily counts of sales, term starts, term ends and claims."""
    portfolio = open_portfolio(spark, source)
    contract_dates = portfolio.contracts.select(
        *alias_columns(
            contracts_sold="data_venda",
            terms_started="vigencia_inicio",
            terms_ended="vigencia_fim",
        )
    )
    claim_dates = portfolio.claims.select(*alias_columns(claims="data_evento"))
    roles = [*contract_dates.columns, *claim_dates.columns]
    daily_counts = (
        union_by_name(
            *(
                df.unpivot([], None, "role", "data")
                for df in (contract_dates, claim_dates)
            )
        )
        .groupBy("data")
        .agg(*(F.count_if(F.col("role") == role).alias(role) for role in roles))
    )
    dim_date = GoldModel(portfolio).dim_date()
    return (
        dim_date.join(daily_counts, "data", "left")
        .select(*dim_date.columns, *roles)
        .fillna(0)
    )


def active_lives_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Count members with at least one day of coverage, per contract and month of its term."""
    return contract_months(open_portfolio(spark, source)).select(
        "contrato_id",
        *alias_columns(ano_mes=month_label("month"), vidas_ativas="lives"),
    )


def claims_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return claim cost and count per contract and service month, including out-of-term months."""
    return monthly_claims(open_portfolio(spark, source)).select(
        "contrato_id",
        *alias_columns(
            ano_mes=month_label("month"),
            valor_sinistros_mes=F.col("claim_cost").try_cast(MONEY),
            qtd_eventos_mes="events",
        ),
    )
