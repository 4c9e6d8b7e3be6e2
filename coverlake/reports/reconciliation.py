"""Count, classify and reassign claims that are missing from the monthly snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import (
    RENEWED,
    STANDARD_THRESHOLDS,
    RiskThresholds,
    risk_band,
)
from coverlake.functions.dates import ONE_DAY, Period
from coverlake.functions.measures import (
    count_sum,
    money_ratio,
    money_sum,
    alias_columns,
    percent,
)
from coverlake.operators.intervals import resolve_successor_chains, with_covering_span
from coverlake.operators.summaries import explode_dimensions, aggregate_by_scope
from coverlake.plans.entities import MEMBERS
from coverlake.plans.exposure import (
    claims_with_term,
    company_premiums,
    with_term_months,
)
from coverlake.plans.portfolio import Portfolio, Source, open_portfolio

COMPONENTS = ("window_edge", "no_term", "before_term", "after_term", "allocated")


def claim_reconciliation(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Break down claims in the last ``months`` months by why the snapshot includes or omits them.

    A date-based lookback window starts one day before the first accounting month; claims on that
    day are classified as ``window_edge``. The five components always sum to the total.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    extended_period = Period(period.start - ONE_DAY, period.end)
    component = (
        F.when(F.col("data_evento") < period.start, "window_edge")
        .when(F.isnull("first_month"), "no_term")
        .when(F.expr("month < first_month"), "before_term")
        .when(F.expr("month > last_month"), "after_term")
        .otherwise("allocated")
    )
    component_totals = (
        claims_with_term(portfolio, extended_period)
        .groupBy(component.alias("component"))
        .agg(*alias_columns(claims=F.count("*"), cost=money_sum("valor_sinistro")))
    )
    return aggregate_by_scope(
        component_totals,
        "component",
        {name: F.col("component") == name for name in COMPONENTS},
        lambda in_scope: {
            "claims": count_sum("claims", in_scope),
            "cost": money_sum("cost", in_scope),
        },
        overall={"total": F.sum("cost")},
    ).select(*component_totals.columns, percent("cost", "total").alias("pct_cost"))


def post_term_claims(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Summarize claims booked on an expired contract, by contract status and overall.

    A claim is *covered* if the company had a contract in force on the event date. A high covered
    share indicates stale member-to-contract references rather than care without coverage.
    """
    is_covered = F.isnotnull("covering_id")
    by_delay = (
        _late_claims(open_portfolio(spark, source), months)
        .groupBy("status", F.datediff("data_evento", "vigencia_fim").alias("days_late"))
        .agg(
            *alias_columns(
                claims=F.count("*"),
                cost=money_sum("valor_sinistro"),
                covered_claims=F.count_if(is_covered),
                covered_cost=money_sum("valor_sinistro", is_covered),
            )
        )
    )
    return (
        explode_dimensions(by_delay, ["status"], overall="all")
        .groupBy(*alias_columns(scope="dimension", status="label"))
        .agg(
            *alias_columns(
                claims=count_sum("claims"),
                cost=money_sum("cost"),
                median_days_late=F.percentile("days_late", 0.5, F.col("claims")),
                covered_claims=count_sum("covered_claims"),
                covered_cost=money_sum("covered_cost"),
            )
        )
        .withColumn("pct_covered", percent("covered_cost", "cost"))
    )


def reassign_post_term_claims(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Map each claim on an expired contract to the company's contract in force on that date."""
    return _late_claims(open_portfolio(spark, source), months).select(
        "evento_id",
        "beneficiario_id",
        "data_evento",
        "valor_sinistro",
        *alias_columns(old_contrato_id="contrato_id", new_contrato_id="covering_id"),
    )


def repaired_loss_ratio(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Compute each company's loss ratio before and after reassigning covered post-term claims.

    The difference is the risk hidden by stale member-to-contract references.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    daily_costs = (
        claims_with_term(portfolio, period)
        .filter("month >= first_month")
        .groupBy(
            "empresa_id",
            F.expr("if(month > last_month, data_evento, NULL) AS data_evento"),
        )
        .agg(money_sum("valor_sinistro").alias("cost"))
    )
    # Only post-term claims still have an event date here, so the others cannot be reassigned.
    costs_with_contract = _with_contract_in_force(portfolio, daily_costs, period)
    company_costs = costs_with_contract.groupBy("empresa_id").agg(
        *alias_columns(
            allocated_cost=money_sum("cost", F.isnull("data_evento")),
            reassigned_cost=money_sum("cost", F.isnotnull("covering_id")),
        )
    )
    return (
        company_premiums(portfolio, period)
        .join(company_costs, "empresa_id", "left")
        .fillna(0)
        .withColumn("cost", F.expr("allocated_cost + reassigned_cost"))
        .withColumns(
            {
                "booked_ratio": money_ratio("allocated_cost", "earned_premium"),
                "repaired_ratio": money_ratio("cost", "earned_premium"),
                "repaired_band": risk_band("cost", "earned_premium", thresholds),
            }
        )
        .drop("cost")
    )


def claims_without_exposure(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Find companies with member claims but no contract earning premium in the period.

    They have no premium to divide by, so the loss ratio report omits them.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    exposed_companies = (
        with_term_months(portfolio.contracts, period).select("empresa_id").distinct()
    )
    return (
        portfolio.claims.filter(period.contains("data_evento"))
        .groupBy("beneficiario_id")
        .agg(*alias_columns(claims=F.count("*"), cost=money_sum("valor_sinistro")))
        .join(portfolio.registry(MEMBERS, "empresa_id"), "beneficiario_id")
        .groupBy("empresa_id")
        .agg(
            *alias_columns(
                claims=F.sum("claims"), claimants=F.count("*"), cost=money_sum("cost")
            )
        )
        .join(exposed_companies, "empresa_id", "left_anti")
        .join(portfolio.companies, "empresa_id")
        .select("empresa_id", "empresa_nome", "claims", "claimants", "cost")
    )


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contract's successor, the last contract in its chain and the renewals to reach it.

    The source does not link a renewal to the contract it replaces. A renewed contract's successor
    is inferred as the company's next contract starting on or after its end date.
    """
    contracts = open_portfolio(spark, source).contracts
    earliest_successor_start = F.greatest(
        "vigencia_fim", F.date_add("vigencia_inicio", 1)
    )
    return resolve_successor_chains(
        contracts.filter("empresa_id IS NOT NULL AND vigencia_inicio <= vigencia_fim"),
        key="empresa_id",
        span_id="contrato_id",
        start="vigencia_inicio",
        resumes=F.when(F.col("status") == RENEWED, earliest_successor_start),
    ).withColumnRenamed("steps", "renewals")


def _late_claims(portfolio: Portfolio, months: int) -> DataFrame:
    period = portfolio.accounting_months(months)
    post_term_df = claims_with_term(portfolio, period).filter("month > last_month")
    claim_columns = ["evento_id", "beneficiario_id", "data_evento", "valor_sinistro"]
    contract_columns = ["contrato_id", "empresa_id", "status", "vigencia_fim"]
    return _with_contract_in_force(
        portfolio, post_term_df.select(*claim_columns, *contract_columns), period
    )


def _with_contract_in_force(
    portfolio: Portfolio, claims: DataFrame, period: Period
) -> DataFrame:
    """Add ``covering_id``, the contract in force for ``empresa_id`` on ``data_evento``."""
    return with_covering_span(
        claims,
        portfolio.contracts,
        key="empresa_id",
        day="data_evento",
        span_id="contrato_id",
        start="vigencia_inicio",
        end="vigencia_fim",
        within=period,
    )
