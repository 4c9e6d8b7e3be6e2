"""Broker reports: contracts in force, performance and expiring contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import CANCELLED, RENEWED
from coverlake.functions.dates import Period
from coverlake.functions.display import display_day, display_reais, title_case
from coverlake.functions.measures import (
    MONEY_TOTAL,
    try_sum_integers,
    money_ratio,
    money_sum,
    alias_columns,
    pearson,
    percent,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import midrank, value_positions
from coverlake.operators.summaries import aggregate_by_scope
from coverlake.plans.entities import CONTRACTS
from coverlake.plans.exposure import premium_per_life
from coverlake.plans.portfolio import Portfolio, Source, open_portfolio
from coverlake.sources.storage import materialize

BROKER_COLUMNS = ("corretor_id", "corretor_nome", "senioridade", "meses_de_casa")

# Maps each total in the performance index to the column holding its rate per year of tenure.
RATE_COLUMNS = {
    "premium": "premium_rate",
    "contracts": "contract_rate",
    "lives": "lives_rate",
}

# Display labels for final renewal statuses.
OUTCOME_LABELS = {RENEWED: "Renovado (retido)", CANCELLED: "Cancelado (perdido)"}


def contracts_in_force(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Return contracts of any status whose term overlaps the trailing ``months``, with brokers."""
    portfolio = open_portfolio(spark, source)
    period = portfolio.trailing_months(months)
    return _broker_contracts(
        portfolio, period.overlaps("vigencia_inicio", "vigencia_fim")
    )


def broker_totals(spark: SparkSession, source: Source, months: int = 3) -> DataFrame:
    """Aggregate in-force premium, contracts, covered lives and cancellations per broker.

    Brokers with a null in any of ``BROKER_COLUMNS`` are excluded.
    """
    return (
        contracts_in_force(spark, source, months)
        .dropna(subset=list(BROKER_COLUMNS))
        .groupBy(*BROKER_COLUMNS)
        .agg(
            *alias_columns(
                premium=money_sum("valor_mensal"),
                contracts=F.count("*"),
                lives=try_sum_integers("num_vidas"),
                cancelled=F.count_if(F.col("status") == CANCELLED),
            )
        )
    )


def broker_performance_index(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Score brokers on their totals per year of tenure, so tenure alone does not raise the score.

    The index is the mean of a broker's percentile ranks in premium, contracts and lives per year,
    making it robust to a single very large account. Brokers with less than one full month of
    tenure are not ranked.
    """
    totals = materialize(broker_totals(spark, source, months))
    tenure = F.when(F.col("meses_de_casa") > 0, F.col("meses_de_casa"))
    # Use decimal division so that different fractions stay distinct and equal ones tie exactly.
    rates = (
        totals.filter(tenure.isNotNull())
        .unpivot(
            ["corretor_id", "meses_de_casa"], list(RATE_COLUMNS), "measure", "total"
        )
        .select("corretor_id", "measure", F.expr("total / meses_de_casa AS rate"))
    )
    percentiles = value_positions(rates, "rate", ["measure"]).select(
        "measure", "rate", percent(midrank(), "size").alias("percentile")
    )
    indexes = (
        lookup_join(rates, percentiles, ["measure", "rate"], probe=rates)
        .groupBy("corretor_id")
        .agg(F.avg("percentile").alias("performance_index"))
    )
    annual_rates = {
        rate: money_ratio(F.expr(f"{total} * 12BD"), tenure)
        for total, rate in RATE_COLUMNS.items()
    }
    return totals.withColumns(annual_rates).join(indexes, "corretor_id", "left")


def broker_diagnostics(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Measure tenure bias in the index, per seniority and overall (the null-seniority row)."""
    return (
        broker_performance_index(spark, source, months)
        .dropna(subset="performance_index")
        .rollup("senioridade")
        .agg(
            *alias_columns(
                brokers=F.count("*"),
                mean_index=F.avg("performance_index"),
                cancel_pct=percent(F.sum("cancelled"), F.sum("contracts")),
                corr_tenure_premium=pearson("meses_de_casa", "premium"),
                corr_tenure_rate=pearson("meses_de_casa", "premium_rate"),
            )
        )
    )


def expiring_contracts(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Return contracts ending within the past or next ``days`` days, with their brokers."""
    portfolio = open_portfolio(spark, source)
    has_ended = Period.trailing_days(portfolio.as_of, days).contains("vigencia_fim")
    will_end = Period.coming_days(portfolio.as_of, days).contains("vigencia_fim")
    contracts = _broker_contracts(portfolio, has_ended | will_end)
    contract_id, *detail_columns = contracts.columns
    direction = F.when(has_ended, "past").otherwise("next").alias("direction")
    return contracts.select(contract_id, direction, *detail_columns)


def expiring_contract_labels(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Format each expiring contract's broker, end date, value and outcome as pt-BR labels."""
    broker = title_case("corretor_nome")
    end_date = display_day("vigencia_fim")
    premium = display_reais("valor_mensal")
    lives = F.col("num_vidas").cast("string")
    outcomes = (
        F.when(F.col("status") == status, label)
        for status, label in OUTCOME_LABELS.items()
    )
    return expiring_contracts(spark, source, days).select(
        "contrato_id",
        "direction",
        *alias_columns(
            contract_label=F.concat(broker, F.lit("  ·  fim "), end_date),
            value_label=F.concat(premium, F.lit("/mês   ·   "), lives, F.lit(" vidas")),
            status_label=F.coalesce(*outcomes, "status"),
        ),
    )


def value_at_risk(spark: SparkSession, source: Source, days: int = 30) -> DataFrame:
    """Sum premium and lives of expiring contracts, and the premium already cancelled or renewed."""

    def build_aggregates(in_scope: Column) -> dict[str, Column]:
        return {
            "contracts": F.count_if(in_scope),
            "lives": try_sum_integers("num_vidas", in_scope),
            "premium_at_risk": money_sum("valor_mensal", in_scope),
            "premium_lost": money_sum(
                "valor_mensal", in_scope & (F.col("status") == CANCELLED)
            ),
            "premium_retained": money_sum(
                "valor_mensal", in_scope & (F.col("status") == RENEWED)
            ),
        }

    scopes = {
        direction: F.col("direction") == direction for direction in ("past", "next")
    }
    contracts = expiring_contracts(spark, source, days)
    return aggregate_by_scope(contracts, "direction", scopes, build_aggregates).select(
        "*",
        *alias_columns(
            pct_lost=percent("premium_lost", "premium_at_risk"),
            quarterly_at_risk=_monthly_to_quarterly("premium_at_risk"),
        ),
    )


def _broker_contracts(portfolio: Portfolio, condition: Column) -> DataFrame:
    """Return contracts matching ``condition`` with a known broker and a term within the calendar."""
    calendar = portfolio.calendar
    contracts = portfolio.contracts.filter(
        condition
        & calendar.contains("vigencia_inicio")
        & calendar.contains("vigencia_fim")
    )
    return portfolio.link(
        contracts, CONTRACTS, portfolio.brokers, "corretor_id", "inner"
    ).select(
        "contrato_id",
        "corretor_id",
        "corretor_nome",
        "senioridade",
        "data_admissao",
        "meses_de_casa",
        "vigencia_inicio",
        "vigencia_fim",
        "valor_mensal",
        "num_vidas",
        premium_per_life().alias("ticket_por_vida"),
        "status",
        _monthly_to_quarterly("valor_mensal").alias("valor_trimestral"),
    )


def _monthly_to_quarterly(monthly_column: str) -> Column:
    return (F.col(monthly_column) * 3).cast(MONEY_TOTAL)
