"""Streaming queries and their output tables.

Each query stores its offsets and state in a ``checkpoint`` folder on shared storage and resumes
when restarted with the same folder. Registries are read once at startup. A claim is attributed to
its member's contract at ingestion time and is not reassigned if the member changes contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.functions.classify import STANDARD_THRESHOLDS, RiskThresholds, risk_band
from coverlake.functions.dates import month_label
from coverlake.functions.measures import (
    MONEY,
    MONEY_TOTAL,
    money_ratio,
    money_sum,
    alias_columns,
)
from coverlake.operators.intervals import in_month_range
from coverlake.operators.summaries import union_by_name
from coverlake.plans.entities import CLAIMS, MEMBERS
from coverlake.plans.exposure import company_premiums, with_term_months
from coverlake.plans.portfolio import Portfolio
from coverlake.session import run_concurrently
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.storage import join_path, materialize
from coverlake.streaming.feed import ClaimFeed, member_month_subtotals


def start_silver_claims(
    feed: ClaimFeed, location: str, checkpoint: str
) -> StreamingQuery:
    """Append cleaned, deduplicated claims to the Parquet table at ``location`` exactly once."""
    writer = feed.claims().writeStream.format("parquet").option("path", location)
    return feed.start(writer, checkpoint)


def monthly_claims_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of claim cost and claim count per contract and month."""
    schema_ddl = f"contrato_id bigint, ano_mes string, valor_sinistros_mes {MONEY}, qtd_eventos_mes bigint"
    return KeyedTable(spark, location, schema_ddl, keys=("contrato_id", "ano_mes"))


def start_monthly_claims(
    feed: ClaimFeed, portfolio: Portfolio, table: KeyedTable, checkpoint: str
) -> StreamingQuery:
    """Upsert each batch's changed contract-month totals. Late claims update their event month."""
    totals_df = contract_month_totals(feed, portfolio).select(
        "contrato_id",
        *alias_columns(
            ano_mes=month_label("month"),
            valor_sinistros_mes=F.col("claim_cost").try_cast(MONEY),
            qtd_eventos_mes="events",
        ),
    )
    return feed.start(
        totals_df.writeStream.outputMode("update").foreachBatch(table.merge), checkpoint
    )


def alert_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of companies whose loss ratio is in the alert or critical risk band."""
    schema_ddl = (
        f"empresa_id bigint, claim_cost {MONEY_TOTAL}, earned_premium {MONEY_TOTAL}, "
        "loss_ratio double, risk_band string"
    )
    return KeyedTable(spark, location, schema_ddl, keys=("empresa_id",))


def start_loss_ratio_alerts(
    feed: ClaimFeed,
    portfolio: Portfolio,
    table: KeyedTable,
    checkpoint: str,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> StreamingQuery:
    """After each batch, upsert alerts for at-risk companies and delete alerts that have cleared.

    Costs per contract and month are retained indefinitely and every company is re-evaluated at
    startup, so the query can resume with a different as-of date, premiums or contract terms.
    """
    spark = portfolio.spark
    period = portfolio.accounting_months(months)
    terms_df = with_term_months(portfolio.contracts, period).select(
        "contrato_id", "empresa_id", "first_month", "last_month"
    )
    terms_df, premiums_df = run_concurrently(
        spark, materialize, [terms_df, company_premiums(portfolio, period)]
    )
    schema_ddl = f"contrato_id bigint, month int, claim_cost {MONEY_TOTAL}"
    costs_table = KeyedTable(
        spark, join_path(checkpoint, "costs"), schema_ddl, ("contrato_id", "month")
    )

    def refresh_alerts(companies_df: DataFrame) -> None:
        company_terms_df = terms_df.join(companies_df, "empresa_id", "left_semi")
        period_costs_df = costs_table.read().filter(
            F.col("month").between(period.first_month, period.last_month)
        )
        in_term_costs_df = period_costs_df.join(company_terms_df, "contrato_id").filter(
            in_month_range()
        )
        company_risk_df = (
            union_by_name(companies_df, in_term_costs_df)
            .groupBy("empresa_id")
            .agg(money_sum("claim_cost").alias("claim_cost"))
            .join(premiums_df, "empresa_id", "left")
            .withColumn("loss_ratio", money_ratio("claim_cost", "earned_premium"))
            .withColumn(
                "risk_band", risk_band("claim_cost", "earned_premium", thresholds)
            )
        )
        should_clear_alert = F.expr("risk_band IS NULL OR risk_band = 'acceptable'")
        table.merge(company_risk_df, table.next_batch(), should_clear_alert)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        costs_table.merge(batch_df, batch_id)
        refresh_alerts(
            terms_df.join(
                costs_table.changes(batch_id), "contrato_id", "left_semi"
            ).select("empresa_id")
        )

    if costs_table.next_batch():
        refresh_alerts(union_by_name(premiums_df, table.read()).select("empresa_id"))
    writer = contract_month_totals(feed, portfolio).writeStream.outputMode("update")
    return feed.start(writer.foreachBatch(process_batch), checkpoint)


def contract_month_totals(feed: ClaimFeed, portfolio: Portfolio) -> DataFrame:
    """Stream running totals of ``claim_cost`` and ``events`` per ``contrato_id`` and ``month``.

    If the members table is too large to broadcast, it is bucketed once so each batch shuffles only
    its own claims. Skewed members, who have a large share of the claims, are split across tasks.
    """
    members_df = materialize(portfolio.registry(MEMBERS, "contrato_id").dropna())
    subtotals_df = member_month_subtotals(feed.claims())
    return (
        portfolio.link(subtotals_df, CLAIMS, members_df, "beneficiario_id", "inner")
        .groupBy("contrato_id", "month")
        .agg(*alias_columns(claim_cost=money_sum("claim_cost"), events=F.sum("events")))
    )
