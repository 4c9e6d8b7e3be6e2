"""Utilization reports: claim volume and cost by type of care."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import month_index, month_label
from coverlake.functions.display import display_amount, display_day, display_name
from coverlake.functions.measures import (
    MONEY_TOTAL,
    count_sum,
    money_sum,
    alias_columns,
    percent,
    ratio,
)
from coverlake.operators.summaries import union_by_name, with_totals
from coverlake.plans.exposure import covered_claims, covered_members
from coverlake.plans.portfolio import Source, open_portfolio


def cost_by_event_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event type's share of claim volume and cost, including orphan claims."""
    return _aggregate_cost_by(spark, source, "tipo_evento").select(
        "tipo_evento", "claims", "cost", "ticket", "pct_volume", "pct_cost"
    )


def cost_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each specialty's share of total cost and the mean share across specialties."""
    return _aggregate_cost_by(spark, source, "especialidade").select(
        "especialidade", "claims", "cost", "ticket", "pct_cost", "mean_pct_cost"
    )


def cost_by_event_group(
    spark: SparkSession, source: Source, cut_percent: float = 10
) -> DataFrame:
    """Compute volume, cost and the ``saving`` from a ``cut_percent`` reduction per event group."""
    saving = (F.col("cost") * F.lit(Decimal(str(cut_percent)) / 100)).cast(MONEY_TOTAL)
    return _aggregate_cost_by(spark, source, "grupo_evento").select(
        "grupo_evento",
        "claims",
        "cost",
        "ticket",
        "pct_volume",
        "pct_cost",
        saving.alias("saving"),
    )


def exposure_adjusted_usage(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Compute claims and cost per covered member-month for each age band.

    Normalizing by exposure avoids the bias of per-member totals towards longer enrollment.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    members = covered_members(portfolio, period)
    claims = covered_claims(portfolio, members, period)
    return (
        union_by_name(
            members.selectExpr(
                "faixa_etaria", "last_month - first_month + 1 AS months"
            ),
            claims.select("faixa_etaria", "data_evento", "valor_sinistro"),
        )
        .groupBy("faixa_etaria")
        .agg(
            *alias_columns(
                members=F.count("months"),
                member_months=count_sum("months"),
                claims=F.count("data_evento"),
                cost=money_sum("valor_sinistro"),
            )
        )
        .withColumns(
            {
                "claims_per_member_month": ratio("claims", "member_months"),
                "cost_per_member_month": ratio("cost", "member_months"),
            }
        )
    )


def approx_claim_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of claim amounts per event type.

    The relative rank error is at most ``1 / accuracy``. Mergeable sketches avoid the full sort
    that exact percentiles would require.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    amounts = F.percentile_approx(
        F.col("valor_sinistro").cast("double"), quantiles, accuracy
    )
    return (
        open_portfolio(spark, source)
        .care.groupBy("tipo_evento")
        .agg(*alias_columns(claims=F.count("valor_sinistro"), amounts=amounts))
        .select(
            "tipo_evento", "claims", F.posexplode("amounts").alias("index", "amount")
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("tipo_evento", "percentile", "claims", "amount")
    )


def approx_distinct_claimants(
    spark: SparkSession, source: Source, months: int = 12, precision: int = 14
) -> DataFrame:
    """Estimate distinct claimants per event group, by month and for the full period (``all``).

    Monthly HyperLogLog sketches are merged for the full period, so each member is counted once.
    At the default ``precision`` the standard error is 0.8%.
    """
    portfolio = open_portfolio(spark, source)
    in_period = portfolio.accounting_months(months).contains("data_evento")
    sketch = F.hll_sketch_agg("beneficiario_id", precision)
    return (
        portfolio.claims.filter(in_period & F.isnotnull("beneficiario_id"))
        .groupBy("grupo_evento", month_index("data_evento").alias("month"))
        .agg(*alias_columns(claims=F.count("*"), members=sketch))
        .withColumn("period", F.explode(F.array(month_label("month"), F.lit("all"))))
        .groupBy("grupo_evento", "period")
        .agg(
            *alias_columns(
                claims=F.sum("claims"),
                claimants=F.hll_sketch_estimate(F.hll_union_agg("members")),
            )
        )
    )


def claim_report_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format each claim for the Brazilian locale: display names, ``dd/MM`` and ``1.234,50``."""
    return open_portfolio(spark, source).claims.select(
        "evento_id",
        *alias_columns(
            type_label=display_name("tipo_evento"),
            specialty_label=display_name("especialidade"),
            day_label=display_day("data_evento"),
            amount_label=display_amount("valor_sinistro"),
        ),
    )


def _aggregate_cost_by(
    spark: SparkSession, source: Source, group_column: str
) -> DataFrame:
    """Aggregate claims and cost by ``group_column``, with each group's share of the totals.

    The null group counts towards the totals but is dropped from the result.
    """
    group_totals = (
        open_portfolio(spark, source)
        .care.groupBy(group_column)
        .agg(
            *alias_columns(
                rows=F.count("*"),
                claims=F.count("valor_sinistro"),
                cost=money_sum("valor_sinistro"),
            )
        )
    )
    grand_totals: dict[str, Column] = {
        "all_rows": F.sum("rows"),
        "all_cost": F.sum("cost"),
        "mean_cost": ratio(
            money_sum("cost", F.isnotnull(group_column)), F.count(group_column)
        ),
    }
    return (
        with_totals(group_totals, **grand_totals)
        .dropna(subset=group_column)
        .withColumns(
            {
                "ticket": ratio("cost", "claims"),
                "pct_volume": percent("claims", "all_rows"),
                "pct_cost": percent("cost", "all_cost"),
                "mean_pct_cost": percent("mean_cost", "all_cost"),
            }
        )
    )
