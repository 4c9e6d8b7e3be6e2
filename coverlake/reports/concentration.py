"""Claim cost concentration across members. Only members with at least one claim are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import MONEY_TOTAL, money_sum, alias_columns, ratio
from coverlake.operators.concentration import (
    gini,
    lorenz_points,
    rank_descending,
    rows_within_share,
    top_shares,
)
from coverlake.operators.ranking import Ranking
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.usage import member_usage

FEATURE_ATTRIBUTES = (
    "idade",
    "faixa_etaria",
    "sexo",
    "tipo_beneficiario",
    "setor",
    "porte",
    "uf",
    "operadora_nome",
    "segmentacao",
    "acomodacao",
    "flag_coparticipacao",
)


def member_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost, frequency and mean claim amount per claimant, with registry attributes."""
    return member_usage(open_portfolio(spark, source), *FEATURE_ATTRIBUTES).select(
        "beneficiario_id",
        "cost",
        "claims",
        "ticket",
        "avoidable_er",
        *FEATURE_ATTRIBUTES,
    )


def lorenz_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative shares of cost and members, with members ranked by descending cost."""
    return lorenz_points(_rank_members_by_cost(spark, source)).select(
        F.col("rank").alias("cost_rank"),
        "beneficiario_id",
        "cost",
        *alias_columns(cum_members_pct="cum_rows_pct", cum_cost_pct="cum_value_pct"),
    )


def top_share(
    spark: SparkSession,
    source: Source,
    percents: Sequence[float] = (1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Return the share of total cost from the top N% of members, for each N in ``percents``."""
    return top_shares(_rank_members_by_cost(spark, source), "cost", percents).select(
        "top_pct",
        *alias_columns(
            members="rows", cost=F.col("total").cast(MONEY_TOTAL), pct_cost="pct_total"
        ),
    )


def cost_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the distribution of cost per member in a single row.

    Includes the Gini index, percentiles, and the share of members making up 50% and 80% of cost.
    """
    ranking = _rank_members_by_cost(spark, source)
    return ranking.rows.agg(
        *alias_columns(
            members=F.count("*"),
            total_cost=money_sum("cost"),
            gini=gini(ranking, "cost"),
            pct_members_50=rows_within_share(ranking, 50),
            pct_members_80=rows_within_share(ranking, 80),
            mean_cost=ratio(F.sum("cost"), F.count("*")),
            median_cost=ranking.value_at("cost", 0.5),
            p90_cost=ranking.value_at("cost", 0.1),
            max_cost=F.max("cost"),
        )
    )


def _rank_members_by_cost(spark: SparkSession, source: Source) -> Ranking:
    costs = member_usage(open_portfolio(spark, source)).select(
        "beneficiario_id", "cost"
    )
    return rank_descending(costs, "cost", "beneficiario_id")
