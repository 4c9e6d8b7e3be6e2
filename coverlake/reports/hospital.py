"""Admission and surgery reports: billing audits and episodes of care for case management."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.classify import ADMISSION, SURGERY
from coverlake.functions.measures import money_sum, alias_columns
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import value_positions
from coverlake.plans.entities import CLAIMS, MEMBERS
from coverlake.plans.portfolio import EVENT_LABELS, Portfolio, Source, open_portfolio
from coverlake.sources.storage import materialize

PEER_GROUP_KEYS = (*EVENT_LABELS, "operadora_nome")
DUPLICATE_CLAIM_KEYS = ("beneficiario_id", "data_evento", *EVENT_LABELS)


def hospital_bill_audit(
    spark: SparkSession, source: Source, iqr_multiplier: int = 3
) -> DataFrame:
    """Return hospital bills with positive amounts that are cost outliers or possible duplicates.

    A peer group shares event type, specialty and insurer. An ``outlier`` exceeds the group's third
    quartile by more than ``iqr_multiplier`` times the interquartile range. ``same_day_bills``
    counts the bills for the same member, day, type and specialty.
    """
    portfolio = open_portfolio(spark, source)
    insurers = portfolio.contract_plans(portfolio.plans).select(
        "contrato_id", "operadora_nome"
    )
    members = portfolio.registry(MEMBERS, "contrato_id")
    member_insurers = portfolio.link(
        members, MEMBERS, insurers, "contrato_id", "inner"
    ).drop("contrato_id")
    positive_claims = _hospital_claims(portfolio).filter("valor_sinistro > 0")
    bills = materialize(
        portfolio.link(positive_claims, CLAIMS, member_insurers, "beneficiario_id")
    )

    q1, median, q3 = map(_quartile, (1, 2, 3))
    peer_stats = (
        value_positions(bills, "valor_sinistro", PEER_GROUP_KEYS)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            *alias_columns(
                peers=F.max("size"),
                median=median,
                limit=q3 + (q3 - q1) * iqr_multiplier,
            )
        )
    )
    duplicate_counts = (
        bills.dropna(subset=DUPLICATE_CLAIM_KEYS[:2])
        .groupBy(*DUPLICATE_CLAIM_KEYS)
        .count()
        .filter("count > 1")
    )
    bills_with_stats = lookup_join(
        bills, materialize(peer_stats), PEER_GROUP_KEYS, null_safe=True, probe=bills
    )
    return (
        lookup_join(
            bills_with_stats,
            materialize(duplicate_counts),
            DUPLICATE_CLAIM_KEYS,
            null_safe=True,
            probe=bills,
        )
        .select(
            *CLAIMS.columns,
            "operadora_nome",
            "peers",
            *alias_columns(
                peer_median=F.col("median").cast("double"),
                outlier=F.col("valor_sinistro") > F.col("limit"),
                same_day_bills=F.coalesce("count", F.lit(1)),
            ),
        )
        .filter("outlier OR same_day_bills > 1")
    )


def hospital_episodes(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Group each member's hospital claims into episodes, with repeat care counts and costs.

    An episode continues while each day of care is within ``max_gap_days`` of the previous one.
    Claims are pre-aggregated by member and day, which limits each window partition to one row per
    calendar day even when claim counts are skewed.
    """
    portfolio = open_portfolio(spark, source)
    member_days = (
        _hospital_claims(portfolio)
        .dropna(subset="data_evento")
        .groupBy("beneficiario_id", F.col("data_evento").alias("day"))
        .agg(
            *alias_columns(
                claims=F.count("*"),
                cost=money_sum("valor_sinistro"),
                admitted=F.bool_or(F.col("tipo_evento") == ADMISSION),
                operated=F.bool_or(F.col("tipo_evento") == SURGERY),
            )
        )
        .join(portfolio.ids(MEMBERS), "beneficiario_id")
    )
    member_window = Window.partitionBy("beneficiario_id").orderBy("day")
    is_return = (
        F.datediff("day", F.lag("day").over(member_window)) <= max_gap_days
    ).eqNullSafe(True)
    return (
        member_days.withColumn("is_return", is_return)
        .withColumn("episode", F.count_if(~F.col("is_return")).over(member_window))
        .groupBy("beneficiario_id", "episode")
        .agg(
            *alias_columns(
                first_day=F.min("day"),
                last_day=F.max("day"),
                claims=F.sum("claims"),
                readmissions=F.greatest(F.count_if("admitted") - 1, F.lit(0)),
                repeat_surgeries=F.greatest(F.count_if("operated") - 1, F.lit(0)),
                cost=money_sum("cost"),
                return_cost=money_sum("cost", F.col("is_return")),
            )
        )
    )


def _hospital_claims(portfolio: Portfolio) -> DataFrame:
    claims = portfolio.claims.select(*CLAIMS.columns)
    return claims.filter(F.col("tipo_evento").isin(ADMISSION, SURGERY))


def _quartile(number: int) -> Column:
    """Build an aggregate over ``value_positions`` for an exact decimal quartile of the amounts."""
    scaled_position = (F.col("size") - 1) * number

    def amount_at(position: Column) -> Column:
        covers_position = (position - F.col("below")).between(0, F.col("ties") - 1)
        return F.max(F.when(covers_position, F.col("valor_sinistro")))

    lower = amount_at(F.floor(scaled_position / 4))
    upper = amount_at(F.ceil(scaled_position / 4))
    return lower + (upper - lower) * (F.max(scaled_position % 4) / 4).cast(
        "decimal(2,2)"
    )
