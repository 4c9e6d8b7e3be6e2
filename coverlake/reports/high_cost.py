"""Compare high-cost claimants (``HCC``), the top few percent by cost, with all other claimants.

Claims with a null or unknown member belong to neither group and are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import (
    count_sum,
    money_sum,
    alias_columns,
    percent,
    ratio,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.summaries import (
    explode_dimensions,
    aggregate_by_scope,
    histogram,
    with_totals,
)
from coverlake.plans.entities import CLAIMS
from coverlake.plans.portfolio import Portfolio, Source, open_portfolio
from coverlake.plans.usage import (
    HIGH_COST,
    HIGH_COST_PERCENT,
    OTHERS,
    member_usage,
    with_claimant_group,
    with_member_attributes,
)
from coverlake.sources.storage import materialize

AGE_BIN_EDGES = tuple(range(5, 75, 5))


def high_cost_claimants(
    spark: SparkSession, source: Source, top_percent: float = HIGH_COST_PERCENT
) -> DataFrame:
    """Return all claims of known members, tagged with the member's ``claimant_group``."""
    portfolio = open_portfolio(spark, source)
    claims = portfolio.reusable(portfolio.claims.select(*CLAIMS.columns))
    return _add_claimant_group_to_amounts(portfolio, claims, top_percent).select(
        *CLAIMS.columns, "claimant_group"
    )


def frequency_severity(
    spark: SparkSession, source: Source, top_percent: float = HIGH_COST_PERCENT
) -> DataFrame:
    """Compare claim frequency and severity between high-cost claimants and other claimants.

    Higher frequency calls for care management; higher severity calls for price negotiation.
    """

    def build_measures(in_group: Column) -> dict[str, Column]:
        members = F.count_if(in_group)
        claims = count_sum("claims", in_group)
        cost = money_sum("cost", in_group)
        return {
            "members": members,
            "claims": claims,
            "cost": cost,
            "frequency": ratio(claims, members),
            "severity": ratio(cost, claims),
            "cost_per_member": ratio(cost, members),
        }

    def build_comparison(in_group: Column) -> dict[str, Column]:
        measures = build_measures(in_group)
        baseline = build_measures(_is_in_claimant_group(OTHERS))
        return measures | {
            "frequency_ratio": ratio(measures["frequency"], baseline["frequency"]),
            "severity_ratio": ratio(measures["severity"], baseline["severity"]),
            "cost_ratio": ratio(
                measures["cost_per_member"], baseline["cost_per_member"]
            ),
        }

    usage = member_usage(open_portfolio(spark, source)).select(
        "beneficiario_id", "cost", "claims"
    )
    scopes = {group: _is_in_claimant_group(group) for group in (HIGH_COST, OTHERS)}
    members = with_claimant_group(usage, top_percent)
    return aggregate_by_scope(
        members, "claimant_group", scopes, build_comparison
    ).filter("members > 0")


def hcc_age_profile(
    spark: SparkSession,
    source: Source,
    top_percent: float = HIGH_COST_PERCENT,
    edges: Sequence[int] = AGE_BIN_EDGES,
    per_member: bool = False,
) -> DataFrame:
    """Return each group's age histogram and median age, claim-weighted unless ``per_member``."""
    usage = member_usage(open_portfolio(spark, source), "idade")
    age_counts = (
        with_claimant_group(
            usage.select("beneficiario_id", "cost", "rows", "idade"), top_percent
        )
        .dropna(subset="idade")
        .groupBy("claimant_group", "idade")
        .agg((F.count("*") if per_member else F.sum("rows")).alias("rows"))
    )
    median = {"median_age": F.percentile("idade", 0.5, F.col("rows"))}
    bins = histogram(
        age_counts, "idade", edges, by=["claimant_group"], weight="rows", overall=median
    )
    count_col = "members" if per_member else "claims"
    return bins.withColumnsRenamed({"bin_from": "age_from", "count": count_col})


def hcc_event_mix(
    spark: SparkSession,
    source: Source,
    top_percent: float = HIGH_COST_PERCENT,
    min_percent: float = 1,
) -> DataFrame:
    """Return each group's cost share for event types above ``min_percent`` in either group."""
    mix = _cost_mix(open_portfolio(spark, source), "tipo_evento", top_percent)
    return mix.filter(F.greatest("hcc_pct", "rest_pct") > min_percent)


def hcc_specialty_gap(
    spark: SparkSession, source: Source, top_percent: float = HIGH_COST_PERCENT
) -> DataFrame:
    """Return each group's cost share by specialty and their difference in percentage points."""
    mix = _cost_mix(open_portfolio(spark, source), "especialidade", top_percent)
    return mix.withColumn("gap_points", F.col("hcc_pct") - F.col("rest_pct"))


def hcc_demographics(
    spark: SparkSession, source: Source, top_percent: float = HIGH_COST_PERCENT
) -> DataFrame:
    """Break down each group's members and cost by age band, sex, member type and cancellation."""
    attributes = ["faixa_etaria", "sexo", "tipo_beneficiario"]
    cancelled = (
        F.when(F.isnull("data_cancelamento"), "no").otherwise("yes").alias("cancelled")
    )
    usage = member_usage(
        open_portfolio(spark, source), *attributes, "data_cancelamento"
    ).select("beneficiario_id", "cost", *attributes, cancelled)
    segment_totals = (
        explode_dimensions(
            with_claimant_group(usage, top_percent), [*attributes, "cancelled"]
        )
        .groupBy("dimension", "label", "claimant_group")
        .agg(*alias_columns(members=F.count("*"), cost=money_sum("cost")))
    )
    group_totals = {"all_members": F.sum("members"), "all_cost": F.sum("cost")}
    return with_totals(
        segment_totals, ["dimension", "claimant_group"], **group_totals
    ).select(
        *segment_totals.columns,
        *alias_columns(
            pct_members=percent("members", "all_members"),
            pct_cost=percent("cost", "all_cost"),
        ),
    )


def _is_in_claimant_group(group: str) -> Column:
    return F.col("claimant_group") == group


def _add_claimant_group_to_amounts(
    portfolio: Portfolio, amounts: DataFrame, top_percent: float
) -> DataFrame:
    """Add ``claimant_group`` to materialized rows whose ``valor_sinistro`` sums to total cost."""
    costs = amounts.groupBy("beneficiario_id").agg(
        money_sum("valor_sinistro").alias("cost")
    )
    groups = with_claimant_group(with_member_attributes(portfolio, costs), top_percent)
    return lookup_join(
        amounts, groups.drop("cost"), "beneficiario_id", "inner", probe=amounts
    )


def _cost_mix(portfolio: Portfolio, dimension: str, top_percent: float) -> DataFrame:
    """Return each group's cost share by ``dimension``; null where the group has no such claims."""
    amounts = portfolio.claims.groupBy("beneficiario_id", dimension).agg(
        money_sum("valor_sinistro").alias("valor_sinistro")
    )
    costs = (
        _add_claimant_group_to_amounts(portfolio, materialize(amounts), top_percent)
        .groupBy(dimension)
        .agg(
            *alias_columns(
                hcc=F.sum(
                    F.when(_is_in_claimant_group(HIGH_COST), F.col("valor_sinistro"))
                ),
                rest=F.sum(
                    F.when(_is_in_claimant_group(OTHERS), F.col("valor_sinistro"))
                ),
            )
        )
    )
    return (
        with_totals(costs, all_hcc=F.sum("hcc"), all_rest=F.sum("rest"))
        .dropna(subset=dimension)
        .select(
            dimension,
            *alias_columns(
                hcc_pct=percent("hcc", "all_hcc"), rest_pct=percent("rest", "all_rest")
            ),
        )
    )
