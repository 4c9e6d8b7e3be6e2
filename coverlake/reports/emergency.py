"""Emergency room (ER) usage, including avoidable visits treatable in an outpatient clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.classify import ADMISSION, EMERGENCY_VISIT
from coverlake.functions.measures import (
    count_sum,
    money_sum,
    alias_columns,
    percent,
    ratio,
)
from coverlake.operators.ranking import rank_rows, with_row_number
from coverlake.operators.summaries import aggregate_by_scope
from coverlake.plans.entities import MEMBERS
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.usage import member_usage


def er_usage_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise total, avoidable and non-avoidable ER visits as shares of all claims and cost."""
    claim_totals = (
        open_portfolio(spark, source)
        .care.groupBy(_is_emergency_visit().alias("is_visit"), "flag_ps_evitavel")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                priced=F.count("valor_sinistro"),
                cost=money_sum("valor_sinistro"),
            )
        )
    )
    is_visit = F.col("is_visit")
    is_avoidable = F.col("flag_ps_evitavel")

    def build_measures(in_scope: Column) -> dict[str, Column]:
        visits = count_sum("rows", in_scope)
        cost = money_sum("cost", in_scope)
        return {
            "visits": visits,
            "cost": cost,
            "ticket": ratio(cost, count_sum("priced", in_scope)),
            "pct_claims": percent(visits, F.sum("rows")),
            "pct_cost": percent(cost, F.sum("cost")),
            "pct_er": percent(visits, count_sum("rows", is_visit)),
        }

    scopes = {
        "er": is_visit,
        "avoidable": is_avoidable,
        "not_avoidable": is_visit & ~is_avoidable,
    }
    return aggregate_by_scope(claim_totals, "scope", scopes, build_measures)


def er_flag_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Count avoidable and non-avoidable ER visits per specialty, ranked by avoidable visits."""
    is_avoidable = F.col("flag_ps_evitavel")
    counts = (
        open_portfolio(spark, source)
        .claims.filter(_is_emergency_visit() & F.isnotnull("especialidade"))
        .groupBy("especialidade")
        .agg(
            *alias_columns(
                avoidable=F.count_if(is_avoidable),
                not_avoidable=F.count_if(~is_avoidable),
                visits=F.count("*"),
            )
        )
    )
    sort_order = [F.desc("avoidable"), F.desc("visits"), "especialidade"]
    return with_row_number(counts, sort_order, "display_rank")


def er_recurrence(
    spark: SparkSession, source: Source, recurrent_from: int = 3
) -> DataFrame:
    """Count members by their number of avoidable ER visits.

    A few frequent visitors call for case management; many occasional ones call for better triage.
    """
    frequencies = (
        member_usage(open_portfolio(spark, source))
        .groupBy(F.col("avoidable_er").alias("visits"))
        .agg(F.count("*").alias("members"))
    )
    ranking = rank_rows(frequencies, [F.desc("visits")], accumulating="members")
    group_visits = F.col("visits") * F.col("members")
    total_visits = ranking.rows.agg(F.sum(group_visits)).scalar()
    return ranking.rows.filter("visits > 0").select(
        "visits",
        "members",
        *alias_columns(
            members_at_least="running_total",
            pct_claimants=percent("members", F.lit(ranking.total)),
            pct_visits=percent(group_visits, total_visits),
            recurrent=F.col("visits") >= recurrent_from,
        ),
    )


def er_admission_cascade(
    spark: SparkSession, source: Source, max_days: int = 30
) -> DataFrame:
    """Compute the rate of ER visits followed by an admission 1 to ``max_days`` days later.

    Claims are pre-aggregated by member and day, which limits each window partition to one row per
    calendar day even when claim counts are skewed.
    """
    portfolio = open_portfolio(spark, source)
    member_days = (
        portfolio.claims.filter(F.col("tipo_evento").isin(EMERGENCY_VISIT, ADMISSION))
        .groupBy("beneficiario_id", "data_evento")
        .agg(
            *alias_columns(
                visits=F.count_if(_is_emergency_visit()),
                avoidable=F.count_if("flag_ps_evitavel"),
                admitted=F.bool_or(~_is_emergency_visit()),
            )
        )
        .dropna(subset="data_evento")
        .join(portfolio.ids(MEMBERS), "beneficiario_id")
    )
    lookahead_window = (
        Window.partitionBy("beneficiario_id")
        .orderBy(F.desc("data_evento"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_admission = F.min(F.when(F.col("admitted"), F.col("data_evento"))).over(
        lookahead_window
    )
    followed_by_admission = F.col("wait") <= max_days
    return (
        member_days.withColumn("wait", F.datediff(next_admission, "data_evento"))
        .selectExpr(
            "beneficiario_id",
            "wait",
            "stack(2, true, avoidable, false, visits - avoidable) AS (flag_ps_evitavel, visits)",
        )
        .filter("visits > 0")
        .groupBy("flag_ps_evitavel", "beneficiario_id")
        .agg(
            *alias_columns(
                visits=F.sum("visits"),
                followed=count_sum("visits", followed_by_admission),
                days_waited=count_sum(F.expr("visits * wait"), followed_by_admission),
            )
        )
        .groupBy("flag_ps_evitavel")
        .agg(
            *alias_columns(
                visits=F.sum("visits"),
                followed=F.sum("followed"),
                pct_followed=percent(F.sum("followed"), F.sum("visits")),
                members_followed=F.count_if(F.col("followed") > 0),
                mean_days=ratio(F.sum("days_waited"), F.sum("followed")),
            )
        )
    )


def _is_emergency_visit() -> Column:
    return F.col("tipo_evento").eqNullSafe(EMERGENCY_VISIT)
