"""Per-member-per-month (PMPM) cost reports: insurer cost drivers and cost projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.classify import ELECTIVE, EVENT_GROUP_TYPES
from coverlake.functions.dates import month_label
from coverlake.functions.measures import count_sum, money_sum, alias_columns, ratio
from coverlake.operators.intervals import expand_months
from coverlake.operators.summaries import union_by_name, with_totals
from coverlake.plans.entities import MEMBERS
from coverlake.plans.exposure import covered_claims, covered_members
from coverlake.plans.portfolio import EVENT_LABELS, Source, open_portfolio
from coverlake.sources.storage import materialize

# Sum amounts valued at portfolio rates as decimals so that reversals cancel exactly.
_VALUATION_DECIMAL_TYPE = "decimal(38,12)"


def insurer_cost_drivers(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Decompose each insurer's PMPM cost relative to the portfolio into a product of three indexes.

    ``standard_cost`` reprices the insurer's claims at the portfolio's mean price per event type and
    specialty. ``expected_cost`` values its member-months at the portfolio's standard PMPM cost per
    age band. The successive ratios from portfolio-average to expected, standard and actual cost
    give ``age_index``, ``use_index`` and ``price_index``.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    group_keys = ["operadora_nome", "faixa_etaria"]
    plans = portfolio.contract_plans(portfolio.plans).dropna(subset="operadora_nome")
    members = materialize(
        portfolio.link(
            covered_members(portfolio, period), MEMBERS, plans, "contrato_id", "inner"
        ).select("beneficiario_id", *group_keys, "first_month", "last_month")
    )
    event_totals = (
        covered_claims(portfolio, members, period)
        .dropna(subset="valor_sinistro")
        .groupBy(*group_keys, *EVENT_LABELS)
        .agg(*alias_columns(claims=F.count("*"), cost=money_sum("valor_sinistro")))
    )
    priced = with_totals(
        event_totals, EVENT_LABELS, price=ratio(F.sum("cost"), F.sum("claims"))
    )
    agg_exprs = alias_columns(
        member_months=count_sum("member_months"),
        claims=count_sum("claims"),
        cost=money_sum("cost"),
        standard_cost=count_sum("standard_cost"),
    )
    exposure_and_costs = union_by_name(
        members.selectExpr(
            *group_keys, "last_month - first_month + 1 AS member_months"
        ),
        priced.withColumn(
            "standard_cost", F.expr("claims * price").cast(_VALUATION_DECIMAL_TYPE)
        ),
    )
    standard_pmpm = ratio(F.sum("standard_cost"), F.sum("member_months"))
    expected_cost = F.sum(
        F.expr("member_months * rate").cast(_VALUATION_DECIMAL_TYPE)
    ).alias("expected_cost")
    insurers = (
        with_totals(
            exposure_and_costs.groupBy(*group_keys).agg(*agg_exprs),
            ["faixa_etaria"],
            rate=standard_pmpm,
        )
        .groupBy("operadora_nome")
        .agg(*agg_exprs, expected_cost)
        .withColumns(
            {c: F.col(c).cast("double") for c in ("standard_cost", "expected_cost")}
        )
    )
    return with_totals(
        insurers, pmpm=ratio(F.sum("cost"), F.sum("member_months"))
    ).select(
        *insurers.columns,
        *alias_columns(
            age_index=ratio("expected_cost", F.expr("member_months * pmpm")),
            use_index=ratio("standard_cost", "expected_cost"),
            price_index=ratio("cost", "standard_cost"),
        ),
    )


def claim_cost_projection(
    spark: SparkSession, source: Source, years: int = 3, months_ahead: int = 12
) -> DataFrame:
    """Decompose each event group's PMPM cost into trend and seasonality and project it forward.

    The model is a least-squares linear trend with one intercept per calendar month. Over whole
    years it has a closed form: the slope compares each month with the same month in other years.
    The fitted values are null if any historical month has no covered lives.
    """
    portfolio = open_portfolio(spark, source)
    history = portfolio.accounting_months(12 * years)
    members = covered_members(portfolio, history)
    members = materialize(
        members.select("beneficiario_id", "first_month", "last_month")
    )
    month_spine = spark.range(
        history.first_month, history.last_month + months_ahead + 1, 1, 1
    )
    exposure = union_by_name(
        month_spine.select(F.col("id").cast("int").alias("month")),
        expand_months(members.groupBy("first_month", "last_month").count()),
    ).withColumn("grupo_evento", F.explode(F.lit([*EVENT_GROUP_TYPES, ELECTIVE])))

    is_history = F.col("month") <= history.last_month
    agg_exprs = {"lives": count_sum("count"), "cost": money_sum("valor_sinistro")}
    observed = (
        union_by_name(exposure, covered_claims(portfolio, members, history))
        .groupBy("grupo_evento", "month")
        .agg(
            *(
                F.when(is_history, total).alias(name)
                for name, total in agg_exprs.items()
            )
        )
        .withColumns(
            {"pmpm": ratio("cost", "lives"), "time": F.when(is_history, F.col("month"))}
        )
    )

    group_window = Window.partitionBy("grupo_evento")
    season_window = Window.partitionBy("grupo_evento", F.col("month") % 12)
    means = {
        f"{scope}_{column}": F.avg(column).over(window)
        for scope, window in (("mean", group_window), ("season", season_window))
        for column in ("time", "pmpm")
    }
    slope = F.regr_slope(
        F.expr("pmpm - season_pmpm"), F.expr("time - season_time")
    ).over(group_window)
    trend = F.expr("mean_pmpm + slope * (month - mean_time)")
    seasonal = F.expr("season_pmpm - mean_pmpm - slope * (season_time - mean_time)")
    return (
        observed.withColumns(means)
        .withColumn("slope", F.when(F.min("lives").over(group_window) > 0, slope))
        .select(
            *(
                "grupo_evento",
                month_label("month").alias("ano_mes"),
                "lives",
                "cost",
                "pmpm",
            ),
            *alias_columns(
                trend=trend, seasonal=seasonal, expected_pmpm=trend + seasonal
            ),
        )
    )
