"""Loss ratios (claim cost / earned premium) by company, by month and for the whole portfolio."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.classify import STANDARD_THRESHOLDS, RiskThresholds, risk_band
from coverlake.functions.dates import Period, month_index, month_label, month_start
from coverlake.functions.display import company_code
from coverlake.functions.measures import (
    MONEY,
    MONEY_TOTAL,
    count_sum,
    money_ratio,
    money_sum,
    alias_columns,
    percent,
    ratio,
    reaches_percent,
)
from coverlake.operators.intervals import expand_months, in_month_range
from coverlake.operators.joins import join_on
from coverlake.operators.ranking import exact_quantiles, with_row_number
from coverlake.operators.summaries import explode_dimensions, union_by_name
from coverlake.plans.entities import CLAIMS, COMPANIES, MEMBERS
from coverlake.plans.exposure import (
    claims_with_term,
    company_premiums,
    compute_company_loss_ratios,
    contract_ledger,
    contract_months,
    with_term_months,
)
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.sources.storage import materialize

COMPANY_TOTAL_COLUMNS = ("empresa_id", "empresa_nome", "claim_cost", "earned_premium")


def loss_ratio_by_company(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Rank companies by descending loss ratio over the last ``months`` accounting months.

    Premium and member claims are included only for the months in which a contract was in force.
    The result is a ratio of sums, not a mean of monthly ratios.
    """
    sort_order = [F.desc_nulls_last("loss_ratio"), "empresa_id"]
    loss_ratios = _assign_company_risk_bands(spark, source, months).select(
        *COMPANY_TOTAL_COLUMNS, "loss_ratio"
    )
    return with_row_number(loss_ratios, sort_order, "risk_rank")


def company_risk_bands(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Return each company's loss ratio percentage and risk band: acceptable, alert or critical."""
    return _assign_company_risk_bands(spark, source, months, thresholds).select(
        "empresa_id",
        "empresa_nome",
        company_code("empresa_nome").alias("company_code"),
        "setor",
        "porte",
        "loss_pct",
        "risk_band",
    )


def portfolio_risk_summary(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Summarise risk bands and loss ratios by sector, by company size and overall.

    ``portfolio_pct`` is premium-weighted. The unweighted mean is sensitive to outliers with very
    small premiums, so the median better represents the typical company.
    """
    companies = _assign_company_risk_bands(spark, source, months, thresholds).select(
        "setor", "porte", "claim_cost", "earned_premium", "loss_pct", "risk_band"
    )
    segments = explode_dimensions(
        materialize(companies), ["setor", "porte"], overall="all"
    )
    segment_keys = ["dimension", "label"]
    band = F.col("risk_band")
    summary = segments.groupBy(*segment_keys).agg(
        *alias_columns(
            companies=F.count("*"),
            acceptable=F.count_if(band == "acceptable"),
            alert=F.count_if(band == "alert"),
            critical=F.count_if(band == "critical"),
            flagged=F.count_if(band != "acceptable"),
            portfolio_pct=percent(F.sum("claim_cost"), F.sum("earned_premium")),
            mean_pct=F.avg("loss_pct"),
        )
    )
    medians = exact_quantiles(segments, "loss_pct", segment_keys, {"median_pct": 0.5})
    return join_on(summary, medians, segment_keys, "left", null_safe=True)


def technical_loss(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Rank repricing candidates by technical loss, with a watch tier just below the alert band.

    Ranking uses the loss amount because a high ratio on a small premium can lose less than a
    moderate ratio on a large premium.
    """
    band = F.col("risk_band")
    at_risk = (
        _assign_company_risk_bands(spark, source, months, thresholds)
        .filter(reaches_percent("claim_cost", "earned_premium", thresholds.watch))
        .select(
            *COMPANY_TOTAL_COLUMNS,
            "loss_pct",
            *alias_columns(
                tier=F.when(band == "acceptable", "watch").otherwise(band),
                technical_loss=F.expr("claim_cost - earned_premium").cast(MONEY_TOTAL),
            ),
        )
    )
    return with_row_number(
        at_risk, [F.desc("technical_loss"), "empresa_id"], "priority"
    )


def loss_ratio_without_top_claimant(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Recompute each flagged company's loss ratio and risk band without its highest-cost member.

    Ties are broken by lowest member id. If the band becomes acceptable, the cause is a single
    catastrophic case rather than mispricing.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    top_claimant = F.min(
        F.struct(*alias_columns(rank=-F.col("cost")), "beneficiario_id", "cost")
    )
    costs = (
        claims_with_term(portfolio, period)
        .filter(in_month_range())
        .groupBy("empresa_id", "beneficiario_id")
        .agg(money_sum("valor_sinistro").alias("cost"))
        .groupBy("empresa_id")
        .agg(*alias_columns(claim_cost=money_sum("cost"), top=top_claimant))
        .withColumn("other_cost", F.expr("claim_cost - top.cost"))
    )
    return (
        costs.join(company_premiums(portfolio, period), "empresa_id")
        .select(
            "empresa_id",
            *alias_columns(
                loss_ratio=money_ratio("claim_cost", "earned_premium"),
                risk_band=risk_band("claim_cost", "earned_premium", thresholds),
                top_beneficiario_id="top.beneficiario_id",
                top_cost="top.cost",
                ratio_without_top=money_ratio("other_cost", "earned_premium"),
                band_without_top=risk_band("other_cost", "earned_premium", thresholds),
            ),
        )
        .filter("risk_band != 'acceptable'")
    )


def loss_ratio_by_plan(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Compute the loss ratio per plan to identify mispriced plans."""
    portfolio = open_portfolio(spark, source)
    measures = {
        "contracts": F.count("months"),
        "claim_cost": money_sum("claim_cost"),
        "earned_premium": money_sum("earned_premium"),
    }
    return (
        contract_ledger(portfolio, portfolio.accounting_months(months))
        .groupBy("plano_id")
        .agg(*alias_columns(**measures))
        .join(portfolio.plans, "plano_id")
        .select("plano_id", "plano_nome", "operadora_nome", "preco_vida_mes", *measures)
        .withColumn("loss_ratio", money_ratio("claim_cost", "earned_premium"))
    )


def earned_vs_annualized(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Return one row showing how annualizing every premium would understate the loss ratio."""
    portfolio = open_portfolio(spark, source)
    totals = contract_ledger(portfolio, portfolio.accounting_months(months)).agg(
        *alias_columns(
            contracts=F.count("months"),
            mean_months=F.avg("months"),
            median_months=F.median("months"),
            earned_premium=money_sum("earned_premium"),
            annualized_premium=money_sum(F.col("valor_mensal") * months),
            claim_cost=money_sum("claim_cost"),
        )
    )
    return totals.withColumns(
        {
            "inflation_factor": ratio("annualized_premium", "earned_premium"),
            "earned_ratio": ratio("claim_cost", "earned_premium"),
            "annualized_ratio": ratio("claim_cost", "annualized_premium"),
        }
    )


def loss_ratio_company_month(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Compute the loss ratio per company and month, attributing claims to the member's employer.

    Members often still reference the old contract after a renewal, so their later claims match no
    contract month. The employer is the more reliable join key and includes those claims.
    """
    portfolio = open_portfolio(spark, source)
    period = portfolio.accounting_months(months)
    premiums = expand_months(with_term_months(portfolio.contracts, period))
    claims = portfolio.claims.filter(period.contains("data_evento"))
    employers = portfolio.registry(MEMBERS, "empresa_id")
    claims = portfolio.link(claims, CLAIMS, employers, "beneficiario_id", "inner")
    event_month = month_index("data_evento").alias("month")
    company_window = Window.partitionBy("empresa_id")
    return (
        union_by_name(
            premiums.select("empresa_id", "month", "valor_mensal"),
            claims.select("empresa_id", event_month, "valor_sinistro"),
        )
        .groupBy("empresa_id", "month")
        .agg(
            *alias_columns(
                earned_premium=money_sum("valor_mensal"),
                cost=money_sum("valor_sinistro"),
            )
        )
        .join(portfolio.ids(COMPANIES), "empresa_id")
        .select(
            "empresa_id",
            month_label("month").alias("ano_mes"),
            "earned_premium",
            *alias_columns(
                claim_cost="cost",
                loss_ratio=ratio("cost", "earned_premium"),
                window_loss_ratio=ratio(
                    F.sum("cost").over(company_window),
                    F.sum("earned_premium").over(company_window),
                ),
            ),
        )
    )


def employer_risk_ranking(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Rank companies and assign risk bands, attributing claims to the member's employer.

    ``risk_rank`` orders by loss ratio and ``priority`` by technical loss. ``booked_band`` is the
    band when claims are attributed by contract, so a mismatch between the two bands means stale
    contract references are masking the company's risk.
    """
    portfolio = open_portfolio(spark, source)
    amount_cols = ("claim_cost", "earned_premium")
    booked_bands = company_risk_bands(spark, portfolio, months, thresholds)
    companies = (
        loss_ratio_company_month(spark, portfolio, months)
        .groupBy("empresa_id")
        .agg(*(money_sum(column).alias(column) for column in amount_cols))
        .join(
            portfolio.registry(COMPANIES, "empresa_nome", "setor", "porte"),
            "empresa_id",
        )
        .join(
            booked_bands.selectExpr("empresa_id", "risk_band AS booked_band"),
            "empresa_id",
            "left",
        )
        .withColumns(
            {
                "loss_ratio": money_ratio(*amount_cols),
                "risk_band": risk_band(*amount_cols, thresholds),
                "technical_loss": F.expr("claim_cost - earned_premium").cast(
                    MONEY_TOTAL
                ),
            }
        )
    )
    for rank_col, measure in (
        ("risk_rank", "loss_ratio"),
        ("priority", "technical_loss"),
    ):
        companies = with_row_number(
            companies, [F.desc_nulls_last(measure), "empresa_id"], rank_col
        )
    return companies.select(
        *("empresa_id", "empresa_nome", "setor", "porte", *amount_cols),
        *(
            "loss_ratio",
            "risk_band",
            "risk_rank",
            "technical_loss",
            "priority",
            "booked_band",
        ),
    )


def prorated_premium(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Prorate each contract's monthly premium by the number of days it was in force."""
    portfolio = open_portfolio(spark, source)
    terms = with_term_months(portfolio.contracts, portfolio.accounting_months(months))
    first_day = month_start("month")
    last_day = F.last_day(first_day)
    span_days = F.datediff(
        F.least("vigencia_fim", last_day), F.greatest("vigencia_inicio", first_day)
    )
    prorated = F.expr("full_premium * days_in_force / days_in_month").cast(MONEY)
    return (
        expand_months(terms)
        .select(
            "contrato_id",
            *alias_columns(
                ano_mes=month_label("month"),
                days_in_month=F.dayofmonth(last_day),
                days_in_force=F.greatest(span_days + 1, F.lit(0)),
                full_premium="valor_mensal",
            ),
        )
        .withColumn("prorated_premium", prorated)
    )


def monthly_portfolio_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio covered lives, per-member-per-month (PMPM) cost and loss ratio by month."""
    portfolio = open_portfolio(spark, source)
    measures = {
        "contracts": F.count("*"),
        "lives": count_sum("lives"),
        "earned_premium": money_sum("valor_mensal"),
        "claim_cost": money_sum("claim_cost"),
        "claims": count_sum("events"),
    }
    contract_history = contract_months(
        portfolio, Period(date.min, portfolio.accounting_months(1).end)
    )
    monthly = materialize(
        contract_history.groupBy("month").agg(*alias_columns(**measures))
    )
    prior_month = monthly.selectExpr("month + 1 AS month", "lives AS lives_before")
    return monthly.join(prior_month, "month", "left").select(
        month_label("month").alias("ano_mes"),
        *measures,
        *alias_columns(
            pmpm=ratio("claim_cost", "lives"),
            loss_ratio=ratio("claim_cost", "earned_premium"),
            lives_change=F.expr("lives - lives_before"),
        ),
    )


def _assign_company_risk_bands(
    spark: SparkSession,
    source: Source,
    months: int,
    thresholds: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    portfolio = open_portfolio(spark, source)
    return compute_company_loss_ratios(
        portfolio, portfolio.accounting_months(months)
    ).withColumns(
        {
            "loss_pct": F.col("loss_ratio") * 100,
            "risk_band": risk_band("claim_cost", "earned_premium", thresholds),
        }
    )
