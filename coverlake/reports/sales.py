"""Sales reports for the trailing months, by plan, insurer and company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import (
    MONEY_TOTAL,
    try_sum_integers,
    money_sum,
    alias_columns,
    percent,
    ratio,
)
from coverlake.operators.ranking import rank_rows, top_rows, with_row_number
from coverlake.operators.summaries import explode_dimensions, with_totals
from coverlake.plans.entities import CONTRACTS
from coverlake.plans.portfolio import Portfolio, Source, open_portfolio

# Grouping keys that roll plans up into products and companies up into accounts.
PRODUCT_COLUMNS = ("plano_nome", "operadora_nome", "segmentacao")
ACCOUNT_COLUMNS = ("empresa_nome", "setor", "porte")


def best_selling_plans(
    spark: SparkSession, source: Source, months: int = 12, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by contracts sold, with their number of covered lives."""
    sort_order = [F.desc("contracts"), *map(F.asc_nulls_last, PRODUCT_COLUMNS)]
    sales = _aggregate_product_sales(open_portfolio(spark, source), months)
    return top_rows(sales, sort_order, top, "sales_rank")


def sales_mix(spark: SparkSession, source: Source, months: int = 12) -> DataFrame:
    """Summarize sales and contracts per product by insurer, by coverage segment and overall."""
    sales = _aggregate_product_sales(open_portfolio(spark, source), months)
    mix = (
        explode_dimensions(sales, ["operadora_nome", "segmentacao"], overall="all")
        .groupBy("dimension", "label")
        .agg(
            *alias_columns(
                plans=F.count("*"),
                contracts=F.sum("contracts"),
                # The buffer stays small: counts summing to n have under sqrt(2n) distinct values.
                median_per_plan=F.median("contracts"),
                single_sale_plans=F.count_if(F.col("contracts") == 1),
            )
        )
    )
    return with_totals(mix, all_contracts=F.max("contracts")).select(
        "dimension",
        "label",
        "plans",
        "contracts",
        *alias_columns(
            pct_contracts=percent("contracts", "all_contracts"),
            mean_per_plan=ratio("contracts", "plans"),
        ),
        "median_per_plan",
        "single_sale_plans",
    )


def premium_by_company(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Rank accounts by contracted monthly premium, with nulls last."""
    accounts = _aggregate_account_premiums(open_portfolio(spark, source), months)
    return with_row_number(accounts, _account_sort_order(), "premium_rank").select(
        "premium_rank", *ACCOUNT_COLUMNS, "monthly_premium"
    )


def revenue_concentration(
    spark: SparkSession, source: Source, months: int = 12, tops: Sequence[int] = (5, 10)
) -> DataFrame:
    """Return a one-row summary of the largest accounts' share of newly contracted premium."""
    premium = F.col("monthly_premium")
    accounts = _aggregate_account_premiums(
        open_portfolio(spark, source), months
    ).filter(premium.isNotNull())
    ranking = rank_rows(accounts, _account_sort_order())
    total = money_sum(premium)
    top_shares = {
        f"top{n}_pct": percent(money_sum(premium, F.col("rank") <= n), total)
        for n in tops
    }
    return ranking.rows.agg(
        *alias_columns(
            companies=F.count("*"),
            total_premium=total,
            **top_shares,
            mean_premium=ratio(total, F.count("*")),
            median_premium=ranking.value_at("monthly_premium", 0.5),
            max_min_ratio=ratio(F.max(premium), F.min(F.when(premium > 0, premium))),
        )
    )


def revenue_mix(spark: SparkSession, source: Source, months: int = 12) -> DataFrame:
    """Aggregate newly contracted monthly premium by company size and by sector."""
    accounts = _aggregate_account_premiums(open_portfolio(spark, source), months)
    mix = (
        explode_dimensions(
            accounts.dropna(subset="monthly_premium"), ["porte", "setor"]
        )
        .groupBy("dimension", "label")
        .agg(
            *alias_columns(companies=F.count("*"), premium=money_sum("monthly_premium"))
        )
    )
    return with_totals(
        mix, total=money_sum("premium", F.col("dimension") == "porte")
    ).select(
        *mix.columns,
        *alias_columns(
            pct_premium=percent("premium", "total"),
            mean_premium=ratio("premium", "companies"),
        ),
    )


def _get_sold_contracts(portfolio: Portfolio, months: int) -> DataFrame:
    return portfolio.contracts.filter(
        portfolio.trailing_months(months).contains("data_venda")
    )


def _aggregate_product_sales(portfolio: Portfolio, months: int) -> DataFrame:
    return (
        portfolio.link(
            _get_sold_contracts(portfolio, months),
            CONTRACTS,
            portfolio.plans,
            "plano_id",
            "inner",
        )
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            *alias_columns(contracts=F.count("*"), lives=try_sum_integers("num_vidas"))
        )
    )


def _aggregate_account_premiums(portfolio: Portfolio, months: int) -> DataFrame:
    return (
        _get_sold_contracts(portfolio, months)
        .groupBy("empresa_id")
        .agg(F.sum("valor_mensal").alias("premium"))
        .join(portfolio.companies, "empresa_id")
        .groupBy(*ACCOUNT_COLUMNS)
        .agg(F.sum("premium").cast(MONEY_TOTAL).alias("monthly_premium"))
    )


def _account_sort_order() -> list[Column]:
    return [
        F.desc_nulls_last("monthly_premium"),
        *map(F.asc_nulls_last, ACCOUNT_COLUMNS),
    ]
