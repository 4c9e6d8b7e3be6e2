"""Persisted query results: ad-hoc SQL over gold, and CSV exports for downstream tools."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import money_sum, alias_columns
from coverlake.plans.gold import GoldModel
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.stored_gold import GoldPortfolio
from coverlake.sources.csv_files import read_csv, write_csv
from coverlake.sources.storage import allocate_scratch_path

# Aggregate each fact table to plan and day grain before combining them, to avoid fan-out.
INSURER_QUARTERS_STATEMENT = """
WITH activity AS (
    SELECT sk_plano, sk_data_venda AS sk_data,
           count(*) AS sold, 0 AS premium, 0 AS claims, 0 AS cost
    FROM fct_contratos GROUP BY sk_plano, sk_data_venda
    UNION ALL
    SELECT sk_plano, sk_mes_competencia, 0, sum(premio_competencia), 0, 0
    FROM fct_mensal_contrato GROUP BY sk_plano, sk_mes_competencia
    UNION ALL
    SELECT sk_plano, sk_data_evento, 0, 0, count(*), sum(valor_sinistro)
    FROM fct_utilizacao GROUP BY sk_plano, sk_data_evento
)
SELECT ano, trimestre, operadora_nome,
       sum(sold) AS contracts_sold,
       CAST(coalesce(sum(premium), 0) AS DECIMAL(28, 2)) AS earned_premium,
       sum(claims) AS claims,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 2)) AS claim_cost
FROM activity
JOIN dim_plano USING (sk_plano)
JOIN dim_data USING (sk_data)
GROUP BY ano, trimestre, operadora_nome
"""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query over named tables, binding ``parameters`` to its ``:name`` markers.

    The tables are exposed as CTEs that wrap the query, so their names cannot collide with anything
    in the session, and any statement that would modify data fails with a syntax error.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **tables
    )


def store_result(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder, by default in scratch space, and read it back."""
    spark = df.sparkSession
    folder = folder or allocate_scratch_path(spark, "results")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def sql_over_gold(
    spark: SparkSession,
    source: Source,
    statement: str = INSURER_QUARTERS_STATEMENT,
    result_folder: str | None = None,
) -> DataFrame:
    """Run SQL over the nine gold tables of a source, and store the result.

    Stored gold tables are read directly; for any other source, gold is built first. The default
    statement returns sales, earned premium and claims per insurer and quarter.
    """
    portfolio = open_portfolio(spark, source)
    is_stored_gold = isinstance(portfolio, GoldPortfolio)
    tables = portfolio.tables if is_stored_gold else GoldModel(portfolio).tables()
    return store_result(run_sql(spark, tables, statement), result_folder)


def result_csv_roundtrip(
    spark: SparkSession,
    source: Source,
    export_folder: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Export the denormalized claims to CSV, read them back, and aggregate by company name.

    Branches that share a name use the sector and size of the one with the lowest surrogate key.

    Args:
        compression: the compression codec, or ``None`` for uncompressed files. Every claim repeats
            its member, company and plan attributes, so uncompressed output is many times larger.
    """
    claims_df = GoldModel(open_portfolio(spark, source)).claims_wide()
    folder = export_folder or allocate_scratch_path(spark, "export")
    write_csv(claims_df, folder, compression)
    company_totals_df = (
        read_csv(spark, folder, claims_df.schema)
        .dropna(subset="empresa_nome")
        .groupBy("empresa_nome", "sk_empresa", "setor", "porte")
        .agg(
            *alias_columns(
                claims=F.count("*"),
                cost=F.sum("valor_sinistro"),
                avoidable_er=F.count_if("flag_ps_evitavel"),
                first_enrolment=F.min("data_adesao"),
            )
        )
    )
    return company_totals_df.groupBy("empresa_nome").agg(
        *alias_columns(
            setor=F.min_by("setor", "sk_empresa"),
            porte=F.min_by("porte", "sk_empresa"),
            claims=F.sum("claims"),
            cost=money_sum("cost"),
            avoidable_er=F.sum("avoidable_er"),
            first_enrolment=F.min("first_enrolment"),
        )
    )
