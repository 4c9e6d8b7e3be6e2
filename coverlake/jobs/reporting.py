"""Reporting job: build and publish the standing reports using only the stored gold tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake import reports
from coverlake.functions.measures import count_sum, alias_columns
from coverlake.jobs.lakehouse import Lakehouse
from coverlake.jobs.results import sql_over_gold
from coverlake.operators.summaries import with_label_columns, union_by_name
from coverlake.plans.portfolio import DEFAULT_AS_OF, Source
from coverlake.session import run_concurrently
from coverlake.sources.layer import Layer
from coverlake.sources.sizing import bulk_settings
from coverlake.sources.storage import join_path, scratch_scope

Report = Callable[[SparkSession, Source], DataFrame]


def _index_by_name(*functions: Report) -> dict[str, Report]:
    return {function.__name__: function for function in functions}


# Reports that run after every refresh.
STANDING_REPORTS = _index_by_name(
    reports.best_selling_plans,
    reports.premium_by_company,
    reports.broker_performance_index,
    reports.expiring_contracts,
    reports.loss_ratio_by_company,
    reports.company_risk_bands,
    reports.portfolio_risk_summary,
    reports.technical_loss,
    reports.earned_vs_annualized,
    reports.monthly_portfolio_trend,
    sql_over_gold,
    reports.member_features,
    reports.cost_concentration,
    reports.frequency_severity,
    reports.cost_by_event_type,
    reports.er_usage_summary,
)

# All reports known to return the same rows from gold as from the extracts.
GOLD_REPORTS = STANDING_REPORTS | _index_by_name(
    reports.loss_ratio_by_plan,
    reports.value_at_risk,
    reports.top_share,
    reports.cost_by_specialty,
    reports.cost_by_event_group,
)


def publish_reports(
    lakehouse: Lakehouse,
    location: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    chosen: Mapping[str, Report] = STANDING_REPORTS,
) -> Layer:
    """Run reports on the gold tables of a refreshed lakehouse, and replace their stored results.

    All reports read the same gold snapshot, and no result is replaced unless all succeed.

    Returns:
        The layer ``<gold namespace>_reports`` at ``location``, by default ``<root>/reports``.
    """
    spark = lakehouse.spark
    gold = lakehouse.gold_portfolio(as_of)
    namespace = f"{lakehouse.gold.namespace.rpartition('.')[2]}_reports"
    report_layer = Layer(
        spark, namespace, location or join_path(lakehouse.root, "reports")
    )
    with scratch_scope(), bulk_settings(
        *gold.tables.values()
    ), report_layer.replacement() as write:
        run_concurrently(
            spark, lambda name: write(name, chosen[name](spark, gold)), chosen
        )
    return report_layer


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, non-null count and total, for reconciling two runs.

    In the total, a string counts as its length, a date as days since the Unix epoch, and true as 1.
    """

    def build_column_metrics(column: str, dtype: str) -> Column:
        numeric_converters = {
            "string": F.length,
            "date": F.unix_date,
            "boolean": lambda c: c.cast("int"),
        }
        value = numeric_converters.get(dtype, lambda c: c)(F.col(column))
        total = count_sum(
            value if dtype.startswith("decimal") else value.cast("double")
        )
        return F.struct(
            *alias_columns(
                column_name=F.lit(column),
                row_count=F.count("*"),
                filled_count=F.count(column),
                total=total.cast("double"),
            )
        )

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        metrics_df = df.agg(
            F.array(*(build_column_metrics(*field) for field in df.dtypes)).alias("all")
        )
        return with_label_columns(metrics_df.select(F.inline("all")), report=name)

    return union_by_name(*(summarize_table(*entry) for entry in tables.items()))


def gold_reports(
    spark: SparkSession, extracts: str, root: str | None = None
) -> DataFrame:
    """Refresh gold from Parquet extracts, publish the standing reports, and return control totals.

    Without ``root``, the tables and reports are written to scratch space.
    """
    lakehouse = Lakehouse(spark, root)
    lakehouse.ingest_parquet(extracts)
    lakehouse.rebuild()
    return control_totals(publish_reports(lakehouse).tables(STANDING_REPORTS))
