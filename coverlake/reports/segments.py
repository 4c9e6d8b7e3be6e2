"""Significance tests for differences in utilization between member segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import SURGERY
from coverlake.functions.measures import money_ratio, money_sum, alias_columns, pearson
from coverlake.operators.association import kruskal_wallis, spearman
from coverlake.operators.permutation import permutation_test
from coverlake.operators.ranking import exact_quantiles
from coverlake.operators.summaries import union_by_name, fill_missing_keys
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.usage import member_usage
from coverlake.sources.storage import materialize

SCREENED_DIMENSIONS = (
    "flag_coparticipacao",
    "tipo_beneficiario",
    "sexo",
    "acomodacao",
    "porte",
    "setor",
    "segmentacao",
    "uf",
    "faixa_etaria",
    "operadora_nome",
)
COPAY_METRICS = ("claims", "avoidable_er", "cost", "urgent", "elective", "diagnostic")
CORRELATED_PAIRS = (
    ("idade", "claims"),
    ("idade", "cost"),
    ("avoidable_er", "admissions"),
)
INSURER_METRICS = ("cost", "claims", "idade")


def segment_screen(
    spark: SparkSession,
    source: Source,
    dimensions: Sequence[str] = SCREENED_DIMENSIONS,
    resamples: int = 4000,
    seed: int = 42,
    alpha: float = 0.05,
) -> DataFrame:
    """Test each dimension for significant differences in member cost between its groups.

    Uses a permutation test because costs are highly non-normal and some groups are very small.
    """
    return permutation_test(
        member_usage(open_portfolio(spark, source), *dimensions),
        key="beneficiario_id",
        measures=["cost"],
        dimensions=dimensions,
        resamples=resamples,
        seed=seed,
    ).select(
        "dimension",
        F.col("observations").alias("members"),
        "group_count",
        "observed_range",
        "p_value",
        "chance_p95",
        (F.col("p_value") < alpha).alias("significant"),
    )


def copay_effect(
    spark: SparkSession, source: Source, resamples: int = 4000, seed: int = 42
) -> DataFrame:
    """Compare six usage metrics with and without copay, with two-sided permutation p-values."""
    copay_column = "flag_coparticipacao"
    members = materialize(
        member_usage(open_portfolio(spark, source), copay_column)
        .dropna(subset=copay_column)
        .select("beneficiario_id", copay_column, *COPAY_METRICS)
    )
    has_copay = F.col(copay_column)

    def mean_if(condition: Column) -> Column:
        return money_ratio(money_sum("value", condition), F.count_if(condition))

    means = (
        members.unpivot(copay_column, list(COPAY_METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            *alias_columns(
                members_with=F.count_if(has_copay),
                members_without=F.count_if(~has_copay),
                mean_with=mean_if(has_copay),
                mean_without=mean_if(~has_copay),
            )
        )
    )
    test_results = permutation_test(
        members,
        key="beneficiario_id",
        measures=COPAY_METRICS,
        dimensions=[copay_column],
        resamples=resamples,
        seed=seed,
    ).selectExpr("measure AS metric", "if(group_count = 2, p_value, NULL) AS p_value")
    return (
        test_results.join(means, "metric", "left")
        .fillna(0, ["members_with", "members_without"])
        .select(*means.columns, "p_value")
    )


def usage_spearman(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Spearman correlations of age with usage and of avoidable ER visits with admissions."""
    pairs = (
        F.struct(*alias_columns(x=F.lit(x), y=F.lit(y), x_value=x, y_value=y))
        for x, y in CORRELATED_PAIRS
    )
    points = member_usage(open_portfolio(spark, source), "idade").select(
        F.inline(F.array(*pairs))
    )
    correlations = spearman(points, "x_value", "y_value", by=["x", "y"])
    x_columns, y_columns = zip(*CORRELATED_PAIRS)
    return fill_missing_keys(correlations, x=x_columns, y=y_columns).select(
        "x", "y", F.zeroifnull("observations").alias("members"), "rho", "p_value"
    )


def surgery_kruskal_wallis(
    spark: SparkSession, source: Source, event_type: str = SURGERY
) -> DataFrame:
    """Return a one-row Kruskal-Wallis test of whether claim amounts differ by specialty.

    Defaults to surgery, the most expensive event type.
    """
    claims = open_portfolio(spark, source).claims.filter(
        F.col("tipo_evento").eqNullSafe(event_type)
    )
    return kruskal_wallis(claims, "valor_sinistro", "especialidade").withColumnsRenamed(
        {"observations": "claims", "statistic": "h_statistic"}
    )


def insurer_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cost, claim frequency and list price per claimant for each insurer."""
    members = _insured_members(spark, source)
    medians = exact_quantiles(members, "cost", ["operadora_nome"], {"median_cost": 0.5})
    profile = _insurer_means(members).join(medians, "operadora_nome")
    return profile.select(
        "operadora_nome",
        "members",
        "mean_cost",
        "median_cost",
        "claims_per_member",
        "mean_price",
    )


def insurer_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether insurers differ in member cost, frequency and age, and correlate price and cost.

    The first three rows are Kruskal-Wallis tests. ``price_cost`` is the Pearson correlation of the
    insurers' mean list price with their mean cost.
    """
    members = _insured_members(spark, source)
    unpivoted_df = members.unpivot(
        "operadora_nome", list(INSURER_METRICS), "test", "value"
    )
    test_results = kruskal_wallis(unpivoted_df, "value", "operadora_nome", by=["test"])
    rank_tests = fill_missing_keys(test_results, test=INSURER_METRICS).select(
        "test",
        *alias_columns(
            observations=F.zeroifnull("observations"),
            insurers=F.zeroifnull("group_count"),
        ),
        "statistic",
        "p_value",
    )
    price_correlation = _insurer_means(members).agg(
        *alias_columns(
            test=F.lit("price_cost"),
            observations=F.count("mean_price"),
            insurers=F.count("mean_price"),
            statistic=pearson("mean_price", "mean_cost"),
        )
    )
    return union_by_name(rank_tests, price_correlation)


def _insured_members(spark: SparkSession, source: Source) -> DataFrame:
    attributes = ("operadora_nome", "preco_vida_mes", "idade")
    members = member_usage(open_portfolio(spark, source), *attributes)
    insured_members = members.dropna(subset="operadora_nome")
    return materialize(insured_members.select("cost", "claims", *attributes))


def _insurer_means(members: DataFrame) -> DataFrame:
    return members.groupBy("operadora_nome").agg(
        *alias_columns(
            members=F.count("*"),
            mean_cost=money_ratio(money_sum("cost"), F.count("*")),
            claims_per_member=F.avg("claims"),
            mean_price=money_ratio(
                money_sum("preco_vida_mes"), F.count("preco_vida_mes")
            ),
        )
    )
