"""Behavioural cohorts: members clustered by claim frequency and severity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.classify import AGE_BANDS
from coverlake.functions.dates import Period
from coverlake.functions.measures import (
    money_ratio,
    money_sum,
    alias_columns,
    percent,
    ratio,
)
from coverlake.operators.association import chi_square
from coverlake.operators.clustering import (
    KMeansModel,
    LogScale,
    fit_kmeans,
    fit_log_scales,
)
from coverlake.operators.summaries import (
    explode_dimensions,
    aggregate_by_scope,
    fill_missing_keys,
)
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.usage import member_usage, with_member_attributes
from coverlake.sources.storage import materialize

# Cohort names in report display order.
COHORTS = ("chronic_recurrent", "isolated_acute", "frequent_outpatient", "minimal_use")

TESTED_DIMENSIONS = (
    "flag_coparticipacao",
    "setor",
    "porte",
    "faixa_etaria",
    "operadora_nome",
)

_FEATURES = ("z_claims", "z_ticket")


@dataclass(frozen=True)
class CohortSettings:
    """K-means parameters and the thresholds on cluster means used to assign cohort names."""

    clusters: int = 4
    starts: int = 10
    seed: int = 42
    chronic_cost: int = 150_000
    acute_cost: int = 50_000
    frequent_claims: int = 3

    def name(self, mean_cost: float, mean_claims: float) -> str:
        """Return the cohort name for a cluster. Several clusters may map to the same name."""
        chronic, acute, frequent, minimal = COHORTS
        if mean_cost > self.acute_cost:
            return chronic if mean_cost > self.chronic_cost else acute
        return frequent if mean_claims > self.frequent_claims else minimal


DEFAULT_COHORT_SETTINGS = CohortSettings()


@dataclass(frozen=True)
class CohortModel:
    """Fitted feature scales and centroids, with each centroid's cluster number and cohort name."""

    scales: Sequence[LogScale]
    kmeans: KMeansModel
    labels: dict[int, tuple[int, str]]

    @classmethod
    def fit(
        cls, usage: DataFrame, settings: CohortSettings = DEFAULT_COHORT_SETTINGS
    ) -> CohortModel:
        """Fit the model on materialized member usage with ``claims``, ``ticket`` and ``cost``.

        Clusters are numbered from 1 by descending mean cost.
        """
        scales = fit_log_scales(usage, ["claims", "ticket"])
        scaled = _with_z_scores(usage, scales)
        kmeans = fit_kmeans(
            scaled,
            _FEATURES,
            settings.clusters,
            starts=settings.starts,
            seed=settings.seed,
        )
        means = (
            scaled.groupBy(kmeans.nearest(_FEATURES).alias("centre"))
            .agg(
                *alias_columns(
                    cost=money_ratio(F.sum("cost"), F.count("*")),
                    claims=F.avg("claims"),
                )
            )
            .collect()
        )
        labels = {
            row.centre: (cluster, settings.name(row.cost, row.claims))
            for cluster, row in enumerate(
                sorted(means, key=lambda r: (-r.cost, r.centre)), start=1
            )
        }
        return cls(scales, kmeans, labels)

    def assign(
        self, usage: DataFrame, claims_col: str = "claims", ticket_col: str = "ticket"
    ) -> DataFrame:
        """Add the ``cluster`` and ``cohort`` of the nearest centroid; null for null features."""
        label = F.lit(None).cast("struct<cluster: int, cohort: string>")
        for centroid_id, (cluster, cohort) in self.labels.items():
            centroid_label = F.struct(
                *alias_columns(cluster=F.lit(cluster), cohort=F.lit(cohort))
            )
            label = F.when(F.col("_centre") == centroid_id, centroid_label).otherwise(
                label
            )
        return (
            _with_z_scores(usage, self.scales, claims_col, ticket_col)
            .withColumn("_centre", self.kmeans.nearest(_FEATURES))
            .select(
                *usage.columns,
                *alias_columns(cluster=label["cluster"], cohort=label["cohort"]),
            )
        )


def standardized_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return z-scores of each member's log-transformed claim count and mean claim amount.

    Both features are heavily skewed and have different units. Standardising them gives them equal
    weight in clustering.
    """
    usage = _prepare_clustering_input(spark, source)
    scaled = _with_z_scores(usage, fit_log_scales(usage, ["claims", "ticket"]))
    return scaled.drop("cost")


def kmeans_cohorts(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
) -> DataFrame:
    """Assign each member a k-means cluster and cohort from standardised frequency and severity."""
    return _assign_member_cohorts(spark, source, settings)


def cohort_profile(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
) -> DataFrame:
    """Summarise each cohort's size, mean usage, mean age, and share of members and cost."""
    members = _assign_member_cohorts(
        spark, source, settings, ["idade"], ["avoidable_er"]
    )

    def build_measures(in_cohort: Column) -> dict[str, Column]:
        member_count = F.count_if(in_cohort)
        cost = money_sum("cost", in_cohort)

        def cohort_mean(column: str) -> Column:
            return F.avg(F.when(in_cohort, F.col(column)))

        return {
            "members": member_count,
            "mean_claims": cohort_mean("claims"),
            "mean_ticket": cohort_mean("ticket"),
            "mean_cost": ratio(cost, member_count),
            "mean_age": cohort_mean("idade"),
            "mean_avoidable_er": cohort_mean("avoidable_er"),
            "pct_members": percent(member_count, F.count("*")),
            "pct_cost": percent(cost, F.sum("cost")),
        }

    scopes = {cohort: F.col("cohort") == cohort for cohort in COHORTS}
    profile = aggregate_by_scope(members, "cohort", scopes, build_measures).filter(
        "members > 0"
    )
    display_order = _position_in(COHORTS, "cohort").alias("display_order")
    return profile.select("cohort", display_order, *profile.columns[1:])


def cohort_age_mix(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
) -> DataFrame:
    """Return each cohort's distribution across the ten age bands, including empty bands."""
    members = _assign_member_cohorts(spark, source, settings, ["faixa_etaria"])
    band_counts = aggregate_by_scope(
        members.dropna(subset="faixa_etaria"),
        "faixa_etaria",
        {band: F.col("faixa_etaria") == band for band in AGE_BANDS},
        lambda in_band: {"members": F.count_if(in_band)},
        overall={"cohort_members": F.count("*")},
        by=["cohort"],
    )
    return band_counts.select(
        "cohort",
        "faixa_etaria",
        _position_in(list(AGE_BANDS), "faixa_etaria").alias("band_order"),
        "members",
        *alias_columns(
            pct_cohort=percent("members", "cohort_members"),
            band_members=F.sum("members").over(Window.partitionBy("faixa_etaria")),
        ),
    )


def cohort_chi_square(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
    dimensions: Sequence[str] = TESTED_DIMENSIONS,
) -> DataFrame:
    """Run a chi-square test of independence between cohort and each of ``dimensions``."""
    members = explode_dimensions(
        _assign_member_cohorts(spark, source, settings, dimensions), dimensions
    )
    test_results = chi_square(members, "label", "cohort", by=["dimension"])
    return (
        fill_missing_keys(test_results, dimension=dimensions)
        .fillna({"p_value": 1.0})
        .fillna(0)
        .withColumnsRenamed({"observations": "members", "statistic": "chi_square"})
    )


def cohort_stability(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Compare each member's cluster assignment across two consecutive periods.

    The model is fitted on the earlier period only and applied unchanged to the later one. Unstable
    cohorts describe historical usage but cannot guide a care programme.
    """
    portfolio = open_portfolio(spark, source)
    current_period = portfolio.trailing_months(months)
    prior_period = current_period.months_before(months)

    def build_usage_columns(period: Period, suffix: str) -> list[Column]:
        amount = F.when(period.contains("data_evento"), F.col("valor_sinistro"))
        claims, cost = F.count(amount), money_sum(amount)
        measures = {"claims": claims, "ticket": money_ratio(cost, claims), "cost": cost}
        is_eligible = _can_be_clustered(claims, cost)
        return [
            F.when(is_eligible, value).alias(name + suffix)
            for name, value in measures.items()
        ]

    per_member = (
        portfolio.claims.filter(
            Period(prior_period.start, current_period.end).contains("data_evento")
        )
        .groupBy("beneficiario_id")
        .agg(
            *build_usage_columns(prior_period, ""),
            *build_usage_columns(current_period, "_after"),
        )
        .dropna(how="all", subset=["claims", "claims_after"])
    )
    usage = materialize(with_member_attributes(portfolio, per_member))
    model = CohortModel.fit(usage.dropna(subset="claims"), settings)
    prior_assignments = (
        model.assign(usage)
        .withColumnRenamed("cluster", "cluster_before")
        .drop("cohort")
    )
    return model.assign(prior_assignments, "claims_after", "ticket_after").select(
        "beneficiario_id",
        *alias_columns(claims_before="claims", ticket_before="ticket"),
        "claims_after",
        "ticket_after",
        "cluster_before",
        *alias_columns(
            cluster_after="cluster", stayed=F.col("cluster_before") == F.col("cluster")
        ),
    )


def cohort_transitions(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings = DEFAULT_COHORT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Count members per cluster transition, with their share of the original cluster.

    A null cluster means no usable claims in that period, as with new or inactive members.
    """
    transitions = (
        cohort_stability(spark, source, settings, months)
        .groupBy("cluster_before", "cluster_after")
        .agg(F.count("*").alias("members"))
    )
    prior_cluster_size = F.sum("members").over(Window.partitionBy("cluster_before"))
    return transitions.withColumn(
        "pct_cluster_before", percent("members", prior_cluster_size)
    )


def _can_be_clustered(claims: Column, cost: Column) -> Column:
    return (claims >= 1) & (cost >= 0)


def _prepare_clustering_input(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = (),
    count_cols: Sequence[str] = (),
) -> DataFrame:
    return materialize(
        member_usage(open_portfolio(spark, source), *attributes)
        .filter(_can_be_clustered(F.col("claims"), F.col("cost")))
        .select("beneficiario_id", "claims", "ticket", "cost", *attributes, *count_cols)
    )


def _assign_member_cohorts(
    spark: SparkSession,
    source: Source,
    settings: CohortSettings,
    attributes: Sequence[str] = (),
    count_cols: Sequence[str] = (),
) -> DataFrame:
    usage = _prepare_clustering_input(spark, source, attributes, count_cols)
    return CohortModel.fit(usage, settings).assign(usage)


def _with_z_scores(
    usage: DataFrame,
    scales: Sequence[LogScale],
    claims_col: str = "claims",
    ticket_col: str = "ticket",
) -> DataFrame:
    z_scores = (
        scale.z_score(column) for scale, column in zip(scales, (claims_col, ticket_col))
    )
    return usage.withColumns(dict(zip(_FEATURES, z_scores)))


def _position_in(values: Sequence[str], column: str) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column)).cast("int")
