"""Predict which members are likely to exceed the chronic cost threshold in the coming months."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import HOSPITAL, URGENT
from coverlake.functions.dates import Period, whole_years
from coverlake.functions.measures import money_sum, alias_columns
from coverlake.operators.summaries import create_literal_df, union_by_name
from coverlake.plans.portfolio import Source, open_portfolio
from coverlake.plans.usage import with_member_attributes
from coverlake.reports.cohorts import DEFAULT_COHORT_SETTINGS
from coverlake.sources.storage import materialize

# Imputed age for members whose birth date is missing or implausible.
_TYPICAL_AGE = 35
_PLAUSIBLE_AGES = (0, 110)

# L2 regularization strength as an equivalent member count, so it only matters in small portfolios.
_PRIOR_MEMBERS = 5.0

# Round coefficients to this many decimals so results do not depend on summation order.
_DECIMALS = 5


def high_cost_prediction(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    threshold: int = DEFAULT_COHORT_SETTINGS.chronic_cost,
) -> DataFrame:
    """Backtest each member's predicted probability of high cost against the actual outcome.

    Uses three consecutive periods. One logistic regression is trained to predict second-period
    high cost from first-period utilization. It is also trained to predict the second half of the
    second period from its first half, so a single period of history is enough. The model then
    scores second-period utilization to predict the third period, which ends on the portfolio's
    as-of date. No data dated in the third period leaks into the scores.
    """
    portfolio = open_portfolio(spark, source)
    half_months = max(months // 2, 1)
    outcome = portfolio.trailing_months(months)
    prior = outcome.months_before(months)
    late = outcome.months_before(half_months)
    periods = {
        "earlier": prior.months_before(months),
        "prior": prior,
        "early": late.months_before(half_months),
        "late": late,
    }

    full_period = Period(periods["earlier"].start, outcome.end)
    per_member = (
        portfolio.claims.filter(full_period.contains("data_evento"))
        .groupBy("beneficiario_id")
        .agg(
            *(
                _aggregate_period_usage(period).alias(name)
                for name, period in periods.items()
            ),
            money_sum("valor_sinistro", outcome.contains("data_evento")).alias(
                "outcome_cost"
            ),
        )
    )
    date_columns = ("data_nascimento", "data_adesao", "data_cancelamento")
    history = materialize(with_member_attributes(portfolio, per_member, *date_columns))

    def build_examples(
        feature_period: str, label_period: str, scale: float
    ) -> DataFrame:
        return history.filter(f"{feature_period}.claims > 0").select(
            *alias_columns(
                features=F.array(
                    *_build_features(feature_period, periods[feature_period], scale)
                ),
                label=(F.col(f"{label_period}.cost") * scale > threshold).cast(
                    "double"
                ),
            )
        )

    scoring_df = history.filter("prior.claims > 0")
    base_rate = (F.count_if(F.col("prior.cost") > threshold) + 1) / (F.count("*") + 2)
    training_df = union_by_name(
        build_examples("earlier", "prior", 1),
        build_examples("early", "late", months / half_months),
    )
    intercept, weights = _fit_logistic(
        training_df, scoring_df.agg(base_rate).first()[0]
    )
    terms = (
        feature * weight
        for feature, weight in zip(_build_features("prior", prior, 1), weights)
    )
    return scoring_df.select(
        "beneficiario_id",
        *alias_columns(
            prior_cost="prior.cost",
            high_cost=F.col("outcome_cost") > threshold,
            score=1 / (1 + F.exp(-sum(terms, F.lit(intercept)))),
        ),
    )


def _aggregate_period_usage(period: Period) -> Column:
    """Return a struct of aggregates summarizing a member's utilization in ``period``."""
    in_period = period.contains("data_evento")
    event_group = F.col("grupo_evento")
    return F.struct(
        *alias_columns(
            claims=F.count_if(in_period),
            cost=money_sum("valor_sinistro", in_period),
            hospital=F.count_if(in_period & (event_group == HOSPITAL)),
            urgent=F.count_if(in_period & (event_group == URGENT)),
        )
    )


def _build_features(usage_column: str, period: Period, scale: float) -> list[Column]:
    """Build non-null member features as of the last day of ``period``.

    Utilization is multiplied by ``scale`` to extrapolate it to a full period. The last feature is
    the log of that factor.
    """
    age = whole_years("data_nascimento", period.end)
    period_days = (period.end - period.start).days + 1
    days_enrolled = F.least(
        F.datediff(F.lit(period.end), "data_adesao") + 1, F.lit(period_days)
    )
    metrics = (
        F.col(f"{usage_column}.{name}")
        for name in ("cost", "claims", "hospital", "urgent")
    )
    return [
        *(F.log1p(F.greatest(metric, F.lit(0)) * scale) for metric in metrics),
        F.when(age.between(*_PLAUSIBLE_AGES), age).otherwise(_TYPICAL_AGE) / 10,
        F.greatest(days_enrolled, F.lit(0)) / period_days,
        (F.col("data_cancelamento") <= period.end).eqNullSafe(True).cast("double"),
        F.log(F.lit(scale)),
    ]


def _fit_logistic(
    training_df: DataFrame, base_rate: float
) -> tuple[float, list[float]]:
    """Fit an L2-regularized logistic regression and return its intercept and coefficients.

    Adds two pseudo-observations at the feature means, one per class, weighted by ``base_rate``.
    They keep the intercept finite when one class is absent, and determine it when the training set
    is empty.
    """
    # Clamp the mean so a constant feature stays exactly constant, avoiding unbounded solver scaling.
    mean = F.least(
        F.greatest(F.round(F.avg("col"), _DECIMALS), F.min("col")), F.max("col")
    )
    means_df = (
        training_df.select(F.posexplode("features"))
        .groupBy("pos")
        .agg(mean, F.count("*"))
    )
    _, feature_means, (row_count, *_) = zip(
        *sorted(means_df.collect()) or [(0, 0.0, 0)]
    )
    synthetic_df = create_literal_df(
        training_df.sparkSession,
        [(1, 2 * base_rate), (0, 2 * (1 - base_rate))],
        "label double, weight double",
    ).withColumn("features", F.lit(list(feature_means)))
    weighted_df = union_by_name(
        training_df.withColumn("weight", F.lit(1.0)), synthetic_df
    )
    regression = LogisticRegression(
        regParam=_PRIOR_MEMBERS / (row_count + 2),
        weightCol="weight",
        standardization=False,
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _DECIMALS
    ).tolist()
    return intercept, weights
