"""Concentration metrics: Lorenz curve, top shares and Gini index.

Every metric takes the result of :func:`rank_descending`, so the data is sorted only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import (
    count_sum,
    alias_columns,
    percent,
    ratio,
    reaches_percent,
)
from coverlake.operators.ranking import Ranking, rank_rows
from coverlake.operators.summaries import aggregate_by_scope, union_by_name


def rank_descending(df: DataFrame, value_col: str, *tie_breakers: str) -> Ranking:
    """Rank rows by descending ``value_col`` and compute its running total."""
    return rank_rows(df, [F.desc(value_col), *tie_breakers], accumulating=value_col)


def lorenz_points(ranking: Ranking) -> DataFrame:
    """Add ``cum_rows_pct`` and ``cum_value_pct`` to the rows, and append the origin as rank 0."""
    origin_df = ranking.rows.sparkSession.sql(
        "SELECT 0L rank, 0D cum_rows_pct, 0D cum_value_pct"
    )
    points_df = ranking.rows.select(
        "*",
        *alias_columns(
            cum_rows_pct=percent("rank", F.lit(ranking.count)),
            cum_value_pct=percent("running_total", F.lit(ranking.total)),
        ),
    )
    return union_by_name(points_df, origin_df)


def top_shares(
    ranking: Ranking, value_col: str, percents: Sequence[float]
) -> DataFrame:
    """Return the row count, ``total`` and ``pct_total`` of the top rows for each ``top_pct``."""
    scopes = {
        top_pct: F.col("rank") <= ranking.top_count(top_pct) for top_pct in percents
    }
    return aggregate_by_scope(
        ranking.rows,
        "top_pct",
        scopes,
        lambda in_top: {
            "rows": F.count_if(in_top),
            "total": count_sum(value_col, in_top),
        },
    ).withColumn("pct_total", percent("total", F.lit(ranking.total)))


def gini(ranking: Ranking, value_col: str) -> Column:
    """Return a Gini index aggregate: 0 for equal values, nearly 1 if one row holds the total."""
    rank_weight = ranking.count + 1 - 2 * F.col("rank")
    weighted_sum = F.sum(rank_weight * F.col(value_col))
    return ratio(weighted_sum, F.lit(ranking.count * float(ranking.total)))


def rows_within_share(ranking: Ranking, share_pct: float) -> Column:
    """Return an aggregate for the percentage of rows with a cumulative share <= ``share_pct``."""
    total = F.lit(ranking.total)
    is_within = reaches_percent(total - F.col("running_total"), total, 100 - share_pct)
    return F.when(total != 0, percent(F.count_if(is_within), F.lit(ranking.count)))
