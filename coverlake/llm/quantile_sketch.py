"""Mergeable relative-error quantile sketches (DDSketch; Masson, Rim and Lee, 2019) as DataFrames.

A sketch counts non-negative values in geometrically growing buckets. Sketches are merged by summing
their counts, so unlike Spark's built-in sketches, the result is independent of partitioning and
merge order. Thresholds derived from a sketch are therefore deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns

RELATIVE_ERROR = 0.01

# Smaller values count as zero, which limits a sketch of 32-bit counts and ratios to 2,200 buckets.
_MIN_VALUE = 1e-9
_LOG_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketch(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Build a sketch of the non-null values in each group.

    The result has the ``group_cols`` columns, ``bucket`` (the bucket midpoint) and ``count``.
    """
    midpoint = F.exp(F.rint(F.log(value_col) / _LOG_WIDTH) * _LOG_WIDTH)
    bucket = (
        F.when(F.col(value_col) >= _MIN_VALUE, midpoint).otherwise(0.0).alias("bucket")
    )
    return df.filter(F.isnotnull(value_col)).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or separate batches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per entry in ``probabilities``.

    Each quantile is the smallest bucket whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*group_cols)
    running_count = F.sum("count").over(window.orderBy("bucket"))
    total = F.sum("count").over(window)
    quantile_exprs = {
        name: F.min(F.when(F.col("reached") >= probability, F.col("bucket")))
        for name, probability in probabilities.items()
    }
    cdf = merge(sketches, group_cols).withColumn("reached", running_count / total)
    return cdf.groupBy(*group_cols).agg(
        *alias_columns(count=F.sum("count"), **quantile_exprs)
    )
