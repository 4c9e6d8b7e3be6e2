"""Helpers for summary tables: conditional aggregates, totals, breakdowns and histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import as_column, count_sum, alias_columns, ratio
from coverlake.operators.joins import lookup_join
from coverlake.sources.storage import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_label_columns(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify the rows of ``df`` after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker.

    Args:
        schema: a DDL string of the form ``name type, ...``.
    """
    row_structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*row_structs)))


def fill_missing_keys(df: DataFrame, **keys: Sequence[str]) -> DataFrame:
    """Left join a small set of expected keys to ``df``; missing keys get null in other columns."""
    schema = ", ".join(f"{column} string" for column in keys)
    return create_literal_df(df.sparkSession, zip(*keys.values()), schema).join(
        df, list(keys), "left"
    )


def aggregate_by_scope(
    df: DataFrame,
    label_col: str,
    scopes: Mapping[Any, Column],
    build_measures: Callable[[Column], Mapping[str, Column]],
    *,
    overall: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row per scope, including empty scopes, in a single aggregation.

    Args:
        label_col: the output column for the scope label.
        scopes: the filter condition for each label. Scopes may overlap.
        build_measures: returns a scope's aggregates, given its condition.
        overall: unfiltered aggregates, repeated on each scope's row.
        by: grouping columns. Every scope is reported for each group.
    """
    overall = overall or {}
    scope_structs = F.array(
        *(
            F.struct(
                F.lit(label).alias(label_col),
                *alias_columns(**build_measures(condition)),
            )
            for label, condition in scopes.items()
        )
    )
    return (
        df.groupBy(*by)
        .agg(scope_structs.alias("_scopes"), *alias_columns(**overall))
        .select(*by, F.inline("_scopes"), *overall)
    )


def with_totals(df: DataFrame, by: Sequence[str] = (), **totals: Column) -> DataFrame:
    """Add global aggregates, or aggregates per ``by`` group, to every row.

    Unlike a window, this never shuffles all rows of a group into one task.
    """
    materialized_df = materialize(df)
    if by:
        group_totals = materialized_df.groupBy(*by).agg(*alias_columns(**totals))
        return lookup_join(
            materialized_df, group_totals, by, null_safe=True, probe=materialized_df
        )
    grand_totals = materialized_df.agg(F.struct(*alias_columns(**totals))).scalar()
    return materialized_df.withColumn("_totals", grand_totals).select(
        *materialized_df.columns, "_totals.*"
    )


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], overall: str | None = None
) -> DataFrame:
    """Repeat each row once per dimension, with ``dimension`` (its name) and ``label`` (its value).

    Grouping by those two columns then aggregates a measure by every dimension in one pass.
    ``overall`` names an extra dimension whose label is always null.
    """
    labels = {dimension: F.col(dimension) for dimension in dimensions}
    if overall:
        labels[overall] = F.lit(None)
    dimension_structs = (
        F.struct(*alias_columns(dimension=F.lit(dimension), label=label.cast("string")))
        for dimension, label in labels.items()
    )
    return df.select("*", F.inline(F.array(*dimension_structs)))


def histogram(
    df: DataFrame,
    value_col: str,
    edges: Sequence[float],
    *,
    by: Sequence[str] = (),
    weight: Column | str | None = None,
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``bin_from``, ``count`` and ``density`` for every bin, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Out-of-range values
    are excluded, so the densities of a group integrate to 1.
    """
    values = F.col(value_col)
    weights = F.lit(1) if weight is None else as_column(weight)
    bins = {low: (values >= low) & (values < high) for low, high in pairwise(edges)}
    bins[edges[-2]] = values.between(edges[-2], edges[-1])
    widths = F.create_map(
        *(F.lit(x) for low, high in pairwise(edges) for x in (low, high - low))
    )
    in_range_count = count_sum(weights, values.between(edges[0], edges[-1]))
    overall = overall or {}
    bin_counts = aggregate_by_scope(
        df,
        "bin_from",
        bins,
        lambda in_bin: {"count": count_sum(weights, in_bin)},
        overall={"_in_range": in_range_count, **overall},
        by=by,
    )
    density = ratio("count", widths[F.col("bin_from")] * F.col("_in_range"))
    return bin_counts.select(
        *by, "bin_from", "count", density.alias("density"), *overall
    )
