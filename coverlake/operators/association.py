"""Association tests computed over the full data: Spearman, Kruskal-Wallis and chi-square.

Each function runs one test per group of the ``by`` columns, so multiple tests share the same
shuffles. Groups with no valid rows are omitted from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import count_sum, alias_columns, ratio
from coverlake.functions.tails import chi_square_p_value, correlation_p_value
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import rank_balance, value_positions
from coverlake.sources.storage import materialize


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Spearman rank correlation of two numeric columns, skipping rows missing either.

    Returns:
        ``by``, ``observations``, ``rho`` and its two-sided ``p_value``. ``rho`` is null if either
        column is constant.
    """
    pair_counts = materialize(
        df.dropna(subset=[x, y]).groupBy(*by, *alias_columns(_x=x, _y=y)).count()
    )
    unpivoted = pair_counts.unpivot([*by, "count"], ["_x", "_y"], "_side", "_value")
    positions = value_positions(unpivoted, "_value", [*by, "_side"], weight="count")

    ranked = pair_counts
    for side in ("_x", "_y"):
        side_ranks = positions.filter(F.col("_side") == side).select(
            *by,
            F.col("_value").cast(pair_counts.schema[side].dataType).alias(side),
            rank_balance().alias(f"{side}_balance"),
        )
        ranked = lookup_join(
            ranked, side_ranks, [*by, side], null_safe=True, probe=pair_counts
        )

    sum_sq_product = _product_sum("_x_balance", "_x_balance") * _product_sum(
        "_y_balance", "_y_balance"
    )
    rho = ratio(_product_sum("_x_balance", "_y_balance"), F.sqrt(sum_sq_product))
    return (
        ranked.groupBy(*by)
        .agg(*alias_columns(observations=count_sum("count"), rho=rho))
        .withColumn("p_value", correlation_p_value("rho", F.col("observations") - 2))
    )


def kruskal_wallis(
    df: DataFrame, value: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Kruskal-Wallis H test of ``value`` across ``group``, skipping rows missing either.

    Returns:
        ``by``, ``observations``, ``group_count``, the tie-corrected ``statistic``, ``dof`` and
        ``p_value``. The last three are null for a single group or a constant value.
    """
    counts = materialize(
        df.dropna(subset=[value, group])
        .groupBy(*by, *alias_columns(_value=value, _group=group))
        .count()
    )
    centred_ranks = value_positions(counts, "_value", by, weight="count").select(
        *by, "_value", rank_balance().alias("balance")
    )
    group_stats = (
        lookup_join(
            counts, centred_ranks, [*by, "_value"], null_safe=True, probe=counts
        )
        .groupBy(*by, "_group")
        .agg(
            *alias_columns(
                size=F.sum("count"),
                between=F.pow(_product_sum("balance"), 2) / F.sum("count"),
                overall=_product_sum("balance", "balance"),
            )
        )
    )
    # H is (n - 1) times the between-group fraction of the rank variance. This form needs no
    # separate tie correction and avoids catastrophic cancellation.
    statistic = (F.sum("size") - 1) * ratio(F.sum("between"), F.sum("overall"))
    return (
        group_stats.groupBy(*by)
        .agg(
            *alias_columns(
                observations=count_sum("size"),
                group_count=F.count("*"),
                statistic=F.when(F.count("*") > 1, statistic),
            )
        )
        .withColumn("dof", F.when(F.isnotnull("statistic"), F.col("group_count") - 1))
        .withColumn("p_value", chi_square_p_value("statistic", "dof"))
    )


def chi_square(
    df: DataFrame, attribute: str, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a chi-square test of independence between an attribute and an outcome.

    The attribute may have high cardinality, but the outcome should have few distinct values.
    Yates's continuity correction is applied to 2x2 contingency tables.

    Returns:
        ``by``, ``observations``, ``group_count`` (distinct attribute values), ``dof``,
        ``statistic`` and ``p_value``.
    """
    nonzero_cells = materialize(
        df.dropna(subset=[attribute, outcome])
        .groupBy(*by, *alias_columns(_attribute=attribute, _outcome=outcome))
        .agg(F.count("*").cast("double").alias("observed"))
    )
    outcome_totals = (
        nonzero_cells.groupBy(*by, "_outcome")
        .agg(F.sum("observed").alias("of_outcome"))
        .withColumn("everyone", F.sum("of_outcome").over(Window.partitionBy(*by)))
        .withColumn("outcomes", F.count("*").over(Window.partitionBy(*by)))
    )
    cells = (
        lookup_join(
            nonzero_cells,
            outcome_totals,
            [*by, "_outcome"],
            null_safe=True,
            probe=nonzero_cells,
        )
        .withColumn(
            "of_attribute",
            F.sum("observed").over(Window.partitionBy(*by, "_attribute")),
        )
        .withColumn("expected", F.expr("of_attribute * of_outcome / everyone"))
    )
    # A zero-count cell contributes its expected count, so these cells need not be materialized.
    nonzero_contribution = F.expr("sum(pow(observed - expected, 2) / expected)")
    zero_contribution = F.expr(
        "max(of_attribute) * (max(everyone) - sum(of_outcome)) / max(everyone)"
    )
    test_stats = (
        cells.groupBy(*by, "_attribute")
        .agg(
            *alias_columns(
                size=F.sum("observed").cast("bigint"),
                outcomes=F.max("outcomes"),
                deviation=nonzero_contribution + zero_contribution,
                gap=F.expr("max(abs(observed - expected))"),
            )
        )
        .groupBy(*by)
        .agg(
            *alias_columns(
                observations=count_sum("size"),
                group_count=F.count("*"),
                dof=(F.count("*") - 1) * (F.max("outcomes") - 1),
                statistic=F.sum("deviation"),
                _gap=F.max("gap"),
            )
        )
    )
    # All four cells of a 2x2 table have the same absolute deviation from their expected counts.
    yates_factor = F.expr(
        "CASE WHEN dof > 1 THEN 1 WHEN _gap > 0.5 THEN 1 - 0.5 / _gap ELSE 0 END"
    )
    return (
        test_stats.withColumn(
            "statistic", F.col("statistic") * yates_factor * yates_factor
        )
        .withColumn("p_value", chi_square_p_value("statistic", "dof"))
        .drop("_gap")
    )


def _product_sum(*factors: str) -> Column:
    """Sum ``count`` times the integer ``factors`` in exact decimal arithmetic; return a double."""
    product = F.col("count").cast("decimal(38,0)")
    for factor in factors:
        product = product * F.col(factor)
    return F.sum(product).cast("double")
