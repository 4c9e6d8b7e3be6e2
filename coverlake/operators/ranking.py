"""Global ranks, running totals and quantiles without a single-partition window.

All use the same approach. The rows are range-partitioned into *slices* and materialized, which
keeps slice assignments stable even if an executor is lost later. Each slice is then ranked locally
and offset by the totals of the preceding slices. There is one slice per shuffle partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverlake.functions.measures import count_sum, alias_columns
from coverlake.operators.summaries import union_by_name
from coverlake.sources.storage import materialize

Amount = Decimal | int | float

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within its partition.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Ranking:
    """Globally ranked rows and the summary statistics collected while ranking them.

    Attributes:
        rows: the input with a 1-based ``rank`` and, if requested, a ``running_total``.
        count: the number of rows.
        total: the sum of the accumulated column.
    """

    rows: DataFrame
    count: int
    total: Amount = 0

    def top_count(self, percent: float) -> int:
        """Return the number of rows in the top ``percent`` percent, rounded up."""
        return math.ceil(self.count * Fraction(str(percent)) / 100)

    def value_at(self, column: str, quantile: float) -> Column:
        """Return an aggregate that interpolates ``column`` at ``quantile`` of the rank order."""
        rank = 1 + Fraction(str(quantile)) * (self.count - 1)
        floor_value, ceil_value = (
            F.max(F.when(F.col("rank") == nearest_rank, F.col(column))).cast("double")
            for nearest_rank in (math.floor(rank), math.ceil(rank))
        )
        return floor_value + (ceil_value - floor_value) * float(rank % 1)


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], accumulating: str | None = None
) -> Ranking:
    """Rank all rows by ``order_by``, optionally with a running total of ``accumulating``.

    ``order_by`` should be unique per row: tied rows get arbitrary ranks and share one slice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: F.monotonically_increasing_id().bitwiseAND(
                    _POSITION_MASK
                ),
            }
        )
    )
    measures = alias_columns(
        size=F.count("*"), total=count_sum(accumulating or F.lit(0))
    )
    slice_stats = partitioned_df.groupBy(_SLICE_COLUMN).agg(*measures).collect()

    rank_offset, count = _compute_slice_offsets(
        {row[_SLICE_COLUMN]: row["size"] for row in slice_stats}
    )
    new_columns = {"rank": rank_offset + F.col(_POSITION_COLUMN) + 1}
    total = 0
    if accumulating:
        total_offset, total = _compute_slice_offsets(
            {row[_SLICE_COLUMN]: row["total"] for row in slice_stats}
        )
        partitioned_df = _repartition_by_slice(partitioned_df, len(slice_stats))
        window = _cumulative_window([_SLICE_COLUMN], _POSITION_COLUMN)
        new_columns["running_total"] = total_offset + F.zeroifnull(
            F.sum(accumulating).over(window)
        )
    return Ranking(
        partitioned_df.withColumns(new_columns).drop(_SLICE_COLUMN, _POSITION_COLUMN),
        count,
        total,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by ``order_by``."""
    return rank_rows(df, order_by).rows.withColumnRenamed("rank", output_col)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a leading 1-based row number column.

    Each task keeps only its local top rows, so the unpartitioned window gets at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(output_col), "*")


def value_positions(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the sorted position of each distinct non-null value within its group.

    Values are aggregated to counts before sorting, so neither a large group nor a heavily skewed
    value can overload a task.

    Returns:
        ``by`` and ``value_col``, with ``ties`` (rows with this value), ``below`` (rows in the group
        with a smaller value) and ``size`` (rows in the group). Counts are weighted by ``weight``.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("ties"))
    )
    partitioned_df = materialize(
        value_counts.repartitionByRange(*by, value_col).withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), "_whole": F.lit(True)}
        )
    )
    # Add a sentinel row per slice and group, whose null value sorts first. It holds the row count
    # of the preceding slices and the group size, computed by windows over one row per slice.
    group_cols = list(by) or ["_whole"]
    sentinel_rows = (
        partitioned_df.groupBy(_SLICE_COLUMN, *group_cols)
        .agg(F.sum("ties").alias("rows"))
        .select(
            _SLICE_COLUMN,
            *group_cols,
            *alias_columns(
                ties=F.sum("rows").over(_cumulative_window(group_cols, _SLICE_COLUMN))
                - F.col("rows"),
                size=F.sum("rows").over(Window.partitionBy(*group_cols)),
            ),
        )
    )
    window = _cumulative_window([_SLICE_COLUMN, *group_cols], value_col)
    rows_below = F.sum("ties").over(window) - F.col("ties")
    group_size = F.max("size").over(window)
    return (
        _repartition_by_slice(
            union_by_name(partitioned_df, sentinel_rows),
            len(partitioned_df.inputFiles()),
        )
        .select(
            *by, value_col, "ties", *alias_columns(below=rows_below, size=group_size)
        )
        .filter(F.isnotnull(value_col))
    )


def midrank() -> Column:
    """Return the average rank of tied rows, for use on :func:`value_positions` output."""
    return F.col("below") + (F.col("ties") + 1) / 2


def rank_balance() -> Column:
    """Return rows below minus rows above each value, for use on :func:`value_positions` output.

    This equals twice the midrank's deviation from the mean rank and is always an integer.
    """
    return 2 * F.col("below") + F.col("ties") - F.col("size")


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values in each group.

    The keys of ``probabilities`` name the output columns. Spark's built-in ``percentile`` holds all
    distinct values of a group in one task. Prefer it for low-cardinality columns such as ages or
    days.
    """

    def get_value_at(position: Column) -> Column:
        contains_position = (position - F.col("below")).between(0, F.col("ties") - 1)
        return F.max(F.when(contains_position, F.col(value_col))).cast("double")

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        floor_value = get_value_at(F.floor(position))
        ceil_value = get_value_at(F.ceil(position))
        return floor_value + (ceil_value - floor_value) * F.max(
            position - F.floor(position)
        )

    quantiles = {
        name: interpolate_quantile(probability)
        for name, probability in probabilities.items()
    }
    return (
        value_positions(df, value_col, by).groupBy(*by).agg(*alias_columns(**quantiles))
    )


def _repartition_by_slice(df: DataFrame, num_slices: int) -> DataFrame:
    """Assign each slice its own partition, avoiding the collisions of hash partitioning."""
    return df.repartitionById(max(num_slices, 2), _SLICE_COLUMN)


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_slice_offsets(slice_totals: Mapping[int, Amount]) -> tuple[Column, Amount]:
    """Return a column with the sum of all preceding slices' totals, and the grand total."""
    ordered_totals = [
        slice_totals.get(slice_id, 0)
        for slice_id in range(max(slice_totals, default=0) + 1)
    ]
    with localcontext(prec=38):
        prefix_sums = list(accumulate(ordered_totals, initial=0))
    return F.lit(prefix_sums)[F.col(_SLICE_COLUMN)], prefix_sums[-1]
