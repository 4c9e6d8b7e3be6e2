"""Sum and ratio expressions with consistent precision and null handling.

Monetary amounts are summed as decimals, so totals are exact and independent of partitioning. Empty
sums return 0, and ratios with a zero or null denominator return null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def as_column(col_or_name: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum a monetary amount, optionally only over rows matching ``condition``."""
    return count_sum(amount, condition).cast(MONEY_TOTAL)


def count_sum(count: Column | str, condition: Column | None = None) -> Column:
    """Sum partial counts, optionally only over rows matching ``condition``."""
    filtered_count = count if condition is None else F.when(condition, as_column(count))
    return F.coalesce(F.sum(filtered_count), F.lit(0))


def try_sum_integers(column: str, condition: Column | None = None) -> Column:
    """Sum manually entered integers, returning null instead of raising on overflow."""
    return count_sum(F.col(column).cast("decimal(19,0)"), condition).try_cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double."""
    return ratio(as_column(numerator) * 100, denominator)


def money_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a ratio in whole cents so that equivalent fractions produce identical doubles.

    Use this when ranking or comparing ratios: 0.10 / 0.30 and 1.00 / 3.00 must tie.
    """
    return ratio(as_column(numerator) * 100, as_column(denominator) * 100)


def reaches_percent(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Check ``100 * numerator / denominator >= threshold`` by cross-multiplication."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    excess = numerator * 100 - denominator * F.lit(Decimal(str(threshold)))
    return F.when(denominator > 0, excess >= 0).when(denominator < 0, excess <= 0)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, returning null instead of raising on a constant column."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
