"""Tail probabilities for converting test statistics to p-values.

Spark SQL has no gamma or beta function, but Spark ships with Apache Commons Math, which has both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.measures import as_column

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-300


def chi_square_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Return the upper-tail chi-square p-value: 1 if ``dof`` is 0, else null for null inputs."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return F.when(dof == 0, 1.0).when(
        (dof > 0) & (statistic >= 0), _zero_if_underflow(p_value)
    )


def correlation_p_value(correlation: Column | str, dof: Column | str) -> Column:
    """Return the two-sided Student's t-test p-value for a correlation; null unless ``dof > 0``."""
    r_squared = F.pow(correlation, 2)
    half_dof = as_column(dof) / 2
    p_value = _call_special_function(
        "Beta", "regularizedBeta", 1 - r_squared, half_dof, F.lit(0.5)
    )
    # For weak correlations, 1 - r_squared loses precision, so use the complementary probability.
    complement = _call_special_function(
        "Beta", "regularizedBeta", r_squared, F.lit(0.5), half_dof
    )
    return F.when(
        half_dof > 0,
        F.when(r_squared >= 1, 0.0)
        .when(r_squared * (half_dof + 2) < 1, 1 - complement)
        .when(r_squared < 1, _zero_if_underflow(p_value)),
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (arg.cast("double") for arg in args)
    return F.java_method(java_class, F.lit(method_name), *double_args).cast("double")


def _zero_if_underflow(probability: Column) -> Column:
    return F.when(probability < MIN_P_VALUE, 0.0).otherwise(probability)
