"""Helpers for building complex native Spark expressions over array columns."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column | str) -> Column:
    """Build a struct column from the given fields, preserving their order."""
    return F.struct(*alias_columns(**fields))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative ``combine`` (sum by default).

    The stride doubles on each pass. Appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan_array(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array, scan_step)

    return let(values, scan_array)


def slice_text(text: Column, start: Column, end: Column) -> Column:
    """Return the substring of ``text`` in the zero-based code point range ``[start, end)``."""
    return F.substring(text, start + 1, end - start)
