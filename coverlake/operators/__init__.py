"""Generic DataFrame operators, independent of the health plan domain.

Each implements an operation where the naive Spark approach would send an unbounded share of the
rows to one task: global ranks, exact quantiles, skewed joins, interval lookups and statistical
tests.
"""
