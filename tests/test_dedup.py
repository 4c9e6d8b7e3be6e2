"""Tests that duplicate counts are exact regardless of the prefilter's false positive rate."""

from __future__ import annotations

from collections import Counter

import pytest

from coverlake.operators import dedup
from tests.support import assert_same_rows, create_df, physical_plan

NEAR_DUPLICATE_ROWS = [
    (None, "a", 1),
    ("a", None, 1),
    ("", "a", 1),
    ("a", None, 2),
    (None, None, None),
]
ROWS = [
    *NEAR_DUPLICATE_ROWS,
    *NEAR_DUPLICATE_ROWS[3:] * 50,
    *((str(n % 900), "b", 0) for n in range(1000)),
]


@pytest.mark.parametrize("crowded", [False, True])
def test_counts_duplicates_without_shuffling_unique_rows(
    spread_spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(dedup, "_WORD_BITS", 0)
    df = create_df(spread_spark, ROWS, "left string, right string, `extra no.` int")
    actual = dedup.count_duplicates(df, "copies", ["left", "right"])
    assert "hashpartitioning" not in physical_plan(actual)
    assert_same_rows(actual, [(*row, count) for row, count in Counter(ROWS).items()])
