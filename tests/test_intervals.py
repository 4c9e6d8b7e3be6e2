"""Tests for interval lookups and successor chains against a brute-force pairwise search."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from coverlake.functions.dates import Period
from coverlake.operators.intervals import resolve_successor_chains, with_covering_span
from tests.support import assert_same_rows, create_df


def day(number):
    return None if number is None else date(2024, 1, 1) + timedelta(days=number)


def test_selects_covering_span_with_latest_start(spread_spark):
    rng = random.Random(5)
    keys = [1, 1, 1, 2, 3, None]
    offsets = [None, *range(-40, 160, 8)]
    spans = [
        (i, rng.choice(keys), *map(day, rng.choices(offsets, k=2))) for i in range(80)
    ]
    events = [
        (key, day(offset)) for key in (1, 1, 2, 3, 4, None) for offset in range(120)
    ]

    def find_covering_span(key, event_date):
        candidates = [
            (event_date - start, span_id)
            for span_id, span_key, start, end in spans
            if None not in (key, start, end)
            and span_key == key
            and start <= event_date <= end
        ]
        return min(candidates, default=(None, None))[1]

    actual = with_covering_span(
        create_df(spread_spark, events, "key int, day date"),
        create_df(spread_spark, spans, "id int, key int, start date, end date"),
        key="key",
        day="day",
        span_id="id",
        start="start",
        end="end",
        within=Period(day(0), day(119)),
    )
    assert_same_rows(actual, [(*event, find_covering_span(*event)) for event in events])


def build_chains(spark, spans):
    df = create_df(spark, spans, "id long, key int, start date, resumes date")
    return resolve_successor_chains(
        df, key="key", span_id="id", start="start", resumes=F.col("resumes")
    )


def test_successor_chains_match_recursive_traversal(spread_spark):
    rng = random.Random(6)
    spans = []
    for span_id in rng.sample(range(1000), 300):
        start = rng.randrange(90)
        resumes = start + rng.randint(1, 6) if rng.random() < 0.85 else None
        spans.append((span_id, rng.choice([1, 1, 2, 3]), day(start), day(resumes)))

    def traverse(span):
        successors = [
            s for s in spans if span[3] and s[1] == span[1] and s[2] >= span[3]
        ]
        return [
            span[0],
            *(
                traverse(min(successors, key=lambda s: (s[2], s[0])))
                if successors
                else []
            ),
        ]

    chains = [(span[1], traverse(span)) for span in spans]
    assert_same_rows(
        build_chains(spread_spark, spans),
        [(ids[0], key, [*ids, None][1], ids[-1], len(ids) - 1) for key, ids in chains],
    )


def test_resolves_chain_with_thousands_of_links(spark):
    last_id = 4999
    actual = build_chains(
        spark, [(i, 1, day(i), day(i + 1)) for i in range(last_id + 1)]
    )
    expected = [
        (i, 1, i + 1 if i < last_id else None, last_id, last_id - i)
        for i in range(last_id + 1)
    ]
    assert_same_rows(actual, expected)
