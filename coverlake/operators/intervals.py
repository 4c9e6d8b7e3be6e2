"""Operators on date spans, such as contract terms and coverage periods.

A range join pairs every span of a key with every probe row of that key, which is quadratic for a
hot key. These operators first aggregate the spans by their date boundaries, so the work per key is
bounded by the number of days, regardless of how many rows share the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.dates import Period, month_index, month_start
from coverlake.functions.measures import alias_columns
from coverlake.operators.joins import lookup_join
from coverlake.operators.summaries import union_by_name
from coverlake.sources.storage import materialize


def with_month_range(
    df: DataFrame, start: Column | str, end: Column | str, within: Period | None = None
) -> DataFrame:
    """Add ``first_month`` and ``last_month``, the range of month indexes that each span overlaps.

    Rows that overlap no month are dropped: those with a null date, those whose end month precedes
    their start month, and those outside ``within``.
    """
    spans_df = df.withColumns(
        {"first_month": month_index(start), "last_month": month_index(end)}
    )
    spans_df = spans_df.filter("first_month <= last_month")
    if within is None:
        return spans_df
    return spans_df.filter(
        f"first_month <= {within.last_month} AND last_month >= {within.first_month}"
    ).withColumns(
        {
            "first_month": F.greatest("first_month", F.lit(within.first_month)),
            "last_month": F.least("last_month", F.lit(within.last_month)),
        }
    )


def in_month_range() -> Column:
    """Return whether ``month`` is in the range added by :func:`with_month_range`."""
    return F.expr("month BETWEEN first_month AND last_month")


def expand_months(spans_df: DataFrame) -> DataFrame:
    """Explode each span from :func:`with_month_range` into one row per ``month`` in its range."""
    return spans_df.withColumn(
        "month", F.explode(F.sequence("first_month", "last_month"))
    )


def with_covering_span(
    events_df: DataFrame,
    spans_df: DataFrame,
    *,
    key: str,
    day: str,
    span_id: str,
    start: str,
    end: str,
    within: Period,
) -> DataFrame:
    """Add ``covering_id``, the id of the span with the event's key that contains its day, or null.

    If several match, prefer the latest start, then the lowest id. Days must fall in ``within``.
    """
    # Clipping spans to a month leaves at most 496 distinct (first day, last day) pairs.
    first_day = month_start("month")
    monthly_spans_df = (
        expand_months(
            with_month_range(
                spans_df.filter(F.col(start) <= F.col(end)), start, end, within
            )
        )
        .groupBy(
            key,
            "month",
            F.greatest(start, first_day).alias("first_day"),
            F.least(end, F.last_day(first_day)).alias("last_day"),
        )
        .agg(
            F.min(F.struct(*alias_columns(age=-F.unix_date(start), id=span_id))).alias(
                "best"
            )
        )
        .groupBy(key, F.col("month").alias("_month"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("best", "first_day", "last_day"))
            ).alias("_open")
        )
    )
    covering_spans = F.filter(
        "_open", lambda span: F.col(day).between(span["first_day"], span["last_day"])
    )
    events_with_month_df = events_df.withColumn("_month", month_index(day))
    return (
        lookup_join(
            events_with_month_df, materialize(monthly_spans_df), [key, "_month"]
        )
        .withColumn("covering_id", F.get(covering_spans, 0)["best"]["id"])
        .drop("_month", "_open")
    )


def resolve_successor_chains(
    spans_df: DataFrame, *, key: str, span_id: str, start: str, resumes: Column
) -> DataFrame:
    """Link each span to its successor and follow the links to the end of the chain.

    The successor is the span with the same key that starts earliest on or after the date
    ``resumes``, with ties broken by lowest id. ``resumes`` must be later than the span's own start,
    or null for a span that has no successor. Keys and start dates must not be null.

    Returns:
        ``span_id`` and ``key``, with ``successor_id``, ``final_id`` and ``steps``.
    """
    spans_df = materialize(
        spans_df.select(key, *alias_columns(id=span_id, start=start, resumes=resumes))
    )

    # Only the lowest id per key and start date can be a successor. Those spans are the chain nodes
    # (the ``stop`` column), and they are merged with the resume dates into a single timeline.
    starts_df = spans_df.select(
        key, *alias_columns(day="start", stop=F.struct("id", "resumes"))
    )
    resume_dates_df = spans_df.filter("resumes IS NOT NULL").select(
        key, *alias_columns(day="resumes")
    )
    timeline_df = (
        union_by_name(starts_df, resume_dates_df)
        .groupBy(key, "day")
        .agg(F.min("stop").alias("stop"))
    )

    # Number the nodes latest first. Each day gets the number of the earliest node on or after it.
    latest_first_window = Window.partitionBy(key).orderBy(F.desc("day"))
    next_nodes_df = timeline_df.select(
        key,
        "day",
        "stop",
        F.count("stop").over(latest_first_window).cast("int").alias("number"),
    ).filter("number > 0")
    next_nodes_df = materialize(next_nodes_df)
    successors_df = next_nodes_df.select(
        key, *alias_columns(resumes="day", target="number")
    )

    nodes_df = (
        next_nodes_df.filter("stop IS NOT NULL")
        .select(key, "number", "stop.id", "stop.resumes")
        .join(successors_df, [key, "resumes"], "left")
    )
    chain_ends_df = successors_df.join(
        _find_chain_ends(nodes_df, key), [key, "target"]
    ).drop("target")
    return lookup_join(spans_df, chain_ends_df, [key, "resumes"]).select(
        F.col("id").alias(span_id),
        key,
        "successor_id",
        *alias_columns(
            final_id=F.coalesce("final_id", "id"),
            steps=F.zeroifnull(F.col("steps") + 1),
        ),
    )


def _find_chain_ends(nodes_df: DataFrame, key: str) -> DataFrame:
    """Find the end of each node's chain and the number of steps to it, using pointer jumping.

    A key has at most one node per day, so its nodes fit in a single array. Each pass replaces every
    link with its target's link, which doubles the distance covered.
    """
    link = F.struct(
        "number",
        "id",
        *alias_columns(
            target=F.coalesce("target", "number"),
            steps=F.isnotnull("target").cast("bigint"),
        ),
    )
    chain_ends = F.expr("""aggregate(
            sequence(0, ceil(log2(size(links)))),
            links,
            (known, pass) -> transform(known, link -> named_struct(
                'number', link.number,
                'id', link.id,
                'target', element_at(known, link.target).target,
                'steps', link.steps + element_at(known, link.target).steps)),
            known -> transform(known, link -> named_struct(
                'target', link.number,
                'successor_id', link.id,
                'final_id', element_at(known, link.target).id,
                'steps', link.steps)))""")
    return (
        nodes_df.groupBy(key)
        .agg(F.sort_array(F.collect_list(link)).alias("links"))
        .select(key, F.inline(chain_ends))
    )
