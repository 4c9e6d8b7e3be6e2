"""Tests that lookup joins match plain joins and keep partitions balanced under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coverlake.operators.dedup import first_per_key
from coverlake.operators.joins import fits_broadcast, lookup_join
from coverlake.sources.storage import materialize
from tests.support import assert_same_rows, create_df, physical_plan

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def rows(session):
    """Return skewed rows: a third are exact duplicates with key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END"
    return session.range(0, ROW_COUNT, 1, 24).selectExpr(f"{key_expr} AS key")


@pytest.fixture(scope="module")
def table(session):
    return session.range(-1, 1500).selectExpr(
        "int(nullif(id, -1)) AS key", "id * 10 AS found"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, how, null_safe):
    right_df = table.withColumnRenamed("key", "other")
    expected = rows.join(
        right_df, F.expr("key <=> other" if null_safe else "key = other"), how
    )
    actual = lookup_join(rows, table, "key", how, null_safe=null_safe, probe=rows)
    assert actual.columns == expected.drop("other").columns
    assert_same_rows(
        *(df.groupBy(actual.columns).count().collect() for df in (actual, expected))
    )


def test_hot_keys_are_distributed_across_partitions(rows, table):
    def max_partition_share(joined_df):
        sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("found"))
            .collect()
        )
        return max(size for _, size, _ in sizes) / ROW_COUNT

    assert max_partition_share(rows.join(table, "key", "left")) > 1 / 3
    assert max_partition_share(lookup_join(rows, table, "key", probe=rows)) < 1 / 6


def test_broadcasts_only_tables_known_to_be_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    small_df, large_df = (materialize(session.range(size)) for size in (10, 100_000))
    assert fits_broadcast(small_df)
    assert not fits_broadcast(large_df)
    assert not fits_broadcast(small_df.join(large_df, "id"))
    assert "Broadcast" not in physical_plan(lookup_join(large_df, large_df, "id"))


def test_underestimated_projection_of_large_table_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    wide_df = materialize(
        session.range(100_000).withColumns({f"c{i}": F.lit("") for i in range(20)})
    )
    narrow_df = wide_df.select("id")
    assert "Broadcast" in physical_plan(wide_df.join(narrow_df, "id"))
    assert "Broadcast" not in physical_plan(
        lookup_join(wide_df, narrow_df, "id", "inner", probe=wide_df)
    )


def test_lookup_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, table, "key", "full")


def test_first_per_key_sorts_nulls_last_and_deduplicates_before_shuffle(spark):
    rows = [
        (1, None, 0),
        (1, "b", None),
        (1, "b", 5),
        (1, "b", 5),
        (2, None, 1),
        (None, "a", 1),
    ]
    actual = first_per_key(
        create_df(spark, rows, "id int, a string, b int"), "id", ["a", "b"]
    )
    assert "row_number(), 1, Partial" in physical_plan(actual)
    assert_same_rows(actual, [(1, "b", 5), (2, None, 1)])
