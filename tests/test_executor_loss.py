"""Tests that results stay correct when partitions are recomputed after shuffle output is lost."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import rank_rows
from tests.support import assert_same_rows, physical_plan

ROW_COUNT = 30_000


def collect_while_losing_shuffles(df):
    """Collect one partition at a time, forcing all upstream shuffles to rerun for each."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    rows, seen_partitions = [], set()
    for *row, partition_id in df.select("*", F.spark_partition_id()).toLocalIterator():
        if partition_id not in seen_partitions:
            seen_partitions.add(partition_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(row)
    assert len(seen_partitions) > 1
    return rows


def test_salted_lookup_does_not_drop_or_duplicate_rows(spread_spark):
    shuffled_df = spread_spark.range(ROW_COUNT).repartition("id")
    skewed_df = shuffled_df.selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = spread_spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed_df, lookup_df, "key", probe=skewed_df)
    assert "_salt" in physical_plan(joined_df)
    expected = [(i, i, -i) if i % 2 else (0, i, 0) for i in range(ROW_COUNT)]
    assert_same_rows(collect_while_losing_shuffles(joined_df), expected)


def test_ranks_and_running_totals_are_stable_after_recomputation(spread_spark):
    ranking = rank_rows(
        spread_spark.range(ROW_COUNT).repartition("id"), ["id"], accumulating="id"
    )
    expected = [
        (i, i + 1, total) for i, total in enumerate(accumulate(range(ROW_COUNT)))
    ]
    assert_same_rows(collect_while_losing_shuffles(ranking.rows), expected)
