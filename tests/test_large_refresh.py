"""Tests for shuffles and task sizing during a refresh when tables are treated as large."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from coverlake import Lakehouse
from coverlake.plans.entities import CLAIMS, MEMBERS
from coverlake.plans.portfolio import get_parquet_extract_path
from coverlake.sources import sizing
from tests.support import physical_plan, raw_rows, text_table, write_extracts

ROWS, TASK_BYTES = 3000, 6000


@pytest.fixture(scope="module")
def refresh(spark, tmp_path_factory):
    """Return a lakehouse with one day of claims and the physical plan of each table write."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    members = raw_rows(MEMBERS, "beneficiario_id", [(1,)])
    folder = write_extracts(tmp_path_factory.mktemp("large"), {MEMBERS: members})
    claims = [(i, i, "2025-01-09") for i in range(ROWS)]
    claims = text_table(
        CLAIMS, raw_rows(CLAIMS, "evento_id beneficiario_id data_evento", claims)
    )
    pq.write_table(claims, get_parquet_extract_path(folder, CLAIMS), row_group_size=250)
    lakehouse = Lakehouse(session)
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **kwargs):
        plans[path.split("/")[-2]] = physical_plan(writer._df)
        original_write(writer, path, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        patch.setattr(sizing, "_TASK_BYTES", TASK_BYTES)
        lakehouse.ingest_parquet(folder)
        lakehouse.rebuild()
    return lakehouse, plans


def test_full_claim_rows_are_shuffled_only_for_member_join(refresh):
    lakehouse, plans = refresh
    assert "hashpartitioning" not in plans["silver_utilizacao"]
    assert "REBALANCE" not in plans["fct_utilizacao"]
    fact_df = lakehouse.gold.table("fct_utilizacao")
    assert fact_df.count() == ROWS
    assert all(file.endswith(".zstd.parquet") for file in fact_df.inputFiles())
    assert lakehouse.spark.conf.get("spark.sql.parquet.compression.codec", None) is None


def test_gold_task_count_scales_with_silver_size(refresh):
    lakehouse, _ = refresh
    default_partitions = int(lakehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    silver_bytes = sum(map(sizing.input_bytes, lakehouse.silver.tables().values()))
    task_count = len(lakehouse.gold.table("fct_utilizacao").inputFiles())
    assert task_count == 2 * silver_bytes // TASK_BYTES > default_partitions


def test_silver_input_split_size_is_bounded(refresh):
    lakehouse, _ = refresh
    files = lakehouse.silver.table("silver_utilizacao").inputFiles()
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == ROWS and max(row_counts) <= ROWS / 3
    assert lakehouse.spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
