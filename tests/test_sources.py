"""Tests for CSV I/O, catalog layers, keyed tables and scratch storage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriterV2

from coverlake import reports, scratch_scope
from coverlake.plans import tables
from coverlake.sources.csv_files import infer_extract_layout, read_csv, write_csv
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.layer import Layer
from coverlake.sources.storage import (
    CHECKPOINT_SETTING,
    materialize,
    allocate_scratch_path,
)
from tests.support import assert_same_rows, create_df, write_csv_file

# Synthetic fragments that CSV writers and readers commonly mishandle.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "ç",
    "\0",
    "﻿",
    "null",
]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = ["".join(parts) for parts in product(EDGE_CASE_STRINGS, repeat=3)] + [
        "x" * 100_000,
        "first",
    ]
    rows = [(text, text) for text in texts] + [(None, None), ("first", "last")]
    df = create_df(spark, rows, "first string, last string")
    write_csv(df, str(tmp_path / "out"))
    expected = [(first or None, last or None) for first, last in rows]
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), expected)


def test_csv_round_trips_typed_values_and_rejects_overwrite(spark, tmp_path):
    rows = [
        (2**63 - 1, Decimal("-9999999999999999.99"), date(1, 1, 1), True),
        (None,) * 4,
    ]
    df = create_df(spark, rows, "id long, amount decimal(18,2), day date, flag boolean")
    write_csv(df, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df.limit(0), str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_extract_allows_reordered_and_extra_columns_but_rejects_missing(
    spark, tmp_path
):
    write_csv_file(
        tmp_path / "extract.csv", [("b", "note", "a"), ("1", "x\r\ny\nz", "3")]
    )
    schema, options = infer_extract_layout(spark, str(tmp_path), ["a", "b"])
    row = spark.read.options(**options).csv(str(tmp_path), schema).first()
    assert row.asDict() == {"a": "3", "b": "1", "note": "x\r\ny\nz"}
    with pytest.raises(ValueError, match="lacks the columns c"):
        infer_extract_layout(spark, str(tmp_path), ["a", "c"])


def test_extract_allows_byte_order_mark(spark, tmp_path):
    (tmp_path / "extract.csv").write_text('"a",b\n1,ç\n', encoding="utf-8-sig")
    schema, options = infer_extract_layout(spark, str(tmp_path), ["a", "b"])
    assert_same_rows(
        spark.read.options(**options).csv(str(tmp_path), schema), [("1", "ç")]
    )


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, tmp_path.name, str(tmp_path / "a folder's name"))


def test_replace_overwrites_data_and_schema_without_breaking_readers(spark, layer):
    assert layer.table_names() == []
    layer.replace({"numbers": spark.range(3)})
    previous_df = layer.table("numbers")
    layer.replace({"numbers": spark.sql("SELECT 'one' AS word")})
    assert_same_rows(layer.table("numbers"), [("one",)])
    assert previous_df.count() == 3


def test_failed_write_leaves_all_tables_unchanged(spark, layer):
    layer.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(PySparkException, match="disk full"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('disk full'), id) AS id"
        )
        layer.replace({"a": spark.range(5), "b": failing_df})

    reopened_layer = Layer(spark, f"{layer.namespace}_later", layer.location)
    assert reopened_layer.attach(["a", "b"])
    for reader in (layer, reopened_layer):
        assert {name: df.count() for name, df in reader.tables().items()} == {
            "a": 1,
            "b": 2,
        }
    assert not reopened_layer.attach(["never_written"])


def test_failure_between_view_switches_keeps_table_versions_consistent(
    spark, layer, monkeypatch
):
    layer.replace({"dimension": spark.range(1), "fact": spark.range(1)})
    original_switch = Layer._switch

    def fail_on_dimension(self, name, *args):
        if name == "dimension":
            raise OSError("catalog is down")
        original_switch(self, name, *args)

    monkeypatch.setattr(Layer, "_switch", fail_on_dimension)
    with pytest.raises(OSError, match="catalog is down"):
        layer.replace({"dimension": spark.range(7, 8), "fact": spark.range(7, 8)})
    assert spark.table(f"{layer.namespace}.fact").collect() == [(7,)]
    assert [df.collect() for df in layer.tables().values()] == [[(0,)], [(0,)]]


def test_transactional_table_is_replaced_through_catalog(spark, tmp_path, monkeypatch):
    # Spark's built-in catalog cannot replace a table, so patch createOrReplace to use create.
    monkeypatch.setattr(DataFrameWriterV2, "createOrReplace", DataFrameWriterV2.create)
    layer = Layer(
        spark, "spark_catalog.transactional", str(tmp_path), table_format="orc"
    )
    layer.replace({"numbers": spark.range(3)})
    assert {name: df.count() for name, df in layer.tables().items()} == {"numbers": 3}
    assert spark.read.orc(str(tmp_path / "numbers")).count() == 3


def test_register_external_does_not_drop_managed_table(spark, layer, tmp_path):
    layer.replace({"a": spark.range(1)})
    spark.range(4).write.saveAsTable(f"{layer.namespace}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        layer.register_external("precious", str(tmp_path), "parquet")
    assert layer.table("precious").count() == 4


def test_keyed_table_upserts_and_deletes_idempotently(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ("key",), snapshot_every=2
    )
    assert_same_rows(table.read(), [])
    expected = {}
    batches = [
        [(1, 10), (2, 20)],
        [(1, -1), (3, 30)],
        [],
        [(2, 21)],
        [(1, 11), (3, -1), (9, -1)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        changes = create_df(spark, batches[batch_id], table.columns)
        table.merge(changes, batch_id, remove_when=changes.value < 0)
        expected.update(batches[batch_id])
        assert_same_rows(table.read(), [row for row in expected.items() if row[1] > 0])


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    session = make_fake_cluster_session({CHECKPOINT_SETTING: f"{tmp_path.as_uri()}/"})
    session._jvm, session._jsparkSession = spark._jvm, spark._jsparkSession
    first, second = (allocate_scratch_path(session, "step") for _ in range(2))
    assert first.startswith(f"{tmp_path.as_uri()}/coverlake-")
    assert first != second


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    """A checkpoint directory isolated from other applications on this machine."""
    monkeypatch.setattr(
        "coverlake.sources.storage._scratch_root", lambda _: tmp_path.as_uri()
    )
    return tmp_path


def test_scratch_scope_deletes_only_its_own_intermediate_results(
    spark, small_folder, shared
):
    unscoped_df = materialize(spark.range(3))
    initial_paths = set(shared.iterdir())
    for report in (reports.cost_concentration, tables.fact_contracts):
        with scratch_scope():
            assert report(spark, small_folder).count() > 0
            assert set(shared.iterdir()) > initial_paths
        assert set(shared.iterdir()) == initial_paths
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        allocate_scratch_path(make_fake_cluster_session({}), "step")


def test_materialized_rows_are_computed_once(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert_same_rows(df, df.collect())
