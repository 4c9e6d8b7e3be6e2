"""Shared test helpers for writing small extracts and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.definitions import with_definitions
from coverlake.plans.entities import ENTITIES, Entity
from coverlake.plans.portfolio import get_parquet_extract_path

Rows = Sequence[Sequence[str | None]]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type="string"
) -> dict:
    """Evaluate an expression on a column named ``value`` and map each input to its result."""
    # Force a shuffle so the optimizer cannot evaluate the expression locally and bypass codegen.
    df = create_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(1)
    return dict(df.select("value", expression.alias("result")).collect())


def write_extracts(folder: Path, rows_by_entity: Mapping[Entity, Rows]) -> str:
    """Write all seven extracts as Parquet, using an empty table for any omitted entity."""
    folder.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        pq.write_table(
            text_table(entity, rows_by_entity.get(entity, [])),
            get_parquet_extract_path(folder, entity),
        )
    return str(folder)


def write_csv_extracts(folder: Path, rows_by_entity: Mapping[Entity, Rows]) -> str:
    """Write one CSV folder per given entity, with CRLF line endings to mimic a source system."""
    for entity, entity_rows in rows_by_entity.items():
        write_csv_file(
            folder / entity.name / "extract.csv", [entity.columns, *entity_rows]
        )
    return str(folder)


def write_csv_file(path: Path, rows: Rows) -> None:
    """Write rows to a file using the standard library CSV writer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as stream:
        csv.writer(stream).writerows(rows)


def text_table(entity: Entity, rows: Rows) -> pa.Table:
    """Convert an extract's rows to an Arrow table of nullable string columns."""
    schema = pa.schema([(column, pa.string()) for column in entity.columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def run_in_duckdb(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in a folder."""
    with duckdb.connect() as connection:
        for entity in ENTITIES:
            connection.read_parquet(
                get_parquet_extract_path(folder, entity)
            ).create_view(entity.raw_table)
        return pa.table(connection.sql(sql))


def query_sql_definitions(query: str, folder: str) -> pd.DataFrame:
    """Run a query against the SQL definitions, casting decimal columns to doubles."""
    table = run_in_duckdb(with_definitions(query), folder)
    decimal_columns = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_columns, float))


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output without capturing stdout, which is shared across threads."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_in_duckdb(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_tuples(actual), _tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a 1e-9 tolerance."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(_same_value(a, b) for a, b in zip(row, expected_row, strict=True))
        assert matches, f"{tuple(row)}, expected {tuple(expected_row)}"


def raw_row(entity: Entity, **values: object) -> tuple:
    """Build a raw extract row, setting unspecified columns to null."""
    assert set(values) <= set(entity.columns)
    return tuple(
        None if values.get(c) is None else str(values[c]) for c in entity.columns
    )


def raw_rows(entity: Entity, columns: str, rows: Iterable[Sequence]) -> list[tuple]:
    """Build raw extract rows from values for a space-separated subset of columns."""
    return [
        raw_row(entity, **dict(zip(columns.split(), row, strict=True))) for row in rows
    ]


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (i, value) for i, value in enumerate(row) if not isinstance(value, float | None)
    ]
    return exact_values, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]
