"""Helpers that run Python functions over Arrow batches in Spark tasks, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of input and output rows held as Python objects at a time.
_INPUT_BATCH_ROWS = 64
_OUTPUT_BATCH_ROWS = 20_000


def flat_map(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Call ``function`` with the values of each row of ``df``, and flatten the rows it yields."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_row_chunks(batch):
                results = chain.from_iterable(starmap(function, rows))
                yield from _to_record_batches(results, arrow_schema)

    return _with_positional_names(df).mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``function`` to each partition's row iterator, and return the rows it yields."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iterator = (
            row for batch in batches for rows in _iter_row_chunks(batch) for row in rows
        )
        return _to_record_batches(function(row_iterator), arrow_schema)

    return _with_positional_names(df).mapInArrow(process_batches, schema)


def map_values(function: Callable[[Any], Any], column: Column, type_ddl: str) -> Column:
    """Apply ``function`` to each value of ``column``, returning a column of type ``type_ddl``."""
    result_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (function(value.as_py()) for value in batch), arrow_type, size=len(batch)
        )

    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it per filter.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(column)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` cannot resolve names that contain a dot."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def _iter_row_chunks(batch: pa.RecordBatch) -> Iterator[Iterable[tuple]]:
    """Yield the rows of a batch as tuples, in chunks of at most ``_INPUT_BATCH_ROWS``."""
    for offset in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
        yield zip(
            *(
                column.to_pylist()
                for column in batch.slice(offset, _INPUT_BATCH_ROWS).columns
            )
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most ``_OUTPUT_BATCH_ROWS`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        arrays = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
