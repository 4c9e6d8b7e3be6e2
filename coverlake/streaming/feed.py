"""Read incoming claim files as a stream of cleaned, deduplicated claims."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coverlake.functions.dates import month_index
from coverlake.functions.measures import MONEY_TOTAL, alias_columns
from coverlake.plans.entities import CLAIMS, STANDARD_CONVENTIONS, Conventions
from coverlake.session import default_settings
from coverlake.sources.csv_files import (
    READ_OPTIONS,
    fail_on_merged_records,
    build_string_schema,
)

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_SETTINGS = {
    # Deduplication state holds every distinct row seen so far, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ClaimFeed:
    """A streaming source that reads raw claim files from a landing folder.

    Attributes:
        file_format: ``parquet`` or ``csv``.
        line_end: the line separator for CSV files.
        single_line: whether CSV files have one record per line, which makes them splittable.
        files_per_batch: the maximum files per micro-batch; defaults to all available files.
        poll_every: a trigger interval such as ``5 minutes``. If unset, the query processes the
            available files and then stops, which suits a scheduled job.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    line_end: str = "\n"
    single_line: bool = False
    files_per_batch: int | None = None
    poll_every: str | None = None
    conventions: Conventions = STANDARD_CONVENTIONS

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start a query on this feed, or resume it from ``checkpoint``.

        State is stored in RocksDB unless the session configures another provider. A query copies
        the session's settings at startup, so they only need to be applied during this call.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def claims(self) -> DataFrame:
        """Return a streaming DataFrame of silver claims.

        No watermark is safe: an exact duplicate can arrive at any time, and a claim may be undated
        or over a year late. The state store therefore holds every distinct raw row. Rows are
        partially deduplicated before the shuffle to avoid skew from a heavily repeated row.
        """
        reader = self.spark.readStream.format(self.file_format).schema(
            build_string_schema(CLAIMS.columns)
        )
        if self.file_format == "csv":
            reader = reader.options(**READ_OPTIONS)
            reader = reader.options(
                lineSep=self.line_end, multiLine=not self.single_line
            )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        raw_df = reader.load(self.folder)
        if self.file_format == "csv":
            raw_df = fail_on_merged_records(raw_df)
        return CLAIMS.silver(
            pre_aggregate_batches(raw_df, CLAIMS.columns), self.conventions
        )


def member_month_subtotals(claims_df: DataFrame) -> DataFrame:
    """Compute partial sums of ``claim_cost`` and ``events`` per ``beneficiario_id`` and ``month``.

    Pre-aggregating reduces skew in the downstream join when one member has a large share of claims.
    """
    measures_df = claims_df.dropna(subset=["beneficiario_id", "data_evento"]).select(
        "beneficiario_id",
        *alias_columns(
            month=month_index("data_evento"),
            claim_cost=F.col("valor_sinistro").cast(MONEY_TOTAL),
            events=F.isnotnull("evento_id").cast("bigint"),
        ),
    )
    return pre_aggregate_batches(measures_df, ["beneficiario_id", "month"])


def pre_aggregate_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group each Arrow batch by ``keys`` and sum the remaining columns.

    This emulates a batch query's map-side partial aggregation. Spark does none before streaming
    deduplication, and allows only one stateful aggregation per query in update mode.
    """
    aggregations = [(column, "sum") for column in df.columns if column not in keys]
    output_columns = [
        column if column in keys else f"{column}_sum" for column in df.columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            aggregated = (
                groups.aggregate(aggregations)
                .select(output_columns)
                .rename_columns(batch.schema.names)
            )
            yield from aggregated.cast(batch.schema).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
