"""CSV validation without silent data loss: every line is accepted or quarantined, and counted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import count_sum, alias_columns
from coverlake.functions.quoting import quoted
from coverlake.operators.summaries import (
    with_label_columns,
    create_literal_df,
    union_by_name,
    fill_missing_keys,
)
from coverlake.sources.csv_files import (
    MALFORMED_LINE_REASONS,
    infer_extract_layout,
    parse_and_validate_lines,
    read_lines,
)
from coverlake.sources.storage import materialize


class ValidatedLines(NamedTuple):
    """Line validation result for one extract.

    Attributes:
        accepted: the valid records, with every column as a string.
        broken: the malformed lines, as ``source_file``, ``reason`` and the raw ``line``.
        data_lines: the number of lines read, excluding one header per file.
    """

    accepted: DataFrame
    broken: DataFrame
    data_lines: int


def validate_csv_lines(
    spark: SparkSession, folder: str, required_columns: Sequence[str]
) -> ValidatedLines:
    """Scan a folder of CSV files (one record per line) once, validating each line independently.

    Raises:
        ValueError: if the header lacks any of ``required_columns``, or a file lacks that header.
    """
    columns = infer_extract_layout(spark, folder, required_columns)[0].names
    lines_df = parse_and_validate_lines(read_lines(spark, folder), len(columns))
    lines_df = materialize(
        lines_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )

    is_valid = F.isnull("reason")
    is_header = is_valid & (F.col("fields") == F.lit(columns))
    file_stats_df = lines_df.groupBy("source_file").agg(
        *alias_columns(size=F.count("*"), headed=F.bool_or(is_header))
    )
    data_line_count, file_without_header = file_stats_df.agg(
        count_sum(F.col("size") - 1),
        F.min(F.when(~F.col("headed"), F.col("source_file"))),
    ).first()
    if file_without_header:
        raise ValueError(f"{file_without_header} lacks the header of the other files.")

    # Drop only one header per file. Any other line that matches the header is a data record.
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("source_file")
    )
    repeated_headers_df = (
        lines_df.filter(is_header).withColumn("number", row_number).filter("number > 1")
    )
    records_df = union_by_name(
        lines_df.filter(is_valid & ~is_header), repeated_headers_df
    )
    return ValidatedLines(
        records_df.select(
            *(F.col("fields")[i].alias(name) for i, name in enumerate(columns))
        ),
        lines_df.filter(~is_valid).select("source_file", "reason", "line"),
        data_line_count,
    )


def audit_line_counts(
    extracts: Mapping[str, ValidatedLines], quarantine_df: DataFrame
) -> DataFrame:
    """Count each table's ``accepted`` lines, malformed lines by reason, and characters in both.

    Raises:
        RuntimeError: if the line counts do not add up to the number of data lines read.
    """

    def get_record_lengths(name: str, df: DataFrame) -> DataFrame:
        record_length = F.length(F.concat_ws("", *map(quoted, df.columns)))
        return with_label_columns(
            df.select(record_length.alias("characters")), table_name=name
        )

    line_counts = {
        "accepted": F.count("characters"),
        **{
            reason: F.count_if(F.col("reason") == reason)
            for reason in MALFORMED_LINE_REASONS
        },
    }
    char_counts = {
        "accepted_chars": F.sum("characters"),
        "quarantined_chars": F.sum(F.length("line")),
    }
    stored_df = union_by_name(
        quarantine_df,
        *(get_record_lengths(name, e.accepted) for name, e in extracts.items()),
    )
    metrics_df = stored_df.groupBy("table_name").agg(
        *alias_columns(**line_counts, **char_counts)
    )
    rows = fill_missing_keys(metrics_df, table_name=list(extracts)).fillna(0).collect()
    for row in rows:
        lines_stored = sum(row[metric] for metric in line_counts)
        lines_read = extracts[row.table_name].data_lines
        if lines_stored != lines_read:
            raise RuntimeError(
                f"{row.table_name}: {lines_read} lines were read, but {lines_stored} stored."
            )
    metrics_ddl = ", ".join(f"{name} bigint" for name in (*line_counts, *char_counts))
    return create_literal_df(
        quarantine_df.sparkSession, rows, f"table_name string, {metrics_ddl}"
    )
