"""Read and write CSV folders with round-trip fidelity.

The dialect is RFC 4180 in UTF-8 with a header line. Whitespace, commas, quotes, backslashes and
line breaks are preserved. Only empty strings change: they are read as null. Malformed records
raise an error or, in files known to hold one record per line, are flagged by
:func:`parse_and_validate_lines`.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coverlake.functions.measures import alias_columns

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Set explicitly, because auto-detection would also normalize line breaks inside values.
    "lineSep": "\n",
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Fail on a header mismatch instead of silently misaligning columns.
    "enforceSchema": "false",
    # Also fail on records with too many or too few fields, or with an unescaped quote.
    "mode": "FAILFAST",
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so parallel reads need many small files.
    "maxRecordsPerFile": "1000000",
    # Higher gzip levels are much slower for little extra compression.
    "zlib.compress.level": "BEST_SPEED",
}

# Matches one field and its comma right after the previous match. The field is either fully quoted
# or does not start with a quote.
_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

MALFORMED_LINE_REASONS = ("unclosed_quote", "extra_fields", "missing_fields")


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(column, StringType()) for column in columns])


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new CSV folder, failing if it already exists.

    Args:
        compression: a codec such as ``gzip``, which readers detect from the file extension.
    """
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(
        path, compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv`, using an explicit schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def infer_extract_layout(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> tuple[StructType, dict[str, str]]:
    """Infer an extract's all-string schema and reader options from one header line.

    ``required_columns`` may appear in any order and extra columns are allowed. Line endings may be
    LF or CRLF, but all files in the folder must share the same header and line ending.
    """
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        return build_string_schema(required_columns), READ_OPTIONS
    columns = next(csv.reader([header.value]))
    if missing := [column for column in required_columns if column not in columns]:
        raise ValueError(
            f"The extract in {path} lacks the columns {', '.join(missing)}."
        )
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    return build_string_schema(columns), {**READ_OPTIONS, "lineSep": line_sep}


def validate_balanced_quotes(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if any file in ``path`` contains an odd number of quotes.

    After an unclosed quote in a record's last field, Spark's reader would silently parse
    everything that follows as a single value.
    """
    unquoted = F.replace("value", F.lit('"'))
    quote_count = F.sum(F.octet_length("value") - F.octet_length(unquoted)).alias(
        "quotes"
    )
    lines = spark.read.text(path).filter(F.col("value").contains('"'))
    if (
        unbalanced := lines.groupBy("_metadata.file_path")
        .agg(quote_count)
        .filter("quotes % 2 = 1")
        .first()
    ):
        raise ValueError(f"{unbalanced.file_path} has a quote that is never closed.")


def fail_on_merged_records(df: DataFrame) -> DataFrame:
    """Add a check that fails if an unclosed quote merged another record into a row's last column.

    Intended for streams, whose files cannot be checked upfront by :func:`validate_balanced_quotes`.
    """
    record_pattern = rf"\n(?:[^,\n]*+,){{{len(df.columns) - 1}}}"
    error = F.raise_error("A CSV file has a quote that is never closed.")
    return df.filter(
        F.when(df[df.columns[-1]].rlike(record_pattern), error).otherwise(True)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line``, stripped of LF or CRLF, with its ``source_file``.

    Large files are split across partitions.
    """
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(*alias_columns(source_file="_metadata.file_path", line=line))


def parse_and_validate_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse each ``line`` into ``fields`` and add a ``reason`` for malformed lines.

    The reason is the first of ``MALFORMED_LINE_REASONS`` that applies, or null for a valid record
    with ``width`` fields. Each line is parsed independently.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )

    raw_fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_NEXT_FIELD))
    unclosed_quote, extra_fields, missing_fields = MALFORMED_LINE_REASONS
    reason = (
        F.when(F.array_join("fields", ",") != F.col("line"), unclosed_quote)
        .when(F.size("fields") > width, extra_fields)
        .when(F.size("fields") < width, missing_fields)
    )
    output_columns = {"reason": reason, "fields": F.transform("fields", parse_field)}
    return lines.withColumn("fields", raw_fields).withColumns(output_columns)
