"""Shared helpers for corpus operators: table reads, text handling, tokenization and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.session import default_settings
from coverlake.sources.storage import join_path, allocate_scratch_path, scratch_scope

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: executors and Python workers never release their peak batch memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def to_utf8(column: str = "text") -> Column:
    """Return :func:`null_to_empty` as UTF-8 bytes, which are passed to Python without decoding."""
    return null_to_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to write its result to the shared checkpoint folder and read it back.

    The transform's intermediate checkpoints and shuffle files are then deleted. Spark would
    otherwise keep the shuffle files until its next garbage collection, so a job would need enough
    disk space for all of its steps at once.
    """

    @wraps(build)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = df.sparkSession
        location = allocate_scratch_path(spark, "step")
        with scratch_scope(), default_settings(spark, _STEP_SETTINGS):
            result_df = build(df, *args, **kwargs)
            result_df.write.parquet(location, compression="zstd")
        return spark.read.schema(result_df.schema).parquet(location)

    return wrapper


@stored_step
def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so that it survives executor loss."""
    return df


def pack_docs(docs_df: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with temporary columns."""
    return docs_df.select(F.struct("*").alias("doc"))


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Undo :func:`pack_docs` and replace the text, updating any ``n_chars`` in the changed rows."""
    doc_schema = packed_df.schema["doc"].dataType
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in doc_schema.names:
        text_length = F.length("text").cast(doc_schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col("doc.text")
        doc = doc.withField(
            "n_chars", F.when(is_changed, text_length).otherwise(F.col("doc.n_chars"))
        )
    return packed_df.withColumn("text", text).select(doc.alias("doc")).select("doc.*")
