"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
including extra ones. See each operator for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlake.llm.corpus import read_table
from coverlake.llm.decontamination import drop_contaminated
from coverlake.llm.mixing import mix_sources
from coverlake.llm.queries import SOURCE_WEIGHTS, toxicity_model
from coverlake.llm.secret_scan import redact_secrets
from coverlake.llm.simhash import drop_near_duplicates
from coverlake.llm.toxicity import drop_toxic
from coverlake.sources.storage import allocate_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the input documents and drop those it flags."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the first document per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or share a word 10-gram with one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with placeholders, without dropping any documents."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, with one row per copy, numbered by ``copy_index``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read by the
    next stage. A stage's intermediate results are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = allocate_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
