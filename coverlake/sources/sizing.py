"""Spark settings for steps that read or write full tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from coverlake.session import default_settings

# Rows expand to at least ten times their on-disk size when sorted or hashed.
_TASK_BYTES = 32 << 20


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``. An unknown size counts as the maximum."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def bulk_settings(*input_dfs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for ``input_dfs``, preserving user overrides."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            _estimate_shuffle_partitions(*input_dfs)
        ),
    }
    return default_settings(input_dfs[0].sparkSession, settings)


def _estimate_shuffle_partitions(*input_dfs: DataFrame) -> int:
    """Estimate the shuffle partition count, assuming the inputs double in size when shuffled."""
    sql_conf = input_dfs[0].sparkSession._jsparkSession.sessionState().conf()
    known_sizes = (
        size
        for size in map(input_bytes, input_dfs)
        if size < sql_conf.defaultSizeInBytes()
    )
    return max(sql_conf.numShufflePartitions(), 2 * sum(known_sizes) // _TASK_BYTES)
