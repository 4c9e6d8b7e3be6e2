"""A distributed permutation test of differences between group means."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns
from coverlake.operators.resampling import Margins, compute_permuted_sums
from coverlake.operators.summaries import create_literal_df, union_by_name
from coverlake.session import run_concurrently
from coverlake.sources.storage import materialize

# Target number of keys and values per block. Blocks only grow larger once _MAX_BLOCKS is reached.
_BLOCK_VALUES = 100_000
_MAX_BLOCKS = 65_536

# Maximum number of resamples per batch. Batches are smaller when there are very many groups.
_BATCH_RESAMPLES = 250
_BATCH_CELLS = 2_000_000

# Ranges that differ by less than this fraction of the group means are treated as tied, to allow
# for floating-point error.
_TIE_TOLERANCE = 1e-13


def permutation_test(
    df: DataFrame,
    *,
    key: str,
    measures: Sequence[str],
    dimensions: Sequence[str],
    resamples: int = 4000,
    seed: int = 42,
    block_rows: int | None = None,
) -> DataFrame:
    """Test every measure against every dimension for a significant difference in group means.

    The statistic is the largest group mean minus the smallest. Each resample is an exact, uniform
    permutation of *all* rows where the dimension is non-null, preserving group sizes; nothing is
    subsampled or approximated. Tasks process blocks of about ``block_rows`` rows, assigned by
    ``key`` and so unaffected by label skew (see :mod:`coverlake.operators.resampling`). The result
    depends on the data and the seed, not on partitioning or cluster size.

    Args:
        key: a column that uniquely identifies a row.
        measures: numeric columns. Rows with a null in any of them are dropped.
        block_rows: rows per block. Defaults to as many as a core can permute within its CPU cache.

    Returns:
        One row per ``dimension`` and ``measure`` with ``observations``, ``group_count``,
        ``observed_range``, ``p_value`` (the fraction of resamples with at least that range) and
        ``chance_p95`` (the 95th percentile of the resampled ranges). The last three are null if
        there are no observations.
    """
    block_rows = block_rows or math.ceil(_BLOCK_VALUES / (len(measures) + 1))
    # Scale decimals to whole numbers so that they sum exactly as doubles.
    scale_factors = [
        10 ** getattr(df.schema[measure].dataType, "scale", 0) for measure in measures
    ]
    values = [f"value_{index}" for index in range(len(measures))]
    labels = [f"label_{index}" for index in range(len(dimensions))]
    prepared_df = materialize(
        df.dropna(subset=list(measures))
        .dropna(how="all", subset=list(dimensions))
        .select(
            key,
            *(
                (F.col(measure) * factor).cast("double")
                for measure, factor in zip(measures, scale_factors)
            ),
            *(F.col(dimension).cast("string") for dimension in dimensions),
        )
        .toDF("key", *values, *labels)
    )
    sum_exprs = [F.sum(value).alias(value) for value in values]
    observed_df = (
        prepared_df.select(
            F.posexplode(F.array(*labels)).alias("dimension", "label"), *values
        )
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("size"), *sum_exprs)
    )
    permuted_df = (
        _permuted_block_sums(
            prepared_df, observed_df, values, labels, resamples, seed, block_rows
        )
        .groupBy("dimension", "resample", "group", "size")
        .agg(*sum_exprs)
    )
    # Placeholder rows with a null range keep tests that have no observations in the result.
    tests = product(range(len(dimensions)), range(len(measures)))
    placeholders_df = create_literal_df(
        df.sparkSession, tests, "dimension int, measure int"
    )
    scale_factor = F.lit(scale_factors)[F.col("measure")]
    return _compare_to_resamples(
        union_by_name(
            _compute_mean_ranges(union_by_name(observed_df, permuted_df), values),
            placeholders_df,
        )
    ).select(
        *alias_columns(
            dimension=F.lit(list(dimensions))[F.col("dimension")],
            measure=F.lit(list(measures))[F.col("measure")],
            observations=F.zeroifnull("observations"),
            group_count=F.zeroifnull("group_count"),
            observed_range=F.col("observed_range") / scale_factor,
            p_value="p_value",
            chance_p95=F.col("chance_p95") / scale_factor,
        )
    )


def _permuted_block_sums(
    rows: DataFrame,
    groups: DataFrame,
    values: list[str],
    labels: list[str],
    resamples: int,
    seed: int,
    block_rows: int,
) -> DataFrame:
    """Compute each block's partial sums per dimension, resample and group it contributes to."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(max(math.ceil(rows.count() / block_rows), 1), _MAX_BLOCKS)
    blocks_df = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(num_blocks)))
    margins = _collect_margins(blocks_df, groups, labels, num_blocks)

    cells_per_resample = len(values) * sum(
        int(margin.repeats.sum()) for margin in margins
    )
    batch_size = min(
        max(_BATCH_CELLS // max(cells_per_resample, 1), 1), _BATCH_RESAMPLES
    )
    # With fewer blocks than cores, split each block's resamples across several tasks.
    tasks_per_block = min(
        math.ceil(num_cores / num_blocks), math.ceil(resamples / batch_size)
    )

    def resample_block(
        task_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, task_offset = divmod(task_key[0].as_py(), tasks_per_block)
        table = pa.Table.from_batches(batches).sort_by("key")
        value_matrix = np.column_stack([table[value].to_numpy() for value in values])
        null_label_indices = [
            np.flatnonzero(table[label].to_numpy()) for label in labels
        ]
        group_sizes = [margin.group_sizes.repeat(margin.repeats) for margin in margins]
        for batch_start in range(
            task_offset * batch_size, resamples, tasks_per_block * batch_size
        ):
            batch_resamples = min(batch_size, resamples - batch_start)
            permuted_sums = compute_permuted_sums(
                value_matrix,
                null_label_indices,
                margins,
                block,
                batch_resamples,
                (seed, batch_start),
            )
            for dimension, sums in enumerate(permuted_sums):
                resample, group = np.nonzero(~np.isnan(sums[:, :, 0]))
                yield pa.record_batch(
                    {
                        "dimension": np.full(len(group), dimension, dtype=np.int32),
                        "resample": batch_start + resample,
                        "group": group,
                        "size": group_sizes[dimension][group],
                        **dict(zip(values, sums[resample, group].T)),
                    }
                )

    first_task = (F.col("block") * tasks_per_block).cast("int")
    schema = "dimension int, resample bigint, group bigint, size bigint, "
    schema += ", ".join(f"{value} double" for value in values)
    return (
        blocks_df.select(
            F.explode(F.sequence(first_task, first_task + tasks_per_block - 1)).alias(
                "task"
            ),
            "key",
            *values,
            *(F.isnull(label).alias(label) for label in labels),
        )
        .repartitionById(num_blocks * tasks_per_block, "task")
        .groupBy("task")
        .applyInArrow(resample_block, schema)
    )


def _collect_margins(
    rows: DataFrame, groups: DataFrame, labels: list[str], num_blocks: int
) -> list[Margins]:
    """Collect the group and block sizes for each dimension.

    A permutation depends only on sizes, not labels, and n rows have fewer than sqrt(2n) distinct
    group sizes, so the data collected to the driver stays small regardless of label cardinality.
    """
    size_counts, block_counts = run_concurrently(
        rows.sparkSession,
        lambda counts_df: counts_df.collect(),
        [
            groups.groupBy("dimension", "size").count(),
            rows.groupBy("block").agg(*map(F.count, labels)),
        ],
    )
    block_sizes = np.zeros((len(labels), num_blocks), dtype=np.int64)
    for block, *sizes in block_counts:
        block_sizes[:, block] = sizes
    dimension, size, repeats = (
        np.array(sorted(size_counts), dtype=np.int64).reshape(-1, 3).T
    )
    return [
        Margins(
            size[dimension == index], dimension_block_sizes, repeats[dimension == index]
        )
        for index, dimension_block_sizes in enumerate(block_sizes)
    ]


def _compute_mean_ranges(groups: DataFrame, values: list[str]) -> DataFrame:
    """Compute the range of group means per test and ``resample`` (null for the observed data)."""
    mean = F.col("total") / F.col("size")
    return (
        groups.select("*", F.posexplode(F.array(*values)).alias("measure", "total"))
        .groupBy("dimension", "measure", "resample")
        .agg(
            *alias_columns(
                range=F.max(mean) - F.min(mean),
                tolerance=F.max(F.abs(mean)) * _TIE_TOLERANCE,
                observations=F.sum("size"),
                group_count=F.count("*"),
            )
        )
    )


def _compare_to_resamples(ranges_df: DataFrame) -> DataFrame:
    """Compare each test's observed range with its resampled ranges to compute the p-value."""

    def get_observed(column: Column) -> Column:
        return F.max(F.when(F.isnull("resample"), column))

    resampled_range = F.when(F.isnotnull("resample"), F.col("range"))
    threshold = get_observed(F.expr("range - tolerance")).over(
        Window.partitionBy("dimension", "measure")
    )
    return (
        ranges_df.withColumn("bar", threshold)
        .groupBy("dimension", "measure")
        .agg(
            *alias_columns(
                observations=F.max("observations"),
                group_count=F.max("group_count"),
                observed_range=get_observed(F.col("range")),
                p_value=F.avg((resampled_range >= F.col("bar")).cast("int")),
                chance_p95=F.percentile(resampled_range, 0.95),
            )
        )
    )
