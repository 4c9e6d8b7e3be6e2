"""Skew-resistant joins that salt hot keys."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coverlake.sources.sizing import input_bytes
from coverlake.sources.storage import materialize, materialize_in_buckets

# Sample fraction for hot key detection, and the minimum sampled count for a key to qualify. The
# sample only affects how a join is distributed across tasks, never which rows it returns.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20

# Maximum size of a salt bucket, as a fraction of an average shuffle partition.
_SALT_BUCKET_SHARE = 0.25

_SALT_COLUMN = "_salt"


class HotKeyDetector:
    """Detect hot keys in a DataFrame, caching the result for each set of join columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._found: dict[tuple, dict[int, int]] = {}
        self._lock = threading.Lock()

    def hot_keys(self, key_fields: Sequence[StructField]) -> dict[int, int]:
        """Return a mapping from each hot key's hash to its number of salt buckets."""
        cache_key = tuple((field.name, field.dataType) for field in key_fields)
        with self._lock:
            if cache_key not in self._found:
                self._found[cache_key] = _find_hot_keys(
                    self._rows, _hash_join_keys(key_fields)
                )
            return self._found[cache_key]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    probe: HotKeyDetector | DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per join key.

    A lookup table that passes :func:`fits_broadcast` is broadcast. Otherwise the hot keys of
    ``rows``, including null, are salted, and only their rows in ``lookup_df`` are replicated.
    Adaptive query execution alone is not enough: it cannot split a skewed join whose input comes
    directly from an aggregate or a window, as most tables here do. If ``rows`` is a stream, a large
    lookup table is materialized once in buckets to avoid reshuffling it in every micro-batch.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: whether a null key matches a null key.
        probe: the source for hot key detection. It should be cheap to read and have about the same
            keys as ``rows``. If omitted, ``rows`` is materialized so that it is computed only once.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return join_on(
            rows, F.broadcast(lookup_df), join_keys, how, null_safe=null_safe
        )

    if probe is None:
        rows = probe = materialize(rows)
    key_fields = [rows.schema[key] for key in join_keys]
    if hot_keys := (
        probe if isinstance(probe, HotKeyDetector) else HotKeyDetector(probe)
    ).hot_keys(key_fields):
        # Salting by input partition preserves a hot key's existing distribution, even when its
        # rows are identical, and a retried task assigns the same salt to each of its rows.
        num_buckets = _pieces(_hash_join_keys(key_fields), hot_keys)
        rows = rows.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_buckets)
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_keys.append(_SALT_COLUMN)
    if rows.isStreaming:
        lookup_df = materialize_in_buckets(lookup_df, join_keys)
    # Force a sort-merge join: Spark's size estimate shrinks with every pruned column, so it would
    # otherwise broadcast millions of rows.
    joined_df = join_on(
        rows, lookup_df.hint("merge"), join_keys, how, null_safe=null_safe
    )
    return joined_df.drop(_SALT_COLUMN) if hot_keys else joined_df


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    null_safe: bool,
) -> DataFrame:
    """Perform an optionally null-safe equi-join, keeping the left side's key columns."""
    if not null_safe:
        return left.join(right, list(join_keys), how)
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    This uses actual file sizes because Spark's size estimate for a derived table is unreliable.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _hash_join_keys(key_fields: Sequence[StructField]) -> Column:
    return F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_fields)
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets, most frequent first.

    At most ``total_buckets`` keys can each need more than one bucket, so the limit below does not
    drop any hot key.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = math.ceil(num_partitions / _SALT_BUCKET_SHARE)
    key_counts = dict(
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
        .take(total_buckets + 1)
    )
    sample_size = key_counts.pop(None, 0)
    buckets_by_key = {
        key: math.ceil(total_buckets * count / sample_size)
        for key, count in key_counts.items()
    }
    return {
        key: num_buckets
        for key, num_buckets in buckets_by_key.items()
        if num_buckets > 1
    }


def _pieces(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    # Spark map lookups are linear but set membership is constant time, so only look up hot keys.
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(
        key_hash.isin(*hot_keys), F.element_at(buckets_by_key, key_hash)
    ).otherwise(1)
