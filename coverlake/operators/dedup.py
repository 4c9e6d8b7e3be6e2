"""Deduplication by key or by exact row match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.quoting import quoted
from coverlake.operators.joins import fits_broadcast
from coverlake.sources.sizing import bulk_settings
from coverlake.sources.storage import materialize

# A fingerprint's high bits select one of the Bloom filter's 2^20 words, and its low bits select
# three bit positions in that word.
_WORD_BITS, _PLACE_BITS = 20, 18


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null ``key``, sorted by ``order_by`` with nulls last.

    Spark applies the limit of one row per key both before and after the shuffle, so even a key
    with millions of duplicates shuffles only one row per task.
    """
    key_window = Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_by))
    return (
        df.filter(F.isnotnull(key))
        .withColumn("_position", F.row_number().over(key_window))
        .filter("_position = 1")
        .drop("_position")
    )


def count_duplicates(df: DataFrame, name: str, hash_cols: Sequence[str]) -> DataFrame:
    """Return each distinct row with its occurrence count in column ``name``. Nulls compare equal.

    For a large input, only short fingerprints are shuffled at first. Duplicate fingerprints are
    added to a Bloom filter of bounded size. Rows that are not in the filter are unique and skip the
    shuffle; the others are compared in full. A saturated filter therefore causes a larger shuffle,
    but never changes the result. ``df`` must return the same rows each time it is read.

    Args:
        hash_cols: the columns to fingerprint. Any set that distinguishes most rows is sufficient.
    """
    columns = [quoted(column) for column in df.columns]

    def count_occurrences(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*columns).agg(F.count("*").alias(name))

    if fits_broadcast(df):
        return count_occurrences(df)

    fingerprint = F.shiftrightunsigned(
        F.xxhash64(*hash_cols), 64 - _WORD_BITS - _PLACE_BITS
    )
    hashed_df = df.withColumn("_fingerprint", fingerprint)
    word_index = F.shiftright("_fingerprint", _PLACE_BITS)
    bitmask = _places("_fingerprint")
    maybe_duplicate = F.col("_places").bitwiseAND(bitmask).eqNullSafe(bitmask)
    with bulk_settings(df):
        duplicate_hashes_df = (
            hashed_df.groupBy("_fingerprint").count().filter("count > 1")
        )
        bloom_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_places")
        )
        joined_df = hashed_df.join(
            F.broadcast(materialize(bloom_df)), word_index == F.col("_word"), "left"
        )
        candidate_counts_df = materialize(
            count_occurrences(joined_df.filter(maybe_duplicate))
        )
    unique_df = joined_df.filter(~maybe_duplicate).select(
        *columns, F.lit(1).cast("bigint").alias(name)
    )
    return unique_df.union(candidate_counts_df)


def _places(fingerprint_col: str) -> Column:
    shifts = range(0, _PLACE_BITS, 6)
    bits = (
        f"shiftleft(1L, int(shiftright({fingerprint_col}, {shift}) & 63))"
        for shift in shifts
    )
    return F.expr(" | ".join(bits))
