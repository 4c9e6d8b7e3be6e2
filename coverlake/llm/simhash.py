"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints within a small Hamming distance match on most bit blocks. A *shard* contains the
distinct fingerprints that match on a set of blocks, chosen so that every similar pair shares a
shard. Each shard is indexed by a size-bounded BK-tree, which is joined to the fingerprints that
probe it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverlake.llm.batches import flat_map
from coverlake.llm.bk_tree import build_tree, search_tree
from coverlake.llm.components import connected_components, local_connected_components
from coverlake.llm.corpus import pack_docs, store, to_utf8
from coverlake.llm.winnowing import DOCUMENT_KEY, keyed_texts
from coverlake.operators.joins import fits_broadcast, lookup_join
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Use the same seed as Spark's ``xxhash64`` so shingle hashes can be reproduced in SQL.
_SEED = 42

_SHARD_KEYS = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in over half of the shingle hashes.

    Only A-Z are lowercased, and every occurrence of a shingle counts. Text shorter than
    ``shingle_words`` is treated as one shingle. Text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_tree_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Null and empty texts have no words, so they form one group. Duplicate rows are preserved. Rows
    with a null id still connect other rows, and a group with only null ids has a null component
    id. Other columns are ignored. Empty input produces empty output.

    Args:
        max_tree_size: maximum fingerprints per tree. Larger shards are split on additional bits,
            so this bounds the work per task without affecting the result.

    Returns:
        One row per input row, with ``doc_id``, the signed ``fingerprint`` and ``component_id``
        (the smallest ``doc_id`` in the group).
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, max_tree_size)
    component_ids = store(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    labeled = lookup_join(grouped, component_ids, "group", probe=grouped)
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_tree_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by text hash, then
    arbitrarily. Documents are anti-joined against the keys to drop. They are shuffled once if
    there are duplicate rows or those keys exceed the broadcast threshold, and otherwise not at all.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, max_tree_size)
    duplicate_keys = _find_duplicate_keys(grouped)
    keyed = pack_docs(docs).withColumn(
        "key", _row_key(F.col("doc.doc_id"), F.xxhash64(to_utf8("doc.text")))
    )
    if not duplicate_keys.filter("count > 1").isEmpty():
        # The window prunes duplicate rows before its shuffle, and the join reuses that shuffle.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        keyed = keyed.withColumn("number", row_number).filter("number = 1")
    keys_to_drop = _with_join_hint(duplicate_keys.filter("NOT stays").select("key"))
    return keyed.join(keys_to_drop, "key", "left_anti").select("doc.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all similar pairs."""
    if not 0 <= max_distance <= 62 or max_tree_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 62, and a tree hold 2 ** max_distance nodes."
        )

    def build_shard_tree(mask: int, bits: int, nodes: list[int]) -> list[tuple]:
        return [(mask, bits, nodes, build_tree(nodes))]

    def find_edges(
        probes: list[int], nodes: list[int], parents: list[int]
    ) -> list[tuple[int, int]]:
        matches = zip(probes, search_tree(nodes, parents, probes, max_distance))
        return local_connected_components(
            (p, nodes[i]) for p, neighbors in matches for i in neighbors if nodes[i] < p
        )

    shards = store(
        _shard_fingerprints(
            fingerprints.select("fingerprint"), max_distance, max_tree_size
        )
    )
    tree_schema = "mask long, bits long, nodes array<long>, parents array<int>"
    trees = store(flat_map(shards, build_shard_tree, tree_schema))
    # Broadcast the trees if their files fit the session's broadcast threshold. Otherwise, each
    # tree is shuffled to the single task that probes it.
    shard_trees = shards.join(_with_join_hint(trees), _SHARD_KEYS).select(
        "members", "nodes", "parents"
    )
    return flat_map(shard_trees, find_edges, "fingerprint long, other long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``fingerprint`` and ``group`` (smallest connected fingerprint)."""
    fingerprints = store(
        flat_map(
            keyed_texts(docs),
            lambda doc_id, text_hash, text: [
                (doc_id, text_hash, simhash(text, shingle_words))
            ],
            "doc_id long, text_hash long, fingerprint long",
        )
    )
    roots = connected_components(
        link_similar_fingerprints(fingerprints, max_distance, max_tree_size)
    )
    with_roots = lookup_join(
        fingerprints,
        roots.toDF("fingerprint", "root"),
        "fingerprint",
        probe=fingerprints,
    )
    return store(
        with_roots.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
    )


def _find_duplicate_keys(grouped: DataFrame) -> DataFrame:
    """Return each ``key`` with rows to drop, its row ``count``, and ``stays`` if one is kept."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    group_stats = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(
        grouped, store(group_stats.filter("rows > 1")), "group", "inner", probe=grouped
    )
    key = _row_key(F.col("doc_id"), F.col("text_hash"))
    key_counts = duplicates.groupBy(
        key.alias("key"), (sort_key == F.col("first")).alias("stays")
    ).count()
    return store(key_counts.filter("count > 1 OR NOT stays"))


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Combine the ``DOCUMENT_KEY`` columns into a single non-null join key."""
    return F.concat_ws(":", doc_id.cast("long"), text_hash)


def _with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table's files fit the threshold, else a sort-merge join."""
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Group fingerprints by ``mask`` and ``bits`` into shards of 2 to ``max_size`` ``members``."""
    # Fingerprints within max_distance match on at least two of these blocks.
    blocks = [
        sum(1 << bit for bit in range(i, 64, max_distance + 2))
        for i in range(max_distance + 2)
    ]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )
    sharded = _assign_shards(store(fingerprints.distinct()), F.lit(masks.tolist()))
    return (
        reduce(
            DataFrame.union, _split_oversized_shards(sharded, max_distance, max_size)
        )
        .groupBy(*_SHARD_KEYS)
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
    )


def _split_oversized_shards(
    sharded: DataFrame, max_distance: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the rows of shards within ``max_size``, splitting larger shards until none remain."""
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    within_limit = F.col("size") <= max_size
    while True:
        sizes = sharded.groupBy(*_SHARD_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        sizes = store(sizes.filter("size > 1"))
        yield sharded.join(
            sizes.filter(within_limit).hint("merge"), _SHARD_KEYS, "left_semi"
        )
        if sizes.filter(~within_limit).isEmpty():
            return
        oversized = sharded.join(sizes.filter(~within_limit).hint("merge"), _SHARD_KEYS)
        sharded = store(
            _assign_shards(oversized, _refine_masks(max_distance)).distinct()
        )


def _assign_shards(fingerprints: DataFrame, masks: Column) -> DataFrame:
    bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return masked.select("mask", bits, "fingerprint")


def _refine_masks(max_distance: int) -> Column:
    """Split ``varying`` bits round-robin across masks so similar pairs match on at least one."""
    varying_bits = F.col("varying")
    single_bits = F.lit([1 << bit for bit in range(63)] + [-(1 << 63)])
    candidate_bits = F.filter(
        single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            candidate_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask)
