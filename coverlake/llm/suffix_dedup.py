"""Exact substring deduplication with suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so the corpus is partitioned into
many small ones such that identical windows are always colocated:

1. Split each text into overlapping *pieces*, one per winnowed anchor, covering the windows that
   selected it. Pieces with a unique anchor contain no duplicates and are never shuffled.
2. Count and deduplicate identical pieces into one *variant*, so each is processed only once.
3. Put all variants of an anchor into one suffix array, where identical windows are adjacent.
4. If an anchor has too many variants for one array, split them again using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.batches import flat_map, map_partitions
from coverlake.llm.corpus import store
from coverlake.llm.spans import SPANS_SCHEMA, Span, remove_byte_spans, merge_spans
from coverlake.llm.suffix_array import suffix_array
from coverlake.llm.winnowing import (
    DOCUMENT_KEY,
    keyed_texts,
    winnow,
    with_shared_anchors,
    with_spans,
)
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# A piece, the offset of its anchor within it, and all of its start offsets in the source text.
_PIECE_SCHEMA = "anchor long, piece binary, anchor_at int, starts array<long>"

# Batch small anchor groups into one suffix array of about this many symbols, to fit the CPU cache.
_SUFFIX_ARRAY_SYMBOLS = 4_000


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 200, max_variants: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are computed on the original input.
    They may overlap or fall within the same document, but never cross document boundaries. Null
    text is treated as empty. Each row counts as a separate occurrence regardless of its ID, so
    duplicate rows are all emptied. Columns other than ``doc_id`` and ``text`` are ignored, and
    empty input produces empty output.

    Args:
        max_variants: the maximum number of variants of one anchor to sort together. Bounds task
            memory and does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` spans of UTF-8
        bytes, and the ``kept`` bytes. ``kept`` is binary because a span may split a character.
    """

    def remove_spans(doc_id: int | None, text: bytes, spans: list[Span]) -> list[tuple]:
        merged_spans = merge_spans(spans)
        return [
            (doc_id, len(text), merged_spans, remove_byte_spans(text, merged_spans))
        ]

    spans = repeated_byte_spans(docs, min_bytes=min_bytes, max_variants=max_variants)
    schema = f"doc_id long, n_bytes long, removed {SPANS_SCHEMA}, kept binary"
    return flat_map(with_spans(keyed_texts(docs), spans), remove_spans, schema)


def repeated_byte_spans(
    docs: DataFrame, *, min_bytes: int = 200, max_variants: int = 4096
) -> DataFrame:
    """Return the overlapping ``start``/``end`` spans that :func:`remove_repeated_bytes` removes."""
    if min_bytes < 1 or max_variants < 1:
        raise ValueError("min_bytes and max_variants must be positive.")
    anchor_bytes = (min_bytes + 1) // 2

    def get_anchor_hashes(text: bytes) -> np.ndarray:
        return winnow(np.frombuffer(text, np.uint8), anchor_bytes, min_bytes).hashes

    def get_pieces(
        doc_id: int | None, text_hash: int, text: bytes, shared: list[int]
    ) -> Iterator:
        return (
            (doc_id, text_hash, *p)
            for p in _pieces(text, anchor_bytes, min_bytes, shared)
        )

    candidates = with_shared_anchors(keyed_texts(docs), get_anchor_hashes)
    pieces = flat_map(
        candidates, get_pieces, f"doc_id long, text_hash long, {_PIECE_SCHEMA}"
    )
    return _find_repeats_in_pieces(
        pieces, DOCUMENT_KEY, anchor_bytes, min_bytes, max_variants
    )


def _find_repeats_in_pieces(
    pieces: DataFrame,
    key_cols: list[str],
    anchor_bytes: int,
    min_bytes: int,
    max_variants: int,
) -> DataFrame:
    """Return the spans of repeated windows in each source text, identified by ``key_cols``."""
    pieces = store(pieces)
    variants = store(
        pieces.groupBy("anchor", "piece", "anchor_at").agg(
            F.sum(F.size("starts")).alias("copies")
        )
    )
    spans = variants.filter("copies > 1").select(
        _variant_id(),
        F.lit(0).alias("start"),
        F.length("piece").cast("long").alias("end"),
    )
    # If the anchor fills the window, each piece is one window and can only match an exact copy.
    if anchor_bytes < min_bytes:
        spans = spans.union(
            _find_repeats_across_variants(
                variants, anchor_bytes, min_bytes, max_variants
            )
        )
    return (
        pieces.select(*key_cols, _variant_id(), F.explode("starts").alias("offset"))
        .join(spans.hint("merge"), "variant")
        .select(
            *key_cols,
            *((F.col("offset") + F.col(c)).alias(c) for c in ("start", "end")),
        )
    )


def _find_repeats_across_variants(
    variants: DataFrame, anchor_bytes: int, min_bytes: int, max_variants: int
) -> DataFrame:
    """Return, for each ``variant``, the spans of windows that also occur in another variant."""
    multi_variant_anchors = store(
        variants.groupBy("anchor").count().filter("count > 1")
    )
    within_limit = F.col("count") <= max_variants

    def filter_variants(anchors: DataFrame) -> DataFrame:
        return variants.join(anchors.hint("merge"), "anchor", "left_semi")

    # Sorting costs far more per byte than shuffling, so Spark must not coalesce these partitions.
    num_partitions = int(variants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = map_partitions(
        filter_variants(multi_variant_anchors.filter(within_limit))
        .repartition(num_partitions, F.xxhash64("anchor"))
        .sortWithinPartitions("anchor")
        .select("anchor", _variant_id(), "piece", "anchor_at"),
        lambda rows: _search_partition(rows, min_bytes),
        "variant binary, start long, end long",
    )
    skewed_anchors = multi_variant_anchors.filter(~within_limit)
    if skewed_anchors.isEmpty():
        return spans

    next_anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 5
    subpieces = flat_map(
        filter_variants(skewed_anchors).select(_variant_id(), "piece"),
        lambda variant, piece: (
            (variant, *p) for p in _pieces(piece, next_anchor_bytes, min_bytes)
        ),
        f"parent binary, {_PIECE_SCHEMA}",
    )
    return spans.union(
        _find_repeats_in_pieces(
            subpieces, ["parent"], next_anchor_bytes, min_bytes, max_variants
        )
    )


def _variant_id() -> Column:
    return F.substring(F.unhex(F.sha2("piece", 256)), 1, 16).alias("variant")


def _pieces(
    text: bytes,
    anchor_bytes: int,
    min_bytes: int,
    anchor_hashes: list[int] | None = None,
) -> Iterator[tuple]:
    """Return distinct pieces as ``_PIECE_SCHEMA`` rows, filtered to ``anchor_hashes`` if given."""
    anchors = winnow(np.frombuffer(text, np.uint8), anchor_bytes, min_bytes)
    selector = slice(None) if anchor_hashes is None else anchors.among(anchor_hashes)
    starts_by_piece: dict[tuple, list[int]] = {}
    for anchor, position, first, last in zip(
        *(array[selector].tolist() for array in anchors)
    ):
        piece = (anchor, text[first : last + min_bytes], position - first)
        starts_by_piece.setdefault(piece, []).append(first)
    return ((*piece, starts) for piece, starts in starts_by_piece.items())


def _search_partition(rows: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    """Find repeated spans in variants sorted by anchor, keeping each anchor in a single shard."""
    shard: list[tuple] = []
    symbol_count = 0
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        variants = [row[1:] for row in anchor_rows]
        # The *core* is the byte range around the anchor shared by every window of every variant.
        before = min(
            min_bytes - (len(piece) - anchor_at) for _, piece, anchor_at in variants
        )
        after = min(min_bytes - anchor_at for _, _, anchor_at in variants)
        shard += (
            (variant, piece, pos - before, pos + after)
            for variant, piece, pos in variants
        )
        symbol_count += sum(len(piece) - before - after + 1 for _, piece, _ in variants)
        if symbol_count >= _SUFFIX_ARRAY_SYMBOLS:
            yield from _search_shard(shard, min_bytes)
            shard, symbol_count = [], 0
    yield from _search_shard(shard, min_bytes)


def _search_shard(shard: list[tuple], min_bytes: int) -> Iterator[tuple]:
    """Build a suffix array over a shard and yield the spans of windows that match an adjacent one.

    No window starts or ends inside a core, so each distinct core is encoded as a single symbol
    above the 256 byte values. This shortens the text to sort without affecting any comparison.
    """
    core_symbols: dict[str, str] = {}
    parts, windows, offset = [], {}, 0
    for variant, piece, core_start, core_end in shard:
        chars = piece.decode("latin-1")
        symbol = core_symbols.setdefault(
            chars[core_start:core_end], chr(256 + len(core_symbols))
        )
        parts.append(chars[:core_start] + symbol + chars[core_end:])
        width = min_bytes - (core_end - core_start) + 1
        starts = range(offset, offset + len(piece) - min_bytes + 1)
        windows.update(dict.fromkeys(starts, (variant, offset, width)))
        offset += len(parts[-1])

    text, repeated_starts = "".join(parts), set()
    for left, right in pairwise(filter(windows.__contains__, suffix_array(text))):
        if text.startswith(text[left : left + windows[left][-1]], right):
            repeated_starts.update((left, right))
    for (variant, offset, _), starts in groupby(sorted(repeated_starts), windows.get):
        # A piece is shorter than two windows, so its repeated windows all overlap.
        starts = list(starts)
        yield variant, starts[0] - offset, starts[-1] - offset + min_bytes
