"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and shared anchor detection.

Each window of a text selects its k-gram with the minimum hash as its *anchor*. The selection
depends only on the window's content, so identical windows select the same anchor at any position,
and adjacent windows usually share one. A window whose anchor is unique in the corpus is therefore
also unique, which can be determined by shuffling only the much smaller set of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.batches import flat_map
from coverlake.llm.corpus import store, stored_step, to_utf8
from coverlake.operators.joins import join_on
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Including the text hash distinguishes documents with duplicate or null IDs.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# The odd number nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """The anchors of one text, in order, as parallel arrays.

    Attributes:
        hashes: the signed 64-bit hash of each anchor.
        positions: the start offset of each anchor.
        first: the start offset of the first window that selected each anchor.
        last: the start offset of the last window that selected each anchor.
    """

    hashes: np.ndarray
    positions: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def among(self, sorted_hashes: list[int]) -> np.ndarray:
        """Return a mask of anchors in ``sorted_hashes``, which must be non-empty and ascending."""
        lookup = np.array(sorted_hashes, np.int64)
        return lookup.take(lookup.searchsorted(self.hashes), mode="clip") == self.hashes


def winnow(symbols: np.ndarray, anchor_length: int, window_length: int) -> Anchors:
    """Select the minimum-hash anchor of each window of ``symbols``, taking the leftmost on ties."""
    if len(symbols) < window_length:
        return Anchors(*np.empty((4, 0), np.int64))
    hashes = symbols.astype(np.uint64)
    for level, shift in enumerate(_doubling_shifts(anchor_length)):
        hashes = (
            hashes[:-shift] * np.uint64(_GOLDEN_RATIO_64 * (4 * level + 3) % 2**64)
            + hashes[shift:]
        )
        hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_GOLDEN_RATIO_64)

    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_length - anchor_length + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    changes = np.flatnonzero(minima[1:] != minima[:-1])
    first = np.concatenate(([0], changes + 1))
    last = np.concatenate((changes, [len(minima) - 1]))
    positions = (minima[first] & _LOW_32_MASK).view(np.int64)
    return Anchors(hashes[positions].view(np.int64), positions, first, last)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns and ``text`` as UTF-8 bytes for each row."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(to_utf8()).alias("text_hash"),
        to_utf8().alias("text"),
    )


def with_shared_anchors(
    texts: DataFrame, anchors_of: Callable[[bytes], np.ndarray]
) -> DataFrame:
    """Filter :func:`keyed_texts` to rows with an anchor that occurs more than once in the corpus.

    Adds a ``shared`` column with those anchors' hashes in ascending order. Anchor counts are
    partially aggregated before the shuffle, and both sides of each join are materialized so that
    Spark can split skewed partitions.
    """
    # Collisions on this join key are harmless: the rows just receive each other's anchors.
    texts = texts.withColumn("holder", F.coalesce(*DOCUMENT_KEY))
    return texts.join(_find_shared_anchors(texts, anchors_of), "holder").drop("holder")


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``[start, end]`` spans of each :func:`keyed_texts` row."""
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    joined = join_on(texts, store(doc_spans), DOCUMENT_KEY, "left", null_safe=True)
    return joined.select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )


@stored_step
def _find_shared_anchors(
    texts: DataFrame, anchors_of: Callable[[bytes], np.ndarray]
) -> DataFrame:
    anchors = flat_map(
        texts.select("holder", "text"),
        lambda join_key, text: [(join_key, anchors_of(text))],
        "holder long, anchors array<long>",
    )
    exploded = store(anchors).select("holder", F.explode("anchors").alias("anchor"))
    shared_anchors = store(
        exploded.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return (
        exploded.join(shared_anchors, "anchor", "left_semi")
        .groupBy("holder")
        .agg(F.sort_array(F.collect_set("anchor")).alias("shared"))
    )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each entry spans ``width`` entries."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        yield shift
        current_width += shift
