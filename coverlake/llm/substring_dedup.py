"""Remove word sequences that occur in an earlier document, using seed-and-extend matching.

1. Documents are joined on their winnowed anchors. The spans around shared anchors, called
   *passages*, fully contain every repeat, so the rest of the corpus is not searched again.
2. Identical passages are deduplicated, so each is processed once however many copies exist.
3. Each anchor in a passage is a *seed*. It is paired only with the anchor's earliest occurrence,
   rather than all occurrences, and the match is extended word by word in both directions.
4. A window not covered by that match may still match at another occurrence of the anchor. These
   windows are reseeded with the full window as the anchor, which resolves them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coverlake.llm.batches import flat_map
from coverlake.llm.corpus import store, stored_step
from coverlake.llm.spans import (
    SPANS_SCHEMA,
    Span,
    remove_word_spans,
    merge_spans,
    find_true_runs,
)
from coverlake.llm.winnowing import (
    DOCUMENT_KEY,
    Anchors,
    keyed_texts,
    winnow,
    with_shared_anchors,
    with_spans,
)
from coverlake.operators.ranking import with_row_number
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Anchor hash, position in the passage, and starts of the first and last windows that selected it.
_SEEDS_SCHEMA = "array<struct<anchor: long, position: int, first: int, last: int>>"


def remove_repeats(docs: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Remove sequences of ``min_words`` or more words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly against the original input. Null text
    is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Other columns are ignored. Empty input produces
    empty output.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, the merged ``removed`` word spans and
        the remaining ``text`` with its whitespace preserved.
    """

    def deduplicate_text(
        doc_id: int | None, text: bytes, spans: list[Span]
    ) -> list[tuple]:
        merged = merge_spans(spans)
        return [(doc_id, len(text.split()), merged, remove_word_spans(text, merged))]

    annotated = with_spans(keyed_texts(docs), find_repeats(docs, min_words=min_words))
    deduplicated = flat_map(
        annotated,
        deduplicate_text,
        f"doc_id long, n_words long, removed {SPANS_SCHEMA}, text binary",
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


@stored_step
def find_repeats(docs: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Find the maximal repeats of ``min_words`` or more words that :func:`remove_repeats` removes.

    Returns:
        ``doc_id``, ``text_hash``, the ``start`` and ``end`` word offsets, and the ``source_id`` of
        an earlier document containing the repeat. Repeats from different sources may overlap.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    occurrences = _find_candidate_passages(docs, min_words)
    distinct_passages = occurrences.groupBy("passage", "length", "seeds").agg(
        F.min("doc_id").alias("first_id")
    )
    digest = F.unhex(F.sha2("passage", 256)).alias("digest")
    passages = with_row_number(
        store(distinct_passages.select("*", digest)), ["first_id", "digest"], "no"
    )

    stride = passages.agg(F.max("length")).first()[0] or 1
    anchor_matches = _seed_and_extend(passages, passages, stride, min_words)
    window_matches = _seed_and_extend(anchor_matches, passages, stride, min_words)
    repeats = anchor_matches.union(window_matches).select(
        "no", F.inline("repeats"), "source_id"
    )

    locations = occurrences.select(*DOCUMENT_KEY, "offset", "length", digest).join(
        passages.select("digest", "no", "first_id").hint("merge"), "digest"
    )
    is_first = F.col("doc_id") == F.col("first_id")
    exact_duplicates = locations.filter(~is_first).withColumns(
        {"start": F.lit(0), "end": F.col("length"), "source_id": F.col("first_id")}
    )
    extended_matches = locations.filter(is_first).join(repeats.hint("merge"), "no")
    bounds = [(F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")]
    return exact_duplicates.unionByName(extended_matches).select(
        *DOCUMENT_KEY, *bounds, "source_id"
    )


@stored_step
def _find_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Find maximal runs of windows whose anchors occur in other documents, with their seeds."""

    def compute_anchors(words: list[bytes]) -> Anchors:
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return winnow(hashes, (min_words + 1) // 2, min_words)

    def extract_passages(
        doc_id: int, text_hash: int, text: bytes, shared_anchors: list[int]
    ) -> Iterator[tuple]:
        words = text.split()
        anchors = compute_anchors(words)
        anchor_rows = np.column_stack(anchors)
        for low, high in find_true_runs(anchors.among(shared_anchors)).tolist():
            start = int(anchors.first[low])
            end = int(anchors.last[high - 1]) + min_words
            seeds = list(
                map(tuple, (anchor_rows[low:high] - (0, start, start, start)).tolist())
            )
            yield doc_id, text_hash, start, b" ".join(
                words[start:end]
            ), end - start, seeds

    candidates = with_shared_anchors(
        keyed_texts(docs).filter(F.isnotnull("doc_id")),
        lambda text: np.unique(compute_anchors(text.split()).hashes),
    )
    base_schema = (
        "doc_id long, text_hash long, offset long, passage binary, length long"
    )
    return flat_map(
        candidates, extract_passages, f"{base_schema}, seeds {_SEEDS_SCHEMA}"
    )


@stored_step
def _seed_and_extend(
    seeded: DataFrame, passages: DataFrame, stride: int, min_words: int
) -> DataFrame:
    """Match each passage's ``seeds`` to their anchors' earliest occurrences and extend the hits.

    Returns:
        One row per passage pair, with the ``repeats`` found and new ``seeds`` for unmatched
        windows.
    """
    # Encode passage and position as one integer so Spark can compute the minimum without sorting.
    global_position = F.col("no").cast("long") * stride + F.col("position")
    seeds = seeded.select("no", F.inline("seeds"))
    earliest = store(
        seeds.groupBy("anchor")
        .agg(F.min(global_position).alias("earliest"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    hit = F.array("first", "last", "position", (F.col("earliest") % stride).cast("int"))
    pairs = (
        seeds.join(earliest, "anchor")
        .filter(global_position != F.col("earliest"))
        .groupBy("no", F.expr(f"earliest div {stride}").alias("source_no"))
        .agg(F.collect_list(hit).alias("hits"))
    )
    target = passages.select("no", "first_id", "passage")
    source = target.toDF("source_no", "source_id", "source_passage")

    def extend_pair(
        passage_id: int,
        first_id: int,
        source_id: int,
        passage: bytes,
        source_passage: bytes,
        hits: list,
    ) -> list[tuple]:
        source_words = source_passage.split() if source_id < first_id else []
        return [
            (
                passage_id,
                source_id,
                *_extend_hits(passage.split(), source_words, hits, min_words),
            )
        ]

    return flat_map(
        pairs.join(target.hint("merge"), "no")
        .join(source.hint("merge"), "source_no")
        .select("no", "first_id", "source_id", "passage", "source_passage", "hits"),
        extend_pair,
        f"no long, source_id long, repeats {SPANS_SCHEMA}, seeds {_SEEDS_SCHEMA}",
    )


def _extend_hits(
    words: list[bytes],
    source_words: list[bytes],
    hits: Sequence[Sequence[int]],
    min_words: int,
) -> tuple[list[Span], list[tuple]]:
    """Extend seed hits to maximal repeats and create a new seed for each unmatched window."""
    repeats, unmatched_windows = [], []
    start = end = 0
    for first, last, position, source_position in sorted(hits):
        if start <= first and last + min_words <= end:
            continue
        start, end = _maximal_match(words, source_words, position, source_position)
        if end - start >= min_words:
            repeats.append((start, end))
        unmatched_windows += (
            w for w in range(first, last + 1) if not start <= w <= end - min_words
        )
    anchors = (
        xxh3_64_intdigest(b" ".join(words[w : w + min_words])) - 2**63
        for w in unmatched_windows
    )
    return sorted(set(repeats)), [
        (anchor, w, w, w) for anchor, w in zip(anchors, unmatched_windows)
    ]


def _maximal_match(
    words: list[bytes], source_words: list[bytes], position: int, source_position: int
) -> Span:
    """Return the maximal span of ``words`` matching ``source_words`` around the given positions."""
    shift = source_position - position
    min_start = max(0, -shift)
    max_end = min(len(words), len(source_words) - shift)
    start = end = position
    while end < max_end and words[end] == source_words[end + shift]:
        end += 1
    while (
        min_start < start < end and words[start - 1] == source_words[start - 1 + shift]
    ):
        start -= 1
    return start, end
